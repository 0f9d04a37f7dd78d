"""Stateful transaction stream: hold each open transaction and emit it when its last span closes.

Input is a stream of span marks that already carry ``root_span_id``, ``trace_id`` and
``parent_span_id`` as the batch span-root job resolves them over the marks' history (a
transaction's spans keep their root's trace id and report their enclosing span as parent), read
with a watermark on ``ts``. Each mark is joined (stream to
static) to the routing dimension to learn the configuration in force at its seq.
``applyInPandasWithState`` keeps, per transaction, the start and first finish of every span seen and
the last revision emitted. Calling Python costs milliseconds per group and a transaction has few
marks, so transactions are dealt over ``GROUPS`` groups by hash, and a group's state holds one line for
each of its transactions. Only lines of transactions with new marks are parsed again.

After each batch the open-span count is replayed in seq order over the spans seen; each return
to zero is a completion and the latest one is emitted when it differs from what was last
emitted. A late span can lower the number of completions again, so emissions carry a counter of
their own (``emission``), and the last one counts. A finish that arrives before its start is held
until the start arrives. The root's sampling decision uses the configuration in force at its start:
a named sampler's rule, or the same repeatable draw as the batch job. When the watermark passes a
transaction's last mark by more than ``timeout``, a transaction that never completed is emitted once
with ``expired`` true, and its state is dropped.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = (
    "source_id string, root_span_id string, event_id string, revision int, child_count int, "
    "expired boolean, seq long, name string, trace_id string, start_timestamp timestamp, "
    "timestamp timestamp, root_op string, root_description string, root_tags string, "
    "root_parent_span_id string, spans string, sampler string, emission int")

STATE_SCHEMA = "docs string"

#: Groups that share out the open transactions. A checkpoint is tied to their number.
GROUPS = 1024


def _draw(seed: int, source_id: str, root_span_id: str) -> float:
    digest = hashlib.md5(f"{seed}:{source_id}:{root_span_id}".encode()).hexdigest()
    return int(digest[:8], 16) / 4294967296.0


def _keep(start: dict, seed: int, source_id: str, root_span_id: str) -> bool:
    if not start.get("configured"):
        return False
    if start.get("trace_mode") == "suppress":
        return False
    rate, sampler = start.get("rate"), start.get("sampler")
    if sampler is not None:
        return start["rule"]
    if rate is None:
        return False
    return _draw(seed, source_id, root_span_id) < rate


def _ts(v):
    return None if v is None else pd.Timestamp(v, unit="us", tz="UTC")


def _emission(doc: dict, source_id: str, root_span_id: str, expired: bool) -> dict | None:
    spans = doc["spans"]
    root = spans.get(root_span_id, {}).get("start")
    if root is None:
        return None
    steps = []
    for sid, s in spans.items():
        if s.get("start") is None:
            continue
        steps.append((s["start"]["seq"], 1))
        if s.get("finish") is not None:
            steps.append((s["finish"]["seq"], -1))
    steps.sort()
    open_count, completions = 0, []
    for seq, step in steps:
        open_count += step
        if open_count == 0:
            completions.append(seq)
    if not completions and not expired:
        return None
    upto = completions[-1] if completions else None
    children = []
    for sid, s in spans.items():
        st, fin = s.get("start"), s.get("finish")
        if sid == root_span_id or st is None or fin is None:
            continue
        if upto is None or fin["seq"] <= upto:
            children.append({
                "finish_seq": fin["seq"], "span_id": sid, "parent_span_id": st["parent_span_id"],
                "op": fin["op"] if fin["op"] is not None else st["op"],
                "description": (fin["description"] if fin["description"] is not None
                                else st["description"]),
                "tags": fin["tags"] if fin["tags"] is not None else st["tags"],
                "start_timestamp": st["ts"], "timestamp": fin["ts"]})
    children.sort(key=lambda c: c["finish_seq"])
    root_fin = spans[root_span_id].get("finish") or {}
    event_id = hashlib.md5(f"transaction:{source_id}:{root['seq']}".encode()).hexdigest()
    return {
        "source_id": source_id, "root_span_id": root_span_id, "event_id": event_id,
        "revision": len(completions), "child_count": len(children), "expired": expired,
        "seq": upto, "name": root["name"], "trace_id": root["trace_id"],
        "start_timestamp": _ts(root["ts"]), "timestamp": _ts(root_fin.get("ts")),
        "root_op": root_fin.get("op") if root_fin.get("op") is not None else root["op"],
        "root_description": (root_fin.get("description")
                             if root_fin.get("description") is not None else root["description"]),
        "root_tags": json.dumps(root_fin.get("tags") if root_fin.get("tags") is not None
                                else root["tags"]),
        "root_parent_span_id": root["parent_span_id"],
        "spans": json.dumps(children), "sampler": root["sampler"], "emission": doc["emissions"],
    }


def _micros(v) -> int | None:
    if v is None or pd.isna(v):
        return None
    return int(pd.Timestamp(v).value // 1000)


def _tags(v):
    if v is None or (not isinstance(v, (dict, list)) and pd.isna(v)):
        return None
    return dict(v) if not isinstance(v, dict) else v


def _add_mark(doc: dict, r) -> None:
    ts = _micros(r.ts)
    doc["max_ts"] = max(doc["max_ts"], ts or 0)
    if doc["kept"] is False:
        return
    span = doc["spans"].setdefault(r.span_id, {})
    if r.kind == "start" and (span.get("start") is None or r.seq < span["start"]["seq"]):
        span["start"] = {
            "seq": int(r.seq), "ts": ts, "name": r.name, "op": r.op,
            "description": r.description, "tags": _tags(r.tags),
            "parent_span_id": r.parent_span_id, "trace_id": r.trace_id,
            "given": r.trace_mode == "given", "trace_mode": r.trace_mode,
            "configured": bool(r.configured),
            "rate": None if pd.isna(r.rate) else float(r.rate),
            "sampler": None if r.sampler is None or pd.isna(r.sampler) else r.sampler,
            "rule": bool(r.rule)}
    elif r.kind == "finish" and (span.get("finish") is None or r.seq < span["finish"]["seq"]):
        span["finish"] = {"seq": int(r.seq), "ts": ts, "op": r.op,
                          "description": r.description, "tags": _tags(r.tags)}


def _new_emission(doc: dict, seed: int, source_id: str, root_span_id: str) -> dict | None:
    """The transaction's row if it has completed otherwise than when it was last emitted."""
    root = doc["spans"].get(root_span_id, {}).get("start")
    if doc["kept"] is None and root is not None:
        doc["kept"] = _keep(root, seed, source_id, root_span_id)
    if not doc["kept"]:
        if doc["kept"] is False:
            doc["spans"] = {}  # never emitted, so only the decision is held
        return None
    row = _emission(doc, source_id, root_span_id, expired=False)
    if row is None or [row["revision"], row["seq"], row["child_count"]] == doc["last"]:
        return None
    doc["last"], doc["emissions"] = [row["revision"], row["seq"], row["child_count"]], doc["emissions"] + 1
    return row


def _held(docs: str) -> dict[str, tuple[int, str]]:
    """Per transaction of a group, when it times out and its document as JSON text."""
    lines = (line.split("\t") for line in docs.split("\n"))
    return {key: (int(until), doc) for key, until, doc in lines}


def make_state_function(seed: int = 42, timeout_ms: int = 3_600_000):
    """The function that brings the transactions of one group up to date. Keys and documents are JSON, which escapes
    the tabs and line breaks between them."""
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = _held(state.get[0]) if state.exists else {}
        watermark = state.getCurrentWatermarkMs()
        touched: dict[tuple[str, str], dict] = {}
        for pdf in () if state.hasTimedOut else batches:
            for r in pdf.itertuples(index=False):
                ids = (r.source_id, r.root_span_id)
                doc = touched.get(ids)
                if doc is None:
                    _, text = held.pop(json.dumps(ids), (0, None))
                    doc = touched[ids] = json.loads(text) if text else {
                        "spans": {}, "last": None, "max_ts": 0, "kept": None, "emissions": 0}
                _add_mark(doc, r)
        rows = []
        for text_key in [k for k, (until, _) in held.items() if until < watermark]:
            doc = json.loads(held.pop(text_key)[1])
            if doc["kept"] and doc["last"] is None:
                rows.append(_emission(doc, *json.loads(text_key), expired=True))
        for ids, doc in touched.items():
            rows.append(_new_emission(doc, seed, *ids))
            # One clock far ahead moves the watermark past later marks; Spark accepts no timeout before it.
            until = max(doc["max_ts"] // 1000 + timeout_ms, watermark + 1)
            held[json.dumps(ids)] = (until, json.dumps(doc))
        rows = [row for row in rows if row is not None]
        if rows:
            yield pd.DataFrame(rows)
        if not held:
            state.remove()
            return
        state.update(("\n".join(f"{k}\t{until}\t{doc}" for k, (until, doc) in held.items()),))
        state.setTimeoutTimestamp(max(min(until for until, _ in held.values()), watermark + 1))
    return update


def stream_transactions(marks: DataFrame, history: DataFrame, watermark: str = "1 hour",
                        timeout_ms: int = 3_600_000, seed: int = 42,
                        samplers: Mapping[str, Column] | None = None) -> DataFrame:
    """The stateful stream of transaction emissions.

    ``marks`` is a streaming DataFrame of span marks with ``root_span_id`` (and optionally
    ``top_start_seq``, the start seq of the outermost span around the mark's span); ``history``
    the batch routing dimension (``configs.config_history``) to look up the configuration at
    each mark. ``samplers`` holds a rule per named sampler, a boolean column over the root's start
    mark (``name``, ``op``, ``description``, ``tags``); a sampler without a rule keeps nothing.
    """
    cfg = history.select("source_id", "valid_from", "valid_to",
                         F.col("traces_sample_rate").alias("rate"), "sampler")
    wm = marks.withWatermark("ts", watermark)
    cond = ((wm["source_id"] == cfg["source_id"]) & (cfg["valid_from"] < wm["seq"])
            & (cfg["valid_to"].isNull() | (wm["seq"] < cfg["valid_to"])))
    joined = (wm.join(cfg, cond, "left")
              .select(wm["*"], cfg["valid_from"].isNotNull().alias("configured"),
                      cfg["rate"], cfg["sampler"]))
    if "top_start_seq" in marks.columns:
        # A root inside a transaction that started before any valid configuration is dropped
        # with it: the outermost span's start must have a configuration too.
        top = history.select(F.col("source_id").alias("__src"), F.col("valid_from").alias("__from"),
                             F.col("valid_to").alias("__to"))
        tcond = ((joined["source_id"] == top["__src"]) & (top["__from"] < joined["top_start_seq"])
                 & (top["__to"].isNull() | (joined["top_start_seq"] < top["__to"])))
        joined = (joined.join(top, tcond, "left")
                  .withColumn("configured", F.col("configured") & F.col("__from").isNotNull())
                  .drop("__src", "__from", "__to"))
    cols = ["source_id", "root_span_id", "seq", "ts", "kind", "span_id", "name", "trace_mode",
            "trace_id", "parent_span_id", "op", "description", "tags", "configured", "rate",
            "sampler"]
    rule = F.lit(False)
    for name, expr in (samplers or {}).items():
        rule = F.when(F.col("sampler") == name, F.coalesce(expr, F.lit(False))).otherwise(rule)
    group = F.pmod(F.xxhash64("source_id", "root_span_id"), F.lit(GROUPS))
    return (joined.select(*cols, rule.alias("rule"), group.alias("group"))
            .groupBy("group")
            .applyInPandasWithState(make_state_function(seed, timeout_ms), OUTPUT_SCHEMA,
                                    STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout))


CHILD_JSON = ("array<struct<finish_seq:bigint,span_id:string,parent_span_id:string,op:string,"
              "description:string,tags:map<string,string>,start_timestamp:bigint,"
              "timestamp:bigint>>")


def emissions_as_transactions(emitted: DataFrame) -> DataFrame:
    """Emitted rows in the shape ``envelopes.encode_transactions`` frames."""
    kids = F.from_json("spans", CHILD_JSON)
    return emitted.select(
        "source_id", "seq", "root_span_id", "revision", "event_id", "name", "trace_id",
        "start_timestamp", "timestamp", "root_op", "root_description",
        F.from_json("root_tags", "map<string,string>").alias("root_tags"), "root_parent_span_id",
        F.transform(kids, lambda c: F.struct(
            c["finish_seq"].alias("finish_seq"), c["span_id"].alias("span_id"),
            c["parent_span_id"].alias("parent_span_id"), c["op"].alias("op"),
            c["description"].alias("description"), c["tags"].alias("tags"),
            F.timestamp_micros(c["start_timestamp"]).alias("start_timestamp"),
            F.timestamp_micros(c["timestamp"]).alias("timestamp"))).alias("spans"))


def start_transaction_stream(spark, marks_dir: str, history: DataFrame, out: str, checkpoint: str,
                             watermark: str = "1 hour", timeout_ms: int = 3_600_000,
                             seed: int = 42, drain: bool = True,
                             max_files_per_trigger: int | None = None,
                             samplers: Mapping[str, Column] | None = None):
    """Runs ``stream_transactions`` over the enriched mark files in ``marks_dir`` and appends its
    emissions to the Parquet table ``out``."""
    from relaykit.session import ensure_utc, materialise
    from relaykit.sources.schemas import SPAN_MARKS

    ensure_utc(spark)
    from pyspark.sql import types as T

    schema = T.StructType(SPAN_MARKS.fields + [T.StructField("root_span_id", T.StringType()),
                                               T.StructField("top_start_seq", T.LongType())])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    emitted = stream_transactions(reader.parquet(marks_dir), materialise(history, "stream-history"),
                                  watermark=watermark, timeout_ms=timeout_ms, seed=seed,
                                  samplers=samplers)
    writer = (emitted.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_transaction_envelope_stream(spark, emitted_dir: str, configs: DataFrame,
                                      snapshots: DataFrame, out: str, checkpoint: str,
                                      drain: bool = True):
    """Frames the last non-expired emission per transaction and batch and archives them per batch
    (``envelopes/batch_id=<n>`` table and ``archive/batch_id=<n>`` gzip text), replacing a retried
    batch's own output."""
    from relaykit.operators.envelopes import encode_transactions
    from relaykit.session import ensure_utc, materialise
    from relaykit.sources.archive import project_dir

    ensure_utc(spark)
    configs = materialise(configs, "stream-configs")
    snapshots = materialise(snapshots, "stream-snapshots")
    schema = spark.read.parquet(emitted_dir).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = batch.groupBy("source_id", "root_span_id").agg(F.max("emission").alias("emission"))
        rows = emissions_as_transactions(
            batch.where(~F.col("expired")).join(last, ["source_id", "root_span_id", "emission"], "left_semi"))
        env = encode_transactions(rows, configs, snapshots)
        table = f"{out}/envelopes/batch_id={batch_id}"
        (env.select("event_id", "revision", "source_id", "seq", "project_id", "body")
         .write.mode("overwrite").parquet(table))
        (spark.read.parquet(table)
         .select(project_dir(F.col("project_id")).alias("project_id"), F.col("body").alias("value"))
         .write.mode("overwrite").option("compression", "gzip").partitionBy("project_id")
         .text(f"{out}/archive/batch_id={batch_id}"))

    writer = (spark.readStream.schema(schema).parquet(emitted_dir).writeStream
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_transaction_archive(spark, out: str) -> DataFrame:
    """Per transaction, the last envelope written to the archive."""
    from relaykit.sources.archive import read_archive_bodies

    keys = spark.read.parquet(f"{out}/envelopes").select("event_id", "source_id", "project_id").distinct()
    return (read_archive_bodies(spark, f"{out}/archive").groupBy("event_id")
            .agg(F.max_by("body", "batch_id").alias("body")).join(keys, "event_id")
            .select("event_id", "source_id", "project_id", "body"))
