"""Data-quality jobs: audit findings, orphans, repeated rows, clock skew, lost records, quarantines
and the fleet inventory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.functions import utf8_bytes
from relaykit.functions.json_text import is_json
from relaykit.operators import configs as cfg
from relaykit.operators.ordered import asof_join
from relaykit.plans.chain import Chain
from relaykit.session import fresh_dir
from relaykit.sources.schemas import TABLES
from relaykit.sources.tables import read_raw

#: Config statuses that are findings of their own name.
BAD_STATUSES = ("no_dsn", "bad_dsn", "sampler_conflict", "bad_rate")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def audit_findings(spark: SparkSession, base: str, chain: Chain | None = None) -> DataFrame:
    """Findings per source and rule over settings, tag updates and spans, with the first seq. A job that
    has built the spans already passes its ``chain``."""
    p = chain or Chain(spark, base)
    c = p.configs
    prev_ok = cfg.ok_configs(c).select("source_id", F.col("seq").alias("__ok_seq"))
    reinit = asof_join(c.select("source_id", "seq"), prev_ok, ["source_id"], F.col("seq"),
                       F.col("__ok_seq"), ["__ok_seq"], how="inner", strict=True)
    r = p.roots
    non_root_conflict = (~F.col("is_root") & (F.col("trace_mode").isin("given", "suppress")
                                             | F.col("start_trace_id").isNotNull()))
    findings = _union([
        reinit.select("source_id", F.lit("reinitialised").alias("rule"), "seq"),
        c.where(F.col("status").isin(*BAD_STATUSES)).select("source_id", F.col("status").alias("rule"),
                                                            "seq"),
        p.t.where("tag_updates", F.col("key") == "release")
        .select("source_id", F.lit("release_tag").alias("rule"), "seq"),
        r.where(F.col("finish_seq").isNull())
        .select("source_id", F.lit("unfinished_span").alias("rule"), F.col("start_seq").alias("seq")),
        r.where(non_root_conflict)
        .select("source_id", F.lit("trace_id_conflict").alias("rule"), F.col("start_seq").alias("seq")),
        r.where(F.col("finish_count") > 1)
        .select("source_id", F.lit("double_finish").alias("rule"), F.col("start_seq").alias("seq")),
    ])
    return (findings.groupBy("source_id", "rule")
            .agg(F.count("*").alias("findings"), F.min("seq").alias("first_seq")))


def orphan_attachments(spark: SparkSession, base: str) -> DataFrame:
    """Attachments whose owning log call is missing."""
    t = Chain(spark, base).t
    return (t.attachments.join(t.logs.select("source_id", "seq"), ["source_id", "seq"], "left_anti")
            .select("source_id", "seq", "idx", utf8_bytes(F.col("json")).alias("json_bytes")))


def orphan_frames(spark: SparkSession, base: str) -> DataFrame:
    """Stack frames of exceptions that were never recorded, per capture and exception index."""
    t = Chain(spark, base).t
    key = ["source_id", "seq", "exc_idx"]
    return (t.frames.join(t.exceptions.select(*key), key, "left_anti")
            .groupBy(*key).agg(F.count("*").alias("frames")))


def _comparable(df: DataFrame) -> DataFrame:
    """Map columns rendered as sorted entry arrays, so rows can be compared and de-duplicated."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "map":
            cols.append(F.array_sort(F.map_entries(F.col(f.name))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def repeated_input_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per raw table: rows, distinct rows, exact repeats and record keys held by differing rows."""
    names = ("config_log", "tag_updates", "logs", "attachments", "exceptions", "frames",
             "span_marks", "responses")
    parts = []
    for name in names:
        _, key = TABLES[name]
        raw = _comparable(read_raw(spark, base, name))
        per_row = raw.groupBy(*raw.columns).agg(F.count("*").alias("n"))
        per_key = (per_row.groupBy(*key)
                   .agg(F.sum("n").alias("rows"), F.count("*").alias("distinct_rows")))
        parts.append(per_key.agg(
            F.sum("rows").cast("long").alias("rows"),
            F.sum("distinct_rows").cast("long").alias("distinct_rows"),
            F.count_if(F.col("distinct_rows") > 1).alias("conflicting"))
            .select(F.lit(name).alias("table"), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeats"), "conflicting"))
    return _union(parts)


def _timed_records(p: Chain) -> DataFrame:
    t = p.t
    captures = t.exceptions.groupBy("source_id", "seq").agg(F.min("ts").alias("ts"))
    return _union([t.logs.select("source_id", "seq", "ts"), captures,
                   t.span_marks.select("source_id", "seq", "ts")])


def clock_skew_report(spark: SparkSession, base: str) -> DataFrame:
    """Per source: records, how often the clock runs backwards in seq order, and the largest step
    back in seconds. The previous record comes from a bucketed as-of self join, so a source with
    a huge history is still spread over many tasks."""
    p = Chain(spark, base)
    rec = _timed_records(p)
    prev = rec.select("source_id", F.col("seq").alias("__pseq"), F.col("ts").alias("__pts"))
    paired = asof_join(rec, prev, ["source_id"], F.col("seq"), F.col("__pseq"), ["__pts"],
                       how="left", strict=True)
    back = (F.unix_micros("__pts") - F.unix_micros("ts")).cast("double") / F.lit(1e6)
    return (paired.groupBy("source_id")
            .agg(F.count("*").alias("records"),
                 F.count_if(F.col("ts") < F.col("__pts")).alias("inversions"),
                 F.coalesce(F.max(F.when(F.col("ts") < F.col("__pts"), back)), F.lit(0.0))
                 .alias("max_back_s")))


def dropped_before_init(spark: SparkSession, base: str) -> DataFrame:
    """Records lost because no valid configuration was in force at capture, per source and kind."""
    p = Chain(spark, base)
    msgs = cfg.route_records(p.t.logs.select("source_id", "seq"), p.configs, how="left")
    errs = cfg.route_records(p.t.exceptions.select("source_id", "seq").distinct(), p.configs,
                             how="left")
    lost = _union([
        msgs.where(F.col("config_seq").isNull()).select("source_id", "seq",
                                                        F.lit("message").alias("kind")),
        errs.where(F.col("config_seq").isNull()).select("source_id", "seq",
                                                        F.lit("error").alias("kind")),
        p.decisions.where(F.col("reason") == "no_config")
        .select("source_id", F.col("start_seq").alias("seq"), F.lit("transaction").alias("kind")),
    ])
    configured = cfg.ok_configs(p.configs).select("source_id").distinct().withColumn("__c", F.lit(True))
    return (lost.groupBy("source_id", "kind")
            .agg(F.count("*").alias("dropped"), F.max("seq").alias("last_seq"))
            .join(configured, "source_id", "left")
            .select("source_id", "kind", "dropped", "last_seq",
                    (~F.coalesce(F.col("__c"), F.lit(False))).alias("never_configured")))


def source_activity(spark: SparkSession, base: str) -> DataFrame:
    """Fleet inventory: per source, logs, errors and spans sent, first and last seen, whether it
    was ever validly configured, and how many records were dropped for lack of one."""
    p = Chain(spark, base)
    t = p.t
    z = F.lit(0).cast("long")
    nts = F.lit(None).cast("timestamp")
    logs = t.logs.select("source_id", F.lit(1).alias("l"), z.alias("e"), z.alias("s"),
                         F.col("ts").alias("ts"), z.alias("c"))
    caps = (t.exceptions.groupBy("source_id", "seq").agg(F.min("ts").alias("mn"), F.max("ts").alias("mx")))
    errs = _union([caps.select("source_id", z.alias("l"), F.lit(1).alias("e"), z.alias("s"),
                               F.col("mn").alias("ts"), z.alias("c")),
                   caps.select("source_id", z.alias("l"), z.alias("e"), z.alias("s"),
                               F.col("mx").alias("ts"), z.alias("c"))])
    marks = t.span_marks.select("source_id", z.alias("l"), z.alias("e"), z.alias("s"),
                                F.col("ts").alias("ts"), z.alias("c"))
    spans = p.spans.select("source_id", z.alias("l"), z.alias("e"), F.lit(1).alias("s"),
                           nts.alias("ts"), z.alias("c"))
    conf = p.configs.select("source_id", z.alias("l"), z.alias("e"), z.alias("s"), nts.alias("ts"),
                            (F.col("status") == "ok").cast("long").alias("c"))
    routed = _union([p.routed_messages.select("source_id"), p.routed_errors.select("source_id")])
    kept = routed.groupBy("source_id").agg(F.count("*").alias("__kept"))
    act = (_union([logs, errs, marks, spans, conf]).groupBy("source_id")
           .agg(F.sum("l").cast("long").alias("logs"), F.sum("e").cast("long").alias("errors"),
                F.sum("s").cast("long").alias("spans"), F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"), (F.sum("c") > 0).alias("configured")))
    return (act.join(kept, "source_id", "left")
            .select("source_id", "logs", "errors", "spans", "first_ts", "last_ts", "configured",
                    (F.col("logs") + F.col("errors") - F.coalesce("__kept", z)).alias("dropped")))


def daily_active_sources_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: an estimate of the distinct sources active, and the exact records that day."""
    t = Chain(spark, base).t
    rows = _union([
        t.raw("logs").select(F.lit("logs").alias("tbl"), "source_id", "seq", "ts"),
        t.raw("exceptions").select(F.lit("exceptions").alias("tbl"), "source_id", "seq", "ts"),
        t.raw("span_marks").select(F.lit("span_marks").alias("tbl"), "source_id", "seq", "ts"),
    ]).select("tbl", "source_id", "seq", F.to_date("ts").alias("day")).distinct()
    return (rows.groupBy("day")
            .agg(F.approx_count_distinct("source_id", 0.01).cast("double").alias("sources"),
                 F.count("*").alias("rows")))


# Quarantines ---------------------------------------------------------------------------------

def json_problem(text: Column) -> Column:
    """'invalid_json' when the text is not one JSON value, 'line_break' when it holds a raw CR or
    LF, else null."""
    return (F.when(~is_json(text), F.lit("invalid_json"))
            .when(text.rlike("[\r\n]"), F.lit("line_break")))


def split_attachments(attachments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing attachments unchanged, quarantined ones with their problem)."""
    tagged = attachments.withColumn("__problem", json_problem(F.col("json")))
    good = tagged.where(F.col("__problem").isNull()).drop("__problem")
    bad = tagged.where(F.col("__problem").isNotNull()).withColumnRenamed("__problem", "problem")
    return good, bad


def attachment_quarantine(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Attachments that are not valid JSON or carry raw line breaks, written to a quarantine table."""
    _, bad = split_attachments(Chain(spark, base).t.attachments)
    path = path or fresh_dir(spark, "attachment-quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("source_id", "seq", "idx", "problem")


_HEX16 = r"\A[0-9a-f]{16}\z"
_HEX32 = r"\A[0-9a-f]{32}\z"


def _ref(*cols: str) -> Column:
    return F.concat_ws(":", *[F.col(c).cast("string") for c in cols])


def input_rule_violations(t) -> DataFrame:
    """(table, ref, rule) of every raw row breaking a domain rule; the first rule broken counts."""
    kind, sid, mode = F.col("kind"), F.col("span_id"), F.col("trace_mode")
    span_rule = (F.when(~kind.isin("start", "finish", "adopt"), F.lit("bad_kind"))
                 .when(~sid.rlike(_HEX16), F.lit("bad_span_id"))
                 .when(mode.isNotNull() & ~mode.isin("auto", "given", "suppress"),
                       F.lit("bad_trace_mode"))
                 .when((kind == "start") & (mode == "given") & F.col("trace_id").isNull(),
                       F.lit("missing_trace")))
    frame_rule = F.when(F.col("lineno") < 1, F.lit("bad_lineno"))
    st = F.col("status")
    resp_rule = (F.when(~F.coalesce(F.col("event_id").rlike(_HEX32), F.lit(False)),
                        F.lit("bad_event_id"))
                 .when(st.isNotNull() & ((st < 100) | (st > 599)), F.lit("bad_status"))
                 .when(st.isNull() & F.col("error").isNull(), F.lit("no_outcome")))
    lvl = F.col("log_level")
    log_rule = F.when(lvl.isNotNull() & ~lvl.isin("Debug", "Info", "Warn", "Error"),
                      F.lit("bad_level"))
    parts = [
        t.span_marks.select(F.lit("span_marks").alias("table"), _ref("source_id", "seq").alias("ref"),
                            span_rule.alias("rule")),
        t.frames.select(F.lit("frames").alias("table"),
                        _ref("source_id", "seq", "exc_idx", "frame_idx").alias("ref"),
                        frame_rule.alias("rule")),
        t.responses.select(F.lit("responses").alias("table"), _ref("event_id").alias("ref"),
                           resp_rule.alias("rule")),
        t.logs.select(F.lit("logs").alias("table"), _ref("source_id", "seq").alias("ref"),
                      log_rule.alias("rule")),
    ]
    return _union(parts).where(F.col("rule").isNotNull())


_REF_KEYS = {"span_marks": ("source_id", "seq"), "logs": ("source_id", "seq"),
             "frames": ("source_id", "seq", "exc_idx", "frame_idx"), "responses": ("event_id",)}


def passing_rows(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The rows of table ``name`` that break no domain rule, unchanged (one per record)."""
    t = Chain(spark, base).t
    bad = (input_rule_violations(t).where(F.col("table") == name)
           .select(F.col("ref").alias("__ref")))
    rows = getattr(t, name)
    return (rows.withColumn("__ref", _ref(*_REF_KEYS[name]))
            .join(bad, "__ref", "left_anti").drop("__ref"))


def input_quarantine(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Raw rows outside their declared domains, written to a quarantine table with their rule.

    ``passing_rows`` gives the rows of a table that pass, unchanged."""
    bad = input_rule_violations(Chain(spark, base).t)
    path = path or fresh_dir(spark, "input-quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
