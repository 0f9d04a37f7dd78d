"""Framing of events and transactions as envelopes, and the merged delivery feed.

An envelope is JSON lines: the header ``{event_id, sent_at, dsn}``, then item header and item body
pairs. ``body`` holds the lines joined by newline without a final one (a text sink adds it).
Bodies are built with ``to_json`` over structs, which omits null fields at every depth; attachment
JSON text is spliced in as given, its raw line breaks replaced by spaces so the framing holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaykit.functions import PLATFORM, envelope_time, utf8_bytes
from relaykit.operators.ordered import running_sum
from relaykit.operators.tags import route_and_tag

CONTENT_TYPE = "application/json"

#: Columns of every envelope row, events and transactions alike.
ENVELOPE_COLUMNS = ("source_id", "seq", "event_id", "revision", "kind", "sent_at", "dsn_used",
                    "upstream", "project_id", "public_key", "body")


def _present_tags(tags: Column) -> Column:
    """Tags as written: entries with a null value are omitted."""
    return F.map_filter(tags, lambda k, v: v.isNotNull())


def _header(event_id: Column, sent_at: Column, dsn: Column) -> Column:
    return F.to_json(F.struct(event_id.alias("event_id"), envelope_time(sent_at).alias("sent_at"),
                              dsn.alias("dsn")))


def _item_header(kind: str, body: Column, extra: int = 0) -> Column:
    length = utf8_bytes(body) + F.lit(extra)
    return F.to_json(F.struct(F.lit(kind).alias("type"), F.lit(CONTENT_TYPE).alias("content_type"),
                              length.alias("length")))


def attachment_lines(attachments: Column) -> Column:
    """Item header and body lines of each attachment: ``{"data": <json>}`` with its byte length."""
    def lines(a: Column) -> Column:
        data = F.concat(F.lit('{"data":'), F.regexp_replace(a, "[\r\n]", " "), F.lit("}"))
        head = F.to_json(F.struct(F.lit("attachment").alias("type"),
                                  utf8_bytes(data).alias("length"),
                                  F.lit(CONTENT_TYPE).alias("content_type")))
        return F.concat(head, F.lit("\n"), data)
    return F.transform(attachments, lines)


def _frame_event(df: DataFrame, exception: Column, message: Column, attachments: Column) -> DataFrame:
    item = F.to_json(F.struct(
        envelope_time(F.col("timestamp")).alias("timestamp"),
        F.col("platform").alias("platform"),
        F.col("server_name").alias("server_name"),
        exception.alias("exception"),
        message.alias("message"),
        F.col("level").alias("level"),
        F.col("release").alias("release"),
        _present_tags(F.col("tags")).alias("tags")))
    body = F.concat_ws("\n", _header(F.col("event_id"), F.col("timestamp"), F.col("dsn_used")),
                       _item_header("event", F.col("__item")), F.col("__item"),
                       attachment_lines(attachments))
    return (df.withColumn("__item", item)
            .select("source_id", "seq", "event_id", F.lit(1).alias("revision"),
                    F.lit("event").alias("kind"), F.col("timestamp").alias("sent_at"),
                    "dsn_used", "upstream", "project_id", "public_key", body.alias("body")))


def encode_events(messages: DataFrame | None, errors: DataFrame | None) -> DataFrame:
    """Envelopes of routed, tagged message events (with ``attachments``) and error events."""
    parts = []
    if messages is not None:
        parts.append(_frame_event(messages, F.lit(None).cast("struct<values:array<int>>"),
                                  F.struct(F.col("message").alias("formatted")),
                                  F.col("attachments")))
    if errors is not None:
        exception = F.struct(F.transform("exceptions", lambda e: F.struct(
            e["type"].alias("type"), e["module"].alias("module"), e["value"].alias("value"),
            F.struct(e["frames"].alias("frames")).alias("stacktrace"))).alias("values"))
        parts.append(_frame_event(errors.withColumn("__exc", exception), F.col("__exc"),
                                  F.lit(None).cast("struct<formatted:string>"),
                                  F.array().cast("array<string>")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encode_transactions(transactions: DataFrame, configs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Envelopes of transaction revisions, routed and tagged as of their completion seq.

    The body has the trace context of the root and the child spans in list order; it carries no
    release or level, and its declared length counts one byte more than the body.
    """
    tagged = route_and_tag(transactions, configs, snapshots, own="root_tags", at="seq",
                           out="__tags")
    tags = F.col("__tags")
    trace = F.struct(F.col("trace_id").alias("trace_id"), F.col("root_op").alias("op"),
                     F.col("root_description").alias("description"),
                     _present_tags(F.col("root_tags")).alias("tags"),
                     F.col("root_span_id").alias("span_id"),
                     F.col("root_parent_span_id").alias("parent_span_id"))
    children = F.transform("spans", lambda s: F.struct(
        F.col("trace_id").alias("trace_id"), s["parent_span_id"].alias("parent_span_id"),
        s["span_id"].alias("span_id"), _present_tags(s["tags"]).alias("tags"),
        s["op"].alias("op"), s["description"].alias("description"),
        envelope_time(s["start_timestamp"]).alias("start_timestamp"),
        envelope_time(s["timestamp"]).alias("timestamp")))
    item = F.to_json(F.struct(
        F.lit("transaction").alias("type"), F.lit(PLATFORM).alias("platform"),
        F.col("server_name").alias("server_name"), F.col("event_id").alias("event_id"),
        F.col("name").alias("transaction"),
        envelope_time(F.col("start_timestamp")).alias("start_timestamp"),
        envelope_time(F.col("timestamp")).alias("timestamp"),
        _present_tags(tags).alias("tags"),
        F.struct(trace.alias("trace")).alias("contexts"),
        children.alias("spans")))
    body = F.concat_ws("\n", _header(F.col("event_id"), F.col("timestamp"), F.col("dsn_used")),
                       _item_header("transaction", F.col("__item"), extra=1), F.col("__item"))
    return (tagged.withColumn("__item", item)
            .select("source_id", "seq", "event_id", "revision", F.lit("transaction").alias("kind"),
                    F.col("timestamp").alias("sent_at"), "dsn_used", "upstream", "project_id",
                    "public_key", body.alias("body"), "root_span_id"))


def merge_envelopes(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """One feed of all envelopes, duplicates kept, with ``body_bytes``."""
    return (events.select(*ENVELOPE_COLUMNS)
            .unionByName(transactions.select(*ENVELOPE_COLUMNS))
            .withColumn("body_bytes", utf8_bytes(F.col("body"))))


def number_envelopes(feed: DataFrame) -> DataFrame:
    """Adds ``position``, numbered from 1 per source in seq order (then kind, then revision).

    The numbering is a bucketed running count, so one huge source is numbered by many tasks. Leave
    ``body`` out of ``feed``: what is numbered is sorted.
    """
    return running_sum(feed, ["source_id"], "seq", F.lit(1).cast("long"), "position",
                       tiebreak=["kind", "revision"])
