"""Declared schemas of the raw telemetry tables. Inputs are always read with these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
TAGS = T.MapType(S, S, True)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONFIG_LOG = _struct(("source_id", S), ("seq", L), ("dsn", S), ("env_dsn", S), ("release", S),
                     ("server_name", S), ("traces_sample_rate", T.DoubleType()), ("sampler", S))

TAG_UPDATES = _struct(("source_id", S), ("seq", L), ("key", S), ("value", S))

LOGS = _struct(("source_id", S), ("seq", L), ("ts", TS), ("message", S), ("log_level", S),
               ("level_text", S), ("tags", TAGS))

ATTACHMENTS = _struct(("source_id", S), ("seq", L), ("idx", I), ("json", S))

EXCEPTIONS = _struct(("source_id", S), ("seq", L), ("ts", TS), ("exc_idx", I), ("type", S),
                     ("module", S), ("msg", S), ("rendered", S))

FRAMES = _struct(("source_id", S), ("seq", L), ("exc_idx", I), ("frame_idx", I), ("filename", S),
                 ("function", S), ("lineno", I), ("is_boundary", T.BooleanType()))

SPAN_MARKS = _struct(("source_id", S), ("seq", L), ("task_id", S), ("ts", TS), ("kind", S),
                     ("span_id", S), ("name", S), ("force_new", T.BooleanType()), ("trace_mode", S),
                     ("trace_id", S), ("parent_span_id", S), ("op", S), ("description", S),
                     ("tags", TAGS))

RESPONSES = _struct(("event_id", S), ("revision", I), ("status", I), ("error", S))

ENVELOPE_ARCHIVE = _struct(("path", S), ("text", S))

#: Every input table with its schema and its record key. Rows equal in the key are copies of one
#: record (redelivered rows), so readers collapse them on the key.
TABLES: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "config_log": (CONFIG_LOG, ("source_id", "seq")),
    "tag_updates": (TAG_UPDATES, ("source_id", "seq")),
    "logs": (LOGS, ("source_id", "seq")),
    "attachments": (ATTACHMENTS, ("source_id", "seq", "idx")),
    "exceptions": (EXCEPTIONS, ("source_id", "seq", "exc_idx")),
    "frames": (FRAMES, ("source_id", "seq", "exc_idx", "frame_idx")),
    "span_marks": (SPAN_MARKS, ("source_id", "seq")),
    "responses": (RESPONSES, ("event_id",)),
    "envelope_archive": (ENVELOPE_ARCHIVE, ("path",)),
}
