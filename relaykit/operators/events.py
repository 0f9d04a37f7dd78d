"""Captured events: message events from log calls and error events from exception chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaykit.functions import PLATFORM, event_id, normalised_level

FRAME_TYPE = "struct<filename:string,function:string,lineno:int>"
EXCEPTION_TYPE = (f"struct<type:string,module:string,value:string,frames:array<{FRAME_TYPE}>>")


def capture_messages(logs: DataFrame, platform: str = PLATFORM) -> DataFrame:
    """One message event per log record: stable id, capture time, platform and normalised level."""
    return logs.select(
        "source_id", "seq",
        event_id(F.col("source_id"), F.col("seq")).alias("event_id"),
        F.col("ts").alias("timestamp"),
        F.lit(platform).alias("platform"),
        normalised_level(F.col("log_level"), F.col("level_text")).alias("level"),
        "message", "tags")


def attach_payloads(records: DataFrame, attachments: DataFrame) -> DataFrame:
    """Adds ``attachments``: the JSON texts of the record's attachments ordered by ``idx``.

    Attachments are grouped by their owner key first (a partial aggregate per owner), then left
    joined, so a record without attachments gets an empty list and orphans are ignored.
    """
    joined = records.join(nested_payloads(attachments), ["source_id", "seq"], "left")
    return joined.withColumn("attachments", F.coalesce("attachments", F.array().cast("array<string>")))


def nested_payloads(attachments: DataFrame) -> DataFrame:
    """The JSON texts of each record's attachments, ordered by ``idx``."""
    return (attachments.groupBy("source_id", "seq")
            .agg(F.sort_array(F.collect_list(F.struct("idx", "json"))).alias("__att"))
            .select("source_id", "seq", F.transform("__att", lambda a: a["json"]).alias("attachments")))


def scrubbed_frames(frames: DataFrame) -> DataFrame:
    """Frames kept after scrubbing: when an exception has boundary frames, only those below the
    outermost boundary (frame_idx under the greatest boundary frame_idx) are kept."""
    exception = Window.partitionBy("source_id", "seq", "exc_idx")
    boundary = F.col("is_boundary") & F.col("seq").isNotNull() & F.col("exc_idx").isNotNull()
    return (frames.withColumn("__cut", F.max(F.when(boundary, F.col("frame_idx"))).over(exception))
            .where(F.col("__cut").isNull() | (F.col("frame_idx") < F.col("__cut")))
            .drop("__cut"))


def capture_exceptions(exceptions: DataFrame, frames: DataFrame, platform: str = PLATFORM) -> DataFrame:
    """One error event per capture ``(source_id, seq)``.

    ``exceptions`` lists the chain by ``exc_idx``; each value is the message when there is one
    (even an empty one), else the rendered text; frames are scrubbed and listed outermost first.
    Frames are nested per exception, then exceptions per capture: two partial aggregates on
    well-spread keys.
    """
    kept = scrubbed_frames(frames)
    per_exc = (kept.groupBy("source_id", "seq", "exc_idx")
               .agg(F.sort_array(F.collect_list(F.struct(
                   (-F.col("frame_idx")).alias("o"), "filename", "function", "lineno")))
                   .alias("__f")))
    exc = (exceptions.join(per_exc, ["source_id", "seq", "exc_idx"], "left")
           .select("source_id", "seq", "exc_idx", "ts",
                   F.struct("type", "module",
                            F.coalesce(F.col("msg"), F.col("rendered")).alias("value"),
                            F.coalesce(F.transform("__f", lambda f: F.struct(
                                f["filename"].alias("filename"), f["function"].alias("function"),
                                f["lineno"].alias("lineno"))),
                                F.array().cast(f"array<{FRAME_TYPE}>")).alias("frames"))
                   .alias("e")))
    return (exc.groupBy("source_id", "seq")
            .agg(F.min("ts").alias("timestamp"),
                 F.sort_array(F.collect_list(F.struct("exc_idx", "e"))).alias("__chain"))
            .select("source_id", "seq",
                    event_id(F.col("source_id"), F.col("seq")).alias("event_id"),
                    "timestamp",
                    F.lit(platform).alias("platform"),
                    F.lit("error").alias("level"),
                    F.transform("__chain", lambda c: c["e"]).cast(f"array<{EXCEPTION_TYPE}>")
                    .alias("exceptions")))


def capture_types(exceptions: DataFrame) -> DataFrame:
    """One row per capture without its frames: stable id, capture time and the ``types`` of its exceptions."""
    return (exceptions.groupBy("source_id", "seq")
            .agg(F.min("ts").alias("timestamp"), F.sort_array(F.collect_list(F.struct("exc_idx", "type"))).alias("__chain"))
            .select("source_id", "seq", event_id(F.col("source_id"), F.col("seq")).alias("event_id"), "timestamp",
                    F.transform("__chain", lambda e: e["type"]).alias("types")))


def innermost_kept_frames(frames: DataFrame) -> DataFrame:
    """Per exception, its innermost kept frame (least frame_idx after scrubbing)."""
    return (scrubbed_frames(frames).groupBy("source_id", "seq", "exc_idx")
            .agg(F.min_by(F.struct("frame_idx", "filename", "function", "lineno"), "frame_idx")
                 .alias("f"))
            .select("source_id", "seq", "exc_idx", "f.filename", "f.function", "f.lineno"))
