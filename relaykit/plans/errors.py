"""Jobs over exception captures: error events, their routing and crash reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaykit.operators.configs import release_stretches
from relaykit.operators.events import innermost_kept_frames
from relaykit.plans.chain import Chain


def error_events(spark: SparkSession, base: str) -> DataFrame:
    """One error event per capture: the exception chain with scrubbed frames, outermost first."""
    return Chain(spark, base).errors.select("source_id", "seq", "event_id", "timestamp", "level",
                                               "exceptions")


def routed_errors(spark: SparkSession, base: str) -> DataFrame:
    """Error events gated by the valid configuration at capture, with the global tags then."""
    return Chain(spark, base).routed_errors.select(
        "source_id", "seq", "event_id", "upstream", "project_id", "release", "server_name", "tags")


def error_counts_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Daily routed error events by the type and module of the first exception of the chain."""
    e = Chain(spark, base).routed_errors
    first = F.col("exceptions")[0]
    return (e.groupBy(F.to_date("timestamp").alias("day"), first["type"].alias("type"),
                      first["module"].alias("module"))
            .agg(F.count("*").alias("events"), F.count_distinct("source_id").alias("sources")))


def top_error_types_per_source(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """Each source's most frequent exception types among its routed error events.

    A capture counts once per type it holds. The ranking window runs over the aggregated
    (source, type) rows, a handful per source.
    """
    e = Chain(spark, base).routed_errors
    per_type = (e.select("source_id", "seq",
                         F.explode(F.array_distinct(F.transform("exceptions", lambda x: x["type"])))
                         .alias("type"))
                .groupBy("source_id", "type").agg(F.count("*").alias("events")))
    w = Window.partitionBy("source_id").orderBy(F.col("events").desc(), F.col("type").asc())
    return (per_type.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("source_id", "rank", "type", "events"))


def top_crash_frames(spark: SparkSession, base: str, top: int = 100) -> DataFrame:
    """The code locations where most exceptions are raised: innermost kept frames, fleet-wide.

    Counting is a partial aggregate; the top rows are found with a bounded per-partition sort
    (take-ordered), so no task ever holds more than ``top`` rows per partition.
    """
    t = Chain(spark, base).t
    exc_keys = t.exceptions.select("source_id", "seq", "exc_idx")
    frames = innermost_kept_frames(t.frames).join(exc_keys, ["source_id", "seq", "exc_idx"],
                                                  "left_semi")
    counted = (frames.groupBy("filename", "function", "lineno")
               .agg(F.count("*").alias("events"), F.count_distinct("source_id").alias("sources")))
    order = [F.col("events").desc(), F.col("filename").asc_nulls_first(),
             F.col("function").asc_nulls_first(), F.col("lineno").asc_nulls_first()]
    best = counted.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "filename", "function",
                       "lineno", "events", "sources")


def _issue_captures(p: Chain, events: DataFrame) -> DataFrame:
    """Error events with what tells issues apart: the chain of types and the innermost kept frame of the
    first exception."""
    first_exc = p.t.where("exceptions", F.col("exc_idx") == 0).select("source_id", "seq", "exc_idx")
    first_frame = (innermost_kept_frames(p.t.frames).where(F.col("exc_idx") == 0)
                   .join(first_exc, ["source_id", "seq", "exc_idx"], "left_semi")
                   .select("source_id", "seq", "function", "filename"))
    return (events.withColumn("types", F.transform("exceptions", lambda x: x["type"])).drop("exceptions")
            .join(first_frame, ["source_id", "seq"], "left"))


def issue_groups(spark: SparkSession, base: str) -> DataFrame:
    """Error events grouped into issues by the chain of types and the innermost kept frame of the
    first exception."""
    p = Chain(spark, base)
    return (_issue_captures(p, p.errors.select("source_id", "seq", "timestamp", "exceptions"))
            .groupBy("types", "function", "filename")
            .agg(F.count("*").alias("events"), F.count_distinct("source_id").alias("sources"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def error_rate_by_release(spark: SparkSession, base: str) -> DataFrame:
    """Routed error events per thousand routed messages, per release in force."""
    p = Chain(spark, base)
    rows = (p.routed_messages.select("release", F.lit(1).alias("m"), F.lit(0).alias("e"))
            .unionByName(p.routed_errors.select("release", F.lit(0).alias("m"), F.lit(1).alias("e"))))
    return (rows.groupBy("release")
            .agg(F.sum("m").cast("long").alias("messages"), F.sum("e").cast("long").alias("errors"))
            .withColumn("per_thousand",
                        F.when(F.col("messages") > 0,
                               F.lit(1000.0) * F.col("errors") / F.col("messages"))))


def release_error_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Per release and day, error events per thousand messages against the release that the same sources ran before.

    Records are counted per configuration and day first, so what is joined to the history of releases is small.
    The previous stretch of a source counts once per row, with its records of all days.
    """
    p = Chain(spark, base)
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    records = (p.routed_messages.select("source_id", "config_seq", "timestamp", one.alias("m"), zero.alias("e"))
               .union(p.routed_captures.select("source_id", "config_seq", "timestamp", zero, one)))
    daily = records.groupBy("source_id", "config_seq", F.to_date("timestamp").alias("day")).agg(
        F.sum("m").alias("m"), F.sum("e").alias("e"))
    stretches = (daily.join(release_stretches(p.configs), ["source_id", "config_seq"])
                 .groupBy("source_id", "stretch", "release", "previous_release", "has_previous", "day")
                 .agg(F.sum("m").alias("messages"), F.sum("e").alias("errors")))
    before = stretches.groupBy("source_id", (F.col("stretch") + 1).alias("stretch")).agg(
        F.sum("messages").alias("previous_messages"), F.sum("errors").alias("previous_errors"))
    rate = lambda errors, messages: F.when(F.col(messages) > 0, F.lit(1000.0) * F.col(errors) / F.col(messages))
    return (stretches.where("has_previous").join(before, ["source_id", "stretch"], "left")
            .groupBy("release", "previous_release", "day")
            .agg(*[F.coalesce(F.sum(c), zero).alias(c)
                   for c in ("messages", "errors", "previous_messages", "previous_errors")])
            .withColumn("per_thousand", rate("errors", "messages"))
            .withColumn("previous_per_thousand", rate("previous_errors", "previous_messages"))
            .withColumn("regressed", F.col("per_thousand") > F.col("previous_per_thousand")))


def error_surges(spark: SparkSession, base: str, factor: float = 3) -> DataFrame:
    """Hours in which an exception type occurs over ``factor`` times as often as in an average hour of the
    day before. The window runs over counted hours, so it is small however many events there are."""
    first = Chain(spark, base).t.exceptions.groupBy("source_id", "seq").agg(
        F.min_by("type", "exc_idx").alias("type"), F.min("ts").alias("ts"))
    hourly = (first.groupBy("type", F.date_trunc("hour", "ts").alias("hour"))
              .agg(F.count("*").alias("events"), F.count_distinct("source_id").alias("sources")))
    day_before = (Window.partitionBy("type").orderBy((F.unix_timestamp("hour") / 3600).cast("long"))
                  .rangeBetween(-24, -1))
    return (hourly.withColumn("previous_day", F.coalesce(F.sum("events").over(day_before), F.lit(0)).cast("long"))
            .withColumn("surge", F.col("events") * 24 > F.lit(factor) * F.col("previous_day")))


def issue_first_releases(spark: SparkSession, base: str) -> DataFrame:
    """Which release brought in each issue and in which it was last seen, over routed error events."""
    p = Chain(spark, base)
    place = F.struct("timestamp", "source_id", "seq")
    release = F.struct("release")  # not null itself, so that a null release counts as one
    e = (_issue_captures(p, p.routed_errors.select("source_id", "seq", "timestamp", "release", "exceptions"))
         .groupBy("types", "function", "filename", "release")
         .agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n")))
    return (e.groupBy("types", "function", "filename")
            .agg(F.min_by(F.struct("release", "first", "n"), "first").alias("f"),
                 F.max_by(F.struct("release", "last"), "last").alias("l"),
                 F.count(release).alias("releases"), F.sum("n").alias("events"))
            .select("types", "function", "filename", F.col("f.release").alias("first_release"),
                    F.col("f.first.timestamp").alias("first_seen"), F.col("l.release").alias("last_release"),
                    F.col("l.last.timestamp").alias("last_seen"), "releases", "events",
                    F.col("f.n").alias("first_release_events")))
