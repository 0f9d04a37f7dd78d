"""Jobs over log calls: message events, routing, tagging, attachments and message reports.

Every job is a function of ``(spark, base)``, where ``base`` is the folder holding the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.functions import STANDARD_LEVELS, normalised_level
from relaykit.operators.tags import route_and_look_up
from relaykit.plans.chain import Chain


def message_events(spark: SparkSession, base: str) -> DataFrame:
    """Every log call as a message event: stable id, capture time, platform, normalised level."""
    return Chain(spark, base).messages


def routed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Message events with the valid configuration in force when they were logged; the rest dropped."""
    return Chain(spark, base).routed_messages.select(
        "source_id", "seq", "event_id", "level", "config_seq", "upstream", "project_id",
        "public_key", "release", "server_name")


def tagged_messages(spark: SparkSession, base: str) -> DataFrame:
    """Routed messages with the global tags in force merged with their own tags."""
    return Chain(spark, base).tagged_messages.select("source_id", "seq", "event_id", "tags")


def message_attachments(spark: SparkSession, base: str) -> DataFrame:
    """Each log call with its attachments' JSON texts in order (empty list when none)."""
    from relaykit.operators.events import attach_payloads
    p = Chain(spark, base)
    records = p.t.logs.select("source_id", "seq")
    return (attach_payloads(records, p.t.attachments)
            .withColumn("count", F.size("attachments").cast("int")))


def level_environment_counts(messages: DataFrame, configs: DataFrame, tag_updates: DataFrame) -> DataFrame:
    """Message events counted per level and environment tag; those without a configuration are left out."""
    found = route_and_look_up(messages.select("source_id", "seq", "level", "tags"), configs, tag_updates, "environment")
    return (found.groupBy("level", F.coalesce("environment", F.lit("(none)")).alias("environment"))
            .agg(F.count("*").alias("messages")))


def message_level_environment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages per level and environment tag, with the tags in force when each was logged."""
    p = Chain(spark, base)
    return level_environment_counts(p.messages, p.configs, p.t.where("tag_updates", F.col("key") == "environment"))


def level_text_variants(spark: SparkSession, base: str) -> DataFrame:
    """Raw level spellings and the level they are sent with; ``standard`` marks known names."""
    logs = Chain(spark, base).t.logs
    level = normalised_level(F.col("log_level"), F.col("level_text"))
    return (logs.groupBy("log_level", "level_text", level.alias("level"))
            .agg(F.count("*").alias("messages"))
            .withColumn("standard", F.col("level").isin(*STANDARD_LEVELS)))


def log_volume_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Tumbling one-minute counts of log calls per source and level, by capture time."""
    ev = Chain(spark, base).messages
    return (ev.groupBy("source_id", F.date_trunc("minute", "timestamp").alias("minute"), "level")
            .agg(F.count("*").alias("messages")))


def message_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Log messages that differ only in their numbers, grouped into patterns with one ``#`` per number."""
    return (Chain(spark, base).messages.where(F.col("message").isNotNull())
            .groupBy(F.regexp_replace("message", "[0-9]+", "#").alias("pattern"))
            .agg(F.count("*").alias("messages"), F.count_distinct("source_id").alias("sources"),
                 F.array_sort(F.collect_set("level")).alias("levels"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
