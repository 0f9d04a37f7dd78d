"""Jobs over global tags: snapshots after each change, current tags, usage profile and key collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.operators import tags as tg
from relaykit.plans.chain import Chain

#: Leading or trailing white space, Unicode-aware, for folding tag keys.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def tag_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """The full global tag map of a source after each of its tag updates."""
    return Chain(spark, base).snapshots


def latest_tags(spark: SparkSession, base: str) -> DataFrame:
    """The current value of every (source, key): the last one written."""
    return tg.latest_tags(Chain(spark, base).t.tag_updates)


def tag_key_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per tag key: sources setting it, updates, and an estimate of its distinct values."""
    u = Chain(spark, base).t.tag_updates
    return (u.groupBy("key")
            .agg(F.count_distinct("source_id").alias("sources"), F.count("*").alias("updates"),
                 F.approx_count_distinct("value", 0.01).cast("double").alias("approx_values")))


def fold_key(key):
    """A tag key trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(key, _EDGE_SPACE, ""))


def tag_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Tag keys that differ only in case or surrounding white space, with how often they are used.

    Uses are tag updates with one of the variant keys plus log records whose own tags hold any
    of them (a record counts once). Keys are grouped after a partial aggregate per raw key, so
    the work is spread even when one key dominates.
    """
    t = Chain(spark, base).t
    update_uses = t.tag_updates.groupBy("key").agg(F.count("*").alias("n"))
    log_keys = (t.logs.where(F.col("tags").isNotNull())
                .select("source_id", "seq", F.explode(F.map_keys("tags")).alias("key")))
    keys = (update_uses.select("key").unionByName(log_keys.select("key")).distinct()
            .withColumn("folded", fold_key(F.col("key"))))
    variants = (keys.groupBy("folded")
                .agg(F.sort_array(F.collect_list("key")).alias("variants"))
                .where(F.size("variants") >= 2))
    colliding = variants.select("folded", F.explode("variants").alias("key"))
    from_updates = (update_uses.join(colliding, "key")
                    .groupBy("folded").agg(F.sum("n").alias("n")))
    from_logs = (log_keys.join(colliding, "key")
                 .select("folded", "source_id", "seq").distinct()
                 .groupBy("folded").agg(F.count("*").alias("n")))
    uses = (from_updates.unionByName(from_logs).groupBy("folded")
            .agg(F.sum("n").cast("long").alias("uses")))
    return (variants.join(uses, "folded", "left")
            .select("folded", "variants", F.coalesce("uses", F.lit(0)).cast("long").alias("uses")))
