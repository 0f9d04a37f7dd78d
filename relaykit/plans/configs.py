"""Jobs over the fleet's settings log: validation, destinations, the routing dimension and its history.

Every job is a function of ``(spark, base)``, where ``base`` is the folder holding the raw tables.
The settings log grows with the number of processes, not with their traffic, so these jobs are
small; they still avoid sorting a whole source in one task by using the bucketed as-of join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.functions import dsn_parts as parse_dsn
from relaykit.functions import dsn_valid
from relaykit.operators import configs as cfg
from relaykit.operators.ordered import asof_join
from relaykit.plans.chain import Chain


def config_status(spark: SparkSession, base: str) -> DataFrame:
    """Every settings row validated: the destination used, its parts and a status."""
    return Chain(spark, base).configs


def dsn_parts(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct destination text of the fleet, parsed, with the number of sources using it."""
    raw = Chain(spark, base).t.raw("config_log")
    values = (raw.select("source_id", F.col("dsn").alias("value"))
              .unionByName(raw.select("source_id", F.col("env_dsn").alias("value")))
              .where(F.col("value").isNotNull())
              .groupBy("value").agg(F.count_distinct("source_id").alias("sources")))
    parts = parse_dsn(F.col("value"))
    return values.select(F.col("value").alias("dsn"), dsn_valid(F.col("value")).alias("valid"),
                         parts["upstream"].alias("upstream"),
                         parts["project_id"].alias("project_id"),
                         parts["public_key"].alias("public_key"), "sources")


def config_history(spark: SparkSession, base: str) -> DataFrame:
    """The routing dimension: each valid configuration with the seq range it is in force."""
    return cfg.config_history(Chain(spark, base).configs).drop("dsn_used")


def current_configs(spark: SparkSession, base: str) -> DataFrame:
    """The latest valid configuration of each source, with counts of accepted and rejected rows."""
    c = Chain(spark, base).configs
    ok = F.col("status") == "ok"
    row = F.struct("seq", "upstream", "project_id", "public_key", "release", "server_name",
                   "traces_sample_rate", "sampler")
    return (c.groupBy("source_id")
            .agg(F.max_by(row, F.when(ok, F.col("seq"))).alias("r"),
                 F.count_if(ok).alias("changes"), F.count_if(~ok).alias("rejected"))
            .where(F.col("changes") > 0)
            .select("source_id", "r.*", "changes", "rejected"))


def config_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Settings rows and sources per validation status, fleet-wide."""
    return (Chain(spark, base).configs.groupBy("status")
            .agg(F.count("*").alias("rows"), F.count_distinct("source_id").alias("sources")))


def release_adoption(spark: SparkSession, base: str) -> DataFrame:
    """Per release named by a valid configuration: sources, rows, first and last seq."""
    return (cfg.ok_configs(Chain(spark, base).configs).groupBy("release")
            .agg(F.count_distinct("source_id").alias("sources"), F.count("*").alias("rows"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")))


def reinitialisations(spark: SparkSession, base: str) -> DataFrame:
    """Settings rows that follow an earlier valid one, with that row's seq and a release change flag."""
    p = Chain(spark, base)
    c = p.configs
    prev = cfg.ok_configs(c).select("source_id", F.col("seq").alias("prev_seq"),
                                    F.col("release").alias("prev_release"))
    joined = asof_join(c.select("source_id", "seq", "status", "release"), prev, ["source_id"],
                       F.col("seq"), F.col("prev_seq"), ["prev_seq", "prev_release"], how="inner",
                       strict=True)
    changed = ~F.col("release").eqNullSafe(F.col("prev_release"))
    return joined.select("source_id", "seq", "status", "prev_seq",
                         F.when(F.col("status") == "ok", changed).alias("release_changed"))
