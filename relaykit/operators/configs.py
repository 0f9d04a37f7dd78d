"""Settings changes of a fleet: validation, the routing dimension and routing of records.

A process's ``init`` call is one ``config_log`` row. Only rows with status ``ok`` take effect; a
later ok row replaces the earlier one entirely. A record uses the ok row of its source with the
greatest seq below its own; records without one were captured before a valid init and are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relaykit.functions import dsn_parts, dsn_valid
from relaykit.operators.ordered import asof_join

#: Statuses in the order their rules are checked; the first that applies wins.
STATUSES = ("no_dsn", "bad_dsn", "sampler_conflict", "bad_rate", "ok")

#: Columns a routed record takes from its configuration.
ROUTE_COLUMNS = ("config_seq", "dsn_used", "upstream", "project_id", "public_key", "release",
                 "server_name", "traces_sample_rate", "sampler")


def config_status_expr(dsn_used: Column, rate: Column, sampler: Column) -> Column:
    rate_bad = rate.isNotNull() & (F.isnan(rate) | (rate < 0) | (rate > 1))
    return (F.when(dsn_used.isNull(), F.lit("no_dsn"))
            .when(~dsn_valid(dsn_used), F.lit("bad_dsn"))
            .when(rate.isNotNull() & sampler.isNotNull(), F.lit("sampler_conflict"))
            .when(rate_bad, F.lit("bad_rate"))
            .otherwise(F.lit("ok")))


def validate_configs(config_log: DataFrame) -> DataFrame:
    """One row per config row: the destination used, its status and, for ok rows, its parts.

    ``dsn_used`` is ``dsn``, or ``env_dsn`` when ``dsn`` is null (an empty ``dsn`` is not null).
    """
    dsn_used = F.coalesce(F.col("dsn"), F.col("env_dsn"))
    status = config_status_expr(dsn_used, F.col("traces_sample_rate"), F.col("sampler"))
    parts = dsn_parts(dsn_used)
    ok = status == "ok"
    return config_log.select(
        "source_id", "seq", dsn_used.alias("dsn_used"), status.alias("status"),
        *[F.when(ok, parts[k]).alias(k) for k in ("upstream", "project_id", "public_key")],
        "release", "server_name", "traces_sample_rate", "sampler")


def ok_configs(configs: DataFrame) -> DataFrame:
    """The rows of ``validate_configs`` that take effect."""
    return configs.where(F.col("status") == "ok")


def config_history(configs: DataFrame) -> DataFrame:
    """Each ok configuration with the seq range ``[valid_from, valid_to)`` in which it is in force.

    Only the few ok rows of each source are ordered, so the window is small per source.
    """
    w = Window.partitionBy("source_id").orderBy("seq")
    return (ok_configs(configs)
            .select("source_id", F.col("seq").alias("valid_from"),
                    F.lead("seq").over(w).alias("valid_to"),
                    "upstream", "project_id", "public_key", "release", "server_name",
                    "traces_sample_rate", "sampler", "dsn_used"))


def release_stretches(configs: DataFrame) -> DataFrame:
    """Each ok configuration with the unbroken run of configurations of equal release that it belongs to.

    Columns: ``source_id``, ``config_seq``, ``release``, ``stretch`` (numbered from 1 per source), ``previous_release`` and
    ``has_previous``, since a null release counts as one. Only the few ok rows of each source are ordered.
    """
    order = Window.partitionBy("source_id").orderBy("seq")
    before = F.lag(F.struct("release")).over(order)
    new = before.isNull() | ~F.col("release").eqNullSafe(before["release"])
    rows = ok_configs(configs).select("source_id", "seq", "release", F.when(new, F.struct(before.alias("r"))).alias("change"))
    rows = rows.withColumns({"stretch": F.count("change").over(order),
                             "previous": F.last("change", ignorenulls=True).over(order)["r"]})
    return rows.select("source_id", F.col("seq").alias("config_seq"), "release", "stretch",
                       F.col("previous.release").alias("previous_release"), (F.col("stretch") > 1).alias("has_previous"))


def route_records(records: DataFrame, configs: DataFrame, at: str = "seq", how: str = "inner") -> DataFrame:
    """As-of join of records to the ok configuration of their source in force at column ``at``.

    Adds ``ROUTE_COLUMNS``. With ``how='inner'`` records without a configuration are dropped (the
    gate); with ``'left'`` they are kept with nulls.
    """
    right = ok_configs(configs).select(
        "source_id", F.col("seq").alias("config_seq"), "dsn_used", "upstream", "project_id",
        "public_key", "release", "server_name", "traces_sample_rate", "sampler")
    return asof_join(records, right, ["source_id"], F.col(at), F.col("config_seq"),
                     list(ROUTE_COLUMNS), how=how, strict=True)
