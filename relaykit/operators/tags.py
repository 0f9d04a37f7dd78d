"""Global tags of a process: the change log folded into maps, and tagging of records.

``set_tag`` calls overwrite a key but never remove one. A record carries the global map in force
when it was captured, merged with its own tags, its own values winning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaykit.operators.ordered import asof_join, asof_join_many


def latest_tags(tag_updates: DataFrame) -> DataFrame:
    """The last value written per (source, key), with its seq and the number of updates."""
    return (tag_updates.groupBy("source_id", "key")
            .agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"),
                 F.count_distinct("seq").alias("updates")))


def tag_snapshots(tag_updates: DataFrame) -> DataFrame:
    """The full global map of a source after each of its tag updates.

    For every update seq ``u`` and every key first set at or before ``u``, the key's value as of
    ``u`` comes from an as-of join keyed by (source, key); the entries are then nested per
    (source, u), sorted by key. The pairs generated are exactly the entries of the output maps.
    """
    updates = tag_updates.select("source_id", "seq", "key", "value")
    first_set = updates.groupBy("source_id", "key").agg(F.min("seq").alias("first_seq"))
    points = updates.select("source_id", F.col("seq").alias("at")).distinct()
    pairs = (points.join(first_set, "source_id")
             .where(F.col("first_seq") <= F.col("at"))
             .select("source_id", "key", "at"))
    valued = asof_join(pairs, updates.withColumnRenamed("seq", "useq"), ["source_id", "key"],
                       F.col("at"), F.col("useq"), ["value"], how="left", strict=False)
    return (valued.groupBy("source_id", F.col("at").alias("seq"))
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value"))))
                 .alias("tags")))


def merge_tags(global_tags: Column, own_tags: Column) -> Column:
    """Global map overlaid with the record's own map (own values win, even null ones).

    An empty result is null, never an empty map.
    """
    empty = F.create_map().cast("map<string,string>")
    g = F.coalesce(global_tags, empty)
    o = F.coalesce(own_tags, empty)
    merged = F.map_zip_with(g, o, lambda k, a, b: F.when(F.map_contains_key(o, k), b).otherwise(a))
    return F.when(F.cardinality(merged) > 0, merged)


def global_tags_at(records: DataFrame, snapshots: DataFrame, at: str = "seq",
                   out: str = "global_tags") -> DataFrame:
    """As-of left join: adds ``out``, the snapshot of the record's source with the greatest seq
    below column ``at`` (null when the source had set no tag yet)."""
    right = snapshots.select("source_id", F.col("seq").alias("__tseq"), F.col("tags").alias(out))
    return asof_join(records, right, ["source_id"], F.col(at), F.col("__tseq"), [out],
                     how="left", strict=True)


def apply_tags(records: DataFrame, snapshots: DataFrame, own: str | None = "tags", at: str = "seq",
               out: str = "tags") -> DataFrame:
    """Replaces (or adds) ``out`` with the global tags in force merged with the ``own`` column."""
    tagged = global_tags_at(records, snapshots, at=at, out="__global")
    own_col = F.col(own) if own else F.lit(None).cast("map<string,string>")
    return tagged.withColumn(out, merge_tags(F.col("__global"), own_col)).drop("__global")


def route_and_look_up(records: DataFrame, configs: DataFrame, tag_updates: DataFrame, key: str,
                      own: str = "tags", at: str = "seq") -> DataFrame:
    """Routed records (those without a configuration are dropped) with the value of one tag as column ``key``, in
    place of column ``own``.

    The value is what ``route_and_tag`` would put in the map under ``key``. Only the updates of that key
    are read and no map is built, so the work doesn't grow with the tags that a source sets.
    """
    from relaykit.operators.configs import ok_configs

    cfg = ok_configs(configs).select("source_id", F.col("seq").alias("config_seq"))
    updates = tag_updates.where(F.col("key") == key).select(
        "source_id", F.col("seq").alias("__tseq"), F.col("value").alias("__global"))
    own_value = F.when(F.map_contains_key(own, F.lit(key)), F.struct(F.col(own)[key].alias("value")))
    joined = asof_join_many(records.withColumn("__own", own_value).drop(own),
                            [(cfg, F.col("config_seq"), ["config_seq"], True),
                             (updates, F.col("__tseq"), ["__global"], True)], ["source_id"], F.col(at))
    value = F.when(F.col("__own").isNotNull(), F.col("__own.value")).otherwise(F.col("__global"))
    return (joined.where(F.col("config_seq").isNotNull()).withColumn(key, value)
            .drop("__own", "__global", "config_seq"))


def route_and_tag(records: DataFrame, configs: DataFrame, snapshots: DataFrame,
                  own: str | None = "tags", at: str = "seq", out: str = "tags", copies: bool = False,
                  payloads: DataFrame | None = None) -> DataFrame:
    """``configs.route_records`` (inner) and ``apply_tags`` in one as-of pass over the records.

    The same pass can collapse ``copies`` of a record, and add the ``attachments`` of ``payloads``
    (``events.nested_payloads``), so that the records are shuffled only once.
    """
    from relaykit.operators.configs import ROUTE_COLUMNS, ok_configs

    cfg = ok_configs(configs).select(
        "source_id", F.col("seq").alias("config_seq"), "dsn_used", "upstream", "project_id",
        "public_key", "release", "server_name", "traces_sample_rate", "sampler")
    snaps = snapshots.select("source_id", F.col("seq").alias("__tseq"),
                             F.col("tags").alias("__global"))
    dims = [(cfg, F.col("config_seq"), list(ROUTE_COLUMNS), True), (snaps, F.col("__tseq"), ["__global"], True)]
    if payloads is not None:
        dims.append((payloads.withColumnRenamed("seq", "__aseq"), F.col("__aseq"), ["__aseq", "attachments"], False))
    joined = asof_join_many(records, dims, ["source_id"], F.col(at), copies)
    if payloads is not None:  # the last payloads so far may be those of an earlier record
        own_payloads = F.when(F.col("__aseq") == F.col(at), F.col("attachments"))
        joined = joined.withColumn("attachments", F.coalesce(own_payloads, F.array().cast("array<string>"))).drop("__aseq")
    own_col = F.col(own) if own else F.lit(None).cast("map<string,string>")
    return (joined.where(F.col("config_seq").isNotNull())
            .withColumn(out, merge_tags(F.col("__global"), own_col)).drop("__global"))
