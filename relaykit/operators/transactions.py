"""Transactions: head sampling per root, completion detection and nesting.

A root is decided once, from the configuration in force when it started. A transaction is emitted
each time its open-span count returns to zero; a task that reopens a finished transaction makes a
further revision with the same event id and a longer span list.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaykit.functions import sampling_draw, transaction_event_id
from relaykit.operators.configs import route_records
from relaykit.operators.ordered import running_sum

CHILD_TYPE = ("struct<span_id:string,parent_span_id:string,op:string,description:string,"
              "start_timestamp:timestamp,timestamp:timestamp>")


def sample_transactions(roots: DataFrame, configs: DataFrame, nesting: DataFrame, seed: int = 42,
                        samplers: Mapping[str, Column] | None = None) -> DataFrame:
    """One keep-or-drop decision per root, with the reason.

    Reasons, first that applies: ``no_config`` (no valid configuration when the root, or the
    outermost span around it, started), ``suppressed``, ``no_sampler``, ``sampler`` (the named rule
    of ``samplers``, a boolean column over the root's columns; an unknown name keeps nothing) and
    ``rate`` (a repeatable draw strictly below the rate).
    """
    samplers = dict(samplers or {})
    root_rows = (roots.where(F.col("is_root"))
                 .join(nesting.select("source_id", F.col("root_span_id").alias("span_id"),
                                      "top_span_id"), ["source_id", "span_id"], "left"))
    routed = route_records(
        root_rows.select("source_id", "span_id", "start_seq", "top_span_id"),
        configs, at="start_seq", how="left")
    own = routed.select("source_id", F.col("span_id").alias("top_span_id"),
                        F.col("config_seq").isNotNull().alias("__top_configured"))
    decided = (root_rows.join(routed.select("source_id", "span_id", "config_seq",
                                            "traces_sample_rate", "sampler"),
                              ["source_id", "span_id"], "left")
               .join(own, ["source_id", "top_span_id"], "left"))
    rule = F.lit(False)
    for name, expr in samplers.items():
        rule = F.when(F.col("sampler") == name, F.coalesce(expr, F.lit(False))).otherwise(rule)
    no_config = F.col("config_seq").isNull() | ~F.coalesce(F.col("__top_configured"), F.lit(False))
    reason = (F.when(no_config, F.lit("no_config"))
              .when(F.col("trace_mode") == "suppress", F.lit("suppressed"))
              .when(F.col("traces_sample_rate").isNull() & F.col("sampler").isNull(),
                    F.lit("no_sampler"))
              .when(F.col("sampler").isNotNull(), F.lit("sampler"))
              .otherwise(F.lit("rate")))
    draw = sampling_draw(seed, F.col("source_id"), F.col("span_id"))
    kept = (F.when(reason == "sampler", rule)
            .when(reason == "rate", draw < F.col("traces_sample_rate"))
            .otherwise(F.lit(False)))
    return decided.select("source_id", F.col("span_id").alias("root_span_id"), "start_seq",
                          reason.alias("reason"), kept.alias("kept"),
                          F.col("traces_sample_rate").alias("rate"))


def find_completions(roots: DataFrame) -> DataFrame:
    """Each mark after which a transaction's open-span count (starts minus first finishes of its
    spans, root included) is zero, numbered by ``revision`` in seq order."""
    start = F.struct(F.col("start_seq").alias("seq"), F.lit(1).alias("step"))
    finish = F.struct(F.col("finish_seq").alias("seq"), F.lit(-1).alias("step"))
    # Spans are shuffled to their transaction whole, and taken apart there.
    steps = (roots.where(F.col("root_span_id").isNotNull())
             .select("source_id", "root_span_id", "start_seq", "finish_seq").repartition("source_id", "root_span_id")
             .select("source_id", "root_span_id", F.inline(F.array(start, finish))).where(F.col("seq").isNotNull()))
    counted = running_sum(steps, ["source_id", "root_span_id"], "seq", F.col("step"), "open")
    done = counted.where(F.col("open") == 0).select("source_id", "root_span_id", "seq")
    return running_sum(done, ["source_id", "root_span_id"], "seq", F.lit(1), "revision").select(
        "source_id", "root_span_id", F.col("revision").cast("int").alias("revision"), "seq")


def last_completions(completions: DataFrame) -> DataFrame:
    """Only the last completion of each transaction."""
    return (completions.groupBy("source_id", "root_span_id")
            .agg(F.max("revision").alias("revision"), F.max("seq").alias("seq")))


def assemble_transactions(roots: DataFrame, completions: DataFrame, decisions: DataFrame) -> DataFrame:
    """One nested row per completion of a kept root.

    The root's fields, and ``spans``: every non-root span of the transaction whose first finish is
    at or before the completion, in finish order. Children carry their tags for framing.
    """
    kept = decisions.where(F.col("kept")).select("source_id", "root_span_id")
    done = completions.join(kept, ["source_id", "root_span_id"], "left_semi")
    root = (roots.where(F.col("is_root"))
            .select("source_id", F.col("span_id").alias("root_span_id"), "name", "trace_id",
                    "start_seq", "start_timestamp", "timestamp", F.col("op").alias("root_op"),
                    F.col("description").alias("root_description"),
                    F.col("tags").alias("root_tags"),
                    F.col("parent_span_id").alias("root_parent_span_id")))
    children = (roots.where(~F.col("is_root") & F.col("finish_seq").isNotNull())
                .select("source_id", "root_span_id",
                        F.struct("finish_seq", "span_id", "parent_span_id", "op", "description",
                                 "tags", "start_timestamp", "timestamp").alias("c")))
    # All sides meet on the transaction, so each is shuffled once however many revisions there are.
    nested = (children.join(kept, ["source_id", "root_span_id"], "left_semi")
              .groupBy("source_id", "root_span_id")
              .agg(F.array_sort(F.collect_list("c"),
                                lambda a, b: F.when(a["finish_seq"] < b["finish_seq"], -1)
                                .when(a["finish_seq"] > b["finish_seq"], 1).otherwise(0))
                   .alias("__spans")))
    empty = F.array().cast(
        "array<struct<finish_seq:bigint,span_id:string,parent_span_id:string,op:string,"
        "description:string,tags:map<string,string>,start_timestamp:timestamp,"
        "timestamp:timestamp>>")
    return (done.join(root, ["source_id", "root_span_id"], "inner")
            .join(nested, ["source_id", "root_span_id"], "left")
            .select("source_id", "seq", "root_span_id", "revision",
                    transaction_event_id(F.col("source_id"), F.col("start_seq")).alias("event_id"),
                    "name", "trace_id", "start_seq", "start_timestamp", "timestamp", "root_op",
                    "root_description", "root_tags", "root_parent_span_id",
                    F.coalesce(F.filter("__spans", lambda c: c["finish_seq"] <= F.col("seq")), empty).alias("spans")))


def transaction_rows(transactions: DataFrame) -> DataFrame:
    """The public shape of transactions: children without tags or finish order key."""
    return transactions.select(
        "source_id", "seq", "root_span_id", "revision", "event_id", "name", "trace_id",
        "start_timestamp", "timestamp",
        F.transform("spans", lambda s: F.struct(
            s["span_id"].alias("span_id"), s["parent_span_id"].alias("parent_span_id"),
            s["op"].alias("op"), s["description"].alias("description"),
            s["start_timestamp"].alias("start_timestamp"), s["timestamp"].alias("timestamp")))
        .cast(f"array<{CHILD_TYPE}>").alias("spans"))
