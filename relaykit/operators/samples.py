"""Comparison of two samples of numbers per group, such as durations before and after a change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaykit.operators.ordered import running_sum
from relaykit.session import materialise


def compare_samples(rows: DataFrame, by: list[str], value: str, newer: str) -> DataFrame:
    """Sizes, medians and order of the two samples of every group that has both.

    ``value`` is a whole number and ``newer`` tells the two samples apart; columns ``by`` may be null. Returns ``by``,
    ``newer_count``, ``older_count``, ``newer_median``, ``older_median`` (exact; the mean of the middle two for an even
    count) and ``greater_share``: the share of all pairs of a newer and an older value in which the newer one is
    greater, where equal values count half.

    Values are counted first, in a table that ``session.intermediates`` removes. How many values of each
    sample lie at or below a value then gives the medians and the pairs, so no pair is ever built and no
    task has to hold a group.
    """
    sides = ("newer", "older")
    one = {"newer": F.col(newer), "older": ~F.col(newer)}
    counts = materialise(rows.select(F.struct(*by).alias("__group"), F.col(value).cast("long").alias("__value"),
                                     *[one[s].cast("long").alias(s) for s in sides])
                         .groupBy("__group", "__value").agg(*[F.sum(s).alias(s) for s in sides]), "counted-values")
    sizes = (counts.groupBy("__group").agg(*[F.sum(s).alias(f"{s}_count") for s in sides])
             .where("newer_count > 0 and older_count > 0"))
    ranked = counts
    for s in sides:
        ranked = running_sum(ranked, ["__group"], "__value", s, f"{s}_upto")

    def middle(side: str, rank: str):
        inside = F.expr(f"{side}_upto - {side} < {rank} and {rank} <= {side}_upto")
        return F.max(F.when(inside, F.col("__value")))

    below = F.expr("cast(newer as decimal(18,0)) * cast(2 * (older_upto - older) + older as decimal(19,0))")
    found = ranked.join(sizes, "__group").groupBy("__group", "newer_count", "older_count").agg(
        F.sum(below).alias("__pairs"),
        *[(middle(s, f"({s}_count + 1) div 2") / 2 + middle(s, f"({s}_count div 2 + 1)") / 2).alias(f"{s}_median")
          for s in sides])
    share = F.col("__pairs").cast("double") / 2 / F.col("newer_count") / F.col("older_count")
    return found.select(*[F.col("__group")[c].alias(c) for c in by], "newer_count", "older_count", "newer_median",
                        "older_median", share.alias("greater_share"))
