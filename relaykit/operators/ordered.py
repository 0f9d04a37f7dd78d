"""Order-dependent operators that stay parallel when one key holds a large share of the rows.

Program order (``seq``) inside a source, a task or a transaction drives most of the jobs: the
configuration in force, the tags in force, the previous mark of a task, an open-span count. Spark's
windows would sort each key in one task, so a hot key (one source with a third of all rows) would
serialise the job. These operators cut the order of every key into buckets of fixed width, work per
``(key, bucket)``, and start each bucket with a row that carries the state of the buckets before it:

- ``asof_join``: for each left row, the right row with the greatest order below (or at) its own.
- ``running_sum``: a prefix sum per key in order, e.g. an open-span count or a row number.

An order value belongs to one record of its key, so the width of a bucket bounds its rows, however
the values are spread: an outlying value just gets a bucket of its own.

Buckets cost a second pass over the rows, and where order values lie far apart a bucket of fixed width holds a
single row. So a job measures its tables once (``fitting_bits``) and builds its plans ``with bucket_width(bits)``: keys
that one task can sort are then not cut at all, larger ones into buckets of about a million rows. Told which keys are
large (``large_keys``), they read only the rows of those a second time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A bucket holds up to about two to this power rows: it spans as many order values, or more where ``bucket_width``
#: says that they lie apart. One task sorts it, so this bounds its memory.
BUCKET_BITS = 20

#: The width of a bucket that no key is cut by.
UNCUT = 63

_width: ContextVar[int | None] = ContextVar("bucket_width", default=None)
_cut: ContextVar[tuple[str, list] | None] = ContextVar("cut_keys", default=None)

_BEFORE_ALL = "cast(-9223372036854775808 as long)"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bits() -> int:
    return BUCKET_BITS if _width.get() is None else _width.get()


def _is_cut(by: list[str]) -> Column:
    """Whether a row's key is cut into buckets."""
    if _cut.get() is None or _cut.get()[0] not in by:
        return F.lit(True)
    return F.col(_cut.get()[0]).isin(_cut.get()[1])


def cut_keys(by: list[str]) -> Column | None:
    """Whether a row's key has more rows than one task should hold, or None if that was not measured."""
    if _cut.get() is None or _cut.get()[0] not in by:
        return None
    return F.coalesce(_is_cut(by), F.lit(True)) if _cut.get()[1] else F.lit(False)


def _bucket(by: list[str]) -> Column:
    """Rows without an order value get none, so they stay apart from the others."""
    return F.when(_is_cut(by), F.shiftright(F.col("__o"), _bits())).when(F.col("__o").isNotNull(), F.lit(0).cast("long"))


@contextmanager
def bucket_width(bits: int, key: str | None = None, large: list | None = None) -> Iterator[None]:
    """Plans built in this block use buckets that span two to the power of ``bits`` order values. With ``key``, only
    rows whose ``key`` is one of ``large`` are cut, where that column is part of what they are joined or summed by."""
    before, cut = _width.set(bits), _cut.set(None if key is None else (key, large or []))
    try:
        yield
    finally:
        _cut.reset(cut)
        _width.reset(before)


#: Stretches of equal row counts in which the order values of a large key are measured.
_STRETCHES = 16


def large_keys(records: DataFrame, key: str) -> list:
    """The keys with more ``records`` than one task should sort. Each has over a million, so there are few."""
    counts = records.groupBy(key).agg(F.count("*").alias("__n")).where(F.col("__n") > 1 << BUCKET_BITS)
    return [row[key] for row in counts.select(key).collect()]


def any_large(records: DataFrame, by: list[str]) -> bool:
    """Whether one task should not sort the ``records`` of some key."""
    return not records.groupBy(*by).agg(F.count("*").alias("__n")).where(F.col("__n") > 1 << BUCKET_BITS).isEmpty()


def fitting_bits(records: DataFrame, key: str, order: str, large: list | None = None) -> int:
    """The ``bucket_width`` for joins and sums over ``records``: ``UNCUT`` if one task can sort any key, else one by which the
    densest stretch of the large keys falls into buckets of the intended size."""
    keys = large_keys(records, key) if large is None else large
    if not keys:
        return UNCUT
    ends = F.percentile_approx(order, [i / _STRETCHES for i in range(_STRETCHES + 1)], 1000)
    spans = F.transform(F.sequence(F.lit(1), F.lit(_STRETCHES)), lambda i: F.get("__ends", i) - F.get("__ends", i - 1))
    gap = (records.where(F.col(key).isin(keys)).groupBy(key).agg(F.count("*").alias("__n"), ends.alias("__ends"))
           .agg(F.min(F.array_min(spans) * _STRETCHES / F.col("__n"))).first()[0])
    return min(BUCKET_BITS + max(int(gap), 1).bit_length() - 1, UNCUT - 1)


def asof_join_many(left: DataFrame, dims: list[tuple[DataFrame, str | Column, list[str], bool]],
                   by: list[str], left_on: str | Column, copies: bool = False) -> DataFrame:
    """Left rows with the values of several as-of dimensions at once, all left-joined.

    ``dims`` holds ``(right, right_on, values, strict)`` per dimension: each left row gets
    ``values`` from the right row of the same ``by`` key with the greatest order, which must be below
    the left one if ``strict``, else at or below it. Key columns must be non-null; right orders should
    be unique per key. However many dimensions there are, the left rows are shuffled once. With ``copies`` left
    rows of equal key and order are copies of one record, which is returned once.
    """
    numbers = range(len(dims))
    sides = [left.select(*by, _as_col(left_on).cast("long").alias("__o"), F.lit(1).alias("__s"),
                         F.struct(*left.columns).alias("__l"))]
    for i, (right, on, values, strict) in enumerate(dims):
        sides.append(right.select(*by, _as_col(on).cast("long").alias("__o"),
                                  F.lit(2 if strict else 0).alias("__s"),
                                  F.struct(*values).alias(f"__v{i}")))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)
    if _bits() < UNCUT:
        rows = _with_last_values(rows.withColumn("__b", _bucket(by)), by, numbers)
    else:  # rows without an order value stay apart from the others
        rows = rows.withColumn("__b", F.col("__o").isNull())

    order = (Window.partitionBy(*by, "__b").orderBy("__o", "__s")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = rows.withColumns({f"__m{i}": F.last(f"__v{i}", ignorenulls=True).over(order) for i in numbers})
    wanted = F.col("__s") == 1
    if copies:
        before = Window.partitionBy(*by, "__b").orderBy("__o", "__s")
        joined = joined.withColumns({"__po": F.lag("__o").over(before), "__ps": F.lag("__s").over(before)})
        wanted &= ~(F.col("__ps").eqNullSafe(1) & F.col("__po").eqNullSafe(F.col("__o")))
    return (joined.where(wanted)
            .select(*[F.col("__l")[c].alias(c) for c in left.columns],
                    *[F.col(f"__m{i}")[v].alias(v) for i, (_, _, values, _) in enumerate(dims)
                      for v in values]))


def _with_last_values(rows: DataFrame, by: list[str], numbers: range) -> DataFrame:
    """The rows, and at the start of each bucket one with the last values of the buckets before it."""
    earlier = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    seeds = (rows.where(_is_cut(by)).groupBy(*by, "__b")
             .agg(*[F.max_by(f"__v{i}", F.when(F.col(f"__v{i}").isNotNull(), F.col("__o"))).alias(f"__v{i}")
                    for i in numbers])
             .select(*by, "__b", *[F.last(f"__v{i}", ignorenulls=True).over(earlier).alias(f"__v{i}")
                                   for i in numbers])
             .where(reduce(lambda a, b: a | b, [F.col(f"__v{i}").isNotNull() for i in numbers]))
             .withColumns({"__o": F.expr(_BEFORE_ALL), "__s": F.lit(0)}))
    return rows.unionByName(seeds, allowMissingColumns=True)


def asof_join(left: DataFrame, right: DataFrame, by: list[str], left_on: str | Column,
              right_on: str | Column, values: list[str], how: str = "left", strict: bool = True) -> DataFrame:
    """``asof_join_many`` with one dimension. With ``how='inner'`` left rows without a right row are
    dropped; with ``'left'`` they get nulls."""
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    out = asof_join_many(left, [(right.withColumn("__found", F.lit(True)), right_on, [*values, "__found"], strict)], by, left_on)
    return (out.where("__found") if how == "inner" else out).drop("__found")


def previous_row(df: DataFrame, by: list[str], order: str, values: dict[str, str]) -> DataFrame:
    """Adds the ``values`` (column to new name) of the row of the same key with the greatest order below this one's."""
    if _bits() >= UNCUT:
        below = Window.partitionBy(*by).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
        last = df.withColumn("__p", F.last(F.when(F.col(order).isNotNull(), F.struct(*values)), ignorenulls=True).over(below))
        return last.withColumns({new: F.col("__p")[old] for old, new in values.items()}).drop("__p")
    rows = (df.withColumn("__o", F.col(order).cast("long"))
            .withColumns({"__b": _bucket(by), "__v0": F.when(F.col("__o").isNotNull(), F.struct(*values))}))
    # The frame ends one below a row's own value, which must exist for the first rows of the buckets too.
    rows = _with_last_values(rows, by, range(1)).withColumn("__o", F.greatest("__o", F.expr(_BEFORE_ALL) + 1))
    below = Window.partitionBy(*by, "__b").orderBy("__o").rangeBetween(Window.unboundedPreceding, -1)
    last = rows.withColumn("__p", F.last("__v0", ignorenulls=True).over(below)).where(F.col("__s").isNull())
    return last.select(*df.columns, *[F.col("__p")[old].alias(new) for old, new in values.items()])


def running_sum(df: DataFrame, by: list[str], order: str, value: str | Column, out: str,
                tiebreak: list[str] | None = None) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of the same key up to and including this one,
    in ``order`` (then ``tiebreak``) order. With a value of 1 and a unique order it is a row number."""
    if _bits() >= UNCUT:
        whole = (Window.partitionBy(*by).orderBy(F.col(order).cast("long"), *(tiebreak or []))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return df.withColumn(out, F.sum(_as_col(value)).over(whole))
    rows = (df.withColumns({"__o": F.col(order).cast("long"), "__val": _as_col(value)})
            .withColumn("__b", _bucket(by)))
    earlier = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    seeds = (rows.where(_is_cut(by)).groupBy(*by, "__b").agg(F.sum("__val").alias("__val"))
             .withColumn("__val", F.sum("__val").over(earlier)).where(F.col("__val").isNotNull())
             .withColumns({"__o": F.expr(_BEFORE_ALL), "__seed": F.lit(True)}))
    within = (Window.partitionBy(*by, "__b").orderBy("__o", *(tiebreak or []))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.unionByName(seeds, allowMissingColumns=True)
            .withColumn(out, F.sum("__val").over(within))
            .where(F.col("__seed").isNull()).select(*df.columns, out))


def last_rows(left: DataFrame, right: DataFrame, by: list[str], left_on: str, right_on: str,
              values: list[str], n: int, out: str) -> DataFrame:
    """Adds ``out``: the ``values`` of the last ``n`` right rows of the same key whose order is below the
    left row's, in ascending order. Right orders must be unique per key.

    The right rows of a key are numbered and kept in blocks of ``n``. The rows wanted lie in two
    neighbouring blocks, found by their numbers, so no task has to hold the rows of a key.
    """
    numbered = running_sum(right.select(*by, right_on, *[v for v in values if v != right_on]),
                           by, right_on, F.lit(1).cast("long"), "__n")
    blocks = (numbered.groupBy(*by, F.floor((F.col("__n") - 1) / n).alias("__block"))
              .agg(F.sort_array(F.collect_list(F.struct("__n", F.struct(*values).alias("__v")))).alias("__rows")))
    placed = asof_join(left, numbered, by, left_on, right_on, ["__n"]).withColumnRenamed("__n", "__last")
    for i in (0, 1):
        placed = placed.withColumn("__block", F.floor((F.col("__last") - 1) / n) - i).join(
            blocks.withColumnRenamed("__rows", f"__rows{i}"), [*by, "__block"], "left").drop("__block")
    rows = F.flatten(F.array_compact(F.array("__rows1", "__rows0")))
    wanted = F.filter(rows, lambda r: (r["__n"] <= F.col("__last")) & (r["__n"] > F.col("__last") - n))
    return placed.withColumn(out, F.transform(wanted, lambda r: r["__v"])).select(*left.columns, out)


#: Points of an interval that are listed at once.
_STRETCH = 4096


def open_intervals(points: DataFrame, intervals: DataFrame, by: list[str], at: str, start: str, end: str,
                   value: str, out: str) -> DataFrame:
    """Adds ``out`` to the points: the ``value`` of each interval of the same key that starts before the point and
    ends after it or, with a null ``end``, never. They are listed in the order of their starts.

    The points of a key are numbered, and the numbers at both ends of an interval tell which points
    it holds. So only pairs that appear in the result are ever built.
    """
    numbered = running_sum(points, by, at, F.lit(1).cast("long"), "__n")
    ends = intervals.select(*by, F.col(start).alias("__start"), F.col(value).alias("__value"),
                            F.coalesce(end, F.lit((1 << 62) - 1)).alias("__end"))
    numbers = numbered.select(*by, F.col(at).alias("__at"), F.col("__n").alias("__first"), F.col("__n").alias("__last"))
    held = asof_join(asof_join(ends, numbers, by, "__start", "__at", ["__first"], strict=False),
                     numbers, by, "__end", "__at", ["__last"])
    first = F.coalesce("__first", F.lit(0).cast("long")) + 1
    pairs = (held.withColumn("__first", first).where(F.col("__first") <= F.col("__last"))
             .withColumn("__from", F.explode(F.sequence("__first", "__last", F.lit(_STRETCH).cast("long"))))
             .withColumn("__n", F.explode(F.sequence("__from", F.least(F.col("__from") + _STRETCH - 1, "__last")))))
    listed = pairs.groupBy(*by, "__n").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("__start", "__value"))), lambda s: s["__value"]).alias(out))
    none = F.array().cast(listed.schema[out].dataType)
    return (numbered.join(listed, [*by, "__n"], "left").withColumn(out, F.coalesce(out, none))
            .select(*points.columns, out))
