"""Jobs over span marks: spans, their enclosing spans, transaction trees, traces and span reports.

The tree work (enclosing spans, roots, depths, paths) is done by pointer jumping over equi-joins,
so trees of any depth take a logarithmic number of rounds and no task holds a whole tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaykit.operators import spans as sp
from relaykit.plans.chain import Chain

SPAN_COLUMNS = ("source_id", "span_id", "task_id", "name", "force_new", "trace_mode", "op",
                "description", "tags", "start_seq", "start_timestamp", "finish_seq", "timestamp",
                "finish_count")


def _seconds(end, start):
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1e6)


def spans(spark: SparkSession, base: str) -> DataFrame:
    """Start and finish marks paired into spans; the first finish sets the end."""
    return Chain(spark, base).spans.select(*SPAN_COLUMNS)


def span_parents(spark: SparkSession, base: str) -> DataFrame:
    """The span that enclosed each span when it started, its depth and whether it was handed over."""
    return Chain(spark, base).depths.select(
        "source_id", "span_id", "task_id", "enclosing_span_id", "depth", "adopted")


def task_handovers(spark: SparkSession, base: str) -> DataFrame:
    """Every hand-over of a span to another task, with the spans opened directly under it there."""
    p = Chain(spark, base)
    adopts = (p.t.where("span_marks", F.col("kind") == "adopt")
              .select("source_id", "seq", "span_id", F.col("task_id").alias("to_task")))
    started = p.spans.select("source_id", "span_id", F.col("task_id").alias("from_task"),
                             F.col("finish_seq").alias("__fin"))
    children = (p.parents.where(F.col("enclosing_span_id").isNotNull())
                .groupBy("source_id", F.col("enclosing_span_id").alias("span_id"),
                         F.col("task_id").alias("to_task"))
                .agg(F.count("*").alias("children")))
    return (adopts.join(started, ["source_id", "span_id"], "left")
            .join(children, ["source_id", "span_id", "to_task"], "left")
            .select("source_id", "seq", "span_id", "from_task", "to_task",
                    F.coalesce("children", F.lit(0)).cast("long").alias("children"),
                    F.coalesce(F.col("__fin") < F.col("seq"), F.lit(False)).alias("reopened")))


def span_roots(spark: SparkSession, base: str) -> DataFrame:
    """Transaction roots, and every span's root, trace id and reported parent."""
    return Chain(spark, base).roots.select("source_id", "span_id", "is_root", "root_span_id",
                                              "trace_id", "parent_span_id", "suppressed")


def span_depths(spark: SparkSession, base: str) -> DataFrame:
    """Per transaction tree: its number of spans, its height and the tasks it spans."""
    return (Chain(spark, base).roots.groupBy("source_id", "root_span_id")
            .agg(F.count("*").alias("spans"), F.max("level").cast("int").alias("height"),
                 F.count_distinct("task_id").alias("tasks")))


def span_paths(spark: SparkSession, base: str) -> DataFrame:
    """The ancestry of every span inside its transaction, root first, with the ops along it."""
    return sp.span_paths(Chain(spark, base).roots)


def nested_roots(spark: SparkSession, base: str) -> DataFrame:
    """Roots opened inside another span, which split a trace into separate transactions."""
    r = Chain(spark, base).roots
    outer = r.select("source_id", F.col("span_id").alias("enclosing_span_id"),
                     F.col("root_span_id").alias("outer_root_span_id"))
    outer_trace = r.where(F.col("is_root")).select(
        "source_id", F.col("span_id").alias("outer_root_span_id"),
        F.col("trace_id").alias("__outer_trace"))
    return (r.where(F.col("is_root") & F.col("enclosing_span_id").isNotNull())
            .join(outer, ["source_id", "enclosing_span_id"], "left")
            .join(outer_trace, ["source_id", "outer_root_span_id"], "left")
            .select("source_id", "span_id", "name", "outer_root_span_id",
                    F.when(F.coalesce(F.col("force_new"), F.lit(False)), F.lit("forced"))
                    .otherwise(F.lit("named")).alias("cause"),
                    F.coalesce(F.col("trace_id") == F.col("__outer_trace"), F.lit(False))
                    .alias("same_trace")))


def out_of_order_finishes(spark: SparkSession, base: str) -> DataFrame:
    """First finishes of a span that was not the current span of its task at that moment."""
    p = Chain(spark, base)
    cur = sp.current_before_finishes(p.adopt_marks, p.parents)
    return (cur.where(~F.col("current_span_id").eqNullSafe(F.col("span_id")))
            .select("source_id", "task_id", "seq", "span_id", "current_span_id"))


def trace_summaries(spark: SparkSession, base: str) -> DataFrame:
    """One row per trace: transactions, sources and spans taking part, first start and last end."""
    root = F.col("is_root")
    return (Chain(spark, base).roots.groupBy("trace_id")
            .agg(F.count_if(root).alias("transactions"),
                 F.count_distinct(F.when(root, F.col("source_id"))).alias("sources"),
                 F.count("*").alias("spans"),
                 F.min(F.when(root, F.col("start_timestamp"))).alias("first_start"),
                 F.max(F.when(root, F.col("timestamp"))).alias("last_end"),
                 F.count_if(root & F.col("finish_seq").isNull()).alias("open_roots")))


def cross_service_traces(spark: SparkSession, base: str) -> DataFrame:
    """Roots of traces that span more than one source, with each hop's remote parent."""
    r = Chain(spark, base).roots
    roots = r.where(F.col("is_root"))
    multi = (roots.groupBy("trace_id").agg(F.count_distinct("source_id").alias("n"))
             .where(F.col("n") >= 2).select("trace_id"))
    hops = roots.join(multi, "trace_id", "left_semi")
    # Spans of those traces, by id; a parent resolves when a span of another source has that id.
    targets = (r.join(multi, "trace_id", "left_semi")
               .select("trace_id", F.col("span_id").alias("parent_span_id"),
                       F.col("source_id").alias("__src")))
    resolved = (hops.select("trace_id", "source_id", "span_id", "parent_span_id")
                .join(targets, ["trace_id", "parent_span_id"], "inner")
                .where(F.col("__src") != F.col("source_id"))
                .select("source_id", "span_id").distinct()
                .withColumn("__resolved", F.lit(True)))
    return (hops.join(resolved, ["source_id", "span_id"], "left")
            .select("trace_id", "source_id", F.col("span_id").alias("root_span_id"), "name",
                    "parent_span_id", F.coalesce("__resolved", F.lit(False)).alias("resolved")))


def span_op_durations(spark: SparkSession, base: str) -> DataFrame:
    """Time spent per span operation over finished spans: count, total, mean and longest."""
    s = Chain(spark, base).spans.where(F.col("timestamp").isNotNull())
    d = _seconds(F.col("timestamp"), F.col("start_timestamp"))
    return (s.groupBy("op")
            .agg(F.count("*").alias("spans"), F.sum(d).alias("total_s"), F.max(d).alias("max_s"))
            .select("op", "spans", "total_s", (F.col("total_s") / F.col("spans")).alias("mean_s"),
                    "max_s"))


def transaction_completions(spark: SparkSession, base: str) -> DataFrame:
    """Each moment a transaction's open-span count returns to zero, numbered as revisions."""
    return Chain(spark, base).completions.select("source_id", "root_span_id", "revision", "seq")


def withheld_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Unfinished spans that keep their transaction from completing."""
    p = Chain(spark, base)
    r = p.roots
    last_done = p.completions.groupBy("source_id", "root_span_id").agg(F.max("seq").alias("__last"))
    root_fin = r.where(F.col("is_root")).select(
        "source_id", F.col("span_id").alias("root_span_id"),
        F.col("finish_seq").isNotNull().alias("root_finished"))
    return (r.where(F.col("finish_seq").isNull())
            .join(last_done, ["source_id", "root_span_id"], "left")
            .where(F.col("__last").isNull() | (F.col("__last") < F.col("start_seq")))
            .join(root_fin, ["source_id", "root_span_id"], "left")
            .select("source_id", "root_span_id", "span_id", "task_id", "start_seq",
                    F.coalesce("root_finished", F.lit(False)).alias("root_finished")))


def span_duration_by_task(spark: SparkSession, base: str) -> DataFrame:
    """Time spent per task and span operation, to find the tasks that hold spans open the longest. A span
    belongs to the task it started on; nested spans each count in full."""
    d = _seconds(F.col("timestamp"), F.col("start_timestamp"))
    return (Chain(spark, base).spans.groupBy("source_id", "task_id", "op")
            .agg(F.count("*").alias("spans"), F.count_if(F.col("finish_seq").isNull()).alias("open_spans"),
                 F.sum(d).alias("total_s"), F.max(d).alias("max_s")))


def span_self_times(spark: SparkSession, base: str) -> DataFrame:
    """Each finished span's own time: its duration without the parts that its children cover. Overlapping
    children count once, and only inside the span."""
    done = Chain(spark, base).roots.where(F.col("finish_seq").isNotNull()).select(
        "source_id", "span_id", "root_span_id", "op", "is_root", "parent_span_id",
        F.unix_micros("start_timestamp").alias("begin"), F.unix_micros("timestamp").alias("end"))
    outer = done.select("source_id", F.col("span_id").alias("parent_span_id"),
                        F.col("begin").alias("outer_begin"), F.col("end").alias("outer_end"))
    inside = (done.where(~F.col("is_root")).join(outer, ["source_id", "parent_span_id"])
              .select("source_id", "parent_span_id", F.greatest("begin", "outer_begin").alias("begin"),
                      F.least("end", "outer_end").alias("end")))
    before = (Window.partitionBy("source_id", "parent_span_id").orderBy("begin", "end")
              .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.greatest("begin", F.coalesce(F.max("end").over(before), F.col("begin")))
    covered = (inside.withColumn("new", F.greatest(F.lit(0), F.col("end") - reached))
               .groupBy("source_id", F.col("parent_span_id").alias("span_id"))
               .agg(F.count("*").alias("children"), F.sum("new").alias("covered")))
    duration = F.col("end") - F.col("begin")
    return (done.join(covered, ["source_id", "span_id"], "left")
            .select("source_id", "span_id", "root_span_id", "op",
                    F.coalesce("children", F.lit(0)).cast("long").alias("children"),
                    duration.alias("duration_us"),
                    (F.greatest(duration, F.lit(0)) - F.coalesce("covered", F.lit(0))).cast("long")
                    .alias("self_us")))


def critical_paths(spark: SparkSession, base: str) -> DataFrame:
    """The spans that determine how long each transaction took, and what each contributes."""
    p = Chain(spark, base)
    with p.buckets():
        return sp.critical_paths(p.roots)


def service_call_graph(spark: SparkSession, base: str) -> DataFrame:
    """Which service calls which, from roots that continue a remote trace, with call counts and times. A
    service is a source without the number at its end; the caller is null when its span is unknown."""
    service = lambda c: F.regexp_replace(c, r"-[0-9]+\z", "")
    r = Chain(spark, base).roots
    calls = r.where(F.col("is_root") & F.col("parent_span_id").isNotNull())
    spans_of = r.join(calls.select("trace_id").distinct(), "trace_id", "left_semi").select(
        "trace_id", F.col("span_id").alias("parent_span_id"), F.col("source_id").alias("caller_id"))
    callers = (calls.select("source_id", "span_id", "trace_id", "parent_span_id")
               .join(spans_of, ["trace_id", "parent_span_id"])
               .where((F.col("caller_id") != F.col("source_id")) | (F.col("parent_span_id") != F.col("span_id")))
               .groupBy("source_id", "span_id").agg(F.min("caller_id").alias("caller_id")))
    d = _seconds(F.col("timestamp"), F.col("start_timestamp"))
    return (calls.join(callers, ["source_id", "span_id"], "left")
            .groupBy(service(F.col("caller_id")).alias("caller"), service(F.col("source_id")).alias("callee"))
            .agg(F.count("*").alias("calls"), F.count_if(F.col("finish_seq").isNull()).alias("open_calls"),
                 F.sum(d).alias("total_s"), F.max(d).alias("max_s")))
