"""Spans from span marks: pairing, enclosing spans, transaction roots and trace ids.

A task replays its marks in seq order with a *current span*: a start of X is enclosed by the current
span and makes X current; the first finish of X makes X's enclosing span current (even when X was
not current); an adopt of a started span X makes X current, which is how work is handed to another
task. Later finishes and adopts of unknown spans change nothing.

After any effective mark the current span is fixed by that mark alone: X after a start or adopt
of X, and X's enclosing span after the first finish of X. So a start's enclosing span is read off
the previous effective mark of its task: directly for a start or adopt, and for a finish of Y it is
Y's own enclosing span. Those "same as Y" links are resolved by pointer jumping; the previous mark
is found per bucket of the order, so a task with a huge history is still split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaykit.functions import trace_id_for
from relaykit.operators.ordered import asof_join, previous_row
from relaykit.operators.trees import climb, reach
from relaykit.session import materialise


def pair_spans(span_marks: DataFrame) -> DataFrame:
    """One row per started span: the start's fields, the first finish and the finish count.

    ``op``, ``description`` and ``tags`` take the first finish's value when it is non-null. Order
    is by seq only. Spans with only finish or adopt marks are absent.
    """
    is_start = F.col("kind") == "start"
    is_finish = F.col("kind") == "finish"
    start = F.struct("task_id", "seq", "ts", "name", "force_new", "trace_mode", "trace_id",
                     "parent_span_id", "op", "description", "tags")
    finish = F.struct("task_id", "seq", "ts", "op", "description", "tags")
    g = (span_marks.groupBy("source_id", "span_id")
         .agg(F.min_by(start, F.when(is_start, F.col("seq"))).alias("s"),
              F.min_by(finish, F.when(is_finish, F.col("seq"))).alias("f"),
              F.count_if(is_finish).cast("int").alias("finish_count"))
         .where(F.col("s").isNotNull()))
    return g.select(
        "source_id", "span_id",
        F.col("s.task_id").alias("task_id"),
        F.col("s.name").alias("name"),
        F.col("s.force_new").alias("force_new"),
        F.col("s.trace_mode").alias("trace_mode"),
        F.coalesce(F.col("f.op"), F.col("s.op")).alias("op"),
        F.coalesce(F.col("f.description"), F.col("s.description")).alias("description"),
        F.coalesce(F.col("f.tags"), F.col("s.tags")).alias("tags"),
        F.col("s.seq").alias("start_seq"),
        F.col("s.ts").alias("start_timestamp"),
        F.col("f.seq").alias("finish_seq"),
        F.col("f.ts").alias("timestamp"),
        "finish_count",
        F.col("s.trace_id").alias("start_trace_id"),
        F.col("s.parent_span_id").alias("start_parent_span_id"),
        F.col("f.task_id").alias("finish_task_id"))


def effective_marks(span_marks: DataFrame, spans: DataFrame) -> DataFrame:
    """The marks that change a task's current span, each with the previous one of its task.

    A finish or adopt that comes before the span's start names no span yet and changes nothing.
    Spans are named by the seq of their start, which is unique in a source and shorter than their id.
    Columns: source_id, task_id, seq, mark ('S' start, 'F' first finish, 'A' adopt), start_seq, and
    prev_mark / prev_start of the previous effective mark of the same task (null when none).
    """
    starts = spans.select("source_id", "task_id", F.col("start_seq").alias("seq"), "start_seq",
                          F.lit("S").alias("mark"))
    finishes = (spans.where(F.col("finish_seq") > F.col("start_seq"))
                .select("source_id", F.col("finish_task_id").alias("task_id"),
                        F.col("finish_seq").alias("seq"), "start_seq", F.lit("F").alias("mark")))
    adopts = (span_marks.where(F.col("kind") == "adopt")
              .join(spans.select("source_id", "span_id", "start_seq"), ["source_id", "span_id"])
              .where(F.col("seq") > F.col("start_seq"))
              .select("source_id", "task_id", "seq", "start_seq", F.lit("A").alias("mark")))
    marks = starts.unionByName(finishes).unionByName(adopts)
    return previous_row(marks, ["source_id", "task_id"], "seq", {"mark": "prev_mark", "start_seq": "prev_start"})


def infer_parents(span_marks: DataFrame, spans: DataFrame) -> DataFrame:
    """Spans with ``enclosing_span_id`` (the current span of their task when they started, null
    when none), ``enclosing_seq`` (the seq of that span's start) and ``adopted`` (it started on another task)."""
    starts = effective_marks(span_marks, spans).where(F.col("mark") == "S")
    via_finish = F.coalesce(F.col("prev_mark") == "F", F.lit(False))
    links = starts.select(
        "source_id", "start_seq",
        F.when(via_finish, F.col("prev_start")).alias("same_as"),
        (~via_finish).alias("known"),
        F.when(~via_finish, F.col("prev_start")).alias("enclosing"))
    resolved = climb(links, ["source_id"], "start_seq", "same_as", "known", value="enclosing")
    named = spans.select("source_id", F.col("start_seq").alias("enclosing_seq"),
                         F.col("span_id").alias("enclosing_span_id"), F.col("task_id").alias("__enc_task"))
    # Only ids are looked up by the enclosing span; the whole spans are joined by their own key alone. Callers read
    # the spans more than once, so the ids are kept.
    enclosing = materialise(resolved.where(F.col("top_value").isNotNull())
                            .select("source_id", "start_seq", F.col("top_value").alias("enclosing_seq"))
                            .join(named, ["source_id", "enclosing_seq"]), "enclosing-spans")
    return (spans.join(enclosing, ["source_id", "start_seq"], "left")
            .withColumn("adopted", F.coalesce(F.col("__enc_task") != F.col("task_id"), F.lit(False)))
            .drop("__enc_task"))


def root_nesting(roots: DataFrame) -> DataFrame:
    """Per root: ``top_span_id``, the outermost span around it (itself when nothing encloses it),
    and ``depth_offset``, its depth across transactions (0 when nothing encloses it).

    Climbs only the roots, from each to the root of its enclosing span, so it is small.
    """
    level_of = roots.select("source_id", F.col("span_id").alias("enclosing_span_id"),
                            F.col("root_span_id").alias("outer_root"),
                            (F.col("level") + F.lit(1)).alias("step"))
    nodes = (roots.where(F.col("is_root"))
             .join(level_of, ["source_id", "enclosing_span_id"], "left")
             .select("source_id", "span_id", "outer_root", "step",
                     F.col("outer_root").isNull().alias("stop")))
    up = climb(nodes, ["source_id"], "span_id", "outer_root", "stop", weight="step")
    return up.select("source_id", F.col("span_id").alias("root_span_id"),
                     F.col("top").alias("top_span_id"), F.col("dist").alias("depth_offset"))


def span_depths_across(roots: DataFrame, nesting: DataFrame) -> DataFrame:
    """Spans of ``assign_transactions`` with ``depth`` across transactions and ``top_span_id``."""
    return (roots.join(nesting, ["source_id", "root_span_id"], "left")
            .withColumn("depth", (F.col("level") + F.col("depth_offset")).cast("int")))


def root_flag(enclosing: str = "enclosing_span_id"):
    named = F.col("name").isNotNull() & (F.col("name") != "")
    return (F.col(enclosing).isNull() | F.coalesce(F.col("force_new"), F.lit(False))
            | (F.col("force_new").isNull() & named))


def find_roots(parents: DataFrame) -> DataFrame:
    """Adds ``is_root``, ``root_span_id``, ``suppressed``, ``level`` (depth inside its own transaction), ``root_seq`` (the
    seq of the root's start) and ``root_trace`` (the trace that the root was given) to the spans of ``infer_parents``.

    A span is a root when nothing encloses it, when it is forced, or when it is named and not
    explicitly unforced.
    """
    given = F.coalesce(F.col("trace_mode") == "given", F.lit(False))
    with_root = parents.withColumn("is_root", root_flag())
    nodes = with_root.select(
        "source_id", "start_seq", "enclosing_seq", "is_root",
        F.struct("span_id", F.when(given, F.struct(F.col("start_trace_id").alias("id"))).alias("trace"),
                 F.coalesce(F.col("trace_mode") == "suppress", F.lit(False)).alias("suppressed"))
        .alias("root_info"))
    up = climb(nodes, ["source_id"], "start_seq", "enclosing_seq", "is_root", value="root_info")
    return (with_root
            .join(up.select("source_id", "start_seq", F.col("top_value.span_id").alias("root_span_id"),
                            F.col("dist").cast("int").alias("level"), F.col("top").alias("root_seq"),
                            F.col("top_value.trace").alias("root_trace"),
                            F.col("top_value.suppressed").alias("suppressed")),
                  ["source_id", "start_seq"], "left")
            .drop("enclosing_seq"))


def with_traces(roots: DataFrame) -> DataFrame:
    """Adds ``trace_id`` and ``parent_span_id`` to the spans of ``find_roots``. They follow from the row's other columns,
    so a stored table can do without them.

    A root keeps the trace it was given, else gets a fresh one; descendants take their root's trace
    and report their enclosing span as parent.
    """
    fresh = trace_id_for(F.col("source_id"), F.col("root_seq"))
    given_parent = F.when(F.col("trace_mode") == "given", F.col("start_parent_span_id"))
    return (roots.withColumns({
        "trace_id": F.when(F.col("root_trace").isNotNull(), F.col("root_trace.id")).otherwise(fresh),
        "parent_span_id": F.when(F.col("is_root"), given_parent).otherwise(F.col("enclosing_span_id"))})
        .drop("root_trace", "root_seq"))


def assign_transactions(parents: DataFrame) -> DataFrame:
    """The spans of ``infer_parents`` with their transaction (``find_roots``) and its trace (``with_traces``)."""
    return with_traces(find_roots(parents))


def critical_paths(roots: DataFrame) -> DataFrame:
    """The spans that determine how long each transaction took, with the time that each contributes itself.

    ``roots`` are the spans of ``assign_transactions``; only finished ones take part. Below a span on the path, the
    child that finishes last is on it, then the one that finishes last before that child starts, and so
    on. Each child names the sibling that would follow it, by an as-of join of starts to finishes; the
    chains that begin at the last child of a span are then followed, and a span is on the path if
    all spans above it lie on such chains.
    """
    done = roots.where(F.col("finish_seq") > F.col("start_seq"))
    children = done.where(~F.col("is_root"))
    asking = (children.select("source_id", F.col("parent_span_id").alias("parent"), "span_id", F.col("start_seq").alias("at"))
              .union(done.select("source_id", F.col("span_id"), F.lit(None).cast("string"), "finish_seq")))
    taken = children.select("source_id", F.col("parent_span_id").alias("parent"), "finish_seq", F.col("span_id").alias("next"))
    steps = materialise(asof_join(asking, taken, ["source_id", "parent"], "at", "finish_seq", ["next"], how="inner")
                        .select("source_id", "span_id", "next"), "path-steps")
    chained = reach(steps.where("span_id is null").select("source_id", F.col("next").alias("span_id")),
                    steps.where("span_id is not null"), ["source_id"], "span_id", "next")
    nodes = (done.select("source_id", "span_id", "is_root", "parent_span_id")
             .join(chained.withColumn("chained", F.lit(True)), ["source_id", "span_id"], "left")
             .withColumn("stop", F.col("is_root") | F.col("chained").isNull()))
    up = climb(nodes, ["source_id"], "span_id", "parent_span_id", "stop", value="is_root").where("top_value")
    took = F.unix_micros("timestamp") - F.unix_micros("start_timestamp")
    path = materialise(done.select("source_id", "span_id", "op", "is_root", "parent_span_id", took.alias("took"))
                       .join(up, ["source_id", "span_id"]), "critical-paths")
    below = (path.where(~F.col("is_root")).groupBy("source_id", F.col("parent_span_id").alias("span_id"))
             .agg(F.sum("took").alias("below")))
    return path.join(below, ["source_id", "span_id"], "left").select(
        "source_id", "span_id", F.col("top").alias("root_span_id"), "op", F.col("dist").cast("int").alias("level"),
        (F.col("took") - F.coalesce("below", F.lit(0))).alias("own_us"))


def span_paths(roots: DataFrame) -> DataFrame:
    """For each span, the span ids and ops from its root down to itself, inside its transaction."""
    nodes = roots.select("source_id", "span_id", "enclosing_span_id", "is_root",
                         F.struct("span_id", "op").alias("step"))
    up = climb(nodes, ["source_id"], "span_id", "enclosing_span_id", "is_root", carry="step")
    return up.select("source_id", "span_id", F.col("top").alias("root_span_id"),
                     F.transform("path", lambda s: s["span_id"]).alias("path"),
                     F.transform("path", lambda s: s["op"]).alias("ops"))


def current_before_finishes(span_marks: DataFrame, parents: DataFrame) -> DataFrame:
    """Each first finish with the span that was current on its task just before it."""
    marks = effective_marks(span_marks, parents.select(*_SPAN_COLS)).where(F.col("mark") == "F")
    names = parents.select("source_id", F.col("start_seq").alias("prev_start"), F.col("span_id").alias("__prev"),
                           F.col("enclosing_span_id").alias("__prev_enc"))
    return (marks.join(names, ["source_id", "prev_start"], "left")
            .join(parents.select("source_id", "start_seq", "span_id"), ["source_id", "start_seq"])
            .select("source_id", "task_id", "seq", "span_id",
                    F.when(F.col("prev_mark") == "F", F.col("__prev_enc"))
                    .otherwise(F.col("__prev")).alias("current_span_id")))


_SPAN_COLS = ("source_id", "span_id", "task_id", "name", "force_new", "trace_mode", "op",
              "description", "tags", "start_seq", "start_timestamp", "finish_seq", "timestamp",
              "finish_count", "start_trace_id", "start_parent_span_id", "finish_task_id")
