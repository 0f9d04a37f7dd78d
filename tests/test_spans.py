"""Span pairing, enclosing spans, roots and completions against a small sequential model."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from relaykit.operators import ordered
from relaykit.operators import spans as sp
from relaykit.operators import transactions as tx
from relaykit.sources.schemas import SPAN_MARKS


def replay(marks):
    """Sequential model: per task a current span; returns enclosing span per started span."""
    current, enclosing, started, finished = {}, {}, {}, set()
    for seq, task, kind, span in sorted(marks):
        if kind == "start" and span not in started:
            enclosing[span] = current.get(task)
            started[span] = task
            current[task] = span
        elif kind == "finish" and span in started and span not in finished:
            finished.add(span)
            current[task] = enclosing[span]
        elif kind == "adopt" and span in started:
            current[task] = span
    return enclosing


def random_marks(rng, n_spans=12, tasks=("t1", "t2", "t3")):
    marks, seq, open_spans, all_spans = [], 0, [], []
    for i in range(n_spans * 3):
        seq += rng.randint(1, 3)
        r = rng.random()
        task = rng.choice(tasks)
        if r < 0.45 or not all_spans:
            sid = f"{len(all_spans):016x}"
            all_spans.append(sid)
            open_spans.append(sid)
            marks.append((seq, task, "start", sid))
        elif r < 0.85 and open_spans:
            sid = rng.choice(open_spans[-3:])
            if rng.random() < 0.9:
                open_spans.remove(sid)
            marks.append((seq, task, "finish", sid))
        else:
            marks.append((seq, task, "adopt", rng.choice(all_spans + ["ffffffffffffffff"])))
    return marks


def as_rows(marks, source="svc"):
    return [(source, seq, task, None, kind, span, None, None, None, None, None, None, None, None)
            for seq, task, kind, span in marks]


@pytest.mark.parametrize("seed", range(6))
def test_enclosing_spans_match_replay(spark, seed, monkeypatch):
    monkeypatch.setattr(ordered, "BUCKET_BITS", 3)
    rng = random.Random(seed)
    marks = random_marks(rng)
    df = spark.createDataFrame(as_rows(marks), SPAN_MARKS).withColumn(
        "ts", F.timestamp_seconds(F.col("seq")))
    spans = sp.pair_spans(df)
    got = {r.span_id: r.enclosing_span_id
           for r in sp.infer_parents(df, spans).collect()}
    assert got == replay(marks)


def test_marks_before_the_start_change_nothing(spark):
    marks = [(1, "t", "start", "outer"), (2, "t", "adopt", "late"), (3, "t", "finish", "early"),
             (4, "t", "start", "late"), (5, "t", "start", "early"), (6, "t", "start", "inner")]
    df = spark.createDataFrame(as_rows(marks), SPAN_MARKS).withColumn("ts", F.timestamp_seconds(F.col("seq")))
    spans = sp.pair_spans(df)
    got = {r.span_id: r.enclosing_span_id for r in sp.infer_parents(df, spans).collect()}
    assert got == replay(marks) == {"outer": None, "late": "outer", "early": "late", "inner": "early"}
    assert {r.trace_mode for r in spans.collect()} == {None}


def test_pairing_first_finish_wins_and_overrides(spark):
    rows = [
        ("s", 1, "t", "start", "a", "root", None, "op0", None, {"k": "v"}),
        ("s", 2, "t", "finish", "a", None, None, "op1", None, None),
        ("s", 3, "t", "finish", "a", None, None, "op2", "late", None),
        ("s", 4, "t", "finish", "b", None, None, None, None, None),   # never started
    ]
    schema = ("source_id string, seq long, task_id string, kind string, span_id string, "
              "name string, trace_mode string, op string, description string, "
              "tags map<string,string>")
    df = (spark.createDataFrame(rows, schema)
          .withColumn("ts", F.timestamp_seconds("seq"))
          .withColumn("force_new", F.lit(None).cast("boolean"))
          .withColumn("trace_id", F.lit(None).cast("string"))
          .withColumn("parent_span_id", F.lit(None).cast("string")))
    out = sp.pair_spans(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.finish_seq, r.finish_count, r.op, r.description, r.tags) == (2, 2, "op1", None,
                                                                          {"k": "v"})


def test_named_span_inside_another_is_a_new_root(spark):
    marks = [(1, "t", "start", "r"), (2, "t", "start", "c"), (3, "t", "start", "n"),
             (4, "t", "finish", "n"), (5, "t", "finish", "c"), (6, "t", "finish", "r")]
    names = {"r": "outer", "c": "", "n": "inner"}
    rows = [("s", seq, task, None, kind, span, names[span] if kind == "start" else None, None,
             None, None, None, None, None, None) for seq, task, kind, span in marks]
    df = spark.createDataFrame(rows, SPAN_MARKS).withColumn("ts", F.timestamp_seconds("seq"))
    roots = sp.assign_transactions(sp.infer_parents(df, sp.pair_spans(df)))
    got = {r.span_id: (r.is_root, r.root_span_id, r.level) for r in roots.collect()}
    assert got == {"r": (True, "r", 0), "c": (False, "r", 1), "n": (True, "n", 0)}
    comp = {(r.root_span_id, r.revision): r.seq for r in tx.find_completions(roots).collect()}
    assert comp == {("n", 1): 4, ("r", 1): 6}


def test_deep_chain_climbs_in_few_rounds(spark):
    depth = 300
    marks = [(i + 1, "t", "start", f"{i:016x}") for i in range(depth)]
    df = spark.createDataFrame(as_rows(marks), SPAN_MARKS).withColumn(
        "ts", F.timestamp_seconds("seq"))
    roots = sp.assign_transactions(sp.infer_parents(df, sp.pair_spans(df)))
    levels = {r.span_id: (r.root_span_id, r.level) for r in roots.collect()}
    assert levels[f"{depth - 1:016x}"] == (f"{0:016x}", depth - 1)
