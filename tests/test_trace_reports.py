"""Span and trace reports on a trace made up for the test: a handler in one source, its database span
handed to a second task, and a remote continuation in another source that never finishes."""

import datetime as dt
import hashlib

import pytest

from relaykit.plans import spans, transactions
from relaykit.sources.schemas import CONFIG_LOG, SPAN_MARKS

TRACE = hashlib.md5(b"trace:web-1:2").hexdigest()


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    def mark(source, seq, task, kind, span, name=None, op=None, mode=None, trace=None, parent=None):
        row = dict(source_id=source, seq=seq, task_id=task, ts=dt.datetime(2026, 2, 3) + dt.timedelta(seconds=seq),
                   kind=kind, span_id=span, name=name, op=op, trace_mode=mode, trace_id=trace, parent_span_id=parent)
        return tuple(row.get(f.name) for f in SPAN_MARKS.fields)

    marks = [
        mark("web-1", 2, "t1", "start", "a1", name="GET /x"), mark("web-1", 3, "t1", "start", "a2", op="db"),
        mark("web-1", 4, "t2", "adopt", "a2"), mark("web-1", 5, "t2", "start", "a3", op="db"),
        mark("web-1", 6, "t2", "finish", "a3"), mark("web-1", 7, "t1", "finish", "a1"),
        mark("web-1", 8, "t1", "finish", "a2"), mark("web-1", 8, "t1", "finish", "a2"),
        mark("auth-2", 2, "t", "start", "b1", mode="given", trace=TRACE, parent="a2"),
        mark("auth-2", 3, "t", "start", "b2", name="inner"), mark("auth-2", 5, "t", "finish", "b2"),
    ]
    config = [tuple({"source_id": s, "seq": 1, "dsn": "https://k@h.io/7", "traces_sample_rate": rate}.get(f.name)
                    for f in CONFIG_LOG.fields) for s, rate in (("web-1", 1.0), ("auth-2", 0.0))]
    folder = tmp_path_factory.mktemp("trace")
    spark.createDataFrame(marks, SPAN_MARKS).write.parquet(str(folder / "span_marks.parquet"))
    spark.createDataFrame(config, CONFIG_LOG).write.parquet(str(folder / "config_log.parquet"))
    return str(folder)


def rows(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_parents_and_handovers(spark, base):
    assert rows(spans.span_parents(spark, base), "span_id", "enclosing_span_id", "depth", "adopted") == {
        ("a1", None, 0, False), ("a2", "a1", 1, False), ("a3", "a2", 2, True), ("b1", None, 0, False), ("b2", "b1", 1, False)}
    assert rows(spans.task_handovers(spark, base), "seq", "span_id", "from_task", "to_task", "children", "reopened") == {
        (4, "a2", "t1", "t2", 1, False)}
    assert rows(spans.out_of_order_finishes(spark, base), "seq", "span_id", "current_span_id") == {
        (7, "a1", "a2"), (8, "a2", None)}


def test_trees(spark, base):
    assert rows(spans.span_depths(spark, base), "root_span_id", "spans", "height", "tasks") == {
        ("a1", 3, 2, 2), ("b1", 1, 0, 1), ("b2", 1, 0, 1)}
    paths = {r.span_id: (r.path, r.ops) for r in spans.span_paths(spark, base).collect()}
    assert paths["a3"] == (["a1", "a2", "a3"], [None, "db", "db"]) and paths["b2"] == (["b2"], [None])
    assert rows(spans.nested_roots(spark, base), "span_id", "outer_root_span_id", "cause", "same_trace") == {
        ("b2", "b1", "named", False)}
    assert rows(spans.withheld_transactions(spark, base), "root_span_id", "span_id", "root_finished") == {("b1", "b1", False)}


def test_traces_across_sources(spark, base):
    got = {r.trace_id: r for r in spans.trace_summaries(spark, base).collect()}[TRACE]
    assert (got.transactions, got.sources, got.spans, got.open_roots) == (2, 2, 4, 1)
    assert (got.first_start.second, got.last_end.second) == (2, 7)
    assert rows(spans.cross_service_traces(spark, base), "trace_id", "root_span_id", "parent_span_id", "resolved") == {
        (TRACE, "a1", None, False), (TRACE, "b1", "a2", True)}
    assert rows(spans.service_call_graph(spark, base), "caller", "callee", "calls", "open_calls", "total_s") == {
        ("web", "auth", 1, 1, None)}
    assert rows(transactions.split_trace_sampling(spark, base), "trace_id", "kept", "dropped", "sources") == {(TRACE, 1, 1, 2)}
    assert rows(transactions.sampling_rate_check(spark, base), "source_id", "rate", "roots", "kept", "achieved") == {
        ("web-1", 1.0, 1, 1, 1.0), ("auth-2", 0.0, 2, 0, 0.0)}


def test_times(spark, base):
    assert rows(spans.span_duration_by_task(spark, base), "task_id", "op", "spans", "open_spans", "total_s", "max_s") == {
        ("t1", None, 1, 0, 5.0, 5.0), ("t1", "db", 1, 0, 5.0, 5.0), ("t2", "db", 1, 0, 1.0, 1.0), ("t", None, 2, 1, 2.0, 2.0)}
    assert rows(spans.span_self_times(spark, base), "span_id", "children", "duration_us", "self_us") == {
        ("a1", 1, 5_000_000, 1_000_000), ("a2", 1, 5_000_000, 4_000_000), ("a3", 0, 1_000_000, 1_000_000),
        ("b2", 0, 2_000_000, 2_000_000)}
    assert rows(transactions.slowest_transactions(spark, base), "rank", "root_span_id", "duration_s", "child_count") == {
        (1, "a1", 5.0, 2)}
    assert transactions.late_finish_report(spark, base).count() == 0
