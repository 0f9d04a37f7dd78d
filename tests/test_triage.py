"""Context of errors, critical paths and regressions of releases against plain replays, one source at a time."""

import datetime as dt
from collections import defaultdict

import pytest

from relaykit.operators.ordered import last_rows, open_intervals
from relaykit.operators.spans import critical_paths
from relaykit.operators.trees import reach
from relaykit.plans import configs, errors, messages, spans


def by_source(df):
    out = defaultdict(list)
    for r in df.collect():
        out[r.source_id].append(r)
    return out


def test_last_rows_and_open_intervals_over_many_blocks(spark):
    left = spark.createDataFrame([("a", i * 10) for i in range(300)] + [("b", 5)], "k string, at long")
    right = spark.createDataFrame([("a", i * 7 + 1) for i in range(300)], "k string, o long")
    got = last_rows(left, right, ["k"], "at", "o", ["o"], 4, "last").collect()
    assert len(got) == 301
    for r in got:
        assert [x.o for x in r.last] == [o for o in range(1, 2100, 7) if r.k == "a" and o < r["at"]][-4:]
    spans_ = [("a", i * 11, None if i % 9 == 0 else i * 11 + i % 50 * 40, f"s{i:03}") for i in range(250)]
    found = open_intervals(left, spark.createDataFrame(spans_, "k string, s long, e long, v string"), ["k"], "at", "s", "e", "v", "open")
    for r in found.collect():
        assert r.open == [v for k, s, e, v in spans_ if k == r.k and s < r["at"] and (e is None or e > r["at"])]


def plain_paths(rows):
    """``rows``: (span, parent or None for roots, start, finish, microseconds)."""
    done = {r[0]: r for r in rows if r[3] is not None and r[3] > r[2]}
    children = defaultdict(list)
    for r in done.values():
        children[r[1]].append(r)
    out, stack = {}, [(r[0], r[0], 0) for r in done.values() if r[1] is None]
    while stack:
        span, root, level = stack.pop()
        own, limit = done[span][4], done[span][3]
        for child in sorted(children[span], key=lambda c: -c[3]):
            if child[3] < limit:
                own, limit = own - child[4], child[2]
                stack.append((child[0], root, level + 1))
        out[span] = (root, level, own)
    return out


def test_critical_paths(spark, odd):
    times = {(r.source_id, r.span_id): r for r in spans.spans(spark, odd).collect()}
    want = {}
    for source, rows in by_source(spans.span_roots(spark, odd)).items():
        plain = []
        for r in rows:
            t = times[source, r.span_id]
            took = (t.timestamp - t.start_timestamp) // dt.timedelta(microseconds=1) if t.timestamp else None
            plain.append((r.span_id, None if r.is_root else r.parent_span_id, t.start_seq, t.finish_seq, took))
        want |= {(source, span): (*found, times[source, span].op) for span, found in plain_paths(plain).items()}
    got = spans.critical_paths(spark, odd).collect()
    assert len(got) == len(want) and max(r.level for r in got) > 2
    assert {(r.source_id, r.span_id): (r.root_span_id, r.level, r.own_us, r.op) for r in got} == want


def test_critical_path_of_deep_and_wide_trees(spark):
    """A chain of 300 spans, each inside the one before, whose last has 500 children in a row."""
    second = dt.timedelta(seconds=1)
    begin = dt.datetime(2026, 2, 3)
    rows = [(f"d{i}", f"d{i - 1}" if i else None, i, 5000 - i) for i in range(300)]
    rows += [(f"w{i}", "d299", 1000 + 2 * i, 1001 + 2 * i) for i in range(500)]
    roots = spark.createDataFrame(
        [("s", s, p, p is None, a, b, begin + a * second, begin + b * second, "x") for s, p, a, b in rows],
        "source_id string, span_id string, parent_span_id string, is_root boolean, start_seq long, finish_seq long, "
        "start_timestamp timestamp, timestamp timestamp, op string")
    got = {r.span_id: (r.level, r.own_us) for r in critical_paths(roots).collect()}
    assert len(got) == 800 and got["w7"] == (300, 1_000_000)
    assert got["d0"] == (0, 2_000_000) and got["d299"] == (299, (4701 - 299 - 500) * 1_000_000)
    assert sum(own for _, own in got.values()) == 5000 * 1_000_000


def test_reach(spark):
    links = spark.createDataFrame([(1, i, i + 1) for i in range(100)] + [(2, 5, 6), (1, 200, 50)], "k int, a int, b int")
    starts = spark.createDataFrame([(1, 90), (1, 200), (2, 7)], "k int, a int")
    got = {(r.k, r.a) for r in reach(starts, links, ["k"], "a", "b").collect()}
    assert got == {(2, 7), (1, 200)} | {(1, i) for i in range(50, 101)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_release_regressions(spark, data_dir, folder):
    base = str(data_dir / folder)
    times = {(r.source_id, r.seq): r.timestamp for df in (messages.message_events, errors.error_events)
             for r in df(spark, base).collect()}
    stretches = {}
    for source, rows in by_source(configs.config_history(spark, base)).items():
        runs = []
        for r in sorted(rows, key=lambda r: r.valid_from):
            if not runs or runs[-1][0] != r.release:
                runs.append((r.release, r.valid_from))
        stretches[source] = runs
    counts = defaultdict(lambda: [0, 0])
    for kind, df in enumerate((messages.routed_messages, errors.routed_errors)):
        for r in df(spark, base).select("source_id", "seq").collect():
            at = max(i for i, (_, begin) in enumerate(stretches[r.source_id]) if begin < r.seq)
            counts[r.source_id, at, times[r.source_id, r.seq].date()][kind] += 1
    want = defaultdict(lambda: [0, 0, 0, 0])
    for (source, at, day), own in list(counts.items()):
        if at:
            before = [c for (s, i, _), c in counts.items() if (s, i) == (source, at - 1)]
            total = [*own, sum(c[0] for c in before), sum(c[1] for c in before)]
            row = want[stretches[source][at][0], stretches[source][at - 1][0], day]
            row[:] = [a + b for a, b in zip(row, total)]
    rate = lambda m, e: 1000 * e / m if m else None
    rows = errors.release_error_regressions(spark, base).collect()
    assert len(rows) == len(want) > 0
    for r in rows:
        m, e, pm, pe = want[r.release, r.previous_release, r.day]
        assert (r.messages, r.errors, r.previous_messages, r.previous_errors) == (m, e, pm, pe)
        now, then = rate(m, e), rate(pm, pe)
        assert (r.per_thousand, r.previous_per_thousand) == (pytest.approx(now), pytest.approx(then))
        assert r.regressed == (None if None in (now, then) else now > then)
