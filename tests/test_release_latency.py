"""Durations per release against the release before, compared with plain replays."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest

from relaykit.operators import ordered
from relaykit.operators.samples import compare_samples
from relaykit.plans import configs, transactions
from relaykit.plans.chain import Chain


def _compared(new, old):
    pairs = sum((a > b) + (a == b) / 2 for a in new for b in old)
    return (len(new), len(old), pytest.approx(statistics.median(new)), pytest.approx(statistics.median(old)),
            pytest.approx(pairs / len(new) / len(old)))


def test_samples_with_ties_nulls_and_one_side_only(spark, monkeypatch):
    monkeypatch.setattr(ordered, "BUCKET_BITS", 4)
    groups = {("a", None): ([3, 1, 2, 2], [2, 2, 5]), (None, None): ([-7], [-7]), ("b", "x"): ([1, 2], []), ("", "x"): ([], [1]),
              ("big", "x"): ([i * i % 997 for i in range(300)], [i * 7 % 801 - 50 for i in range(201)])}
    rows = [(*g, v, side == 0) for g, both in groups.items() for side, values in enumerate(both) for v in values]
    df = spark.createDataFrame(rows, "g string, h string, v long, newer boolean")
    got = {(r.g, r.h): tuple(r)[2:] for r in compare_samples(df, ["g", "h"], "v", "newer").collect()}
    assert got == {g: _compared(*both) for g, both in groups.items() if all(both)}
    assert compare_samples(df.limit(0), ["g", "h"], "v", "newer").count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_release_latency_regressions(spark, data_dir, folder):
    base = str(data_dir / folder)
    runs = defaultdict(list)
    for r in sorted(configs.config_history(spark, base).collect(), key=lambda r: (r.source_id, r.valid_from)):
        if not runs[r.source_id] or runs[r.source_id][-1][0] != r.release:
            runs[r.source_id].append((r.release, r.valid_from))
    left_out = {(r.source_id, r.root_span_id) for r in transactions.sampling_decisions(spark, base).collect()
                if r.reason == "no_config"}
    samples = defaultdict(lambda: ([], []))
    for r in Chain(spark, base).roots.where("is_root and finish_seq is not null").collect():
        if (r.source_id, r.span_id) in left_out:
            continue
        own = runs[r.source_id]
        at = max(i for i, (_, begin) in enumerate(own) if begin < r.start_seq)
        seconds = (r.timestamp - r.start_timestamp).total_seconds()
        if at:
            samples[r.name, own[at][0], own[at - 1][0]][0].append(seconds)
        if at + 1 < len(own):
            samples[r.name, own[at + 1][0], own[at][0]][1].append(seconds)
    want = {k: _compared(*both) for k, both in samples.items() if all(both)}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in transactions.release_latency_regressions(spark, base).collect()}
    assert got == want and want
