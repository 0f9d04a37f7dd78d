"""Framing, the archive round trip, the decoder's defect rules and the as-of operators."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from relaykit.operators import ordered
from relaykit.operators.ordered import asof_join, running_sum
from relaykit.plans.chain import Chain


def test_event_bodies_are_valid_json_lines_with_right_lengths(spark, small):
    env = Chain(spark, small).event_envelopes.collect()
    assert env
    for r in env:
        lines = r.body.split("\n")
        head = json.loads(lines[0])
        assert set(head) == {"event_id", "sent_at", "dsn"}
        assert (len(lines) - 1) % 2 == 0
        for h, b in zip(lines[1::2], lines[2::2]):
            item = json.loads(h)
            json.loads(b)
            assert item["length"] == len(b.encode())
        event = json.loads(lines[2])
        assert "event_id" not in event
        assert event["platform"] == "julia"


def test_transaction_length_counts_one_more_byte(spark, small):
    for r in Chain(spark, small).transaction_envelopes.collect():
        _, h, b = r.body.split("\n")
        assert json.loads(h)["length"] == len(b.encode()) + 1
        body = json.loads(b)
        assert "release" not in body and "level" not in body
        assert body["contexts"]["trace"]["span_id"] == r.root_span_id


def _hot_key(spark, step, count):
    """One key with many orders, and one order far beyond the others."""
    orders = [i * step for i in range(count)] + [1 << 50]
    return spark.createDataFrame([("hot", o) for o in orders], "k string, o long")


@pytest.mark.parametrize("bits", [20, 6])
def test_asof_join_crosses_buckets(spark, monkeypatch, bits):
    monkeypatch.setattr(ordered, "BUCKET_BITS", bits)
    left = _hot_key(spark, 3, 2000)
    right = _hot_key(spark, 17, 300).select("k", (F.col("o") + 1).alias("r"), (F.col("o") * 2).alias("v"))
    for strict in (True, False):
        rows = asof_join(left, right, ["k"], "o", "r", ["v"], strict=strict).collect()
        orders = [i * 17 for i in range(300)] + [1 << 50]
        want = {r.o: max((2 * o for o in orders if o + 1 < r.o + (not strict)), default=None) for r in rows}
        assert len(rows) == 2001 and {r.o: r.v for r in rows} == want
    assert asof_join(left, right, ["k"], "o", "r", ["v"], how="inner").count() == 2000


@pytest.mark.parametrize("bits", [20, 5])
def test_running_sum_crosses_buckets(spark, monkeypatch, bits):
    monkeypatch.setattr(ordered, "BUCKET_BITS", bits)
    out = running_sum(_hot_key(spark, 7, 1000), ["k"], "o", F.lit(1), "n")
    assert {r.o: r.n for r in out.collect()} == {**{i * 7: i + 1 for i in range(1000)}, 1 << 50: 1001}
