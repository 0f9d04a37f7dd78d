"""Joins in order cut only keys that are too large for one task, and rows are shuffled once per key they meet on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relaykit.operators import ordered, trees
from relaykit.operators.events import attach_payloads, capture_messages, scrubbed_frames
from relaykit.operators.delivery import reconcile_deliveries
from relaykit.operators.ordered import UNCUT, asof_join, asof_join_many, bucket_width, fitting_bits, large_keys, previous_row, running_sum
from relaykit.operators.spans import pair_spans
from relaykit.plans.chain import Chain
from relaykit.sources.tables import Tables, dedupe


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _rows(spark, count):
    """A key whose order values lie far apart, and a small one."""
    return spark.range(count).select(F.lit("large").alias("k"), F.shiftleft("id", 33).alias("o")).union(
        spark.range(3).select(F.lit("small"), "id"))


def test_small_keys_are_not_cut(spark):
    rows = _rows(spark, 500)
    bits = fitting_bits(rows, "k", "o")
    assert bits == UNCUT
    with bucket_width(bits):
        joined = asof_join(rows, rows.select("k", F.col("o").alias("r")), ["k"], "o", "r", ["r"])
    assert _shuffles(joined) == 1
    assert {r.o: r.r for r in joined.where("k = 'large'").collect()} == {i << 33: (i - 1) << 33 if i else None for i in range(500)}


def test_buckets_of_large_keys_hold_many_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "BUCKET_BITS", 5)
    rows = _rows(spark, 500)
    bits = fitting_bits(rows, "k", "o")
    sizes = [r["count"] for r in rows.where("k = 'large'").groupBy(F.shiftright("o", bits)).count().collect()]
    assert 16 <= max(sizes) <= 64
    with bucket_width(bits):
        joined = asof_join(rows, rows.select("k", F.col("o").alias("r")), ["k"], "o", "r", ["r"])
        assert {r.o: r.r for r in joined.where("k = 'large'").collect()} == {
            i << 33: (i - 1) << 33 if i else None for i in range(500)}


def test_only_large_keys_are_cut(spark, monkeypatch):
    monkeypatch.setattr(ordered, "BUCKET_BITS", 5)
    rows = _rows(spark, 500).union(spark.createDataFrame([("small", None), ("large", None)], "k string, o long"))

    def results():
        return [sorted(map(str, df.collect())) for df in (
            asof_join(rows, rows.select("k", F.col("o").alias("r")), ["k"], "o", "r", ["r"]),
            previous_row(rows, ["k"], "o", {"o": "before"}), running_sum(rows.where("o is not null"), ["k"], "o", F.lit(1), "n"))]

    with bucket_width(UNCUT):
        whole = results()
    large = large_keys(rows, "k")
    assert large == ["large"]
    with bucket_width(fitting_bits(rows, "k", "o", large), "k", large):
        assert results() == whole
        buckets = rows.withColumn("__o", F.col("o")).select("k", ordered._bucket(["k"]).alias("b")).where("b is not null").distinct()
        assert {r.k: r["count"] > 1 for r in buckets.groupBy("k").count().collect()} == {"large": True, "small": False}


def test_rows_meet_after_one_shuffle_each(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = Tables(spark, small)
        assert _shuffles(attach_payloads(capture_messages(t.logs), t.attachments)) == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert _shuffles(scrubbed_frames(t.frames)) == 1


def test_marks_are_paired_after_one_shuffle(spark, small):
    assert _shuffles(pair_spans(Tables(spark, small).span_marks)) == 1


def test_copies_are_collapsed_in_order(spark):
    rows = spark.createDataFrame([("k", 1), ("k", 5), ("k", 5), ("k", 9), ("k", 5)], "k string, o long")
    dims = [(rows.where("o = 1").distinct().withColumnRenamed("o", "r"), "r", ["r"], True)]
    for bits in (UNCUT, 2):
        with bucket_width(bits):
            assert sorted(map(tuple, asof_join_many(rows, dims, ["k"], "o", copies=True).collect()), key=str) == [
                ("k", 1, None), ("k", 5, 1), ("k", 9, 1)]


def test_messages_are_shuffled_once(spark, small):
    """The other shuffles are those of the attachments and the settings."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _shuffles(Chain(spark, small).whole_messages) == 3
        sent = spark.createDataFrame([("a", 1, 7)], "event_id string, revision int, bytes long")
        answers = spark.createDataFrame([("a", 1, 200, None)], "event_id string, revision int, status int, error string")
        ledger = reconcile_deliveries(sent, answers)
        assert _shuffles(ledger) == 2 and ledger.first() == ("a", 1, "delivered", 200, None, 7)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_small_parts_of_a_large_source_stay_whole(spark, small, monkeypatch):
    monkeypatch.setattr(ordered, "BUCKET_BITS", 5)
    chain = Chain(spark, small)
    marks = chain.t.raw("span_marks")
    with chain.buckets_within(marks, ["source_id", "seq"]):
        assert chain.large_sources and ordered._bits() == UNCUT
    with chain.buckets_within(marks, ["source_id"]):
        assert ordered._bits() < UNCUT


def test_links_of_small_keys_are_followed_in_one_task(spark, monkeypatch):
    links = spark.range(300).selectExpr("'small' k", "id", "nullif(id, 0) - 1 up", "id = 0 stop").union(
        spark.range(40).selectExpr("'large'", "id", "nullif(id, 0) - 1", "id = 0"))

    def tops(rows):
        return sorted(map(tuple, trees.climb(rows, ["k"], "id", "up", "stop", value="k").collect()))

    rounds, jump = [], trees._jump
    monkeypatch.setattr(trees, "_jump", lambda *args: rounds.append(1) or jump(*args))
    in_rounds, before = tops(links), len(rounds)
    assert before and in_rounds == [("large", i, 0, i, "large") for i in range(40)] + [("small", i, 0, i, "small") for i in range(300)]
    with bucket_width(UNCUT, "k", []):
        assert tops(links) == in_rounds and len(rounds) == before
    with bucket_width(5, "k", ["large"]):
        assert tops(links) == in_rounds and len(rounds) > before
    cycle = spark.createDataFrame([("small", 1, 2, False), ("small", 2, 1, False)], links.schema)
    with bucket_width(UNCUT, "k", []), pytest.raises(trees.PointerCycleError):
        tops(cycle)


def test_copies_are_dropped_without_an_aggregate_of_wide_rows(spark):
    rows = spark.createDataFrame([("a", 1, 0, "x"), ("a", 1, 0, "x"), ("a", 1, 1, "y"), ("b", 1, 0, "z")],
                                 "source_id string, seq long, idx int, json string")
    kept = dedupe(rows, "attachments")
    assert sorted(map(tuple, kept.collect())) == [("a", 1, 0, "x"), ("a", 1, 1, "y"), ("b", 1, 0, "z")]
    assert "Aggregate" not in kept._jdf.queryExecution().executedPlan().toString()
