"""Quarantines and JSON validity."""

from __future__ import annotations

from pyspark.sql import functions as F
from relaykit.plans import quality
from relaykit.plans.chain import Chain


def test_attachment_quarantine_reasons(spark, odd):
    bad = quality.attachment_quarantine(spark, odd)
    assert set(r.problem for r in bad.collect()) <= {"invalid_json", "line_break"}
    keys = bad.select("source_id", "seq", "idx")
    assert keys.count() == keys.distinct().count()


def test_input_quarantine_rules(spark, odd):
    rows = quality.input_quarantine(spark, odd).collect()
    rules = {"bad_kind", "bad_span_id", "bad_trace_mode", "missing_trace", "bad_lineno",
             "bad_event_id", "bad_status", "no_outcome", "bad_level"}
    assert {r.rule for r in rows} <= rules
    assert len({(r.table, r.ref) for r in rows}) == len(rows)


def test_passing_rows_complement_the_quarantine(spark, odd):
    bad = quality.input_quarantine(spark, odd)
    for name in ("span_marks", "frames", "responses", "logs"):
        passing = quality.passing_rows(spark, odd, name).count()
        total = getattr(Chain(spark, odd).t, name).count()
        assert passing + bad.where(F.col("table") == name).count() == total
