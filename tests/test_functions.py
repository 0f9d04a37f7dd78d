"""Destination parsing, config statuses, levels, ids and time formatting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from relaykit.functions import dsn_parts, dsn_valid, envelope_time, event_id, normalised_level
from relaykit.operators.configs import validate_configs
from relaykit.sources.schemas import CONFIG_LOG

# Destination strings, made up for the test: (text, valid, upstream, project_id, public_key).
DSNS = [
    ("fake", True, "", "", ""),
    ("https://host.example.io/1", False, None, None, None),            # no key
    ("https://abc123@o1.ingest.example.io/42", True, "https://o1.ingest.example.io", "42", "abc123"),
    ("https://abc@my-host.io/42", False, None, None, None),            # hyphenated host
    ("https://abc:secret@host.io/42", False, None, None, None),        # key:secret pair
    ("https://abc@host.io:9000/prefix/42", True, "https://host.io:9000", "prefix", "abc"),
    ("see https://k@h.io/7 for details", True, "https://h.io", "7", "k"),
    ("HTTPS://K@H.IO/7", True, "HTTPS://H.IO", "7", "K"),
    ("", False, None, None, None),
]


def test_dsn_parts(spark):
    df = spark.createDataFrame([(d[0],) for d in DSNS], "dsn string")
    parts = dsn_parts(F.col("dsn"))
    got = {r.dsn: (r.valid, r.upstream, r.project_id, r.public_key) for r in df.select(
        "dsn", dsn_valid(F.col("dsn")).alias("valid"), parts["upstream"].alias("upstream"),
        parts["project_id"].alias("project_id"), parts["public_key"].alias("public_key")).collect()}
    for text, *want in DSNS:
        assert got[text] == tuple(want), text


def test_config_status_rules_in_order(spark):
    rows = [
        ("s", 1, None, None, None, None, None, None),                 # no destination at all
        ("s", 2, None, "https://k@h.io/1", "r", None, 0.5, None),     # environment fallback
        ("s", 3, "", "https://k@h.io/1", None, None, None, None),     # empty is not null
        ("s", 4, "https://k@h.io/1", None, None, None, 0.5, "mine"),  # both rate and sampler
        ("s", 5, "https://k@h.io/1", None, None, None, 1.5, None),
        ("s", 6, "https://k@h.io/1", None, None, None, float("nan"), None),
        ("s", 7, "fake", None, None, None, 0.0, None),
        ("s", 8, "bad", None, None, None, 7.0, "x"),                  # bad_dsn wins
    ]
    df = validate_configs(spark.createDataFrame(rows, CONFIG_LOG))
    got = {r.seq: r.status for r in df.collect()}
    assert got == {1: "no_dsn", 2: "ok", 3: "bad_dsn", 4: "sampler_conflict", 5: "bad_rate",
                   6: "bad_rate", 7: "ok", 8: "bad_dsn"}
    ok = {r.seq: (r.upstream, r.project_id) for r in df.where("status = 'ok'").collect()}
    assert ok == {2: ("https://h.io", "1"), 7: ("", "")}


@pytest.mark.parametrize("log_level, level_text, want", [
    (None, None, "info"), ("Warn", None, "warning"), ("Error", None, "error"),
    ("Debug", "Warn", "Warn"), (None, " info ", " info "), ("Info", "CRITICAL", "CRITICAL"),
])
def test_levels(spark, log_level, level_text, want):
    df = spark.createDataFrame([(log_level, level_text)], "a string, b string")
    assert df.select(normalised_level(F.col("a"), F.col("b"))).first()[0] == want


def test_event_id_is_32_hex(spark):
    r = spark.createDataFrame([("svc-1", 12)], "s string, q long").select(
        event_id(F.col("s"), F.col("q")).alias("id")).first()
    import hashlib
    assert r.id == hashlib.md5(b"event:svc-1:12").hexdigest()
    assert len(r.id) == 32


def test_envelope_time(spark):
    rows = [(dt.datetime(2026, 2, 3, 4, 5, 6),), (dt.datetime(2026, 2, 3, 4, 5, 6, 789000),)]
    got = [r[0] for r in spark.createDataFrame(rows, "t timestamp")
           .select(envelope_time(F.col("t"))).collect()]
    assert got == ["2026-02-03T04:05:06Z", "2026-02-03T04:05:06.789Z"]
