"""Behaviours of the client library that the jobs keep: tags, null omission, sampling rules and
independence from partitioning."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import functions as F

from relaykit.operators.envelopes import encode_events
from relaykit.operators.tags import merge_tags, tag_snapshots
from relaykit.plans import configs, messages, quality, transactions


def test_release_tag_is_stored_like_any_other(spark):
    rows = [("svc", 1, "environment", "prod"), ("svc", 2, "release", "v2"),
            ("svc", 3, "environment", "staging")]
    updates = spark.createDataFrame(rows, "source_id string, seq long, key string, value string")
    snaps = {r.seq: dict(r.tags) for r in tag_snapshots(updates).collect()}
    assert snaps == {1: {"environment": "prod"}, 2: {"environment": "prod", "release": "v2"},
                     3: {"environment": "staging", "release": "v2"}}


def test_own_tags_win_and_empty_is_null(spark):
    df = spark.createDataFrame(
        [({"a": "g", "b": "g"}, {"b": None, "c": "o"}), (None, {}), ({}, None)],
        "g map<string,string>, o map<string,string>")
    got = [r[0] for r in df.select(merge_tags(F.col("g"), F.col("o"))).collect()]
    assert got == [{"a": "g", "b": None, "c": "o"}, None, None]


def test_absent_fields_are_omitted(spark):
    row = [("svc", 1, "e" * 32, None, "julia", "info", None, [], None, None, "fake", "", "",
            "", None)]
    schema = ("source_id string, seq long, event_id string, timestamp timestamp, "
              "platform string, level string, message string, attachments array<string>, "
              "release string, server_name string, dsn_used string, upstream string, "
              "project_id string, public_key string, tags map<string,string>")
    df = spark.createDataFrame(row, schema).withColumn("timestamp", F.timestamp_seconds(F.lit(0)))
    body = encode_events(df, None).first().body.split("\n")
    event = json.loads(body[2])
    assert event == {"timestamp": "1970-01-01T00:00:00Z", "platform": "julia", "message": {},
                     "level": "info"}


def test_named_sampler_rules(spark, odd):
    plain = {(r.source_id, r.root_span_id): (r.reason, r.kept)
             for r in transactions.sampling_decisions(spark, odd).collect()}
    rules = {"always": F.lit(True), "by_route": F.col("name").isNotNull()}
    samplers, kept = defaultdict(set), set()
    for r in configs.config_history(spark, odd).collect():
        samplers[r.source_id].add(r.sampler)
    for r in transactions.sampling_decisions(spark, odd, samplers=rules).collect():
        reason, without = plain[(r.source_id, r.root_span_id)]
        assert r.reason == reason
        if reason == "sampler":
            assert not without
            kept.add(r.kept)
            assert not r.kept or samplers[r.source_id] & {"always", "by_route"}
        else:
            assert r.kept == without
    assert True in kept


def test_results_ignore_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(messages.message_level_environment_counts(spark, small).collect())
        audit_one = sorted(quality.audit_findings(spark, small).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(messages.message_level_environment_counts(spark, small).collect())
        audit_many = sorted(quality.audit_findings(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
    assert audit_one == audit_many
