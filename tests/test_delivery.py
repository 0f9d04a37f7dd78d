"""Requests, the ledger and the delivery reports on envelopes and responses made up for the test."""

import datetime as dt

import pytest

from relaykit.operators.delivery import build_outbox, has_request, reconcile_deliveries
from relaykit.plans import delivery
from relaykit.plans.chain import Chain

DAY = dt.datetime(2026, 2, 3, 10, 0, 0)
#: event id, source, destination, body size, and the response (status, error), None for no response.
CASES = [
    ("e1", "a", "https://k@h.io/7", 10, (200, None)),
    ("e2", "a", "https://k@h.io/7", 20, (201, None)),
    ("e3", "a", "https://k@h.io/7", 30, (429, None)),
    ("e4", "b", "https://k@h.io/7", 40, (413, "too large")),
    ("e5", "b", "https://k@h.io/7", 50, (None, "reset")),
    ("e6", "b", "https://k@h.io/7", 60, None),
    ("e7", "b", "fake", 70, (200, None)),
]


@pytest.fixture
def chain(spark, monkeypatch):
    rows = [(s, i, e, 1, "event", DAY, d, "https://h.io" if d != "fake" else "", "7" if d != "fake" else "", "k",
             "x" * n, n) for i, (e, s, d, n, _) in enumerate(CASES)]
    feed = spark.createDataFrame(rows, "source_id string, seq long, event_id string, revision int, kind string, "
                                       "sent_at timestamp, dsn_used string, upstream string, project_id string, "
                                       "public_key string, body string, body_bytes long")
    responses = spark.createDataFrame([(e, 1, *r) for e, *_, r in CASES if r] + [("lost", 1, 200, None)],
                                      "event_id string, revision int, status int, error string")
    made = Chain.__new__(Chain)
    made.__dict__.update(feed=feed, requests=feed.where(has_request()).select("event_id", "revision"), t=type("T", (), {"responses": responses}))
    monkeypatch.setattr(delivery, "Chain", lambda spark, base: made)
    return made


def test_outbox_has_one_request_per_real_destination(chain):
    rows = build_outbox(chain.feed, "me/1").orderBy("event_id").collect()
    assert [r.event_id for r in rows] == ["e1", "e2", "e3", "e4", "e5", "e6"]
    first = rows[0].asDict()
    assert first == {"event_id": "e1", "revision": 1, "url": "https://h.io/api/7/envelope/", "user_agent": "me/1",
                     "content_encoding": "gzip", "protocol_version": 7, "auth_timestamp": "2026-02-03T10:00:00Z",
                     "public_key": "k", "payload": "x" * 10 + "\n"}


def test_only_status_200_counts_as_delivered(spark, chain):
    want = {"e1": "delivered", "e2": "failed", "e3": "failed", "e4": "failed", "e5": "failed", "e6": "pending"}
    assert {r.event_id: r.status for r in delivery.delivery_status(spark, "").collect()} == want
    ledger = reconcile_deliveries(build_outbox(chain.feed), chain.t.responses)
    assert {r.event_id: r.status for r in ledger.collect()} == want


def test_reports(spark, chain):
    [day] = delivery.delivery_summary(spark, "").collect()
    assert (day.delivered, day.failed, day.pending, day.bytes) == (1, 4, 1, 216)
    assert day.success_rate == pytest.approx(1 / 6)
    assert {r.event_id for r in delivery.orphan_responses(spark, "").collect()} == {"e7", "lost"}
    resend = {r.event_id: (r.reason, r.payload_bytes) for r in delivery.undelivered_payloads(spark, "").collect()}
    assert resend == {"e2": ("http_201", 21), "e3": ("http_429", 31), "e4": ("http_413", 41), "e5": ("transport", 51),
                      "e6": ("no_response", 61)}
    throttled = {r.source_id: (r.throttled, r.too_large, r.requests) for r in delivery.throttled_sources(spark, "").collect()}
    assert throttled == {"a": (1, 0, 3), "b": (0, 1, 3)}
