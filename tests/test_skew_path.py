"""Results do not depend on how the order of a source is cut into buckets.

At sample scale every source fits one bucket. Here tiny buckets cut every source, the hot one above
all, so that state must be carried from bucket to bucket.
"""

from __future__ import annotations

from relaykit.operators import ordered
from relaykit.operators import transactions as tx
from relaykit.operators.envelopes import number_envelopes
from relaykit.plans.chain import Chain


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _map_items(rows):
    return [(s, q, sorted(t.items()) if t else None) for s, q, t in rows]


def _results(chain):
    span_cols = ["source_id", "span_id", "enclosing_span_id", "root_span_id", "trace_id"]
    return {
        "routed": _rows(chain.routed_messages, ["source_id", "seq", "event_id", "config_seq", "release"]),
        "tagged": _map_items(_rows(chain.tagged_messages, ["source_id", "seq", "tags"])),
        "roots": _rows(chain.roots, span_cols),
        "transactions": _rows(tx.transaction_rows(chain.transactions),
                              ["source_id", "root_span_id", "revision", "seq", "event_id"]),
        "feed": _rows(number_envelopes(chain.feed), ["source_id", "position", "event_id", "revision"]),
    }


def test_small_buckets_change_nothing(spark, small, monkeypatch):
    whole = _results(Chain(spark, small))
    monkeypatch.setattr(ordered, "BUCKET_BITS", 6)
    assert _results(Chain(spark, small)) == whole
