"""The transaction stream's state: a clock far ahead, late spans and named samplers.

The marks are made up for the test.
"""

import datetime as dt

import pandas as pd

from relaykit.streaming.transactions import make_state_function


class State:
    """Stands in for the state of one transaction."""

    def __init__(self):
        self.value, self.hasTimedOut, self.watermark, self.timeout = None, False, 0, None

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, at):
        assert at > self.watermark
        self.timeout = at


def mark(seq, kind, span, rate=1.0, sampler=None, rule=False):
    return dict(source_id="s", root_span_id="r", seq=seq, ts=pd.Timestamp(dt.datetime(2026, 2, 3), tz="UTC"), kind=kind,
                span_id=span, name="n", trace_mode=None, trace_id="t", parent_span_id=None, op=None, description=None,
                tags=None, configured=True, rate=rate, sampler=sampler, rule=rule)


def feed(state, *marks, update=make_state_function()):
    return [row for out in update(("s", "r"), iter([pd.DataFrame(list(marks))]), state) for row in out.to_dict("records")]


def test_a_watermark_far_ahead_is_survived():
    state = State()
    state.watermark = 4_000_000_000_000
    assert len(feed(state, mark(1, "start", "r"), mark(2, "finish", "r"))) == 1
    assert state.timeout == state.watermark + 1


def test_a_late_child_can_lower_the_revision_but_not_the_emission():
    state = State()
    first = feed(state, mark(10, "start", "r"), mark(20, "finish", "r"), mark(50, "start", "c"), mark(60, "finish", "c"))
    then = feed(state, mark(15, "start", "d"), mark(55, "finish", "d"))
    assert [(r["revision"], r["emission"]) for r in first + then] == [(2, 0), (1, 1)]


def test_named_samplers_decide():
    for rule in (True, False):
        out = feed(State(), mark(1, "start", "r", None, "mine", rule), mark(2, "finish", "r"))
        assert [r["sampler"] for r in out] == ["mine"] * rule


def test_transactions_of_a_group_are_kept_apart():
    """One call serves all transactions of a group, and only those that are due expire."""
    def of(root, at, *marks):
        return [{**m, "root_span_id": root, "ts": m["ts"] + pd.Timedelta(at)} for m in marks]

    state, update = State(), make_state_function(timeout_ms=60_000)
    first = of("a", "0s", mark(1, "start", "a")) + of("b", "0s", mark(2, "start", "b"), mark(3, "finish", "b")) \
        + of("c", "1h", mark(4, "start", "c"))
    assert [(r["root_span_id"], r["expired"]) for r in feed(state, *first, update=update)] == [("b", False)]
    state.watermark, state.hasTimedOut = state.timeout + 1, True
    assert [(r["root_span_id"], r["expired"]) for r in feed(state, update=update)] == [("a", True)]
    state.hasTimedOut = False
    last = feed(state, *of("c", "1h", mark(5, "finish", "c")), update=update)
    assert [(r["root_span_id"], r["revision"]) for r in last] == [("c", 1)]
