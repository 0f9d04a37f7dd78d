"""Repairs against a search through all edits. All chat turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from relaykit.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def plain_audit(turns):
    """Cheapest and then first audit over all ways to edit ``(initial, fault)``, by exhaustive search."""
    best = {(0, ""): (0, "", [])}  # (turns used, last role): cost, audit, roles
    queue = [(0, "", 0, "", ())]
    found = []
    limit = 2 * len(turns)
    while queue:
        at, said, cost, audit, roles = queue.pop()
        if cost > limit:
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", said):
            found.append((cost, audit, roles))
        if not re.fullmatch("s?(ua)*u?", said):
            continue
        for role in "ua":
            queue.append((at, said + role, cost + 5, audit + "I", (*roles, role + ":")))
        if at < len(turns):
            initial, fault = turns[at]
            queue.append((at + 1, said, cost + 2, audit + "D", roles))
            if fault not in ("blank", "duplicate"):
                more = cost + 5 * (fault == "truncated")
                queue.append((at + 1, said + initial, more, audit + "K", (*roles, f"{initial}:{at}")))
                for role in "ua":
                    queue.append((at + 1, said + role, more + 1, audit + "R", (*roles, f"{role}:{at}")))
    return min(found)


def test_every_short_conversation_gets_the_cheapest_first_audit():
    faults = ("", "truncated", "blank")
    for length in range(4):
        for turns in itertools.product(itertools.product("suao", faults), repeat=length):
            kinds = "".join("-" if f == "blank" else r.upper() if f else r for r, f in turns)
            cost, audit, roles = plain_audit(turns)
            edits, price, rows, names = c.edit(kinds)
            assert (price, edits) == (cost, audit), turns
            said = [f"{(n or turns[r - 1][0])[0]}:{r - 1 if r else ''}" for r, n in zip(rows, names)]
            assert tuple(said) == roles


def test_longer_conversations():
    rng = random.Random(3)
    for _ in range(60):
        turns = [(rng.choice("suuaaao"), rng.choice(["", "", "", "truncated", "duplicate"])) for _ in range(6)]
        kinds = "".join("-" if f == "duplicate" else r.upper() if f else r for r, f in turns)
        assert c.edit(kinds)[:2] == plain_audit(turns)[:2][::-1]


def plain_report(rows):
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    seen, turns = set(), []
    for _, _, role, text in rows:
        body = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = ("blank" if not body else "duplicate" if (role, text) in seen
                 else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
        turns.append((role[:1] or " ", fault))
    kinds = "".join("-" if f in ("blank", "duplicate") else (r if r in "sua" else "o").upper() if f
                    else r if r in "sua" else "o" for r, f in turns)
    audit, cost, at, names = c.edit(kinds)
    lines = [f"{n or rows[a - 1][2]}:{rows[a - 1][3] if a else ''}" for a, n in zip(at, names)]
    numbers = [t for known, t, _, _ in rows if known]
    initials = "".join(r for r, _ in turns)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[sum(f == k for _, f in turns) for k in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("span", [c.SEGMENT, 3])
def test_reports_equal_a_plain_version(spark, span):
    rng = random.Random(5)
    texts = ["Hello there.", "How so?", "It goes on", "", " \n\t", None, "É!", "Well then. \v", "x" * 50_000 + "."]
    rows = []
    for conv in range(40):
        for turn in range(rng.randrange(1, 14)):
            for _ in range(rng.choice([1, 1, 1, 2])):
                role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool", ""])
                rows.append((conv, rng.choice([turn, turn, turn, None]), role, rng.choice(texts), "x"))
    rows += [(50, None, "user", "Hi!", "x"), (50, None, "user", "Hi!", "x"), (None, 1, "user", "Hi!", "x")]
    got = c.report(c.repair(spark.createDataFrame(rows, SCHEMA).repartition(3), span)).collect()
    want = {}
    for conv, turn, role, text, _ in rows:
        want.setdefault(conv, []).append((turn, role, text))
    assert {r.conv_id: tuple(r)[1:] for r in got} == {k: plain_report(v) for k, v in want.items()}


def test_long_conversation_in_segments_and_no_turns(spark):
    turns = spark.range(5000).selectExpr("1L conv_id", "id turn", "if(id % 7 < 3, 'user', 'assistant') role",
                                         "concat('Turn ', id, '.') text", "'x' extra")
    whole, cut = (c.report(c.repair(turns, span)).collect() for span in (10_000, 100))
    assert whole == cut and len(whole[0].audit) >= 5000
    assert c.report(c.repair(turns.limit(0))).collect() == []
