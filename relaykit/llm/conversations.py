"""Repairs the structure of conversations: turns that are missing, blank, repeated, cut off or said
by the wrong role.

A repaired conversation is empty, or an optional system turn followed by user and assistant turns in
alternation. Turns are kept, given another role, deleted or inserted at least cost. What matters of the
past is one of four states: nothing said yet, or the role that spoke last. Costs from the beginning and
costs to the end meet in the middle of a conversation, the best state to cross there is chosen, and
each half is solved alone, so no table over all turns is kept. Among equally cheap repairs the one
whose audit, the initials of its edits in order, comes first in ASCII order is taken. Long
conversations are cut into segments that different tasks solve; the crossings between them are found
from the costs of each segment.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits, and what a turn without its end adds unless it is deleted.
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turn numbers of one segment.
SEGMENT = 256

NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state after a role speaks, by the state before.
_AFTER = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Inserted turns that complete a conversation in each state.
_CLOSING = ("", "II", "I", "")
_NEVER = 1 << 60


def _insert(state: int) -> int:
    return ASSISTANT if state == USER else USER


@lru_cache(None)
def _edges(kind: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest edits, insertions first, that take one turn from a state to another. The kind of a turn is the
    initial of its role (``o`` for others), in upper case if it is truncated, or ``-`` if it must go."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    extra = TRUNCATED if kind.isupper() else 0
    for start in STATES:
        state = start
        for inserted in range(3):
            options = [(DELETE, "D", state)]
            if kind != "-":
                options += [(extra, "K", after[state]) for role, after in _AFTER.items()
                            if role == kind.lower() and state in after]
                options.append((extra + RENAME, "R", _insert(state)))
            for cost, edit, end in options:
                edge = (cost + INSERT * inserted, "I" * inserted + edit)
                found[start, end] = min(edge, found.get((start, end), edge))
            state = _insert(state)
    return found


def forward(kinds: str, start: int) -> list[tuple[int, int]]:
    """Per state after the turns: the least cost from ``start``, and the place of its audit among those
    of all states. An audit ends with the edit of a turn, so none is the beginning of another."""
    best = [(0, 0) if s == start else (_NEVER, 0) for s in STATES]
    for kind in kinds:
        reached: list = [None] * 4
        for (a, b), (cost, edits) in _edges(kind).items():
            if best[a][0] < _NEVER:
                way = (best[a][0] + cost, best[a][1], edits)
                if reached[b] is None or way < reached[b]:
                    reached[b] = way
        order = sorted({way[1:] for way in reached if way})
        best = [(way[0], order.index(way[1:])) if way else (_NEVER, 0) for way in reached]
    return best


def backward(kinds: str, end: int | None) -> list[int]:
    """Per state before the turns: the least cost to reach ``end``, or to complete the conversation."""
    best = [INSERT * len(c) for c in _CLOSING] if end is None else [0 if s == end else _NEVER for s in STATES]
    for kind in reversed(kinds):
        edges = _edges(kind)
        best = [min(edges[a, b][0] + best[b] for b in STATES if (a, b) in edges) for a in STATES]
    return best


def crossing(before: list[tuple[int, int]], after: list[int]) -> int:
    """The state in which the cheapest way crosses, the one with the first audit if there are several."""
    return min(STATES, key=lambda s: (before[s][0] + after[s], before[s][1]))


@lru_cache(1 << 16)
def audit(kinds: str, start: int = NOTHING, end: int | None = None) -> str:
    """Initials of the cheapest edits: Keep, Rerole, Delete and Insert."""
    if not kinds:
        return _CLOSING[start] if end is None else ""
    if len(kinds) == 1:
        ways = [(cost, edits) if end is not None else (cost + INSERT * len(_CLOSING[b]), edits + _CLOSING[b])
                for (a, b), (cost, edits) in _edges(kinds).items() if a == start and end in (None, b)]
        return min(ways)[1]
    half = len(kinds) // 2
    middle = crossing(forward(kinds[:half], start), backward(kinds[half:], end))
    return audit(kinds[:half], start, middle) + audit(kinds[half:], middle, end)


@lru_cache(1 << 16)
def edit(kinds: str, start: int = NOTHING, end: int | None = None) -> tuple[str, int, list[int], list[str | None]]:
    """Carries out the audit: its text, its cost, and for each turn of the result the number of the turn that
    it was (from 1, 0 for an inserted one) and its new role (none if it keeps its own)."""
    edits, state, row, cost, rows, roles = audit(kinds, start, end), start, 0, 0, [], []
    for e in edits:
        row += e != "I"
        if e == "D":
            cost += DELETE
            continue
        kind = kinds[row - 1]
        cost += {"K": 0, "R": RENAME, "I": INSERT}[e] + (TRUNCATED if e != "I" and kind.isupper() else 0)
        state = _AFTER[kind.lower()][state] if e == "K" else _insert(state)
        rows.append(0 if e == "I" else row)
        roles.append(None if e == "K" else _ROLE[state])
    return edits, cost, rows, roles


def _edited(kinds: pd.Series, start: pd.Series, end: pd.Series) -> pd.DataFrame:
    ways = [edit(k, int(a), None if b < 0 else int(b)) for k, a, b in zip(kinds, start, end)]
    return pd.DataFrame(ways, columns=["audit", "cost", "rows", "roles"])


def _costs(kinds: pd.Series) -> pd.Series:
    """Costs and places of the audits from each state to each other, one after the other."""
    return kinds.map(lru_cache(1 << 12)(
        lambda k: [number for start in STATES for way in forward(k, start) for number in way]))


def _crossings(segments: pd.Series) -> pd.Series:
    """The states at the beginning of each segment of a conversation, from the costs of its segments."""
    def states(costs: list) -> list[int]:
        tables = [[[tuple(c[8 * a + 2 * b:8 * a + 2 * b + 2]) for b in STATES] for a in STATES] for c in costs]
        after = [backward("", None)]
        for table in reversed(tables):
            after.append([min(table[a][b][0] + after[-1][b] for b in STATES) for a in STATES])
        found = [NOTHING]
        for table, rest in zip(tables, after[-2::-1]):
            found.append(crossing(table[found[-1]], rest))
        return found[:-1]
    return segments.map(states)


def find_faults(turns: DataFrame) -> DataFrame:
    """Adds ``fault``, the first that applies: ``blank`` (white space only), ``duplicate`` (role and text occur
    earlier in the conversation) or ``truncated`` (doesn't end with ``.``, ``!`` or ``?``). A missing role
    or text counts as one space."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("text", "role"))
    turns = turns.select("conv_id", "turn", role, text)
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    return turns.withColumn("fault", F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
                            .when(earlier, "duplicate")
                            .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def _kind(turn: Column) -> Column:
    initial = F.substring(turn["role"], 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (F.when(turn["fault"].isin("blank", "duplicate"), "-")
            .when(turn["fault"] == "truncated", F.upper(known)).otherwise(known))


def repair(turns: DataFrame, span: int = SEGMENT) -> DataFrame:
    """Repairs every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per segment of a conversation: ``conv_id``, ``segment`` (ascending, null first),
    ``turns`` (the turns given, with their faults, by turn, role and text), ``audit``, ``cost`` and
    ``repaired`` (``role`` and ``text`` of each turn of the result). Turns without a number come first.
    """
    edited_as = F.pandas_udf(_edited, "audit string, cost long, rows array<int>, roles array<string>")
    costs, crossings = F.pandas_udf(_costs, "array<long>"), F.pandas_udf(_crossings, "array<int>")
    found = find_faults(turns)
    segments = (found.groupBy("conv_id", F.floor(F.col("turn") / span).alias("segment"))
                .agg(F.sort_array(F.collect_list(F.struct(
                    "turn", "role", "text", F.coalesce("fault", F.lit("")).alias("fault")))).alias("turns"))
                .withColumn("kinds", F.array_join(F.transform("turns", _kind), "")))
    # Conversations of several segments: the states at both ends of each one.
    several = found.groupBy("conv_id").agg(
        F.min(F.floor(F.col("turn") / span)).alias("low"), F.max(F.floor(F.col("turn") / span)).alias("high"),
        F.max(F.col("turn").isNull()).alias("missing")).where(
        "low < high or (missing and low is not null)").select(F.col("conv_id").alias("of"))
    ways = (segments.join(several, F.col("conv_id").eqNullSafe(F.col("of")), "left_semi").select("conv_id", "segment", costs("kinds").alias("costs"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("segment", "costs"))).alias("s"))
            .withColumn("states", crossings(F.transform("s", lambda s: s["costs"])))
            .select("conv_id", F.posexplode("s.segment").alias("i", "segment"), "states")
            .select(F.col("conv_id").alias("of"), F.col("segment").alias("part"), F.get("states", "i").alias("start"),
                    F.coalesce(F.get("states", F.col("i") + 1), F.lit(-1)).alias("end")))
    edited = (segments.join(ways, F.col("conv_id").eqNullSafe(F.col("of"))
                            & F.col("segment").eqNullSafe(F.col("part")), "left")
              .withColumn("e", edited_as("kinds", F.coalesce("start", F.lit(NOTHING)), F.coalesce("end", F.lit(-1)))))
    result = F.transform(F.arrays_zip(F.col("e.rows").alias("row"), F.col("e.roles").alias("role")), lambda r: F.struct(
        F.coalesce(r["role"], F.get("turns", r["row"] - 1)["role"]).alias("role"),
        F.coalesce(F.get("turns", r["row"] - 1)["text"], F.lit("")).alias("text")))
    return edited.select("conv_id", "segment", "turns", "e.audit", "e.cost", result.alias("repaired"))


def report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``: numbers missing between its first and last turn (``gaps``), faults by
    kind, neighbouring turns of roles that can't follow each other (``illegal``), ``cost``, ``audit`` and
    ``repaired_sha256``, over the result as lines ``role:text``."""
    count = lambda fault: F.size(F.filter("turns", lambda t: t["fault"] == fault)).cast("long").alias(fault)
    numbers = F.array_compact(F.transform("turns", lambda t: t["turn"]))
    # A role without initial counts as a space.
    initials = F.array_join(F.transform("turns", lambda t: F.rpad(t["role"], 1, " ")), "")
    parts = repaired.select(
        "conv_id", "segment", "cost", "audit", *map(count, ("blank", "duplicate", "truncated")),
        F.array_min(numbers).alias("low"), F.array_max(numbers).alias("high"),
        F.size(F.array_distinct(numbers)).alias("different"), initials.alias("initials"),
        F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])).alias("lines"))
    whole = parts.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("different"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "cost")],
        F.sort_array(F.collect_list(F.struct("segment", "audit", "initials", "lines"))).alias("p"))
    joined = F.array_join("p.initials", "")
    # Each allowed pair is one neighbourhood; the rest of the pairs are illegal.
    allowed = F.regexp_count(joined, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    return whole.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated",
        (F.greatest(F.length(joined) - 1, F.lit(0)) - allowed).cast("long").alias("illegal"), "cost",
        F.array_join("p.audit", "").alias("audit"),
        F.sha2(F.array_join(F.flatten("p.lines"), "\n"), 256).alias("repaired_sha256"))
