"""Finds and collapses stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period, at least two periods long, that no neighbouring word
continues. Its first and second period begin two equal stretches that overlap or touch, and that neither
the word before nor the word after extends: a maximal pair whose distance is at most its length. So the
runs of a text are its maximal pairs under that constraint, and nothing has to be extended.

The pairs come from the tree of LCP intervals over the sorted suffixes, climbed bottom-up. Each interval
lists its suffixes in order of place, with the class of the word to their left. Where two intervals
join, each suffix of the smaller list looks for its neighbours in the larger one; if their classes
differ, the pair is maximal. Neighbours are enough: had a suffix between them the same words ahead, the
period would be a smaller one. Only suffixes whose first words occur again in the text take part.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaykit.llm.text_arrays import NOT_SPACE, Texts, blocks, mix, prefix_hashes, range_hashes

#: Words of the shortest run. Half of them are the least that a pair has in common.
LEAST = 12

Run = tuple[int, int, int]


def suffix_order(words: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The places ``wanted`` in the order of their suffixes, by text and then by words. Ranks over one word
    become ranks over two, four and so on, until all wanted ones differ."""
    count, width = len(words), 1
    _, by_word = np.unique(words, return_inverse=True)
    _, rank = np.unique(rows * count + by_word, return_inverse=True)
    last = np.searchsorted(rows, rows, side="right")
    while len(np.unique(rank[wanted])) < len(wanted):
        ahead = np.arange(count) + width
        inside = ahead < last
        following = np.zeros(count, dtype=np.int64)
        following[inside] = rank[ahead[inside]] + 1
        _, rank = np.unique(rank * (count + 1) + following, return_inverse=True)
        width *= 2
    return wanted[np.argsort(rank[wanted])]


def common_words(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words, ``most`` at most, follow equally from the places ``a`` and ``b``."""
    prefix = prefix_hashes(words)
    low, high = np.zeros(len(a), dtype=np.int64), most.copy()
    for _ in range(int(most.max(initial=0)).bit_length()):
        middle = (low + high + 1) // 2
        same = range_hashes(prefix, a, a + middle) == range_hashes(prefix, b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def maximal_pairs(places: list[int], common: list[int], left: list[int], least: int) -> dict[tuple[int, int], int]:
    """Climbs the tree of LCP intervals over ``places``, the suffixes in order. ``common`` tells how many
    words each shares with the one before, ``left`` the class of the word before each. Returns the
    smallest distance of the pairs that span a stretch, by its first place and length."""
    found: dict[tuple[int, int], int] = {}

    def join(a: list[int], b: list[int], depth: int) -> list[int]:
        small, large = (a, b) if len(a) < len(b) else (b, a)
        cls = left_of
        for place in small:
            at = bisect_left(large, place)
            for other in large[max(at - 1, 0):at + 1]:
                distance = abs(other - place)
                if distance <= depth and distance + depth >= least and cls[other] != cls[place]:
                    span = (min(place, other), distance + depth)
                    found[span] = min(distance, found.get(span, distance))
        for place in small:
            insort(large, place)
        return large

    left_of = dict(zip(places, left))
    open_: list[tuple[int, list[int]]] = []
    current: list[int] = []
    for place, depth in zip([*places, -1], [*common, 0]):
        while open_ and open_[-1][0] >= max(depth, 1):
            above, earlier = open_.pop()
            current = join(earlier, current, above)
        if depth:
            open_.append((depth, current))
        current = [place]
    return found


def find_runs(words: np.ndarray, rows: np.ndarray, least: int = LEAST) -> list[Run]:
    """The runs of all texts of a block: place of the first word, words, and period. ``words`` are hashes, ``rows``
    the ascending texts that they belong to."""
    size = (least + 1) // 2
    at = np.arange(max(len(words) - size + 1, 0))
    at = at[rows[at] == rows[at + size - 1]]
    prefix = prefix_hashes(words)
    grams = mix(range_hashes(prefix, at, at + size) + rows[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(grams)
    again = grams[order[1:]] == grams[order[:-1]]
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:][again]] = twice[order[:-1][again]] = True
    if not twice.any():
        return []

    # Only texts that repeat some words are sorted.
    kept = np.flatnonzero(np.isin(rows, rows[at[twice]]))
    words, rows = words[kept], rows[kept]
    places = suffix_order(words, rows, np.searchsorted(kept, at[twice]))
    end = np.searchsorted(rows, rows[places], side="right")
    common = np.zeros(len(places), dtype=np.int64)
    common[1:] = common_words(words, places[:-1], places[1:], np.where(
        rows[places[:-1]] == rows[places[1:]], np.minimum(end[:-1] - places[:-1], end[1:] - places[1:]), 0))
    common[common < size] = 0
    _, classes = np.unique(words, return_inverse=True)
    first = (places == 0) | (rows[places - 1] != rows[places])
    left = np.where(first, -1, classes[places - 1])
    found = maximal_pairs(places.tolist(), common.tolist(), left.tolist(), least)
    return sorted((int(kept[start]), length, period) for (start, length), period in found.items())


def collapse(text: bytes, runs: list[Run]) -> bytes:
    """The words of a text, without what follows the first period of each run, joined by single spaces."""
    words = text.split()
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in words, by start and period) and ``collapsed``, the
    text with only the first period of each run, for every row of ``docs``. Words are separated by
    white space; a null text has none. Rows are independent: repeated or null ids change nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                texts = Texts(block.column("text"))
                words = texts.words(NOT_SPACE)
                runs: list[list[Run]] = [[] for _ in range(block.num_rows)]
                for start, length, period in find_runs(words.hashes(), words.rows, least):
                    row = words.rows[start]
                    runs[row].append((start - int(words.first[row]), length, period))
                raw, bounds = texts.data.tobytes(), texts.bounds.tolist()
                kept = [collapse(raw[a:b], sorted(r, key=lambda r: (r[0], r[2])))
                        for a, b, r in zip(bounds, bounds[1:], runs)]
                listed = [[dict(zip(("start", "length", "period"), r)) for r in sorted(rs, key=lambda r: (r[0], r[2]))]
                          for rs in runs]
                kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(listed, kind), pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def report(found: DataFrame) -> DataFrame:
    """One row per row of ``periodic_runs``: the number of runs, the longest one (the first of several, then the one
    of smaller period) and checksums of all runs and of the collapsed text."""
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    best = found.withColumn("best", F.when(F.size("runs") > 0, longest))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    length, period = -F.col("best.size"), F.col("best.period")
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        length.alias("length"), period.alias("period"), F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda l: F.concat(l, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
