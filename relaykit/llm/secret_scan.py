"""Secrets in texts: known forms, and strings too random to be written by hand.

Known forms are found by fixed patterns. For the rest, every long run of letters, digits and the signs
of base 64 is weighed in bits: how much likelier it is as random symbols of an encoding than as
ordinary writing. Ordinary writing is a model of names and words, whose letter pairs are those of
English and of the short words of the same texts. A run is split at its signs, so a key inside a
path is weighed without the path. What weighs enough must also pass a battery of tests for random
symbols of its encoding: an even use of the alphabet, as many runs as chance gives, and neighbours that
don't depend on each other. Ordinary writing gains ``b`` bits with a probability of two to the
power of minus ``b`` at most, which gives p-values, and a false-discovery procedure over the candidates
of each class of length decides which ones are reported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaykit.llm.text_arrays import LOWER, Texts, blocks
from relaykit.session import materialise

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: One of these is in every text that ASSIGN can match, in lower case.
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

#: Encodings of one string without signs, from the fewest symbols to the most.
DIGITS, UPPER, SMALL = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = [DIGITS + "abcdef", DIGITS + "ABCDEF", SMALL, UPPER, UPPER + "234567", DIGITS + SMALL, DIGITS + UPPER]
SIGNS = "+/-_"

#: Classes of length; a string belongs to the last one that it reaches.
LENGTHS = (20, 32, 48, 64)
#: Bits of evidence that are told apart; more count as the most.
STEPS = 64
#: Share of reported random strings that may be ordinary writing.
FALSE_DISCOVERIES = 0.05
#: Chance of each test of the battery below which a string isn't random: one key in 200 or so is lost by all three.
LEAST_CHANCE = 0.002
#: Evidence lost since its peak that ends a candidate.
DROP = 10

#: Bits that each letter costs in English at the start of a word (first row) and after a to z.
ENGLISH = """
35454477397555459543665789 95469879597343969332669869 49682999539399479569399939
39693994595399399582499999 56951999299699499947499969 58436579799553956334967469
49994599299599299495399979 59892954399473799445399999 39991999399989399697999999
66465469998552379633969897 79790999999999799999599999 59991969399896949649596999
39952599399399399945488949 35991999599959439967599999 49333839599676499942679979
84548489797542659254465999 39962998599399449373799959 99999999999999999999099999
38752859399955479545598959 69592995399699559932499969 49893992399789499445598959
45573869499343849433999999 19991999399989599999999999 39994992199796399559999999
49293999499999729973999789 98796999499773519933984999 39991699399999699979999959
""".split()
#: How often names go from a small letter, capital, digit or sign (rows) to each of them.
TURNS = [[0.84, 0.08, 0.04, 0.04], [0.40, 0.50, 0.05, 0.05], [0.10, 0.10, 0.70, 0.10], [0.50, 0.25, 0.20, 0.05]]

_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
_TOKEN = np.isin(np.arange(256), list((DIGITS + UPPER + SMALL + SIGNS).encode()))
_SIGN = np.isin(np.arange(256), list(SIGNS.encode()))
_LETTER = np.isin(np.arange(256), list((UPPER + SMALL).encode()))
_CAPITAL = np.isin(np.arange(256), list(UPPER.encode()))
#: Bit ``i`` tells whether a byte is in encoding ``i``.
_ENCODED = sum(np.isin(np.arange(256), list(e.encode())).astype(np.int64) << i for i, e in enumerate(ENCODINGS))


def letter_pairs(texts: Texts) -> np.ndarray:
    """How often each letter stands at the start of a word and after each other letter, as in
    ``ENGLISH``, in words that are too short to be candidates."""
    data = texts.data
    runs = texts.words(_TOKEN)
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    short = runs.ends - runs.starts < LENGTHS[0]
    edges[runs.starts[short]] += 1
    edges[runs.ends[short]] -= 1
    counted = (np.cumsum(edges[:-1]) > 0) & _LETTER[data]
    before = np.zeros(len(data), dtype=np.int64)
    inside = counted[1:] & counted[:-1] & ~(_CAPITAL[data[1:]] & ~_CAPITAL[data[:-1]])
    before[1:] = np.where(inside, LOWER[data[:-1]].astype(np.int64) - ord("a") + 1, 0)
    at = np.flatnonzero(counted)
    return np.bincount(before[at] * 26 + LOWER[data[at]] - ord("a"), minlength=27 * 26)


def writing_costs(pairs: np.ndarray) -> np.ndarray:
    """Bits that each byte costs after each other one in ordinary writing, given ``letter_pairs``. A
    space before stands for the start of a run."""
    english = np.exp2(-np.array([list(map(int, row)) for row in ENGLISH], dtype=float))
    own = pairs.reshape(27, 26) + 1.0
    letters = -np.log2(english / english.sum(axis=1, keepdims=True) / 2 + own / own.sum(axis=1, keepdims=True) / 2)
    costs = np.zeros((256, 256))
    for turns, group in zip([TURNS[3], *TURNS], (" ", SMALL, UPPER, DIGITS, SIGNS)):
        for a in group.encode():
            for turn, to in zip(turns, (SMALL, UPPER, DIGITS, SIGNS)):
                codes = np.frombuffer(to.encode(), dtype=np.uint8)
                starts = not _LETTER[a] or (to is UPPER and group is SMALL)
                each = letters[0 if starts else LOWER[a] - ord("a") + 1] if to in (SMALL, UPPER) else math.log2(len(to))
                costs[a, codes] = each - math.log2(turn)
            if _TOKEN[a + 1]:  # alphabets and other series
                costs[a, a + 1] = min(costs[a, a + 1], 3)
    return costs


#: Encodings that the tests of randomness tell apart: those above, then letters of both cases, with digits, and with signs.
_TESTED = [*ENCODINGS, UPPER + SMALL, DIGITS + UPPER + SMALL, DIGITS + UPPER + SMALL + SIGNS]


def randomness(text: bytes) -> tuple[float, float, float]:
    """How likely random symbols of the smallest encoding that fits are at least as uneven in their use of the alphabet
    (chi-squared), as far from the expected number of runs in its upper and lower half, and as correlated from
    one symbol to the next."""
    alphabet = min((e for e in _TESTED if set(text) <= set(e.encode())), key=len)
    codes = np.array([alphabet.index(chr(c)) for c in text], dtype=float)
    n, k = len(codes), len(alphabet)
    tail = lambda z: math.erfc(abs(z) / math.sqrt(2))
    # The exact mean and variance of the statistic, also for few symbols, and a cube-root approximation.
    statistic = k / n * (np.bincount(codes.astype(int), minlength=k) ** 2).sum() - n
    spread = 2 / 9 * (n - 1) / n / (k - 1)
    uneven = (np.cbrt(statistic / (k - 1)) - 1 + spread) / math.sqrt(spread)
    upper = codes >= k / 2
    above, below = upper.sum(), n - upper.sum()
    mean = 2 * above * below / n + 1
    variance = (mean - 1) * (mean - 2) / (n - 1)
    runs = 1 + (upper[1:] != upper[:-1]).sum()
    apart = codes - codes.mean()
    varied = (apart ** 2).sum()
    serial = (apart[1:] * apart[:-1]).sum() / varied * math.sqrt(n) + 1 / math.sqrt(n) if varied else math.inf
    return math.erfc(uneven / math.sqrt(2)) / 2, tail((runs - mean) / math.sqrt(variance)) if variance > 0 else 0.0, tail(serial)


def candidates(run: np.ndarray, costs: np.ndarray) -> list[tuple[int, int, int]]:
    """Parts of a run of letters, digits and signs that may be random, as ``(start, end, class and
    evidence)``; without any, the whole run and no evidence."""
    cost = costs[np.append(ord(" "), run[:-1]), run]
    for lag in range(1, 9):  # what repeats the symbols just before is cheap to write
        same = run[lag:] == run[:-lag]
        cost[lag + 1:][same[1:] & same[:-1]] = 1
    gain = np.concatenate([[0.0], np.cumsum(cost - 6)])
    signs = np.flatnonzero(_SIGN[run])
    starts, ends = np.append(0, signs + 1), np.append(signs, len(run))
    filled = ends > starts
    # One of several parts and encodings is chosen, so that many times the chance has to be allowed for.
    allowed = math.log2(len(ENCODINGS) + 1) + 2 * math.log2(max(filled.sum(), 1))
    found, total, peak, begin, best = [], 0.0, 0.0, 0, 0
    before = 0

    def close() -> None:
        if best - begin >= LENGTHS[0] and peak > allowed and min(randomness(run[begin:best].tobytes())) >= LEAST_CHANCE:
            reached = sum(best - begin >= n for n in LENGTHS) - 1
            found.append((begin, best, reached * STEPS + min(int(peak - allowed), STEPS - 1)))

    for start, end in zip(starts[filled].tolist(), ends[filled].tolist()):
        own = gain[end] - gain[start]
        if end - start >= LENGTHS[0]:
            fitting = int(np.bitwise_and.reduce(_ENCODED[run[start:end]]))
            sizes = [len(e) for i, e in enumerate(ENCODINGS) if fitting >> i & 1]
            own += (end - start) * (6 - math.log2(min(sizes, default=64)))
        if total <= 0:
            total, peak, begin, best = 0.0, 0.0, start, start
        else:
            total += gain[start] - gain[before]
        total, before = total + own, end
        if total > peak:
            peak, best = total, end
        elif total <= max(0, peak - DROP):
            close()
            total, peak, begin, best = 0.0, 0.0, end, end
    close()
    return found or [(0, len(run), (sum(len(run) >= n for n in LENGTHS) - 1) * STEPS)]


def find_spans(texts: Texts, costs: np.ndarray) -> tuple[list[list[tuple[int, int, int]]], list[list[tuple[int, int, int]]]]:
    """Per text: spans of known forms as ``(start, kind, end)`` in code points, sorted, and candidates
    for the randomness tests outside them as ``(start, end, class and evidence)``."""
    raw, bounds = texts.data.tobytes(), texts.bounds.tolist()
    points = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    known = [[] for _ in bounds[1:]]
    hexes = texts.words(_HEX)
    for i in np.flatnonzero(hexes.ends - hexes.starts >= 16):
        row = hexes.rows[i]
        begin = points[bounds[row]]
        known[row].append((int(points[hexes.starts[i]] - begin), 2, int(points[hexes.ends[i]] - begin)))
    lower = raw.lower()
    for row, (begin, end) in enumerate(zip(bounds, bounds[1:])):
        named = any(lower.find(name, begin, end) >= 0 for name in NAMES)
        keyed = raw.find(b"AKIA", begin, end) >= 0
        if named or keyed:
            text = raw[begin:end].decode()
            known[row] += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if named and len(m[2]) >= 12]
            known[row] += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
        known[row].sort()

    random = [[] for _ in known]
    runs = texts.words(_TOKEN)
    for i in np.flatnonzero(runs.ends - runs.starts >= LENGTHS[0]):
        row = runs.rows[i]
        start = int(points[runs.starts[i]] - points[bounds[row]])
        for a, b, found in candidates(texts.data[runs.starts[i]:runs.ends[i]], costs):
            if all(start + b <= begin or end <= start + a for begin, _, end in known[row]):
                random[row].append((start + a, start + b, found))
    return known, random


def _discoveries(counts: dict[int, int], share: float) -> list[int]:
    """Classes and evidence to report, by the Benjamini-Hochberg procedure in each class of length."""
    out = []
    for reached in range(len(LENGTHS)):
        own = sorted((k for k in counts if k // STEPS == reached), reverse=True)
        rank, total, last = 0, sum(counts[k] for k in own), 0
        for place, key in enumerate(own, 1):
            rank += counts[key]
            if 2.0 ** -(key % STEPS) <= share * rank / total:
                last = place
        out += own[:last]
    return out


def learn_costs(docs: DataFrame) -> np.ndarray:
    """``writing_costs`` of the texts of ``docs``, in one pass over them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 * 26, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch, "text"):
                total += letter_pairs(Texts(block.column("text")))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["pair", "n"])

    pairs = np.zeros(27 * 26)
    for row in (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "pair long, n long")
                .groupBy("pair").agg(F.sum("n").alias("n")).collect()):
        pairs[row["pair"]] = row["n"]
    return writing_costs(pairs)


def measure(docs: DataFrame, costs: np.ndarray) -> DataFrame:
    """One pass over the texts: ``doc_id``, ``known`` spans and ``candidates``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                known, random = find_spans(Texts(block.column("text")), costs)
                spans = pa.list_(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(known, spans), pa.array(random, spans)],
                    names=["doc_id", "known", "candidates"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, known array<array<int>>, candidates array<array<int>>")


def reported_keys(measured: DataFrame, share: float = FALSE_DISCOVERIES) -> list[int]:
    """Which classes and evidence count as random over all texts (at most a few hundred numbers)."""
    counts = (measured.select(F.explode("candidates").alias("c")).groupBy(F.col("c")[2].alias("key"))
              .count().collect())
    return _discoveries({r["key"]: r["count"] for r in counts}, share)


def scan(docs: DataFrame, share: float = FALSE_DISCOVERIES) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of ``(start, kind, end)`` in code
    points, where ``kind`` counts in ``KINDS``, in order. Null and empty texts have none."""
    measured = materialise(measure(docs, learn_costs(docs)), "secrets")
    keys = F.array(*[F.lit(k) for k in reported_keys(measured, share)]).cast("array<int>")
    random = F.transform(F.filter("candidates", lambda c: F.array_contains(keys, c[2])),
                         lambda c: F.array(c[0], F.lit(3), c[1]))
    return measured.select("doc_id", F.transform(
        F.array_sort(F.concat("known", random)),
        lambda s: F.struct(s[0].alias("start"), s[1].alias("kind"), s[2].alias("end"))).alias("spans"))


def redact(docs: DataFrame, mark: str = "[secret]", share: float = FALSE_DISCOVERIES) -> DataFrame:
    """The same rows and columns, with ``mark`` in the place of every secret in ``text``. Overlapping
    secrets get one mark. The texts are read three times, and never shuffled."""
    costs = learn_costs(docs)
    keys = set(reported_keys(measure(docs, costs).select("candidates"), share))

    def clean(text: str, known: list, random: list) -> str:
        out, done = [], 0
        for start, end in sorted([(a, b) for a, _, b in known] + [(a, b) for a, b, k in random if k in keys]):
            if start >= done:
                out += [text[done:start], mark]
            done = max(done, end)
        return "".join(out) + text[done:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                column = block.column("text")
                values = column.to_pylist()
                for row, found in enumerate(zip(*find_spans(Texts(column), costs))):
                    if found[0] or found[1]:
                        values[row] = clean(values[row], *found)
                place = block.schema.get_field_index("text")
                yield block.set_column(place, block.schema.field(place), pa.array(values, column.type))

    return docs.mapInArrow(run, docs.schema)
