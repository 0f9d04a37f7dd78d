"""Language of a text by cross-parsing entropy.

For each language, a suffix automaton over a sample of labelled text knows every string that occurs
in the sample. A new text is cut greedily into the longest such strings; the better the sample
speaks its language, the fewer phrases it takes. The phrases, weighted by the bits that it takes to
name a place in the sample, are compared between languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaykit.llm.text_arrays import Texts, blocks

#: Bytes of labelled text per language, taken in excerpts of so many characters. Whole texts are cut into excerpts,
#: and a hash of the document's id and text and of the excerpt's number picks among all of them.
SAMPLE, EXCERPT = 20_000, 500
#: A text is parsed in stretches of so many bytes at once, each starting a new phrase.
STRETCH = 512

#: Symbols: 0 ends a stretch, 1 is anything but a letter, then a to z and the bytes of other letters.
_SYMBOLS = np.ones(256, dtype=np.int64)
_SYMBOLS[ord("a"):ord("z") + 1] = np.arange(2, 28)
_SYMBOLS[128:192] = np.arange(28, 92)
_SYMBOLS[192:] = np.arange(92, 156)
_SIZE = 156


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, state
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at < 0:
            continue
        old = moves[at][symbol]
        if length[old] == length[at] + 1:
            link[state] = old
            continue
        copy = len(moves)
        moves.append(dict(moves[old]))
        length.append(length[at] + 1)
        link.append(link[old])
        link[old] = link[state] = copy
        while at >= 0 and moves[at].get(symbol) == old:
            moves[at][symbol] = copy
            at = link[at]
    return moves


class Parser:
    """Counts the phrases that texts take in one language."""

    def __init__(self, sample: bytes) -> None:
        symbols = _SYMBOLS[np.frombuffer(sample, dtype=np.uint8)]
        used = np.unique(np.append(symbols, 1))
        self.column = np.full(_SIZE, len(used) + 1)  # the last column is for symbols never seen
        self.column[used] = np.arange(1, len(used) + 1)
        self.column[0] = 0
        self.width, self.bits = len(used) + 2, np.log2(max(len(symbols), 2))
        moves = suffix_automaton(symbols.tolist())
        # An entry is twice the next row's offset, plus one where a new phrase begins.
        fresh = np.ones(self.width, dtype=np.int64)
        for symbol, state in moves[0].items():
            fresh[self.column[symbol]] = 2 * state * self.width + 1
        self.table = np.tile(fresh, (len(moves), 1))
        self.table[:, 0] = 2 * self.width * np.arange(len(moves))
        for state, targets in enumerate(moves):
            if targets:
                self.table[state, self.column[list(targets)]] = 2 * self.width * np.fromiter(
                    targets.values(), dtype=np.int64)
        self.table = self.table.astype(np.int32).ravel()

    def phrases(self, stretches: np.ndarray) -> np.ndarray:
        """Phrases of each stretch; column k of ``stretches`` is a stretch, ended by zeros."""
        columns = self.column.astype(np.int32)[stretches]
        row = np.zeros(stretches.shape[1], dtype=np.int32)
        count = (stretches[0] > 0).astype(np.int64)
        for step in columns:
            entry = self.table[row + step]
            count += entry & 1
            row = entry >> 1
        return count

    def unseen(self, stretches: np.ndarray) -> np.ndarray:
        """Symbols of each stretch that the sample doesn't hold."""
        return (self.column == self.width - 1)[stretches].sum(axis=0)


@lru_cache(maxsize=2)
def _parsers(samples: tuple[tuple[str, bytes], ...]) -> list[Parser]:
    return [Parser(sample) for _, sample in samples]


def _stretches(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, one stretch in each column, and the text of each stretch."""
    sizes = np.diff(texts.bounds)
    pieces = -(-sizes // STRETCH)
    rows = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = texts.bounds[rows] + number * STRETCH
    at = np.arange(STRETCH)[:, None] + begin
    inside = at < texts.bounds[rows + 1]
    symbols = _SYMBOLS[texts.data]
    return np.where(inside, symbols[np.minimum(at, max(len(symbols) - 1, 0))], 0) if len(rows) else at, rows


def sample_languages(labelled: DataFrame, size: int = SAMPLE) -> tuple[tuple[str, bytes], ...]:
    """Labelled text of each ``lang``, about ``size`` bytes or all there is; rows without a language
    or a text teach nothing, and copies of a row count once. The driver holds no more than a few times the samples."""
    labelled = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "lang", "text", F.xxhash64("doc_id", "text").alias("h"), F.ceil(F.length("text") / EXCERPT).alias("excerpts"))
    counts = labelled.groupBy("lang").agg(
        (F.approx_count_distinct("h") * F.avg("excerpts")).alias("n")).collect()  # one row per language
    wanted, out = 4 * size // EXCERPT, []
    limit = F.lit(0)
    for row in counts:
        limit = F.when(F.col("lang") == row.lang, int(min(1.0, wanted / max(row.n, 1)) * (1 << 30))).otherwise(limit)
    picked = F.filter(F.sequence(F.lit(0).cast("long"), F.col("excerpts") - 1),
                      lambda i: F.pmod(F.xxhash64("h", i), F.lit(1 << 30)) < F.col("limit"))
    texts = (labelled.withColumn("limit", limit).select("lang", "text", "h", F.explode(picked).alias("i"))
             .select("lang", F.xxhash64("h", "i").alias("h"), F.lower(F.substring(
                 "text", (F.col("i") * EXCERPT + 1).cast("int"), F.lit(EXCERPT))).alias("text")).distinct().collect())
    for lang in sorted({r.lang for r in texts}):
        joined = " ".join(r.text for r in sorted(texts, key=lambda r: (r.h, r.text)) if r.lang == lang)
        out.append((lang, joined.encode()[:size]))
    return tuple(out)


def identify(docs: DataFrame, samples: tuple[tuple[str, bytes], ...], *keep: Column) -> DataFrame:
    """Language of every text: ``doc_id``, the columns ``keep``, ``lang_pred`` and ``score``, its share of
    the likelihood over all languages. Null texts, texts without a letter and all texts when there
    are no samples get ``und`` and 0; ties go to the first language by name."""
    names = [name for name, _ in samples]
    rows = docs.select("doc_id", *keep, F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("written"))
    kept = [f for f in rows.schema if f.name not in ("text", "written")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsers = _parsers(samples)
        most = max((p.bits for p in parsers), default=0)
        for batch in batches:
            for block in blocks(batch, "text"):
                stretches, rows = _stretches(Texts(pc.utf8_lower(block.column("text"))))
                # A symbol new to a language costs the same in each, however large their samples are.
                bits = np.array([np.bincount(rows, p.bits * p.phrases(stretches) + (most - p.bits) * p.unseen(stretches),
                                             minlength=block.num_rows) for p in parsers]) if len(rows) else np.zeros((len(parsers), block.num_rows))
                written = block.column("written").to_numpy(zero_copy_only=False) & bool(names)
                if names:
                    best = bits.argmin(axis=0)
                    score = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
                else:
                    best, score = np.zeros(block.num_rows, dtype=int), np.zeros(block.num_rows)
                found = [names[b] if w else "und" for b, w in zip(best.tolist(), written.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*[block.column(f.name) for f in kept], pa.array(found, pa.string()),
                     pa.array(np.where(written, score, 0.0))],
                    names=[*[f.name for f in kept], "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(run, f"{fields}, lang_pred string, score double")
