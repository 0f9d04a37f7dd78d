"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

``measure`` takes the counts of every document in one pass over its text. ``choose_cutoffs`` turns
labelled documents into cutoffs per stratum: it tests sets of cutoffs for all measures together, from
lenient to strict, and stops at the first one for which an exact binomial test can no longer exclude
a false rejection rate above the limit. ``apply_rules`` gives every document its verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaykit.llm.text_arrays import NOT_SPACE, Texts, blocks, mix, prefix_hashes, range_hashes
from relaykit.session import materialise

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")

#: Shares from 0 to 1; a document fails when one exceeds its cutoff.
MEASURES = {
    "symbol_share": "least(n_symbols / greatest(word_chars, 1), 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "word_length": "least(word_chars / greatest(n_words, 1) / 25, 1)",
}

#: Words of a window that counts as repeated when it occurs twice in a text.
REPEAT_WINDOW = 8
#: Cutoffs tried per measure.
STEPS = 100

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80
_UPPER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal one in the same row, and which of them are not the first."""
    keys = mix(hashes + mix(rows.astype(np.uint64)))
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True,
                                          return_counts=True)
    return counts[inverse] > 1, first[inverse] != np.arange(len(keys))


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text; all zero for null and for texts without words."""
    texts = Texts(column)
    data, n = texts.data, len(texts.bounds) - 1
    words = texts.words(NOT_SPACE)
    in_word = NOT_SPACE[data]

    at, hashes = words.windows(words.hashes(), REPEAT_WINDOW)
    found = at[_repeats(words.rows[at], hashes)[0]]
    change = np.zeros(len(words.starts) + 1, dtype=np.int64)
    change[found] += 1
    np.subtract.at(change, found + REPEAT_WINDOW, 1)
    repeated = np.cumsum(change[:-1]) > 0

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([texts.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == 10)
    inside = np.concatenate([[0], np.cumsum(in_word, dtype=np.int64)])
    full = inside[ends] > inside[starts]
    starts, ends = starts[full], ends[full]
    lines = np.searchsorted(texts.bounds, starts, side="right") - 1
    prefix = prefix_hashes(data.astype(np.uint64) + np.uint64(1))
    _, later = _repeats(lines, range_hashes(prefix, starts, ends))

    return {
        "n_words": words.counts,
        "word_chars": texts.per_row(in_word & _FIRST_BYTES[data]),
        "n_symbols": texts.per_row(_SYMBOLS[data]),
        "n_dup_lines": np.bincount(lines[later], minlength=n),
        "n_repeat_words": np.bincount(words.rows[repeated], minlength=n),
        "n_lines": np.bincount(lines, minlength=n),
        "n_upper": texts.per_row(_UPPER[data]),
    }


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            stratum_column: str = "lang") -> DataFrame:
    """One row per document: its id, ``stratum`` (null becomes the empty string) and ``COUNTS``.

    A word is a run of characters other than ASCII white space. ``n_dup_lines`` counts lines with
    a word that equal an earlier line of the text, ``n_repeat_words`` the words inside any
    8-word window that occurs twice or more. Null and empty texts have zero counts.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                       F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                counts = text_counts(block.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), block.column("stratum"),
                     *[pa.array(counts[c].astype(np.int64)) for c in COUNTS]],
                    names=["doc_id", "stratum", *COUNTS])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, stratum string, "
                           + ", ".join(f"{c} long" for c in COUNTS))


def exceeds_limit_excluded(rejected: np.ndarray, total: int, limit: float, risk: float) -> np.ndarray:
    """For each number of rejected good documents out of ``total``: whether a rejection rate above
    ``limit`` would show so few with a probability of ``risk`` at most (exact binomial test)."""
    if total == 0:
        return np.zeros(len(rejected), dtype=bool)
    i = np.arange(1, total + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log((total - i + 1) / i) + np.log(limit / (1 - limit)))])
    logs += total * np.log1p(-limit)
    chance = np.exp(np.logaddexp.accumulate(logs))
    return chance[rejected] <= risk


def cutoff_path(bad: np.ndarray, other: np.ndarray) -> list[list[int]]:
    """Sets of cutoffs (one for each measure, in hundredths) from the most lenient to stricter ones.

    ``bad`` and ``other`` count the bad and the unlabelled documents with each value (columns) of each
    measure (rows). Each step lowers the cutoff that rejects the most further bad documents for each
    further unlabelled one.
    """
    above_bad, above_other = (x.sum(axis=1, keepdims=True) - np.cumsum(x, axis=1) for x in (bad, other))
    above_bad, above_other = above_bad / max(bad[0].sum(), 1), above_other / max(other[0].sum(), 1)
    at, rows = np.full(len(bad), STEPS), np.arange(len(bad))
    path = [at.tolist()]
    while True:
        more = above_bad - above_bad[rows, at][:, None]
        cost = above_other - above_other[rows, at][:, None] + 1 / (other[0].sum() + 1)
        rate = np.where(np.arange(STEPS + 1) < at[:, None], more / np.maximum(cost, 1e-12), 0)
        if rate.max() <= 0:
            return path
        # Of equal steps, the one to the highest cutoff.
        step, row = max((int(c), -int(m)) for m, c in np.argwhere(rate >= rate.max() * (1 - 1e-9)))
        at[-row] = step
        path.append(at.tolist())


def choose_cutoffs(measured: DataFrame, labels: DataFrame, limit: float = 0.05, risk: float = 0.05,
                   label_column: str = "quality") -> DataFrame:
    """Cutoffs ``(stratum, measure, cutoff)`` learnt from labelled documents (1: good, 0: bad).

    With probability 1 - ``risk``, no stratum loses more than the share ``limit`` of its good
    documents by all measures together. The risk is split over the strata. In each, sets of cutoffs
    are tested in an order that does not depend on the good documents, which needs no further
    correction; a tenth of the good documents counts as unlabelled and helps to find that order. Of the sets that pass, the one with the largest gap between rejected bad and good
    documents is taken; a stratum with too few labels gets no cutoffs.
    """
    names = list(MEASURES)
    graded = measured.join(
        labels.where(F.col(label_column).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min(label_column).alias("good")), "doc_id", "left").select(
        "stratum", F.when((F.col("good") == 0) | (F.pmod(F.xxhash64("doc_id"), F.lit(10)) > 0), F.col("good")).alias("good"), F.array(*[F.ceil(F.expr(rule) * STEPS).cast("int") for rule in MEASURES.values()]).alias("steps"))
    counts = (graded.where("good is null or good = 0").select("stratum", "good", F.posexplode("steps").alias("measure", "step"))
              .groupBy("stratum", "measure", "step")
              .agg(F.count("good").alias("bad"), F.count_if(F.col("good").isNull()).alias("other")))

    def order(counted: pd.DataFrame) -> pd.DataFrame:
        bad, other = np.zeros((2, len(names), STEPS + 1))
        bad[counted["measure"], counted["step"]] = counted["bad"]
        other[counted["measure"], counted["step"]] = counted["other"]
        path = np.array(cutoff_path(bad, other))
        # For each measure and value, the first set of the path that rejects it.
        first = [(path[:, m, None] >= np.arange(STEPS + 1)).sum(axis=0).tolist() for m in range(len(names))]
        return pd.DataFrame({"stratum": [counted["stratum"].iloc[0]], "path": [path.tolist()], "first": [first]})

    paths = materialise(counts.groupBy("stratum").applyInPandas(
        order, "stratum string, path array<array<int>>, first array<array<int>>"), "cutoff-paths")
    rejected = F.array_min(F.zip_with("first", "steps", lambda first, step: first[step]))
    levels = (graded.where("good is not null").join(F.broadcast(paths), "stratum")
              .groupBy("stratum", rejected.alias("level"))
              .agg(F.sum("good").cast("long").alias("good"), F.sum(1 - F.col("good")).cast("long").alias("bad")))
    levels = materialise(levels, "cutoff-levels")
    each_risk = risk / max(1, levels.select("stratum").distinct().count())

    def choose(found: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(known):
            path = known["path"].iloc[0]
            good, bad = (np.cumsum(np.bincount(found["level"], weights=found[c], minlength=len(path) + 1))
                         for c in ("good", "bad"))
            passed = exceeds_limit_excluded(good[:-1].astype(int), int(good[-1]), limit, each_risk)
            gain = (bad[:-1] / max(bad[-1], 1) - good[:-1] / max(good[-1], 1))[:int(np.argmin(np.append(passed, False)))]
            if len(gain) and gain.max() > 0:
                out = [(found["stratum"].iloc[0], name, cutoff / STEPS)
                       for name, cutoff in zip(names, path[int(np.argmax(gain))]) if cutoff < STEPS]
        return pd.DataFrame(out, columns=["stratum", "measure", "cutoff"], dtype=object)

    return levels.groupBy("stratum").cogroup(paths.groupBy("stratum")).applyInPandas(
        choose, "stratum string, measure string, cutoff double")


def apply_rules(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Adds ``base_failed`` (fewer than 20 words, or over 30 percent of them in repeated windows),
    ``failed_rules`` (measures above the cutoff of the document's stratum) and ``kept``."""
    per_stratum = cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    failed = reduce(F.concat, [
        F.when(F.ceil(F.expr(rule) * STEPS) > F.round(F.col("cutoffs")[name] * STEPS),
               F.array(F.lit(name))).otherwise(F.array().cast("array<string>"))
        for name, rule in MEASURES.items()])
    return (measured.join(per_stratum, "stratum", "left")
            .withColumn("base_failed", base_failed)
            .withColumn("failed_rules", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop("cutoffs"))
