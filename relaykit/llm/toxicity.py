"""Toxicity of texts, learnt from confirmed toxic examples and unlabelled text.

Nobody labels all the harmless text of a corpus, and unlabelled text is not free of toxic documents.
A linear model over the distinct words of a text is therefore fitted with the non-negative risk
estimate for positive and unlabelled data: the known share of toxic documents (the class prior)
corrects the error on unlabelled text for the toxic documents in it, and the corrected part may not
fall below zero, which keeps the model from learning its examples by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaykit.llm.text_arrays import ALPHANUMERIC, Texts, blocks

#: Documents the model is fitted on at most, picked by a hash of their id.
POSITIVE, UNLABELLED = 2500, 6000
#: Share and number of the positive examples that must hold a word for the model to use it.
LEAST_SHARE, LEAST_TIMES = 0.01, 7
#: Words used have at most this part of that share among harmless texts.
MOST_COMMON = 0.25
ROUNDS, RATE, DECAY = 200, 0.15, 5e-5


@dataclass(frozen=True)
class Model:
    """Word hashes in order, their weights, and the weight of an empty text."""

    words: np.ndarray
    weights: np.ndarray
    base: float


def _distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct word of every row."""
    words = Texts(column).lower().words(ALPHANUMERIC)
    hashes = words.hashes()
    order = np.lexsort((hashes, words.rows))
    rows, hashes = words.rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def fit(toxic: np.ndarray, rows: np.ndarray, hashes: np.ndarray, prior: float) -> Model:
    """Fits the model. ``toxic`` tells confirmed examples from unlabelled texts; ``rows`` and
    ``hashes`` are the distinct words of each. Without examples every text scores the prior."""
    base = np.log(max(prior, 1e-4) / (1 - min(prior, 0.9999)))
    positive, other = toxic.sum(), (~toxic).sum()
    if not positive or not other:
        return Model(np.zeros(0, np.uint64), np.zeros(0), base)
    words, counts = np.unique(hashes[toxic[rows]], return_counts=True)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    unlabelled = ~toxic[rows] & (words[at] == hashes) if len(words) else np.zeros(0, dtype=bool)
    share = counts / positive
    # The share of harmless texts with a word: that of unlabelled texts without the toxic ones' part.
    harmless = np.bincount(at[unlabelled], minlength=len(words)) / other - prior * share
    words = words[(counts >= max(LEAST_TIMES, LEAST_SHARE * positive)) & (harmless < MOST_COMMON * (1 - prior) * share)]
    if not len(words):
        return Model(words, np.zeros(0), base)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    rows, at = rows[words[at] == hashes], at[words[at] == hashes]
    weights, moment, square = (np.zeros(len(words) + 1) for _ in range(3))
    weights[-1] = base
    for step in range(1, ROUNDS + 1):
        score = weights[-1] + np.bincount(rows, weights=weights[at], minlength=len(toxic))
        chance = 1 / (1 + np.exp(-np.clip(score, -40, 40)))
        loss = np.logaddexp(0, score)  # of calling a text toxic when it is not
        rest = loss[~toxic].mean() - prior * loss[toxic].mean()
        # Slope of the risk by score: examples should score high, and unlabelled text low but for
        # its toxic share. Where that part is negative, only it is undone.
        clean = np.where(toxic, -prior * chance / positive, chance / other)
        slope = np.where(toxic, -prior * (1 - chance) / positive, 0) + clean if rest >= 0 else -clean
        gradient = np.append(np.bincount(at, weights=slope[rows], minlength=len(words)), slope.sum())
        gradient[:-1] += DECAY * weights[:-1]
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights -= RATE * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Model(words, weights[:-1], float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learns from the texts of ``docs`` and the rows of ``labels`` with ``toxic`` 1 (repeated labels
    of a document count once). The class prior is the toxic share of all labelled documents."""
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    # Texts are told apart under one id too. Each enters once, however often it is repeated.
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn(
        "row", F.xxhash64(F.coalesce("text", F.lit(""))))
    marked = rows.select("doc_id", "row").join(known, "doc_id", "left")
    total, labelled, positive = marked.agg(F.count("*"), F.count("toxic"), F.sum("toxic")).first()
    positive = positive or 0
    pick = lambda salt, size, of: F.pmod(F.xxhash64(F.lit(salt), "doc_id", "row"), F.lit(1 << 30)) < int(
        min(1.0, size / max(of, 1)) * (1 << 30))
    # The chosen examples are a few thousand by construction.
    examples = marked.where((F.col("toxic") == 1) & pick(1, POSITIVE, positive)).select("doc_id", "row").distinct()
    sample = (rows.join(F.broadcast(examples), ["doc_id", "row"]).withColumn("toxic", F.lit(True))
              .unionByName(rows.where(pick(2, UNLABELLED, total)).withColumn("toxic", F.lit(False)))
              .dropDuplicates(["doc_id", "row", "toxic"]).select("toxic", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                rows, hashes = _distinct_words(block.column("text"))
                offsets = np.searchsorted(rows, np.arange(block.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [block.column("toxic"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64)))],
                    names=["toxic", "words"])

    table = sample.mapInArrow(run, "toxic boolean, words array<long>").toArrow()
    words = table["words"].combine_chunks()
    sizes = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return fit(table["toxic"].to_numpy().astype(bool), np.repeat(np.arange(len(sizes)), sizes),
               words.flatten().to_numpy().view(np.uint64), positive / max(labelled, 1))


def score(docs: DataFrame, model: Model, *keep: Column) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``score``, the estimated probability that a text is toxic.
    Null and empty texts get the score of a text without known words."""
    rows = docs.select("doc_id", *keep, F.col("text").cast("string").alias("text"))
    kept = [f for f in rows.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [*[block.column(f.name) for f in kept], pa.array(text_scores(block.column("text"), model))],
                    names=[*[f.name for f in kept], "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(run, f"{fields}, score double")


def text_scores(column: pa.Array, model: Model) -> np.ndarray:
    """The score of every text."""
    total = np.full(len(column), model.base)
    if len(model.words):
        words = Texts(column).lower().words(ALPHANUMERIC)
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
        known = model.words[at] == hashes
        found = np.unique(words.rows[known] * len(model.words) + at[known])
        total += np.bincount(found // len(model.words), weights=model.weights[found % len(model.words)],
                             minlength=len(column))
    return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def remove_toxic(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                yield block.filter(pa.array(text_scores(block.column("text"), model) < limit))

    return docs.mapInArrow(run, docs.schema)
