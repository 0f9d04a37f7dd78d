"""Finds benchmark passages in documents by winnowing.

A passage of ten words holds five runs of six words; the smallest hash among the five is its
fingerprint. Neighbouring passages mostly share it, so a text gives far fewer fingerprints than
words, and yet two texts that share ten words in a row always share a fingerprint. Documents and
benchmark are joined on fingerprints, and each hit is then extended over the passages around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaykit.llm.keys import keyed, unkeyed
from relaykit.llm.text_arrays import ALPHANUMERIC, Texts, Words, blocks, run_hashes
from relaykit.session import materialise

#: Words of a passage that counts as contamination.
WINDOW = 10
#: Words of the runs that fingerprints are taken from.
GRAM = 6


def _passages(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and fingerprint of every passage of ``length`` words."""
    at, passages = words.windows(hashes, length)
    if length < WINDOW or not len(at):
        return at, passages, passages
    grams = run_hashes(hashes, np.arange(len(hashes) - GRAM + 1), GRAM)
    return at, passages, np.minimum.reduce([grams[at + i] for i in range(length - GRAM + 1)])


def fingerprints(rows: DataFrame, id_column: str, lengths: tuple[int, ...] = (WINDOW,),
                 whole: bool = False) -> DataFrame:
    """Passages of every text, grouped by neighbours with one fingerprint: the id, ``length`` (words
    of a passage), ``fingerprint``, ``first`` (first word of the first passage) and ``passages``
    (their hashes in order). With ``whole``, a text shorter than ten words is one passage, and
    only such texts give shorter passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words = Texts(block.column("text")).lower().words(ALPHANUMERIC)
                hashes = words.hashes()
                for length in lengths:
                    at, passages, prints = _passages(words, hashes, length)
                    if whole and length < WINDOW:
                        keep = words.counts[words.rows[at]] == length
                        at, passages, prints = at[keep], passages[keep], prints[keep]
                    if not len(at):
                        continue
                    new = np.ones(len(at), dtype=bool)
                    new[1:] = (prints[1:] != prints[:-1]) | (at[1:] != at[:-1] + 1)
                    begin = np.flatnonzero(new)
                    row = words.rows[at[begin]]
                    yield pa.RecordBatch.from_arrays(
                        [block.column("id").take(pa.array(row)),
                         pa.array(np.full(len(begin), length, dtype=np.int32)),
                         pa.array(prints[begin].view(np.int64)),
                         pa.array(at[begin] - words.first[row]),
                         pa.ListArray.from_arrays(pa.array(np.append(begin, len(at)).astype(np.int32)),
                                                  pa.array(passages.view(np.int64)))],
                        names=[id_column, "length", "fingerprint", "first", "passages"])

    kind = rows.schema[id_column].dataType.simpleString()
    return rows.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"`{id_column}` {kind}, length int, fingerprint long, first long, passages array<long>")


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``n_words`` of every document; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words = Texts(block.column("text")).lower().words(ALPHANUMERIC)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(words.counts.astype(np.int64))],
                    names=["doc_id", "n_words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long")


def contaminated_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document that shares a passage with the benchmark: ``items`` (sorted ids, as strings; a
    null id is the empty string) and ``places``, the distinct ``(first, length)`` of the passages.

    The benchmark's fingerprints are written once, so that Spark knows their size when it picks
    the join. Benchmark texts without words match nothing. Rows of one ``doc_id`` count as one document;
    pass ``keyed`` documents where ids are missing or repeated.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    known = materialise(fingerprints(items, "item_id", tuple(range(1, WINDOW + 1)), whole=True)
                        .select("length", "fingerprint", "item_id", F.col("passages").alias("sought")),
                        "benchmark-fingerprints")
    lengths = tuple(sorted({r.length for r in known.select("length").distinct().collect()} | {WINDOW}))
    return (fingerprints(docs, "doc_id", lengths)
            .join(known, ["fingerprint", "length"])
            .where(F.arrays_overlap("passages", "sought"))
            .select("doc_id", "item_id", "length", "first", "sought",
                    F.posexplode("passages").alias("step", "passage"))
            .where(F.array_contains("sought", F.col("passage")))
            .groupBy("doc_id")
            .agg(F.array_sort(F.collect_set("item_id")).alias("items"),
                 F.array_sort(F.collect_set(F.struct((F.col("first") + F.col("step")).alias("first"), "length")))
                 .alias("places")))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` (words inside a shared passage), ``items`` and
    ``contaminated``. A passage is ten words in a row of a benchmark text, or a whole benchmark
    text with fewer words. Texts are told apart also where their ids are null or equal."""
    docs = keyed(docs)
    covered = F.aggregate(
        "places", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words")),
        lambda done, at: F.struct(
            F.greatest(done["end"], at["first"] + at["length"]).alias("end"),
            (done["words"] + F.greatest(F.lit(0), at["first"] + at["length"]
                                        - F.greatest(done["end"], at["first"]))).alias("words")),
        lambda done: done["words"])
    hits = contaminated_spans(docs, benchmark).select("doc_id", "items", covered.alias("n_hit"))
    return (unkeyed(word_counts(docs).join(hits, "doc_id", "left"))
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", F.col("n_hit") > 0))
