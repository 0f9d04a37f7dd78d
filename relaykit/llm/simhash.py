"""Groups near-duplicate documents by SimHash fingerprints that differ in few bits.

Covering locality-sensitive hashing finds every close pair. Each bit position belongs to a class of
``radius`` + 1 bits, other than zero; each mask keeps the positions whose class has odd parity with
the number of the mask. A few differing bits can never be seen by all masks, so two fingerprints
within the radius are equal under one of them at least. Equal fingerprints count once, and a bucket
of many different ones is compared in blocks, so a large group of copies costs no more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from relaykit.llm.grouped import whole_groups
from relaykit.llm.text_arrays import Texts, blocks
from relaykit.session import materialise

#: Words of a shingle, seed of its hash, and the largest distance of a link.
SHINGLE, SEED, RADIUS = 3, 42, 3
#: Fingerprints of one bucket that are compared with each other in one block.
BLOCK = 1000

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def text_fingerprints(column: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """SimHash of every text over all its word shingles; a text without words has zero."""
    texts = Texts(column)
    raw, hashes, counts = texts.data.tobytes(), [], []
    for begin, end in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
        words = raw[begin:end].lower().split()
        runs = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words] * bool(words)
        before = len(hashes)
        hashes += map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED))
        counts.append(len(hashes) - before)
    parts = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    rows = np.repeat(np.arange(len(counts)), counts) * 256
    out = np.zeros(len(counts), dtype=np.uint64)
    for byte in range(8):
        seen = np.bincount(rows + parts[:, byte], minlength=len(counts) * 256).reshape(-1, 256)
        most = (seen @ _BITS) * 2 > np.array(counts)[:, None]
        for bit in range(8):
            out |= most[:, bit].astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits, as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                found = text_fingerprints(block.column("text"), shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(found)],
                                                 names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one hides any ``radius`` bit positions."""
    classes = (1 << (radius + 1)) - 1
    return [sum(1 << bit for bit in range(64) if (mask & (1 + bit % classes)).bit_count() % 2)
            for mask in range(1, classes + 1)]


def close_rows(groups: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by group: the first row that each row is linked to, over links between rows
    of one group whose fingerprints differ in ``radius`` bits at most."""
    label = np.arange(len(groups))
    for step in range(1, len(groups)):
        left = np.flatnonzero(groups[step:] == groups[:-step])
        if not len(left):
            break
        left = left[label[left] != label[left + step]]
        left = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= radius]
        while len(left):
            low = np.minimum(label[left], label[left + step])
            np.minimum.at(label, label[left], low)
            np.minimum.at(label, label[left + step], low)
            label = label[label]
            left = left[label[left] != label[left + step]]
    while (label != label[label]).any():
        label = label[label]
    return label


def close_pairs(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` between ids of ``nodes`` (``id``, distinct ``fingerprint``) that join the same
    documents as all pairs within the radius do, without listing all of them."""
    tables = F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64)).cast("long")))
        for i, m in enumerate(covering_masks(radius))])).alias("bucket")
    rows = nodes.select("id", "fingerprint", tables)
    blocks_of = rows.groupBy("bucket").count().where("count > 1").select(
        "bucket", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    # Every block meets every other one of its bucket; a bucket of one block meets itself.
    met = (rows.join(blocks_of, "bucket").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"),
                   "id", "fingerprint"))

    def links(rows: pa.Table) -> pa.RecordBatch:
        first = close_rows(rows["meeting"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), radius)
        moved = np.flatnonzero(first != np.arange(len(first)))
        ids = rows["id"].combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(moved)), ids.take(pa.array(first[moved]))],
                                          names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(links, whole_groups(batches, "meeting"))

    kind = nodes.schema["id"].dataType.simpleString()
    return met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, f"a {kind}, b {kind}")


def components(pairs: DataFrame) -> DataFrame:
    """The smallest id (``root``) that each id of the links ``(a, b)`` can reach, for ids other than
    their own root. Each round links neighbours to their smallest common one, first the larger and
    then the smaller neighbours, and writes the links to the shared folder."""
    def smallest(edges: DataFrame) -> DataFrame:
        low = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        return edges.join(low, "u")

    links = materialise(pairs.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = smallest(larger)
        links = materialise(near.select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .union(near.select("u", F.col("m").alias("v"))).where("u <> v").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("id"), F.col("v").alias("root"))
        state = now


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that
    links of ``radius`` differing bits at most lead to. Texts without words have fingerprint zero
    and are linked like any other; a document with a null id takes part in no link but equality."""
    printed = materialise(fingerprints(docs, shingle), "fingerprints")
    nodes = materialise(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint-nodes")
    roots = components(close_pairs(nodes.where("id is not null"), radius))
    groups = nodes.join(roots, "id", "left").select("fingerprint", F.coalesce("root", "id").alias("component_id"))
    return printed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
