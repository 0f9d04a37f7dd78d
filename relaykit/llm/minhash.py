"""Groups documents whose sets of word shingles are nearly the same.

Fast similarity sketching gives every set a fixed number of coordinates. In each round all shingles are
hashed into bins anew; a bin keeps the smallest hash of the first round that reaches it. After as many
rounds as there are bins, each further round gives all shingles to one bin, so every bin fills. Two sets
agree in a coordinate as often as they are similar. Sets that agree in all coordinates of some band are
candidates for each other, and whatever hangs together by candidates is compared on the full sets.

Equal sets count once. Within a group of candidates, one set is compared with all others at a time, next
always one from the smallest class of sets known to belong together. So a large group of near copies needs
few comparisons, though no pair of different classes is left out. Groups too large for one task are
dealt out to several; then only sets outside the largest class meet the other parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh128_digest

from relaykit.llm.grouped import whole_groups
from relaykit.llm.keys import keyed
from relaykit.llm.links import connected
from relaykit.llm.text_arrays import NOT_SPACE, Texts, blocks, mix, powers, prefix_hashes, range_hashes
from relaykit.session import materialise

#: Words of a shingle, and the least similarity of a link, in percent.
SHINGLE, PERCENT = 3, 85
#: Bands and the coordinates of each. A pair at the least similarity is missed about once in 300,000.
BANDS, ROWS = 40, 8
#: Different sets, and shingles of them all, that one task compares with each other.
MEMBERS, ELEMENTS = 5000, 1_000_000

_STEP, _UNFILLED = 0x9E3779B97F4A7C15, np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(column: pa.Array, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of every text, sorted, and where each text begins among them. A text of fewer
    words than a shingle has one for all of them."""
    words = Texts(column).lower().words(NOT_SPACE)
    hashes = words.hashes()
    at, runs = words.windows(hashes, shingle)
    short = np.flatnonzero((words.counts > 0) & (words.counts < shingle))
    whole = mix(range_hashes(prefix_hashes(hashes), words.first[short], words.first[short] + words.counts[short]))
    rows, runs = np.append(words.rows[at], short), np.append(runs, whole)
    order = np.lexsort((runs, rows))
    rows, runs = rows[order], runs[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1])
    return runs[new], np.searchsorted(rows[new], np.arange(len(column) + 1))


def sketches(sets: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Sketch of every set, of ``size`` coordinates. None may be empty."""
    count = len(bounds) - 1
    bins = np.full(count * size, _UNFILLED)
    rows = np.repeat(np.arange(count), np.diff(bounds))
    for turn in range(2 * size):
        hashes = mix(sets + np.uint64(_STEP * (turn + 1) % (1 << 64)))
        at = rows * size + ((hashes % np.uint64(size)).astype(np.int64) if turn < size else turn - size)
        free = bins[at] == _UNFILLED
        np.minimum.at(bins, at[free], hashes[free])
        # Sets whose bins are all filled are finished.
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        unfilled = (bins.reshape(count, size)[rows[first]] == _UNFILLED).any(axis=1)
        if not unfilled.any():
            break
        if not unfilled.all():
            left = np.repeat(unfilled, np.diff(np.append(first, len(rows))))
            sets, rows = sets[left], rows[left]
    return bins.reshape(count, size)


def band_hashes(sketch: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash for each band of every sketch."""
    rows = sketch.shape[1] // bands
    sums = (sketch.reshape(-1, bands, rows) * powers(_STEP, rows)).sum(axis=2, dtype=np.uint64)
    return mix(sums + np.arange(bands, dtype=np.uint64))


def sketched(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id`` of every document, ``n_shingles``, ``digest`` (null for the empty set) and ``bands``, which sets too
    small to resemble a different one lack."""
    least = percent / (100 - percent) if percent < 100 else float("inf")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                sets, bounds = shingle_sets(block.column("text"), shingle)
                sizes = np.diff(bounds)
                large = np.flatnonzero(sizes >= least)
                inside = np.repeat(sizes >= least, sizes)
                bands = band_hashes(sketches(sets[inside], np.append(0, np.cumsum(sizes[large])), BANDS * ROWS)
                                    if len(large) else np.zeros((0, BANDS * ROWS), dtype=np.uint64))
                ends = np.zeros(len(sizes) + 1, dtype=np.int32)
                ends[1:] = np.cumsum(np.where(sizes >= least, BANDS, 0))
                raw = sets.tobytes()
                digests = [xxh128_digest(raw[8 * a:8 * b]) if b > a else None
                           for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64)))],
                    names=["doc_id", "n_shingles", "digest", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_shingles long, digest binary, bands array<long>")


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``id`` and ``group`` of the sets (``id``, ``bands``) that share a band with a different one, directly or through others.
    Both sides of the join grow with the documents, so neither is broadcast."""
    marks = sets.select("id", F.explode("bands").alias("band"))
    shared = marks.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    roots = connected(marks.join(shared.hint("merge"), "band").select(F.col("id").alias("a"), F.col("low").alias("b")))
    return roots.select("id", F.col("root").alias("group")).union(roots.select("root", "root").distinct())


class Sets:
    """Sets compared by the number of their common elements."""

    def __init__(self, elements: np.ndarray, bounds: np.ndarray) -> None:
        self.bounds, self.sizes = bounds, np.diff(bounds)
        known, self.elements = np.unique(elements, return_inverse=True)
        self.marked = np.zeros(len(known), dtype=bool)

    def near(self, row: int, percent: int) -> np.ndarray:
        """Which sets resemble that of ``row``."""
        own = self.elements[self.bounds[row]:self.bounds[row + 1]]
        self.marked[own] = True
        shared = np.add.reduceat(self.marked[self.elements], self.bounds[:-1], dtype=np.int64)
        self.marked[own] = False
        return 100 * shared >= percent * (self.sizes + self.sizes[row] - shared)


def classes(sets: Sets, percent: int) -> np.ndarray:
    """The first set that each one is linked to, directly or through others."""
    label, waiting = np.arange(len(sets.sizes)), np.ones(len(sets.sizes), dtype=bool)
    while True:
        left = np.flatnonzero(waiting)
        known, counts = np.unique(label[left], return_counts=True)
        if len(known) < 2:
            # Every set outside the last class was compared with all others.
            return label
        row = left[np.argmax(label[left] == known[np.argmin(counts)])]
        joined = np.unique(label[sets.near(row, percent)])
        label[np.isin(label, joined)] = joined[0]
        waiting[row] = False


def _by_task(rows: DataFrame, find: Callable[[pa.Table, Sets], pa.RecordBatch], kind: str, shingle: int) -> DataFrame:
    """Runs ``find`` on the rows of every ``task`` and the sets of their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", rows=1000):
            elements, bounds = shingle_sets(table["text"].combine_chunks(), shingle)
            task = table["task"].to_numpy()
            edges = np.flatnonzero(np.append(True, task[1:] != task[:-1])).tolist()
            for a, b in zip(edges, [*edges[1:], len(task)]):
                yield find(table.slice(a, b - a), Sets(elements[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]))

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, kind)


def link_members(members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``digest`` and ``class`` (the digest of a set it is linked to, or its own) of all ``members``, by the
    links within each part of a group."""
    def find(table: pa.Table, sets: Sets) -> pa.RecordBatch:
        digests = table["digest"].combine_chunks()
        return pa.RecordBatch.from_arrays([digests, digests.take(pa.array(classes(sets, percent)))], names=["digest", "class"])

    task = F.xxhash64("group", "part").alias("task")
    return _by_task(members.select("digest", "text", task), find, "digest binary, class binary", shingle)


def link_parts(members: DataFrame, chosen: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` of each of the ``chosen`` members to the other classes of its group, in all parts."""
    def find(table: pa.Table, sets: Sets) -> pa.RecordBatch:
        own = table["class"].combine_chunks().dictionary_encode().indices.to_numpy()
        pairs: list[tuple[int, int]] = []
        for row in np.flatnonzero(table["asks"].to_numpy()):
            near = np.flatnonzero(sets.near(row, percent) & (own != own[row]))
            pairs += [(row, near[i]) for i in np.unique(own[near], return_index=True)[1]]
        digests = table["digest"].combine_chunks()
        return pa.RecordBatch.from_arrays(
            [digests.take(pa.array([p[side] for p in pairs], pa.int64())) for side in (0, 1)], names=["a", "b"])

    blocks_of = chosen.groupBy("group").agg(F.ceil(F.count("*") / MEMBERS).alias("blocks"))
    columns = ["digest", "class", "text", F.xxhash64("group", "part", "block").alias("task")]
    asking = (chosen.join(blocks_of, "group").withColumn("block", F.pmod(F.xxhash64("digest"), "blocks"))
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    asked = members.join(blocks_of, "group").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return _by_task(asking.select(*columns, F.lit(True).alias("asks")).union(
        asked.select(*columns, F.lit(False).alias("asks"))), find, "a binary, b binary", shingle)


def _in_classes(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members with their ``class`` by all ``links``."""
    roots = connected(links).withColumnRenamed("id", "digest")
    return members.drop("class").join(roots, "digest", "left").withColumn("class", F.coalesce("root", "digest")).drop("root")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two documents are linked if their sets have at least ``percent`` of all their shingles in common. Words are
    separated by white space, and A to Z count as lower case. A text without words is linked with nothing
    and has its own id. Null ids count last: a group has one only if all its ids are null.
    """
    texts = keyed(docs.select("doc_id", "text"))
    rows = materialise(sketched(texts, shingle, percent), "sketches").withColumn("id", F.xxhash64("digest"))
    groups = materialise(candidate_groups(rows.where(F.size("bands") > 0)), "candidates")
    # One document for every different set of a group.
    sets = materialise(rows.join(groups, "id").groupBy("group", "digest").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size")), "candidate-sets")
    parts = sets.groupBy("group").agg(F.greatest(F.ceil(F.count("*") / MEMBERS), F.ceil(F.sum("size") / ELEMENTS)).alias("parts"))
    dealt = sets.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("digest"), "parts"))
    members = materialise(texts.join(dealt.hint("merge"), "doc_id").select("group", "parts", "part", "digest", "text"), "candidate-texts")

    linked = materialise(link_members(members, shingle, percent), "linked-sets")
    several = members.where("parts > 1")
    if not several.isEmpty():
        # First one set of every class looks for its like in the other parts, then all outside the largest class.
        links = linked.select(F.col("digest").alias("a"), F.col("class").alias("b"))
        known = materialise(_in_classes(several, links), "classes")
        links = links.union(materialise(link_parts(known, known.where("class = digest"), shingle, percent), "links-of-classes"))
        known = materialise(_in_classes(several, links), "classes")
        largest = known.groupBy("group", "class").count().groupBy("group").agg(F.max_by("class", "count").alias("largest"))
        others = known.join(largest, "group").where("class <> largest").drop("largest")
        links = links.union(materialise(link_parts(known, others, shingle, percent), "links-of-others"))
        linked = _in_classes(linked, links)

    first = rows.where("digest is not null").groupBy("digest").agg(F.min("doc_id.doc_id").alias("first"))
    grouped = first.join(linked, "digest", "left").withColumn("class", F.coalesce("class", "digest"))
    found = grouped.join(grouped.groupBy("class").agg(F.min("first").alias("component_id")), "class").select("digest", "component_id")
    own = F.col("doc_id.doc_id")
    return rows.join(found, "digest", "left").select(
        own.alias("doc_id"), "n_shingles", F.when(F.col("digest").isNull(), own).otherwise(F.col("component_id")).alias("component_id"))
