"""Removes passages that occur more than once in a collection of texts, byte for byte.

A passage is repeated if its ``LENGTH`` bytes also start somewhere else. Sorting the suffixes of a
whole corpus to find out is too much for a cluster, but equal passages have equal parts: the
smallest hash of the ``GRAM``-byte strings in a passage is its key. Neighbouring passages mostly
share a key and form one stretch of text. Stretches that occur twice are repeated throughout, and
those whose key occurs nowhere else hold nothing repeated. What is left are stretches that share a key but
not all of their text. Their suffixes are sorted within the key by a mergesort that compares two
suffixes in logarithmic time: prefix hashes and a binary search find how far they agree, and the
next byte decides. Neighbours that agree over a whole passage are checked byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaykit.llm.grouped import whole_groups
from relaykit.llm.text_arrays import Texts, blocks, mix, prefix_hashes, range_hashes
from relaykit.session import materialise

#: Bytes of a passage, and of the strings whose smallest hash is its key.
LENGTH, GRAM = 400, 200
#: Stretches with one key that are sorted together. A key with more is dealt out to several tasks,
#: whose distinct passages are then matched by hash.
MOST = 1000


def _stretches(texts: Texts, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Per stretch of passages with one key: its row, first byte, number of passages, key, the hash of
    its text, and whether the key's string occurs in it more than once."""
    data, bounds, width = texts.data, texts.bounds, length - gram + 1
    if len(data) < length:
        return tuple(np.zeros(0, dtype=np.uint64) for _ in range(6))
    prefix = prefix_hashes(data.astype(np.uint64) + np.uint64(1))
    at = np.arange(len(data) - gram + 1)
    grams = mix(range_hashes(prefix, at, at + gram))
    # Smallest value of each window: the later part of one block and the earlier part of the next.
    padded = np.append(grams, np.full(-len(grams) % width, ~np.uint64(0))).reshape(-1, width)
    early = np.minimum.accumulate(padded, axis=1).ravel()
    late = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(data) - length + 1
    keys = np.minimum(late[:count], early[width - 1:width - 1 + count])
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:count]
    inside = np.arange(count) + length <= bounds[rows + 1]
    new = np.ones(count, dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1]) | (inside[1:] != inside[:-1])
    begin = np.flatnonzero(new)
    sizes = np.diff(np.append(begin, count))
    begin, sizes = begin[inside[begin]], sizes[inside[begin]]
    texts_of = mix(range_hashes(prefix, begin, begin + sizes - 1 + length))
    step = np.arange(width)
    first = begin + np.argmax(grams[begin[:, None] + step] == keys[begin, None], axis=1)
    last = begin + sizes - 1
    last = last + width - 1 - np.argmax(grams[last[:, None] + step[::-1]] == keys[begin, None], axis=1)
    return rows[begin], begin - bounds[rows[begin]], sizes, keys[begin], texts_of, first != last


class Suffixes:
    """Suffixes of a text, compared over their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int) -> None:
        self.data, self.length = data, length
        self.prefix = prefix_hashes(data.astype(np.uint64) + np.uint64(1))

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes, up to the length, the suffixes at ``a`` and ``b`` have in common."""
        low, high = np.zeros(len(a), dtype=np.int64), np.full(len(a), self.length)
        for _ in range(self.length.bit_length()):
            middle = (low + high + 1) // 2
            same = range_hashes(self.prefix, a, a + middle) == range_hashes(self.prefix, b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``a`` comes before that at ``b``; ``ties`` decides for equal ones."""
        common = self.agree(a, b)
        equal = common == self.length
        common[equal] = 0
        return np.where(equal, ties, self.data[a + common] < self.data[b + common])

    def sort(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Order of the suffixes at ``starts`` inside each of the ascending ``groups``: a mergesort of
        all groups at once, in which every suffix finds its rank in the run beside its own."""
        count = len(starts)
        first = np.searchsorted(groups, groups, side="left")
        end = np.searchsorted(groups, groups, side="right")
        order, place, width = np.arange(count), np.arange(count) - first, 1
        while count and width < (end - first).max():
            run = place // width
            other = np.minimum(first + (run ^ 1) * width, end)
            low, high = other.copy(), np.minimum(other + width, end)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                later = self.before(starts[order[middle]], starts[order[open_]], (run[open_] & 1) == 1)
                low[open_] = np.where(later, middle + 1, low[open_])
                high[open_] = np.where(later, high[open_], middle)
            target = first + (run & ~1) * width + place % width + low - other
            merged = np.empty_like(order)
            merged[target] = order
            order, width = merged, width * 2
        return order

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compares passages byte by byte, in parts of bounded memory."""
        step = np.arange(self.length)
        return np.concatenate([np.zeros(0, dtype=bool), *[
            (self.data[a[i:i + 4096, None] + step] == self.data[b[i:i + 4096, None] + step]).all(axis=1)
            for i in range(0, len(a), 4096)]])

    def verified(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of passages are equal. A pair one byte after an equal pair differs from it in
        one byte, so whole passages are compared only where such a series begins."""
        order = np.lexsort((a, b - a))
        x, y = a[order], b[order]
        head = np.ones(len(x), dtype=bool)
        head[1:] = (x[1:] != x[:-1] + 1) | (y[1:] != y[:-1] + 1)
        good = self.data[x + self.length - 1] == self.data[y + self.length - 1]
        good[head] = self.equal(x[head], y[head])
        if not good.all():
            good = self.equal(x, y)
        out = np.empty_like(good)
        out[order] = good
        return out


def repeated_passages(stretches: list[bytes], keys: np.ndarray, length: int, gram: int):
    """Finds the repeated passages of all stretches within their keys. Returns for every passage its
    stretch, its place there, whether it is repeated, whether it is the first of its equals, and
    its hash.

    Equal passages hold their key's string at the same distance from their start. So only the
    suffixes that begin with the key's string are sorted by comparison. The order of the suffixes
    one byte further left follows from theirs by a stable sort on that byte, and so on.
    """
    sizes = np.array([len(s) for s in stretches])
    begin = np.cumsum(sizes) - sizes
    suffixes = Suffixes(np.frombuffer(b"".join([*stretches, bytes(length)]), dtype=np.uint8), length)
    data, prefix = suffixes.data, suffixes.prefix
    _, group = np.unique(keys, return_inverse=True)
    at = np.arange(sizes.sum() - gram + 1)
    holder = np.searchsorted(begin, at, side="right") - 1
    anchors = np.flatnonzero(mix(range_hashes(prefix, at, at + gram)) == keys[holder])
    holder = holder[anchors]
    # Passages left of an anchor belong to it as far as the anchor or the stretch before.
    reach = anchors - np.maximum(np.append(-1, anchors[:-1]) + 1, begin[holder])
    last = begin[holder] + sizes[holder] - length

    by_group = np.argsort(group[holder], kind="stable")
    order = by_group[suffixes.sort(anchors[by_group], group[holder[by_group]])]
    pairs = []
    for distance in range(length - gram + 1):
        if distance:
            order = order[reach[order] >= distance]
            left = group[holder[order]] * 256 + data[anchors[order] - distance]
            order = order[np.argsort(left, kind="stable")]
        start = anchors[order] - distance
        full = start <= last[order]
        start, of = start[full], group[holder[order[full]]]
        a, b = start[:-1], start[1:]
        near = of[1:] == of[:-1]
        a, b = a[near], b[near]
        same = range_hashes(prefix, a, a + length) == range_hashes(prefix, b, b + length)
        pairs.append(np.stack([a[same], b[same]]))
    a, b = np.concatenate(pairs, axis=1)
    good = suffixes.verified(a, b)
    repeated, first = np.zeros(len(data), dtype=bool), np.ones(len(data), dtype=bool)
    repeated[a[good]] = repeated[b[good]] = True
    first[b[good]] = False

    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = begin[owner] + place
    return owner, place, repeated[starts], first[starts], mix(range_hashes(prefix, starts, starts + length))


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with ``row``, which tells apart different texts under one id."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("row"), text.alias("text"))


def _same_row(a: DataFrame, b: DataFrame):
    return (a["row"] == b["row"]) & a["doc_id"].eqNullSafe(b["doc_id"])


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Byte ranges made of repeated passages: ``doc_id``, ``row`` (hash of the text) and ``spans``, an
    array of ``(begin, end)`` that may overlap. Documents without any are left out."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                rows, begin, sizes, keys, texts, inner = _stretches(Texts(block.column("text")), length, gram)
                rows = pa.array(rows.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(rows), block.column("row").take(rows),
                     pa.array(begin.astype(np.int32)), pa.array(sizes.astype(np.int32)),
                     pa.array(keys.view(np.int64)), pa.array(texts.view(np.int64)), pa.array(inner.astype(bool))],
                    names=["doc_id", "row", "begin", "passages", "key", "text_hash", "inner"])

    stretches = materialise(_keyed(docs).mapInArrow(
        cut, f"doc_id {kind}, row long, begin int, passages int, key long, text_hash long, inner boolean"), "stretches")
    same = ["key", "text_hash", "passages"]
    common = materialise(stretches.join(
        stretches.groupBy("key").agg(F.count("*").alias("n"), F.max("inner").alias("within"))
        .where("n > 1 or within").select("key"), "key"), "common-stretches")
    distinct = common.groupBy(*same).agg(F.count("*").alias("times"), F.max("inner").alias("inner"),
                                         F.min(F.struct("doc_id", "row", "begin")).alias("at"))
    whole = common.join(distinct.where("times > 1").select(*same), same).select(
        "doc_id", "row", "begin", (F.col("begin") + F.col("passages") - 1 + length).alias("end"))

    shared = distinct.groupBy("key").agg(
        F.count("*").alias("different"), F.max("inner").alias("within")).where("different > 1 or within")
    mixed = distinct.join(shared, "key").select(
        *same, "times", "at.*", F.ceil(F.col("different") / MOST).alias("parts"))
    wanted = mixed.groupBy("doc_id", "row").agg(F.collect_list(F.struct(*same, "times", "begin", "parts")).alias("s"))
    keyed = _keyed(docs).withColumn("bytes", F.encode("text", "UTF-8"))
    texts = (keyed.join(wanted, _same_row(keyed, wanted))
             .select(wanted["doc_id"], wanted["row"], F.explode(F.transform("s", lambda s: F.struct(
                 s.alias("of"), F.substring("bytes", s["begin"] + 1, s["passages"] - 1 + length).alias("bytes")))).alias("s"))
             .select("doc_id", "row", "s.of.*", "s.bytes")
             .withColumn("sorted_with", F.xxhash64("key", F.pmod(F.xxhash64("text_hash"), "parts"))))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "sorted_with", rows=MOST):
            keys = table["key"].to_numpy().view(np.uint64)
            owner, place, repeated, first, hashes = repeated_passages(
                table["bytes"].to_pylist(), keys, length, gram)
            known = table["times"].to_numpy() > 1
            split = table["parts"].to_numpy() > 1
            # Runs of repeated passages, then the passages that other parts of a key may hold too.
            marked = repeated & ~known[owner]
            start = marked & ~np.append(False, marked[:-1] & (owner[1:] == owner[:-1]))
            stop = marked & ~np.append(marked[1:] & (owner[1:] == owner[:-1]), False)
            alone = np.flatnonzero(split[owner] & first)
            a, b = np.flatnonzero(start), np.flatnonzero(stop)
            rows = np.append(owner[a], owner[alone])
            begin = table["begin"].to_numpy()[rows]
            yield pa.RecordBatch.from_arrays(
                [table[c].combine_chunks().take(pa.array(rows)) for c in ("doc_id", "row")]
                + [pa.array((begin + np.append(place[a], place[alone])).astype(np.int32)),
                   pa.array((begin + np.append(place[b], place[alone]) + length).astype(np.int32)),
                   pa.array(np.append(hashes[a], hashes[alone]).view(np.int64),
                            mask=np.arange(len(rows)) < len(a))],
                names=["doc_id", "row", "begin", "end", "passage"])

    found = materialise(texts.repartition("sorted_with").sortWithinPartitions("sorted_with").mapInArrow(
        find, f"doc_id {kind}, row long, begin int, end int, passage long"), "repeated-passages")
    across = found.where("passage is not null")
    again = across.groupBy("passage").count().where("count > 1").select("passage")
    partly = found.where("passage is null").drop("passage").union(across.join(again, "passage").drop("passage"))
    return whole.union(partly).groupBy("doc_id", "row").agg(
        F.collect_set(F.struct("begin", "end")).alias("spans"))


def deduplicate(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Every document without its repeated passages: ``doc_id``, ``n_bytes``, ``removed`` (maximal
    ranges, in order) and ``kept``, the remaining bytes joined. A cut may fall inside a character.
    Null texts count as empty; copies of a document lose all passages in each of them."""
    spans, keyed = repeated_spans(docs, length, gram), _keyed(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                sizes, removed, kept = [], [], []
                for text, found in zip(block.column("text").to_pylist(), block.column("spans").to_pylist()):
                    data, gone, left, at = text.encode(), [], [], 0
                    for begin, end in sorted((s["begin"], s["end"]) for s in found or []):
                        if gone and begin <= gone[-1][1]:
                            gone[-1][1] = max(gone[-1][1], end)
                        else:
                            gone.append([begin, end])
                    for begin, end in gone:
                        left.append(data[at:begin])
                        at = end
                    sizes.append(len(data))
                    removed.append(gone)
                    kept.append(b"".join([*left, data[at:]]))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(sizes, pa.int64()),
                     pa.array(removed, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "removed", "kept"])

    return (keyed.join(spans, _same_row(keyed, spans), "left").select(keyed["doc_id"], "text", "spans")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, removed array<array<long>>, kept binary"))
