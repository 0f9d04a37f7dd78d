"""What hangs together by links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from relaykit.llm.simhash import components
from relaykit.session import materialise

#: Different links that one task follows. More of them take several rounds over all executors.
MOST = 1_000_000


def first_reached(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest number that each of the numbers up to ``count`` is linked to, directly or through others."""
    label = np.arange(count)
    while True:
        apart = label[a] != label[b]
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label = label[label]


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that it can reach, for all ids of the links ``(a, b)`` other than roots."""
    links = materialise(links.select("a", "b").where("a <> b").distinct(), "distinct-links")
    if links.count() > MOST:
        return components(links)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            table = pa.Table.from_batches(batches).combine_chunks()
            ids = pa.chunked_array([*table["a"].chunks, *table["b"].chunks]).unique()
            ids = ids.take(pc.sort_indices(ids))
            a, b = (pc.index_in(table[c], value_set=ids).to_numpy() for c in ("a", "b"))
            root = first_reached(a, b, len(ids))
            moved = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(moved)), ids.take(pa.array(root[moved]))], names=["id", "root"])

    kind = links.schema["a"].dataType.simpleString()
    return links.coalesce(1).mapInArrow(run, f"id {kind}, root {kind}")
