"""Packs documents into training sequences of a fixed capacity, cutting only those longer than it.

Best-fit packing needs to see all open sequences, which no single task can at scale. So tasks pack
their share of the pieces by themselves; best fit leaves each at most one sequence that is half
empty or more. The emptiest sequences of every task then meet as items of further best-fit rounds,
a fixed number of tasks at a time, until one task has packed the last of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaykit.llm.text_arrays import blocks
from relaykit.llm.tokens import append_to_each, default_tokenizer, text_encoder
from relaykit.session import materialise

#: Tokens a sequence holds.
CAPACITY = 2048
#: Tasks whose emptiest sequences are packed together in a round, and how many each hands on. The
#: half-empty ones among them are no more than the tasks, so as many hosts are all they can use.
FAN_IN = 16
#: Pieces one task packs.
PER_TASK = 5_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Places items, longest first, where they leave the least room. Returns the bin of every item
    and its offset there."""
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of rooms: some bin has room for exactly r more
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            place, room, count = count, capacity, count + 1
        bins[item], offsets[item] = place, capacity - room
        left = room - length
        if left:
            open_bins[left].append(place)
            rooms |= 1 << left
    return bins, offsets


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, end_id: int = 0,
                 tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Encodes every text, ends it with ``end_id`` and cuts what is longer than ``capacity``:
    ``doc_id``, ``piece``, ``start`` (ids of the document before it), ``length``, ``ids_crc32`` and,
    if asked for, ``ids``. A null or empty text is one piece with just the end id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer or default_tokenizer())
        for batch in batches:
            for block in blocks(batch, "text"):
                ids, bounds = append_to_each(*encoder.encode(block.column("text")), end_id)
                pieces = -(-np.diff(bounds) // capacity)
                rows = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = bounds[rows] + piece * capacity
                end = np.minimum(begin + capacity, bounds[rows + 1])
                ids = ids.astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), end.tolist())]
                columns = {"doc_id": block.column("doc_id").take(pa.array(rows)),
                           "piece": pa.array(piece.astype(np.int32)), "start": pa.array(piece * capacity),
                           "length": pa.array(end - begin), "ids_crc32": pa.array(sums, pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        pa.array(np.append(begin, len(ids)).astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
             + ", ids array<int>" * with_ids)


def _pack_tasks(pieces: DataFrame, capacity: int, tasks: int) -> DataFrame:
    """Packs the pieces of each task; adds ``task``, ``bin``, ``offset`` and ``filled``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        task = TaskContext.get().partitionId()
        lengths = table.column("length").to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        filled = np.bincount(bins, weights=lengths).astype(np.int64)
        for name, values in (("task", np.full(len(bins), task)), ("bin", (task << 32) + bins),
                             ("offset", offsets), ("filled", filled[bins])):
            table = table.append_column(name, pa.array(values.astype(np.int64)))
        yield from table.to_batches(max_chunksize=10_000)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(tasks).mapInArrow(
        run, f"{fields}, task long, bin long, offset long, filled long")


def _merge(carried: pd.DataFrame, capacity: int, hand_on: int) -> pd.DataFrame:
    """One best-fit round over whole sequences. Rows are first-round bins: ``bin``, its ``size``,
    and the sequence and place (``sequence_id``, ``base``) where it now stands."""
    sizes = carried.groupby("sequence_id", sort=True)["size"].sum()
    bins, offsets = best_fit(sizes.to_numpy(), capacity)
    at = sizes.index.get_indexer(carried["sequence_id"])
    hosts = sizes.index.to_numpy()[np.unique(bins, return_index=True)[1]]
    filled = np.bincount(bins, weights=sizes)
    emptiest = np.isin(np.arange(len(filled)), np.argsort(filled, kind="stable")[:hand_on])
    return carried.assign(sequence_id=hosts[bins[at]], base=carried["base"] + offsets[at],
                          open=emptiest[bins[at]])


def pack(pieces: DataFrame, capacity: int = CAPACITY, per_task: int = PER_TASK) -> DataFrame:
    """Places every row of ``pieces`` (by its ``length``, from 1 to ``capacity``) in a sequence.

    Adds ``sequence_id`` and ``offset``; sequences are filled from 0 without gaps. A task holds
    ``per_task`` rows, so choose fewer where rows carry their ids.
    """
    pieces = materialise(pieces, "pieces")
    tasks = max(1, -(-pieces.count() // per_task))
    packed = materialise(_pack_tasks(pieces, capacity, tasks), "packed")
    moved, carried = [], None
    fields = "task long, bin long, size long, sequence_id long, base long, open boolean"

    def emptiest(sequences: pd.DataFrame) -> pd.DataFrame:
        kept = sequences.nsmallest(FAN_IN, ["size", "bin"])
        return kept.assign(sequence_id=kept["bin"], base=0, open=True)

    if tasks > 1:
        carried = (packed.where(F.col("filled") < capacity).groupBy("task", "bin")
                   .agg(F.first("filled").alias("size")).groupBy("task").applyInPandas(emptiest, fields))
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        carried = materialise(
            carried.where("open").withColumn("task", F.floor(F.col("task") / FAN_IN)).groupBy("task")
            .applyInPandas(lambda rows: _merge(rows, capacity, FAN_IN), fields), "carried")
        moved.append(carried if tasks == 1 else carried.where("not open"))
    if not moved:
        return packed.withColumnRenamed("bin", "sequence_id").drop("task", "filled")
    places = reduce(DataFrame.unionByName, moved).select("bin", "sequence_id", "base")
    return (packed.join(places, "bin", "left")
            .withColumn("sequence_id", F.coalesce("sequence_id", "bin"))
            .withColumn("offset", F.col("offset") + F.coalesce("base", F.lit(0).cast("long")))
            .drop("task", "filled", "bin", "base"))
