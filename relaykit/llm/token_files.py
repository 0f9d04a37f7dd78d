"""Token ids of a corpus in Arrow files with random access.

A file in Arrow's stream-file format holds record batches of equal-length sequences: ``ids`` and
``mask`` are fixed-size lists, so a mapped file gives any sequence as a numpy view, without a copy.
Documents follow one another in the order of their ids and may cross sequences; each sequence also
names the documents that end in it. The last sequence of a file is padded, with a false mask.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaykit.llm.text_arrays import blocks
from relaykit.llm.tokens import append_to_each, default_tokenizer, text_encoder
from relaykit.session import materialise

#: Ids in a sequence, and sequences in a record batch.
LENGTH = 2048
BATCH = 256


def file_schema(length: int, key: pa.DataType, vocabulary: int) -> pa.Schema:
    """The columns of a sequence; ids take two bytes where the vocabulary allows it."""
    kind = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length)),
                      ("documents", pa.list_(key)), ("ends", pa.list_(pa.int32()))])


class SequenceWriter:
    """Cuts a run of documents into sequences and writes them batch by batch."""

    def __init__(self, sink, length: int, key: pa.DataType, vocabulary: int) -> None:
        self.length, self.schema = length, file_schema(length, key, vocabulary)
        self.file = pa.ipc.new_file(sink, self.schema)
        self.ids, self.keys, self.ends = [], [], []
        self.waiting = self.tokens = 0

    def add(self, ids: np.ndarray, bounds: np.ndarray, keys: pa.Array) -> None:
        """Appends whole documents."""
        self.ids.append(ids)
        self.keys.append(keys)
        self.ends.append(self.waiting + bounds[1:])
        self.waiting += len(ids)
        self.tokens += len(ids)
        if self.waiting >= BATCH * self.length:
            self._write(self.waiting // self.length)

    def _write(self, count: int) -> None:
        ids, ends = np.concatenate(self.ids), np.concatenate(self.ends)
        keys = pa.concat_arrays(self.keys)
        size = count * self.length
        done = int(np.searchsorted(ends, size, side="right"))
        values = np.zeros(size, dtype=self.schema.field("ids").type.value_type.to_pandas_dtype())
        values[:len(ids)] = ids[:size]
        per_row = np.append(np.searchsorted(ends[:done], np.arange(count) * self.length, side="right"), done)
        offsets = pa.array(per_row.astype(np.int32))
        self.file.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length),
             pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < len(ids)), self.length),
             pa.ListArray.from_arrays(offsets, keys[:done]),
             pa.ListArray.from_arrays(offsets, pa.array(((ends[:done] - 1) % self.length + 1).astype(np.int32)))],
            schema=self.schema), )
        self.ids, self.keys, self.ends = [ids[size:]], [keys[done:]], [ends[done:] - size]
        self.waiting = max(0, len(ids) - size)

    def close(self) -> None:
        """Writes what is left, padded, and finishes the file."""
        if self.waiting:
            self._write(-(-self.waiting // self.length))
        self.file.close()


def write_sequences(docs: DataFrame, folder: str, end_id: int = 2, length: int = LENGTH,
                    tokenizer: str | None = None) -> DataFrame:
    """Encodes every text, ends it with ``end_id`` and writes all documents in ascending order of
    ``doc_id`` (equal ids by text) to files in ``folder``, one per range of ids.

    Returns the list of files: ``part``, ``file``, ``tokens`` and ``start``, the ids in all parts
    before. A repeated task writes a file of its own, and only listed files count. Null texts have
    just the end id.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer or default_tokenizer())
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
        writer = None
        with store.open_output_stream(f"{root}/{name}") as sink:
            for batch in batches:
                for block in blocks(batch, "text"):
                    keys = block.column("doc_id")
                    writer = writer or SequenceWriter(sink, length, keys.type,
                                                      encoder.tokenizer.get_vocab_size())
                    writer.add(*append_to_each(*encoder.encode(block.column("text")), end_id), keys)
            if writer:
                writer.close()
        if writer:
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "tokens": [writer.tokens]})
        else:
            store.delete_file(f"{root}/{name}")

    files = materialise(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                        .mapInArrow(run, "part long, file string, tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0).cast("long")))


def read_documents(files: DataFrame, folder: str, key_type: str = "long") -> DataFrame:
    """Reads the files back, one task for each: per document its ``doc_id``, ``start``, ``n_tokens``
    and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for listed in batch.to_pylist():
                with store.open_input_file(f"{root}/{listed['file']}") as source:
                    start, begun, crc = listed["start"], 0, 0
                    reader = pa.ipc.open_file(source)
                    for number in range(reader.num_record_batches):
                        part = reader.get_batch(number)
                        length = part.schema.field("ids").type.list_size
                        ids = part.column("ids").flatten().to_numpy().astype("<u4")
                        ids = ids[:part.column("mask").flatten().true_count]
                        ends = part.column("ends")
                        rows = np.repeat(np.arange(len(ends)), np.diff(ends.offsets.to_numpy()))
                        ends = rows * length + ends.flatten().to_numpy()
                        counts, sums, at = [], [], 0
                        for end in ends.tolist():
                            counts.append(begun + end - at)
                            sums.append(zlib.crc32(ids[at:end], crc))
                            at, begun, crc = end, 0, 0
                        begun, crc = begun + len(ids) - at, zlib.crc32(ids[at:], crc)
                        starts = start + np.cumsum([0, *counts])
                        start = int(starts[-1])
                        yield pa.RecordBatch.from_arrays(
                            [part.column("documents").flatten(), pa.array(starts[:-1].astype(np.int64)),
                             pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                            names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.repartition(max(1, files.count())).mapInArrow(
        run, f"doc_id {key_type}, start long, n_tokens long, ids_crc32 long")


def open_sequences(path: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Maps a local file into memory: per record batch its ids, as a view with one row for each
    sequence, and their number before the padding."""
    reader = pa.ipc.open_file(pa.memory_map(path))
    found = []
    for number in range(reader.num_record_batches):
        batch = reader.get_batch(number)
        ids = batch.column("ids")
        found.append((ids.flatten().to_numpy(zero_copy_only=True).reshape(len(ids), -1),
                      batch.column("mask").flatten().true_count))
    return found
