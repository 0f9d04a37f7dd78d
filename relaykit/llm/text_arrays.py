"""Whole texts of an Arrow batch as one byte array, with words and rolling hashes found by numpy.

The operators of this package see a partition as Arrow record batches. The text column of a batch
already lies in memory as one run of UTF-8 bytes with row offsets, so words, lines and n-grams of
many rows are found by array operations, without a Python loop over words. Batches are cut into
blocks of bounded bytes; only a single text longer than that makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; numpy needs about 60 bytes of memory for each.
BLOCK_BYTES = 1 << 20

#: An odd multiplier for polynomial hashes modulo 2^64, and its inverse.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

#: Byte to byte, with the letters A to Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of words made of digits, lower-case letters and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0"):ord("9") + 1] = True
ALPHANUMERIC[ord("a"):ord("z") + 1] = True
ALPHANUMERIC[128:] = True

#: Bytes of words separated by ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2^64."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        size = max(count, BLOCK_BYTES + 1)
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        have = np.multiply.accumulate(factors)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits; distinct inputs stay distinct."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Prefix sums of ``values`` times rising powers of the base; one more entry than values."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values.astype(np.uint64) * powers(BASE, len(values)), out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the ranges ``starts`` to ``ends``, wherever they lie."""
    return (prefix[ends] - prefix[starts]) * powers(BASE_INVERSE, len(prefix))[starts]


def run_hashes(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` entries that begin at ``at``."""
    return mix(range_hashes(prefix_hashes(hashes), at, at + length))


def blocks(batch: pa.RecordBatch, column: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts have ``most`` bytes at most (or one row)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(total, total[row] + most, side="right")) - 1
        end = min(max(end, row + 1), batch.num_rows)
        yield batch.slice(row, end - row)
        row = end


class Texts:
    """The texts of some rows: ``data`` holds their bytes, ``bounds`` where each row begins."""

    def __init__(self, column: pa.Array) -> None:
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        self.data = raw[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]

    def lower(self) -> Texts:
        """Lower-cases A to Z in place of the original bytes."""
        self.data = LOWER[self.data]
        return self

    def per_row(self, mask: np.ndarray) -> np.ndarray:
        """Counts the marked bytes of every row."""
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def words(self, kind: np.ndarray) -> Words:
        """Maximal runs of bytes of one kind; a run never crosses rows."""
        inside = kind[self.data]
        before = np.zeros(len(inside), dtype=bool)
        before[1:] = inside[:-1]
        edges = self.bounds[:-1][self.bounds[:-1] < len(inside)]
        before[edges] = False
        after = np.zeros(len(inside), dtype=bool)
        after[:-1] = inside[1:]
        after[edges[edges > 0] - 1] = False
        return Words(self, np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1)


class Words:
    """Words of some rows in order: first byte, byte after the last, and their row."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> None:
        self.texts, self.starts, self.ends = texts, starts, ends
        self.first = np.searchsorted(starts, texts.bounds)
        self.counts = np.diff(self.first)
        self.rows = np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        prefix = prefix_hashes(self.texts.data.astype(np.uint64) + np.uint64(1))
        return mix(range_hashes(prefix, self.starts, self.ends))

    def windows(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Each run of ``length`` words within one row: index of its first word, and its hash."""
        count = len(hashes) - length + 1
        if count <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        at = np.flatnonzero(self.rows[:count] == self.rows[length - 1:])
        return at, run_hashes(hashes, at, length)
