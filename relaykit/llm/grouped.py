"""Groups of sorted rows inside one task, several at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int = 10_000) -> Iterator[pa.Table]:
    """Regroups the batches of a partition sorted by the number in ``column`` so that no group is
    cut. A table holds about ``rows`` rows, or one longer group."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        numbers = table[column].to_numpy()
        last = int(np.argmax(numbers == numbers[-1]))
        borders = np.append(np.flatnonzero(numbers[1:last] != numbers[:max(last - 1, 0)]) + 1, last)
        begin = 0
        while begin < last:
            end = int(borders[min(np.searchsorted(borders, begin + rows), len(borders) - 1)])
            yield table.slice(begin, end - begin)
            begin = end
        rest = table.slice(last)
    if rest is not None:
        yield rest
