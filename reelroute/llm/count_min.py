"""A count-min sketch that tells keys seen once from keys that may have been seen more often."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Counters per key, and the fewest and most cells of a row of counters. The largest sketch takes 64 MB.
ROWS, MIN_CELLS, MAX_CELLS = 2, 1 << 10, 1 << 25
#: Cells that travel together.
BLOCK = 1 << 16
#: Counts stop here: only one matters.
MANY = 2


def cells_for(n_keys: int) -> int:
    """Cells of a row of counters in which few of the keys collide, within the bounds."""
    return min(MAX_CELLS, max(MIN_CELLS, 1 << (4 * max(1, n_keys) - 1).bit_length()))


def places(keys: np.ndarray, cells: int) -> np.ndarray:
    """The cell of each key in every row of counters; a key is a row of two 64-bit numbers."""
    row = np.arange(ROWS, dtype=np.uint64)[:, None]
    mixed = (keys[:, 0] + row * keys[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(32)).astype(np.int64) % cells + np.arange(ROWS)[:, None] * cells


def seen_once(sketch: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True only for keys that were certainly counted once."""
    return (sketch[places(keys, len(sketch) // ROWS)] < MANY).any(axis=0)


def digests(column: pa.Array) -> np.ndarray:
    """16-byte values as rows of two 64-bit numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, 2)


def count(keys: DataFrame, cells: int) -> np.ndarray:
    """The sketch of a column of 16-byte keys.

    Every task counts on its own and passes on the blocks that it touched; they are added up side by
    side, and the sum, whose size is bounded, reaches the driver.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(ROWS * cells, np.uint8)
        for batch in batches:
            found, times = np.unique(places(digests(batch[0]), cells), return_counts=True)
            sketch[found] = np.minimum(sketch[found] + np.minimum(times, MANY), MANY)
        for block in np.flatnonzero(np.add.reduceat(sketch, np.arange(0, len(sketch), BLOCK), dtype=np.int64)):
            part = sketch[block * BLOCK : (block + 1) * BLOCK].tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([part], pa.binary())], names=["block", "counts"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = None, None
        told = lambda: pa.RecordBatch.from_arrays([pa.array([own], pa.int64()), pa.array([total.tobytes()], pa.binary())], names=["block", "counts"])
        for batch in batches:
            for block, part in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                more = np.frombuffer(part, np.uint8)
                if block == own:
                    total = np.minimum(total + more, MANY)
                else:
                    if own is not None:
                        yield told()
                    own, total = block, more
        if own is not None:
            yield told()

    schema = "block long, counts binary"
    blocks = keys.mapInArrow(counted, schema).repartition("block").sortWithinPartitions("block").mapInArrow(added, schema)
    sketch = np.zeros(ROWS * cells, np.uint8)
    for row in blocks.toLocalIterator():
        sketch[row.block * BLOCK : row.block * BLOCK + len(row.counts)] = np.frombuffer(row.counts, np.uint8)
    return sketch
