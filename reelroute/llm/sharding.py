"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a key made from their group, so copies lie side by side and all else is well
mixed. The order is never computed as a whole: the bytes between a few thousand candidate keys are
counted exactly, candidates are refined only where a shard has to end or a stretch is still too
long for one task, and then every row moves once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelroute.session import stored

KEY_BITS = 128
#: Cells of the first count, and parts into which a cell is refined.
CELLS, PARTS = 1024, 64
#: Bytes by which a shard's end may miss its place, as a share of an equal shard.
TOLERANCE = 0.001


@dataclass(frozen=True)
class Cell:
    """Rows whose key is at least ``begin`` and below the next cell's: bytes, rows, smallest and largest key."""

    begin: int
    size: int
    rows: int
    low: int
    high: int


def sort_key(group: Column) -> Column:
    """A 128-bit key: hash of the group, then a number of the row that tells equal rows apart."""
    halves = (F.xxhash64(group), F.xxhash64(F.monotonically_increasing_id()))
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))


def cell_of(key: Column, begins: list[int]) -> Column:
    """The index of the cell that holds a key, given where the cells begin."""
    edges = np.frombuffer(b"".join(begin.to_bytes(KEY_BITS // 8, "big") for begin in begins), f"S{KEY_BITS // 8}")

    @F.arrow_udf(T.IntegerType())
    def cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in batches:
            own = np.frombuffer(b"".join(keys.to_pylist()), edges.dtype)
            yield pa.array(np.searchsorted(edges, own, side="right") - 1, pa.int32())

    return cell(key)


def _count(keyed: DataFrame, begins: list[int]) -> list[Cell]:
    """The cells in order, counted in one pass; one row per cell reaches the driver."""
    found = keyed.groupBy(cell_of(F.col("_key"), begins).alias("cell")).agg(
        F.sum("_size"), F.count("*"), F.min("_key"), F.max("_key")
    )
    number = lambda key: int.from_bytes(key, "big")
    by_cell = {cell: (size, rows, number(low), number(high)) for cell, size, rows, low, high in found.collect()}
    return [Cell(begin, *by_cell.get(i, (0, 0, begin, begin))) for i, begin in enumerate(begins)]


def _refined(cells: list[Cell], n_shards: int) -> list[int]:
    """Where to begin cells in the next pass: the present places, and new ones inside cells that need them."""
    total, rows = sum(cell.size for cell in cells), sum(cell.rows for cell in cells)
    begins, below = [cell.begin for cell in cells], 0
    for cell in cells:
        ends_here = below * n_shards // max(total, 1) != (below + cell.size) * n_shards // max(total, 1)
        coarse = cell.size * n_shards > TOLERANCE * total
        if cell.low < cell.high and (ends_here and coarse or cell.rows * CELLS > 4 * max(rows, CELLS)):
            span = cell.high - cell.low
            begins += {cell.low + max(1, span * part // PARTS) for part in range(1, PARTS + 1)} | {cell.low}
        below += cell.size
    return sorted(set(begins))


def shard_by_size(docs: DataFrame, n_shards: int, size: Column, group: Column) -> DataFrame:
    """The rows with ``shard`` (0 to n_shards - 1) and ``slot`` (0, 1, ... within the shard).

    Shards hold near-equal sums of ``size`` (a positive number of bytes): each ends at the row edge
    nearest to its equal share, or within TOLERANCE of it. Rows of one ``group`` are neighbours and
    part only where a shard is full, so a group larger than a shard spreads over several. Null groups
    are one group; repeated rows take a slot each; an empty table gives an empty result.
    """
    keyed = stored(docs.withColumns({"_size": size, "_key": sort_key(group)}), "keyed_rows")
    begins = [cell << (KEY_BITS - 10) for cell in range(CELLS)]
    cells = _count(keyed, begins)
    while (finer := _refined(cells, n_shards)) != begins:
        begins = finer
        cells = _count(keyed, begins)
    bytes_below = [0, *accumulate(cell.size for cell in cells)]
    rows_below = [0, *accumulate(cell.rows for cell in cells)]
    ends = [_nearest(bytes_below, bytes_below[-1] * shard / n_shards) for shard in range(1, n_shards)]
    shards = [bisect_right(ends, i) for i in range(len(cells))]
    first = [0, *ends]
    offsets = [rows_below[i] - rows_below[first[shard]] for i, shard in enumerate(shards)]

    place = F.row_number().over(Window.partitionBy("_cell").orderBy("_key"))
    celled = keyed.withColumn("_cell", cell_of(F.col("_key"), begins)).withColumn("_place", place)
    of_cell = lambda values: F.element_at(F.lit(np.array(values, np.int64)), F.col("_cell") + 1)
    placed = celled.withColumns({"shard": of_cell(shards).cast("int"), "slot": of_cell(offsets) + F.col("_place") - 1})
    return placed.drop("_cell", "_place", "_key", "_size")


def _nearest(ordered: list[int], value: float) -> int:
    """The index of the entry nearest to the value."""
    right = min(bisect_right(ordered, value), len(ordered) - 1)
    return right if abs(ordered[right] - value) < abs(ordered[right - 1] - value) else right - 1
