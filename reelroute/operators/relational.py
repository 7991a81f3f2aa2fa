"""Relational helpers: distributed row index, top rows, append by name, many-to-one attach."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelroute.session import checkpoint_root, stored

_PART = "__part"
_POS = "__pos"


def with_row_index(df: DataFrame, order_by: Sequence[str | Column], index_col: str = "row_index") -> DataFrame:
    """Add a 0-based ``bigint`` position in ``order_by`` order without a single-task window.

    Rows are range-partitioned and sorted on the key; each row's position inside its partition
    comes from ``monotonically_increasing_id`` and the partition's offset from a prefix sum over
    one count per partition. That table has one row per partition, so broadcasting it is bounded
    by the partition count, not by the data. The tagged rows are checkpointed (to the session's
    checkpoint folder) so positions and counts come from one materialisation, whatever adaptive
    execution does to the partitioning later. ``order_by`` must be a total order.
    """
    checkpoint_root(df.sparkSession)
    keys = list(order_by)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = (
        ranged.select(
            "*",
            F.spark_partition_id().alias(_PART),
            F.monotonically_increasing_id().alias(_POS),
        )
        .withColumn(_POS, F.col(_POS) - F.shiftleft(F.col(_PART).cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    per_part = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_part.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART)) - F.col("__n")).alias("__offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(index_col, F.col("__offset") + F.col(_POS))
        .drop(_PART, _POS, "__offset")
    )


def top_rows(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a distributed top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def append_by_name(base: DataFrame, more: DataFrame) -> DataFrame:
    """Rows of both, matched by column name; columns missing on one side are NULL there."""
    return base.unionByName(more, allowMissingColumns=True)


def attach(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left many-to-one join: every row of ``df`` once, with the lookup's columns or NULLs.

    ``lookup`` must be unique on ``keys``. It is stored first: the join is then planned by its real
    size, and adaptive execution may split the rows of a very frequent key over several tasks,
    which it does not do above an aggregate.
    """
    return df.join(stored(lookup, "lookup"), list(keys), "left")
