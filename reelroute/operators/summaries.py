"""Summaries: frequencies, grouped five-number statistics, pivoted counts and numeric descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelroute.operators.quantiles import quantile_struct, quantile_table

QUARTILES = (0.25, 0.5, 0.75)


def frequency(df: DataFrame, keys: Sequence[str], count_name: str = "count", sort: bool = True) -> DataFrame:
    """Rows per key combination (NULL keys form their own group), ascending by key when ``sort``."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return out.orderBy(*[F.asc_nulls_first(k) for k in keys]) if sort else out


def mean_of_distinct(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row: the unweighted mean of the distinct non-NULL values of ``col``."""
    return df.agg(F.expr(f"avg(DISTINCT `{col}`)").alias(name))


def mean_of(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row: the mean of ``col`` over all rows (NULL when there are none)."""
    return df.agg(F.avg(col).alias(name))


def five_stats(value: str, prefix: str, count_col: str | None = None) -> list[Column]:
    """Count, min, max, mean and sample deviation of ``value`` as named aggregate expressions.

    ``count_col`` names the column whose non-NULL values are counted (``value`` by default).
    """
    return [
        F.count(count_col or value).alias(f"{prefix}_count"),
        F.min(value).alias(f"{prefix}_min"),
        F.max(value).alias(f"{prefix}_max"),
        F.avg(value).alias(f"{prefix}_mean"),
        F.stddev_samp(value).alias(f"{prefix}_stddev"),
    ]


def grouped_stats(
    df: DataFrame, keys: Sequence[str], value: str, prefix: str, count_col: str | None = None
) -> DataFrame:
    """Five statistics of ``value`` per key combination, ascending by key."""
    out = df.groupBy(*keys).agg(*five_stats(value, prefix, count_col))
    return out.orderBy(*[F.asc_nulls_first(k) for k in keys])


def pivot_counts(
    df: DataFrame, row_key: str, pivot_col: str, values: Sequence[int | str], prefix: str
) -> DataFrame:
    """One row per ``row_key`` with a count column per listed pivot value (0 when absent).

    Written as conditional counts in one hash aggregate: the same result as ``pivot`` with
    explicit values, without its second aggregation. Unlisted values get no column.
    """
    counts = [F.count_if(F.col(pivot_col) == F.lit(v)).alias(f"{prefix}{v}") for v in values]
    return df.groupBy(row_key).agg(*counts).orderBy(F.asc_nulls_first(row_key))


def moment_stats(value: Column, prefix: str = "") -> list[tuple[str, Column]]:
    """Count, mean, sample deviation, min and max of non-NULL values, as named aggregates."""
    return [
        (f"{prefix}n", F.count(value)),
        (f"{prefix}mean", F.avg(value)),
        (f"{prefix}stddev", F.stddev_samp(value)),
        (f"{prefix}min", F.min(value).cast("double")),
        (f"{prefix}max", F.max(value).cast("double")),
    ]


def quartile_names(prefix: str = "") -> list[str]:
    return [f"{prefix}p{int(q * 100)}" for q in QUARTILES]


def describe_order(prefix: str = "") -> list[str]:
    return [f"{prefix}n", f"{prefix}mean", f"{prefix}stddev", f"{prefix}min", *quartile_names(prefix), f"{prefix}max"]


def sketch_quartiles(value: Column, prefix: str, accuracy: int) -> list[tuple[str, Column]]:
    """Quartiles from the mergeable quantile sketch: rank error at most n / accuracy."""
    qs = F.percentile_approx(value, F.array(*[F.lit(q) for q in QUARTILES]), accuracy)
    return [(name, F.get(qs, i).cast("double")) for i, name in enumerate(quartile_names(prefix))]


def describe(df: DataFrame, value: Column, prefix: str = "", accuracy: int | None = None) -> DataFrame:
    """One row: count, mean, sample deviation, min, quartiles and max of non-NULL values.

    Exact interpolated quartiles come from a value histogram (see ``quantiles``); with
    ``accuracy`` they come from the quantile sketch in the same aggregate pass.
    """
    named = dict(moment_stats(value, prefix))
    if accuracy is not None:
        named.update(sketch_quartiles(value, prefix, accuracy))
        return df.agg(*[named[n].alias(n) for n in describe_order(prefix)])
    stats = df.agg(*[c.alias(n) for n, c in named.items()])
    qs = quantile_struct(df, value, QUARTILES, quartile_names(prefix))
    cols = {n: F.col(n) for n in named} | {n: qs[n] for n in quartile_names(prefix)}
    return stats.select(*[cols[n].alias(n) for n in describe_order(prefix)])


def median_gap(df: DataFrame, value: Column, flag: Column) -> DataFrame:
    """Exact medians of ``value`` where ``flag`` is true and where it is false, and their difference.

    Rows whose flag is NULL belong to neither side; an empty side gives NULL.
    """
    sides = df.select(flag.alias("__flag"), value.alias("__x"))
    med = quantile_table(sides, F.col("__x"), [0.5], ["__median"], by=["__flag"])
    both = med.agg(
        F.max(F.when(F.col("__flag"), F.col("__median"))).alias("median_true"),
        F.max(F.when(~F.col("__flag"), F.col("__median"))).alias("median_false"),
    )
    return both.withColumn("difference", F.col("median_true") - F.col("median_false"))
