"""Exact, linearly interpolated quantiles computed from a value histogram.

Spark's ``percentile`` aggregate merges every task's map of distinct values into one final
task, which does not survive a large input with many distinct values. Here the work is:

1. a distributed count per (group, value), combined on the map side;
2. values grouped into order-preserving buckets by the logarithm of their magnitude, each about
   1.6% of the magnitude wide at the default resolution, and each bucket's total turned into an
   offset by a running sum over the bucket totals of its group;
3. a running sum over the histogram rows of one bucket, plus the bucket's offset, giving every
   distinct value its position range;
4. per group and probability, the two order statistics around ``p * (n - 1)``, interpolated
   linearly (the definition ``percentile`` and NumPy use).

No window ever spans a whole group's values, the bucket function needs no pass over the data,
and the table joined back (bucket offsets) has one row per group and bucket, a few thousand for
values between 1e-18 and 1e18.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESOLUTION = 64
# Makes the natural logarithm of every positive double positive.
LEAST_LOG = 745
_V, _C, _CUM, _N, _B = "__value", "__count", "__cum", "__n", "__bucket"


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Equi-join where NULL group keys match each other (groups may be NULL, a flag or a class)."""
    renamed = right.select(*[F.col(f"`{k}`").alias(f"__r_{i}") for i, k in enumerate(keys)], *[
        F.col(f"`{c}`") for c in right.columns if c not in keys
    ])
    cond = [left[f"`{k}`"].eqNullSafe(renamed[f"__r_{i}"]) for i, k in enumerate(keys)]
    cond += [left[c] == renamed[c] for c in extra]
    joined = left.join(renamed, cond)
    return joined.drop(*[f"__r_{i}" for i in range(len(keys))], *[renamed[c] for c in extra])


def value_bucket(v: Column, resolution: int = RESOLUTION) -> Column:
    """An order-preserving integer bucket of a double: never decreases as the value grows.

    Buckets follow the logarithm of the magnitude, shifted so that it is positive for every double;
    small values such as shares spread over as many buckets as large ones.
    """
    magnitude = F.floor((F.log(F.abs(v)) + LEAST_LOG) * resolution)
    return (F.signum(v) * F.coalesce(magnitude, F.lit(0))).cast("bigint")


def quantile_table(
    df: DataFrame,
    value: Column,
    probs: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Per group of ``by`` (or one row overall), one column per probability.

    NULL values are ignored: a group whose values are all NULL appears with NULL quantiles, and
    with no ``by`` the single row holds NULLs when there is no value at all.
    """
    keys = list(by)
    key_cols = [F.col(f"`{k}`") for k in keys]
    values = df.select(*key_cols, value.cast("double").alias(_V))
    hist = values.groupBy(*key_cols, F.col(_V)).agg(F.count(F.lit(1)).alias("__rows"))
    hist = hist.select(
        *key_cols,
        _V,
        F.when(F.col(_V).isNotNull(), F.col("__rows")).otherwise(F.lit(0)).alias(_C),
        F.coalesce(value_bucket(F.col(_V), resolution), F.lit(-(2**62))).alias(_B),
    )

    totals = hist.groupBy(*key_cols, F.col(_B)).agg(F.sum(_C).alias("__total"))
    group = Window.partitionBy(*key_cols)
    before = group.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *key_cols,
        _B,
        F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"),
        F.sum("__total").over(group).alias(_N),
    )
    hist = _join_on_keys(hist, offsets, keys, extra=[_B])

    running = (
        Window.partitionBy(*key_cols, F.col(_B))
        .orderBy(F.asc_nulls_first(_V))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    hist = hist.withColumn(_CUM, F.col("__offset") + F.sum(_C).over(running))
    start = F.col(_CUM) - F.col(_C)
    aggs = []
    for p, name in zip(probs, names):
        pos = (F.col(_N) - 1) * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        v_lo = F.max(F.when((start <= lo) & (lo < F.col(_CUM)), F.col(_V)))
        v_hi = F.max(F.when((start <= hi) & (hi < F.col(_CUM)), F.col(_V)))
        frac = F.max(pos - lo)
        aggs.append((v_lo + (v_hi - v_lo) * frac).alias(name))
    return hist.groupBy(*key_cols).agg(*aggs)


def stacked_series(df: DataFrame, series: Sequence[tuple[str, Column, Column | None]]) -> DataFrame:
    """Rows ``(series, subject, value)``: each input row once per named series.

    Lets one histogram pass compute the quantiles of several measures, each optionally split by
    a subject (a flag, a cabin): ``quantile_table(stacked, F.col("value"), ..., by=["series", "subject"])``.
    """
    items = [
        F.struct(
            F.lit(name).alias("series"),
            (F.lit(None) if key is None else key).cast("string").alias("subject"),
            value.cast("double").alias("value"),
        )
        for name, value, key in series
    ]
    return df.select(F.inline(F.array(*items)))


def quantile_struct(df: DataFrame, value: Column, probs: Sequence[float], names: Sequence[str]) -> Column:
    """The overall quantiles as one struct-valued scalar subquery (evaluated once, reused)."""
    row = quantile_table(df, value, probs, names)
    return row.select(F.struct(*names)).scalar()
