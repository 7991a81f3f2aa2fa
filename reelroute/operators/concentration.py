"""Market concentration: firm counts per market, market shares, Herfindahl-Hirschman index, classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# HHI thresholds: above the first is concentrated (Monopoly), above the second moderately
# concentrated (Oligopoly), anything else Competitive.
MONOPOLY_ABOVE = 0.25
OLIGOPOLY_ABOVE = 0.15


def firm_counts(
    df: DataFrame,
    market: Sequence[str],
    firm: str,
    names: Sequence[str] | None = None,
    count_name: str = "itinerary_count",
) -> DataFrame:
    """Rows per (market, firm); rows with a NULL market or firm key are left out.

    A partial (map-side) count runs before the shuffle, so a market holding a large share of
    all rows is combined locally rather than sent to one task row by row.
    """
    keys = [*market, firm]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    out = df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    if names:
        out = out.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], count_name)
    return out


def market_share(counts: DataFrame, market: Sequence[str], count_name: str = "itinerary_count") -> DataFrame:
    """Each firm's share of its market, with the market total on every firm row.

    The window runs over aggregated firm rows, one partition per market.
    """
    total = F.sum(count_name).over(Window.partitionBy(*market))
    return counts.withColumn("route_total", total).withColumn(
        "share", F.col(count_name).cast("double") / F.col("route_total").cast("double")
    )


def classify_market(hhi: Column) -> Column:
    """Market class of an HHI value; NULL stays NULL."""
    return (
        F.when(hhi > MONOPOLY_ABOVE, F.lit("Monopoly"))
        .when(hhi > OLIGOPOLY_ABOVE, F.lit("Oligopoly"))
        .when(hhi.isNotNull(), F.lit("Competitive"))
    )


def hhi(counts: DataFrame, market: Sequence[str], count_name: str = "itinerary_count") -> DataFrame:
    """Per market: number of firms, HHI = sum(n_i^2) / (sum n_i)^2 and the market class.

    Squares are summed exactly as decimals and divided once, so the result does not depend on
    the order of summation and equal shares hit the class thresholds exactly.
    """
    n = F.col(count_name).cast("decimal(38,0)")
    total = F.sum(n)
    out = counts.groupBy(*market).agg(
        F.count(F.lit(1)).alias("carriers"),
        (F.sum(n * n).cast("double") / (total.cast("double") * total.cast("double"))).alias("hhi"),
    )
    return out.withColumn("market_type", classify_market(F.col("hhi")))


def class_distribution(markets: DataFrame, class_col: str = "market_type", name: str = "route_pct") -> DataFrame:
    """Percentage of markets in each class present, two decimals with ties to even, largest first.

    The total comes from a window over the (at most three) class rows.
    """
    per_class = markets.groupBy(class_col).agg(F.count(F.lit(1)).alias("__n"))
    pct = F.col("__n").cast("double") * 100 / F.sum("__n").over(Window.partitionBy()).cast("double")
    out = per_class.select(class_col, (F.rint(pct * 100) / 100).alias(name))
    return out.orderBy(F.desc(name), F.asc(class_col))
