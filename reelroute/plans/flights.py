"""Flight-fare workload: type raw itineraries, measure route concentration, audit data quality.

Routes are directed (origin, destination) pairs and a carrier is the whole packed airline-code
list, so one airline's one-leg and two-leg trips compete as different firms.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelroute.functions.lists import count_elements
from reelroute.functions.parse import duration_seconds, to_bool
from reelroute.operators import quality as q
from reelroute.operators.concentration import class_distribution, firm_counts, hhi, market_share
from reelroute.operators.quantiles import quantile_table, stacked_series
from reelroute.operators.relational import attach, top_rows
from reelroute.operators.summaries import QUARTILES, describe, quartile_names
from reelroute.sources.files import read_table

MARKET = ("startingAirport", "destinationAirport")
CARRIER = "segmentsAirlineCode"
ROUTE_KEYS = ("origin", "destination")
TOP_MISSING = 15
APPROX_ACCURACY = 1000
FIGURE_ROWS = "array<struct<section:string,metric:string,subject:string,value:double>>"


# ---------------------------------------------------------------- typed load


def load_itineraries(raw: DataFrame, *more: Column) -> DataFrame:
    """One typed row per raw row: dates, flags, fares, seats, duration, distance and leg count, then ``more``."""
    return raw.select(
        F.col("legId").alias("leg_id"),
        q.date_value(raw, "searchDate").alias("search_date"),
        q.date_value(raw, "flightDate").alias("flight_date"),
        F.col("startingAirport").alias("starting_airport"),
        F.col("destinationAirport").alias("destination_airport"),
        to_bool(F.col("isBasicEconomy")).alias("is_basic_economy"),
        to_bool(F.col("isRefundable")).alias("is_refundable"),
        to_bool(F.col("isNonStop")).alias("is_non_stop"),
        q.numeric(raw, "baseFare").alias("base_fare"),
        q.numeric(raw, "totalFare").alias("total_fare"),
        q.numeric(raw, "seatsRemaining").alias("seats_remaining"),
        duration_seconds(F.col("travelDuration")).alias("duration_seconds"),
        q.numeric(raw, "totalTravelDistance").alias("total_travel_distance"),
        count_elements(F.col("segmentsAirlineCode")).alias("leg_count"),
        *more,
    )


def write_typed_itineraries(typed: DataFrame, path: str) -> None:
    """The typed table as Parquet."""
    typed.write.parquet(path)


# ---------------------------------------------------------------- concentration


def route_carrier_counts(raw: DataFrame) -> DataFrame:
    """Itineraries per directed route and carrier string (rows with a NULL key left out)."""
    return firm_counts(raw, MARKET, CARRIER, names=(*ROUTE_KEYS, "carrier"))


def carrier_market_share(raw: DataFrame) -> DataFrame:
    """Each carrier's share of its route, with the route total."""
    return market_share(route_carrier_counts(raw), ROUTE_KEYS)


def market_structure(raw: DataFrame) -> DataFrame:
    """HHI, carrier count and market class of every directed route."""
    return hhi(route_carrier_counts(raw), ROUTE_KEYS).select("origin", "destination", "carriers", "hhi", "market_type")


def write_routes(routes: DataFrame, path: str) -> None:
    """The route table as Parquet."""
    routes.write.parquet(path)


def market_type_distribution(routes: DataFrame) -> DataFrame:
    """Percentage of routes in each market class, largest first."""
    return class_distribution(routes)


def with_market(raw: DataFrame, routes: DataFrame | None = None) -> DataFrame:
    """Every itinerary row with its route's ``hhi`` and ``market_type`` (NULL without a route)."""
    routes = market_structure(raw) if routes is None else routes
    lookup = routes.select(
        F.col("origin").alias(MARKET[0]), F.col("destination").alias(MARKET[1]), "hhi", "market_type"
    )
    return attach(raw, lookup, MARKET)


def itineraries_with_market(raw: DataFrame) -> DataFrame:
    return with_market(raw).select("legId", *MARKET, "totalFare", "hhi", "market_type")


def route_fare_summary(raw: DataFrame) -> DataFrame:
    """Per directed route: itineraries, concentration and class, and the fare quartiles and mean.

    One row per route among rows with both airports; routes without any carrier string have
    NULL concentration. Both sides are aggregated per route before they meet.
    """
    keyed = raw.where(F.col(MARKET[0]).isNotNull() & F.col(MARKET[1]).isNotNull()).select(
        F.col(MARKET[0]).alias("origin"), F.col(MARKET[1]).alias("destination"), q.numeric(raw, "totalFare").alias("fare")
    )
    counts = keyed.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("itineraries"), F.avg("fare").alias("fare_mean")
    )
    quartiles = quantile_table(keyed, F.col("fare"), QUARTILES, ["fare_p25", "fare_median", "fare_p75"], by=["origin", "destination"])
    out = counts.join(quartiles, ["origin", "destination"]).join(market_structure(raw), ["origin", "destination"], "left")
    return out.select(
        "origin", "destination", "itineraries", "carriers", "hhi", "market_type",
        "fare_p25", "fare_median", "fare_p75", "fare_mean",
    )


def route_concentration_trend(raw: DataFrame) -> DataFrame:
    """HHI and market class per directed route and search month (rows whose search date parses).

    The month is a market dimension next to the route, so one pass counts carriers per
    (route, month) and a second folds them into the index.
    """
    month = F.trunc(q.date_value(raw, "searchDate").cast("date"), "month").cast("timestamp_ntz")
    dated = raw.where(month.isNotNull()).withColumn("search_month", month)
    counts = firm_counts(dated, [*MARKET, "search_month"], CARRIER, names=(*ROUTE_KEYS, "search_month", "carrier"))
    out = hhi(counts, [*ROUTE_KEYS, "search_month"])
    return out.select("origin", "destination", "search_month", "carriers", "hhi", "market_type").orderBy(
        "origin", "destination", "search_month"
    )


def carrier_route_presence(raw: DataFrame) -> DataFrame:
    """Per carrier string: routes served, itineraries, and the median and largest route share.

    Built on the per-route shares, so each carrier row summarises aggregated (route, carrier)
    rows; the median is exact, from the share histogram per carrier.
    """
    shares = carrier_market_share(raw)
    stats = shares.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("routes"),
        F.sum("itinerary_count").alias("itineraries"),
        F.max("share").alias("max_share"),
    )
    medians = quantile_table(shares, F.col("share"), [0.5], ["median_share"], by=["carrier"])
    out = stats.join(medians, "carrier")
    return out.select("carrier", "routes", "itineraries", "median_share", "max_share").orderBy(
        F.desc("routes"), F.asc("carrier")
    )


def fare_by_market_type(raw: DataFrame) -> DataFrame:
    """Itineraries and fare median and mean per market class of their route (NULL: no route)."""
    attached = with_market(raw).select("market_type", q.numeric(raw, "totalFare").alias("fare"))
    stats = attached.groupBy("market_type").agg(F.count(F.lit(1)).alias("itineraries"), F.avg("fare").alias("fare_mean"))
    medians = quantile_table(attached, F.col("fare"), [0.5], ["fare_median"], by=["market_type"]).withColumnRenamed(
        "market_type", "__class"
    )
    out = stats.join(medians, stats["market_type"].eqNullSafe(medians["__class"]))
    return out.select("market_type", "itineraries", "fare_median", "fare_mean").orderBy(F.asc_nulls_last("market_type"))


# ---------------------------------------------------------------- single checks


def duplicate_leg_check(raw: DataFrame) -> DataFrame:
    return q.run_figures(raw, q.duplicate_figures(raw))


def fare_check(raw: DataFrame) -> DataFrame:
    return q.run_figures(raw, q.fare_figures(raw))


def flag_check(raw: DataFrame) -> DataFrame:
    return q.figures_by_subject(raw, q.flag_figures(raw), "column")


def seats_check(raw: DataFrame) -> DataFrame:
    return q.with_quartiles(raw, q.seats_figures(raw), q.numeric(raw, "seatsRemaining"), "seats_")


def date_check(raw: DataFrame) -> DataFrame:
    return q.run_figures(raw, q.date_figures(raw))


def booking_window_check(raw: DataFrame) -> DataFrame:
    return q.with_quartiles(raw, q.booking_window_figures(raw), q.lead_days(raw), "lead_")


def leg_count_check(raw: DataFrame) -> DataFrame:
    return q.run_figures(raw, q.leg_count_figures(raw))


def endpoint_check(raw: DataFrame) -> DataFrame:
    return q.run_figures(raw, q.endpoint_figures(raw))


def nonstop_check(raw: DataFrame) -> DataFrame:
    return q.run_figures(raw, q.nonstop_figures(raw))


def duration_check(raw: DataFrame, tol: float = q.TOLERANCE) -> DataFrame:
    return q.run_figures(raw, q.duration_figures(raw, tol=tol))


def distance_check(raw: DataFrame, tol: float = q.TOLERANCE) -> DataFrame:
    return q.run_figures(raw, q.distance_figures(raw, tol=tol))


def refundable_uplift(raw: DataFrame) -> DataFrame:
    return q.median_gap_table(raw, "totalFare", "isRefundable")


def nonstop_premium(raw: DataFrame) -> DataFrame:
    return q.median_gap_table(raw, "totalFare", "isNonStop")


def cabin_ladder(raw: DataFrame, accuracy: int | None = None) -> DataFrame:
    return q.median_by_group(raw, "totalFare", "segmentsCabinCode", accuracy=accuracy)


def missingness(raw: DataFrame) -> DataFrame:
    """Percentage missing per column, largest first (ties by column name)."""
    out = q.figures_by_subject(raw, q.missing_figures(raw), "column")
    return out.orderBy(F.desc_nulls_last("missing_pct"), F.asc("column"))


def top_missing_columns(raw: DataFrame, k: int = TOP_MISSING) -> DataFrame:
    """The ``k`` columns with the most missing values, in unrounded order, rounded half to even."""
    order = [F.desc_nulls_last("missing_pct"), F.asc("column")]
    ranked = top_rows(missingness(raw), order, k).orderBy(*order)
    return ranked.select("column", (F.rint(F.col("missing_pct") * 100) / 100).alias("missing_pct"))


def price_outliers(raw: DataFrame, k: float = q.FENCE_IQRS, accuracy: int | None = None) -> DataFrame:
    return q.fence_outliers(raw, "totalFare", k=k, accuracy=accuracy)


def describe_total_fare(raw: DataFrame, accuracy: int | None = None) -> DataFrame:
    return describe(raw, q.numeric(raw, "totalFare"), "", accuracy)


# ---------------------------------------------------------------- the whole audit

# Scalar checks fused into one aggregate pass over the attached table, in report order; their
# quartiles and medians come from separate histogram branches.
SCALAR_CHECKS: tuple[tuple[str, Callable[[DataFrame], list[q.Figure]]], ...] = (
    ("fare_check", q.fare_figures),
    ("flag_check", q.flag_figures),
    ("seats_check", q.seats_figures),
    ("date_check", q.date_figures),
    ("booking_window_check", q.booking_window_figures),
    ("leg_count_check", q.leg_count_figures),
    ("endpoint_check", q.endpoint_figures),
    ("nonstop_check", q.nonstop_figures),
    ("duration_check", q.duration_figures),
    ("distance_check", q.distance_figures),
    ("missingness", q.missing_figures),
)


def _long(wide: DataFrame, labels: list[tuple[str, str, str | None, Column]]) -> DataFrame:
    rows = [
        F.struct(
            F.lit(section).alias("section"),
            F.lit(metric).alias("metric"),
            F.lit(subject).cast("string").alias("subject"),
            value.cast("double").alias("value"),
        )
        for section, metric, subject, value in labels
    ]
    return wide.select(F.inline(F.array(*rows)))


def _table_figures(df: DataFrame, section: str, subject_col: str | None, metrics: list[str]) -> DataFrame:
    labels = []
    for m in metrics:
        subject = F.col(subject_col).cast("string") if subject_col else F.lit(None).cast("string")
        labels.append(F.struct(
            F.lit(section).alias("section"), F.lit(m).alias("metric"), subject.alias("subject"),
            F.col(m).cast("double").alias("value"),
        ))
    return df.select(F.inline(F.array(*labels)))


def _quantile_sections(raw: DataFrame) -> list[DataFrame]:
    """Quartiles, medians and fences of the audit from one histogram pass over stacked series."""
    fare = q.numeric(raw, "totalFare") if "totalFare" in raw.columns else None
    series: list[tuple[str, Column, Column | None]] = []
    if "seatsRemaining" in raw.columns:
        series.append(("seats_check", q.numeric(raw, "seatsRemaining"), None))
    if "searchDate" in raw.columns and "flightDate" in raw.columns:
        series.append(("booking_window_check", q.lead_days(raw), None))
    if fare is not None:
        for section, flag in (("refundable_uplift", "isRefundable"), ("nonstop_premium", "isNonStop")):
            if flag in raw.columns:
                series.append((section, fare, to_bool(F.col(flag))))
        if "segmentsCabinCode" in raw.columns:
            series.append(("cabin_ladder", fare, F.col("segmentsCabinCode")))
        series.append(("price_outliers", fare, None))
    if not series:
        return []
    table = quantile_table(stacked_series(raw, series), F.col("value"), QUARTILES, ["q25", "q50", "q75"], by=["series", "subject"])
    sections = {name for name, _, _ in series}
    # Every section is read from the one table by conditional aggregation or a conditional
    # generator, never by a filter on the series: a filter would be pushed below the histogram
    # and each section would rebuild it from a fresh scan.
    in_series = F.col("series")
    picks: dict[str, Column] = {}

    def pick(name: str, section: str, col: str, subject: str | None = None) -> None:
        cond = (in_series == section) & (F.col("subject").isNull() if subject is None else F.col("subject") == subject)
        picks[name] = F.max(F.when(cond, F.col(col)))

    labels: list[tuple[str, str, str | None, Column]] = []
    for section, prefix in (("seats_check", "seats_"), ("booking_window_check", "lead_")):
        if section in sections:
            for col, metric in zip(("q25", "q50", "q75"), quartile_names(prefix)):
                pick(f"{section}.{metric}", section, col)
                labels.append((section, metric, None, F.col(f"`{section}.{metric}`")))
    for section in ("refundable_uplift", "nonstop_premium"):
        if section in sections:
            pick(f"{section}.t", section, "q50", "true")
            pick(f"{section}.f", section, "q50", "false")
            t, f = F.col(f"`{section}.t`"), F.col(f"`{section}.f`")
            labels += [(section, "median_true", None, t), (section, "median_false", None, f), (section, "difference", None, t - f)]
    if "price_outliers" in sections:
        pick("q1", "price_outliers", "q25")
        pick("q3", "price_outliers", "q75")
    summary = table.agg(*[c.alias(n) for n, c in picks.items()])
    out = [_long(summary, labels)] if labels else []
    if "cabin_ladder" in sections:
        row = F.struct(
            F.lit("cabin_ladder").alias("section"), F.lit("median_fare").alias("metric"),
            F.col("subject").alias("subject"), F.col("q50").alias("value"),
        )
        keep = (in_series == "cabin_ladder") & F.col("subject").isNotNull()
        out.append(table.select(F.inline(F.when(keep, F.array(row)).otherwise(F.array().cast(FIGURE_ROWS)))))
    if "price_outliers" in sections:
        fences = q.fences_from_quartiles(raw, fare, summary.select("q1", "q3"))
        out.append(_table_figures(fences, "price_outliers", None, ["low", "high", "outliers"]))
    return out


def _missing_market(raw: DataFrame, routes: DataFrame) -> DataFrame:
    """Percentage of itineraries whose route has no concentration and no class."""
    rows = raw.groupBy(*[F.col(c).alias(k) for c, k in zip(MARKET, ROUTE_KEYS)]).agg(F.count(F.lit(1)).alias("rows"))
    known = rows.join(routes, list(ROUTE_KEYS), "left")
    added = ("hhi", "market_type")
    missing = [F.try_divide(F.sum(F.when(F.col(c).isNull(), F.col("rows")).otherwise(0)) * 100.0, F.sum("rows")).alias(c) for c in added]
    return _long(known.agg(*missing), [("missingness", "missing_pct", c, F.col(c)) for c in added])


def quality_report(raw: DataFrame) -> DataFrame:
    """The nine-part audit as ``(section, metric, subject, value)`` rows.

    The counting and moment checks, missingness included, share one aggregate pass over the raw
    table, and all quartiles, medians and fences come from one histogram pass. The distinct-key
    count, the route classes and the share of itineraries without a route class are the other
    branches; the last one joins counts per route, never whole itineraries. Checks whose columns
    are absent contribute nothing.
    """
    labels: list[tuple[str, str, str | None, Column]] = []
    aggs: list[Column] = []
    for section, make in SCALAR_CHECKS:
        for fig in make(raw):
            alias = f"f{len(aggs)}"
            aggs.append(fig.value.alias(alias))
            labels.append((section, fig.metric, fig.subject, F.col(alias)))
    parts = [_long(raw.agg(*aggs), labels)] if aggs else []
    parts += _quantile_sections(raw)
    dup = q.duplicate_figures(raw)
    if dup:
        dup_wide = raw.agg(*[f.value.alias(f.metric) for f in dup])
        parts.append(_table_figures(dup_wide, "duplicate_leg_check", None, [f.metric for f in dup]))
    if all(c in raw.columns for c in (*MARKET, CARRIER)):
        routes = market_structure(raw)
        parts.append(_table_figures(market_type_distribution(routes), "market_type_distribution", "market_type", ["route_pct"]))
        parts.append(_missing_market(raw, routes))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs over a folder of tables


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "itineraries")


def load_itineraries_job(spark: SparkSession, tables: str) -> DataFrame:
    return load_itineraries(_raw(spark, tables))


def route_carrier_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return route_carrier_counts(_raw(spark, tables))


def carrier_market_share_job(spark: SparkSession, tables: str) -> DataFrame:
    return carrier_market_share(_raw(spark, tables))


def market_structure_job(spark: SparkSession, tables: str) -> DataFrame:
    return market_structure(_raw(spark, tables))


def market_type_distribution_job(spark: SparkSession, tables: str) -> DataFrame:
    return market_type_distribution(market_structure(_raw(spark, tables)))


def itineraries_with_market_job(spark: SparkSession, tables: str) -> DataFrame:
    return itineraries_with_market(_raw(spark, tables))


def duplicate_leg_check_job(spark: SparkSession, tables: str) -> DataFrame:
    return duplicate_leg_check(_raw(spark, tables))


def fare_check_job(spark: SparkSession, tables: str) -> DataFrame:
    return fare_check(_raw(spark, tables))


def flag_check_job(spark: SparkSession, tables: str) -> DataFrame:
    return flag_check(_raw(spark, tables))


def seats_check_job(spark: SparkSession, tables: str) -> DataFrame:
    return seats_check(_raw(spark, tables))


def date_check_job(spark: SparkSession, tables: str) -> DataFrame:
    return date_check(_raw(spark, tables))


def booking_window_check_job(spark: SparkSession, tables: str) -> DataFrame:
    return booking_window_check(_raw(spark, tables))


def leg_count_check_job(spark: SparkSession, tables: str) -> DataFrame:
    return leg_count_check(_raw(spark, tables))


def endpoint_check_job(spark: SparkSession, tables: str) -> DataFrame:
    return endpoint_check(_raw(spark, tables))


def nonstop_check_job(spark: SparkSession, tables: str) -> DataFrame:
    return nonstop_check(_raw(spark, tables))


def duration_check_job(spark: SparkSession, tables: str) -> DataFrame:
    return duration_check(_raw(spark, tables))


def distance_check_job(spark: SparkSession, tables: str) -> DataFrame:
    return distance_check(_raw(spark, tables))


def refundable_uplift_job(spark: SparkSession, tables: str) -> DataFrame:
    return refundable_uplift(_raw(spark, tables))


def nonstop_premium_job(spark: SparkSession, tables: str) -> DataFrame:
    return nonstop_premium(_raw(spark, tables))


def cabin_ladder_job(spark: SparkSession, tables: str) -> DataFrame:
    return cabin_ladder(_raw(spark, tables))


def cabin_ladder_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    return cabin_ladder(_raw(spark, tables), accuracy=APPROX_ACCURACY)


def missingness_job(spark: SparkSession, tables: str) -> DataFrame:
    return missingness(_raw(spark, tables))


def top_missing_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    return top_missing_columns(_raw(spark, tables))


def price_outliers_job(spark: SparkSession, tables: str) -> DataFrame:
    return price_outliers(_raw(spark, tables))


def price_outliers_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    return price_outliers(_raw(spark, tables), accuracy=APPROX_ACCURACY)


def describe_total_fare_job(spark: SparkSession, tables: str) -> DataFrame:
    return describe_total_fare(_raw(spark, tables))


def describe_total_fare_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    return describe_total_fare(_raw(spark, tables), accuracy=APPROX_ACCURACY)


def route_fare_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    return route_fare_summary(_raw(spark, tables))


def route_concentration_trend_job(spark: SparkSession, tables: str) -> DataFrame:
    return route_concentration_trend(_raw(spark, tables))


def carrier_route_presence_job(spark: SparkSession, tables: str) -> DataFrame:
    return carrier_route_presence(_raw(spark, tables))


def fare_by_market_type_job(spark: SparkSession, tables: str) -> DataFrame:
    return fare_by_market_type(_raw(spark, tables))


def quality_report_job(spark: SparkSession, tables: str) -> DataFrame:
    return quality_report(_raw(spark, tables))
