"""Data-quality checks over raw itinerary rows.

Each scalar check returns *figures*: ``(metric, subject, aggregate expression)`` triples. A check
can run alone (``run_figures``) or be fused with others into one aggregate pass over the table.
A check whose input columns are absent returns no figures. Missing input counts as a violation
only where a rule says so; every rule states its NULL policy.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from reelroute.functions.lists import count_elements, first_element, last_element, list_sum
from reelroute.functions.parse import days_between, duration_seconds, nan_to_null, to_bool, to_date_ntz, to_number
from reelroute.operators.quantiles import quantile_struct, quantile_table
from reelroute.operators.summaries import QUARTILES, describe_order, median_gap, moment_stats, quartile_names

FLAG_COLS = ("isBasicEconomy", "isRefundable", "isNonStop")
SEGMENT_COLS = (
    "segmentsDepartureTimeEpochSeconds", "segmentsDepartureTimeRaw",
    "segmentsArrivalTimeEpochSeconds", "segmentsArrivalTimeRaw",
    "segmentsArrivalAirportCode", "segmentsDepartureAirportCode",
    "segmentsAirlineName", "segmentsAirlineCode",
    "segmentsEquipmentDescription", "segmentsDurationInSeconds",
    "segmentsDistance", "segmentsCabinCode",
)
TOLERANCE = 0.1
MAX_LEAD_DAYS = 365
FENCE_IQRS = 3.0


class Figure(NamedTuple):
    metric: str
    subject: str | None
    value: Column


def _has(df: DataFrame, *cols: str) -> bool:
    return all(c in df.columns for c in cols)


def numeric(df: DataFrame, name: str) -> Column:
    """A numeric column as a double with NaN as NULL; text is parsed, words become NULL."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        return to_number(F.col(name))
    return nan_to_null(F.col(name))


def date_value(df: DataFrame, name: str) -> Column:
    """A date column as a zone-free timestamp; text must be ``yyyy-MM-dd``."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return F.col(name).cast("timestamp_ntz")
    return to_date_ntz(F.col(name).cast("string"))


def _violated(rule: Column) -> Column:
    """Where ``rule`` is not true: a NULL comparison is a violation."""
    return ~F.coalesce(rule, F.lit(False))


def _counts(violations: dict[str, Column]) -> list[Figure]:
    """The number of rows with each violation."""
    return [Figure(name, None, F.count_if(violation)) for name, violation in violations.items()]


def run_figures(df: DataFrame, figures: Sequence[Figure]) -> DataFrame:
    """One row with a column per figure metric."""
    return df.agg(*[f.value.alias(f.metric) for f in figures])


# ---------------------------------------------------------------- scalar checks


def duplicate_figures(df: DataFrame, key: str = "legId") -> list[Figure]:
    """Rows, distinct keys (all NULL keys count as one) and their difference."""
    if not _has(df, key):
        return []
    rows = F.count(F.lit(1))
    distinct = F.count_distinct(F.col(key)) + F.max(F.col(key).isNull().cast("int"))
    distinct = F.coalesce(distinct, F.lit(0))
    return [
        Figure("row_count", None, rows),
        Figure("distinct_legs", None, distinct),
        Figure("duplicate_rows", None, rows - distinct),
    ]


def fare_violations(df: DataFrame, base: str = "baseFare", total: str = "totalFare") -> dict[str, Column]:
    """Where ``base > 0`` and where ``base <= total`` fails; missing fares fail both."""
    if not _has(df, base, total):
        return {}
    b, t = numeric(df, base), numeric(df, total)
    return {"base_not_positive": _violated(b > 0), "base_above_total": _violated(b <= t)}


def fare_figures(df: DataFrame, base: str = "baseFare", total: str = "totalFare") -> list[Figure]:
    return _counts(fare_violations(df, base, total))


def flag_violations(df: DataFrame, cols: Sequence[str] = FLAG_COLS) -> dict[str, Column]:
    """Per flag column, where its value is missing or not a recognised flag token."""
    return {c: to_bool(F.col(c)).isNull() for c in cols if c in df.columns}


def flag_figures(df: DataFrame, cols: Sequence[str] = FLAG_COLS) -> list[Figure]:
    return [Figure("invalid_count", c, F.count_if(invalid)) for c, invalid in flag_violations(df, cols).items()]


def with_quartiles(df: DataFrame, figures: Sequence[Figure], value: Column, prefix: str) -> DataFrame:
    """The figures' one-row result with exact quartiles of ``value`` placed in summary order."""
    base = run_figures(df, figures)
    names = quartile_names(prefix)
    qs = quantile_struct(df, value, QUARTILES, names)
    summary = describe_order(prefix)
    rest = [f.metric for f in figures if f.metric not in summary]
    return base.select(*[qs[n].alias(n) if n in names else F.col(n) for n in summary + rest])


def seats_violations(df: DataFrame, col: str = "seatsRemaining") -> dict[str, Column]:
    """Where the seats are negative or a fraction; a missing number is neither."""
    if not _has(df, col):
        return {}
    seats = numeric(df, col)
    return {"negative": seats < 0, "non_integer": seats % 1 != 0}


def seats_figures(df: DataFrame, col: str = "seatsRemaining") -> list[Figure]:
    """Summary of seats remaining (quartiles aside) plus negative and fractional counts.

    NULLs count in neither; the quartiles come from ``with_quartiles``.
    """
    if not _has(df, col):
        return []
    seats = numeric(df, col)
    summary = [Figure(name, None, c) for name, c in moment_stats(seats, "seats_")]
    return summary + _counts(seats_violations(df, col))


def date_violations(df: DataFrame, search: str = "searchDate", flight: str = "flightDate") -> dict[str, Column]:
    """Unparsable dates in each column (missing counts) and searches after the flight."""
    if not _has(df, search, flight):
        return {}
    s, f = date_value(df, search), date_value(df, flight)
    return {"bad_search_date": s.isNull(), "bad_flight_date": f.isNull(), "search_after_flight": s > f}


def date_figures(df: DataFrame, search: str = "searchDate", flight: str = "flightDate") -> list[Figure]:
    return _counts(date_violations(df, search, flight))


def lead_days(df: DataFrame, search: str = "searchDate", flight: str = "flightDate") -> Column:
    """Whole days from search to flight, NULL when either date does not parse."""
    return days_between(date_value(df, search), date_value(df, flight))


def booking_window_violations(
    df: DataFrame, search: str = "searchDate", flight: str = "flightDate", max_days: int = MAX_LEAD_DAYS
) -> dict[str, Column]:
    """Where the days from search to flight are below 0 or above ``max_days``."""
    if not _has(df, search, flight):
        return {}
    lead = lead_days(df, search, flight)
    return {"negative": lead < 0, f"over_{max_days}": lead > max_days}


def booking_window_figures(
    df: DataFrame, search: str = "searchDate", flight: str = "flightDate", max_days: int = MAX_LEAD_DAYS
) -> list[Figure]:
    """Summary of whole days from search to flight (quartiles aside), counts below 0 and above ``max_days``."""
    if not _has(df, search, flight):
        return []
    lead = lead_days(df, search, flight)
    summary = [Figure(name, None, c) for name, c in moment_stats(lead, "lead_")]
    return summary + _counts(booking_window_violations(df, search, flight, max_days))


def leg_count_violations(df: DataFrame, cols: Sequence[str] = SEGMENT_COLS) -> dict[str, Column]:
    """Where the per-leg lists differ in length (a missing list has length 0)."""
    counts = [count_elements(F.col(c)) for c in cols if c in df.columns]
    if not counts:
        return {}
    return {"mismatched_rows": F.greatest(*counts) != F.least(*counts) if len(counts) > 1 else F.lit(False)}


def leg_count_figures(df: DataFrame, cols: Sequence[str] = SEGMENT_COLS) -> list[Figure]:
    """Rows whose per-leg lists differ in length, and their share."""
    violations = leg_count_violations(df, cols)
    if not violations:
        return []
    mismatched = F.count_if(violations["mismatched_rows"])
    return [
        Figure("mismatched_rows", None, mismatched),
        Figure("mismatched_pct", None, F.try_divide(mismatched * 100.0, F.count(F.lit(1)))),
    ]


def endpoint_violations(
    df: DataFrame,
    departures: str = "segmentsDepartureAirportCode",
    arrivals: str = "segmentsArrivalAirportCode",
    origin: str = "startingAirport",
    destination: str = "destinationAirport",
) -> dict[str, Column]:
    """First departure against the origin and last arrival against the destination.

    A missing value on either side, or both, is a mismatch; inner connections are not checked.
    """
    if not _has(df, departures, arrivals, origin, destination):
        return {}
    start_ok = first_element(F.col(departures)) == F.col(origin)
    end_ok = last_element(F.col(arrivals)) == F.col(destination)
    return {"start_mismatch": _violated(start_ok), "end_mismatch": _violated(end_ok)}


def endpoint_figures(df: DataFrame, **columns: str) -> list[Figure]:
    return _counts(endpoint_violations(df, **columns))


def nonstop_violations(df: DataFrame, flag: str = "isNonStop", legs: str = "segmentsDepartureTimeRaw") -> dict[str, Column]:
    """Where a row flagged nonstop lists more than one departure."""
    if not _has(df, flag, legs):
        return {}
    return {"contradictions": to_bool(F.col(flag)) & (count_elements(F.col(legs)) > 1)}


def nonstop_figures(df: DataFrame, flag: str = "isNonStop", legs: str = "segmentsDepartureTimeRaw") -> list[Figure]:
    return _counts(nonstop_violations(df, flag, legs))


def _off(total: Column, parts: Column, tol: float) -> Column:
    return F.abs(total - parts) > parts * tol


def _reconcile(total: Column, parts: Column, tol: float) -> list[Figure]:
    compared = total.isNotNull() & parts.isNotNull()
    return [
        Figure("rows_compared", None, F.count_if(compared)),
        Figure("violations", None, F.count_if(_off(total, parts, tol))),
    ]


def duration_figures(
    df: DataFrame, total: str = "travelDuration", parts: str = "segmentsDurationInSeconds", tol: float = TOLERANCE
) -> list[Figure]:
    """Total duration against the sum of leg durations, beyond ``tol`` of that sum."""
    if not _has(df, total, parts):
        return []
    return _reconcile(duration_seconds(F.col(total)), list_sum(F.col(parts)), tol)


def distance_violations(
    df: DataFrame, total: str = "totalTravelDistance", parts: str = "segmentsDistance", tol: float = TOLERANCE
) -> dict[str, Column]:
    """Where the total distance is off the sum of numeric leg distances by more than ``tol`` of that sum."""
    return {"violations": _off(numeric(df, total), list_sum(F.col(parts)), tol)} if _has(df, total, parts) else {}


def distance_figures(
    df: DataFrame, total: str = "totalTravelDistance", parts: str = "segmentsDistance", tol: float = TOLERANCE
) -> list[Figure]:
    """Total distance against the sum of numeric leg distances, beyond ``tol`` of that sum."""
    if not _has(df, total, parts):
        return []
    return _reconcile(numeric(df, total), list_sum(F.col(parts)), tol)


#: The violations that each check counts.
ROW_CHECKS = {
    "booking_window_check": booking_window_violations,
    "date_check": date_violations,
    "distance_check": distance_violations,
    "endpoint_check": endpoint_violations,
    "fare_check": fare_violations,
    "flag_check": flag_violations,
    "leg_count_check": leg_count_violations,
    "nonstop_check": nonstop_violations,
    "seats_check": seats_violations,
}


def median_gap_table(df: DataFrame, value: str, flag: str) -> DataFrame | None:
    """Exact medians of ``value`` on the true and false sides of ``flag`` and their difference."""
    if not _has(df, value, flag):
        return None
    return median_gap(df, numeric(df, value), to_bool(F.col(flag)))


def missing_figures(df: DataFrame) -> list[Figure]:
    """Per column, the percentage of rows that are NULL (or NaN in a floating-point column)."""
    rows = F.count(F.lit(1))
    figs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, NumericType) and field.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(c)
        figs.append(Figure("missing_pct", field.name, F.try_divide(F.count_if(missing) * 100.0, rows)))
    return figs


# ---------------------------------------------------------------- checks with more than one row


def figures_by_subject(df: DataFrame, figures: Sequence[Figure], subject_name: str) -> DataFrame:
    """One aggregate pass, reshaped to one row per subject with a column per metric."""
    if not figures:
        raise ValueError("no figures to compute")
    wide = df.agg(*[f.value.alias(f"f{i}") for i, f in enumerate(figures)])
    metrics = list(dict.fromkeys(f.metric for f in figures))
    subjects = list(dict.fromkeys(f.subject for f in figures))
    rows = []
    for s in subjects:
        cells = {f.metric: F.col(f"f{i}") for i, f in enumerate(figures) if f.subject == s}
        rows.append(F.struct(F.lit(s).alias(subject_name), *[cells.get(m, F.lit(None)).alias(m) for m in metrics]))
    return wide.select(F.inline(F.array(*rows)))


def median_by_group(df: DataFrame, value: str, group: str, name: str = "median_fare", accuracy: int | None = None) -> DataFrame:
    """Median of ``value`` per non-NULL ``group`` value, cheapest first, NULL medians last.

    Exact and interpolated by default (from a per-group value histogram); with ``accuracy`` a
    sketch whose rank error is at most m / accuracy for a group of m values.
    """
    x = numeric(df, value)
    keyed = df.where(F.col(group).isNotNull()).select(F.col(group).alias("cabin_code"), x.alias("__x"))
    if accuracy is None:
        med = quantile_table(keyed, F.col("__x"), [0.5], [name], by=["cabin_code"])
    else:
        med = keyed.groupBy("cabin_code").agg(F.percentile_approx("__x", 0.5, accuracy).cast("double").alias(name))
    return med.orderBy(F.asc_nulls_last(name), F.asc("cabin_code"))


def fences_from_quartiles(df: DataFrame, x: Column, quartiles: DataFrame, k: float = FENCE_IQRS) -> DataFrame:
    """Fences ``k`` interquartile ranges beyond one-row ``q1``/``q3`` and the count strictly outside.

    The fences are a one-row scalar subquery evaluated once and shared by the count, so the
    count always agrees with the fences returned; no join is needed.
    """
    bounds = quartiles.select(
        F.struct(
            (F.col("q1") - (F.col("q3") - F.col("q1")) * k).alias("low"),
            (F.col("q3") + (F.col("q3") - F.col("q1")) * k).alias("high"),
        )
    ).scalar()
    counted = df.agg(F.count_if((x < bounds["low"]) | (x > bounds["high"])).alias("outliers"))
    return counted.select(bounds["low"].alias("low"), bounds["high"].alias("high"), "outliers")


def fence_outliers(df: DataFrame, value: str, k: float = FENCE_IQRS, accuracy: int | None = None) -> DataFrame:
    """Fences ``k`` interquartile ranges beyond the total-fare quartiles and the count outside.

    Exact quartiles come from a value histogram; with ``accuracy`` from the quantile sketch.
    """
    x = numeric(df, value)
    if accuracy is None:
        quart = quantile_table(df, x, [0.25, 0.75], ["q1", "q3"])
    else:
        qs = F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.75)), accuracy)
        quart = df.agg(qs.alias("q")).select(F.get("q", 0).cast("double").alias("q1"), F.get("q", 1).cast("double").alias("q3"))
    return fences_from_quartiles(df, x, quart, k)
