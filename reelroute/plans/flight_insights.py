"""Further jobs over itineraries: legs, rows fit for modelling, booking curves and what drives fares."""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelroute.functions.lists import count_elements, elements
from reelroute.functions.parse import to_bool, to_number
from reelroute.operators import quality as q
from reelroute.operators.quantiles import quantile_struct, quantile_table
from reelroute.plans.flights import CARRIER, MARKET, ROUTE_KEYS, with_market
from reelroute.sources.files import read_table

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
#: Terms of the fare model next to its intercept.
DRIVERS = ("log_distance", "legs", "non_stop", "refundable", "basic_economy", "coach", "lead_days", "hhi")


# ---------------------------------------------------------------- legs


def flight_legs(raw: DataFrame) -> DataFrame:
    """One typed row per flight leg, with the time since the leg before and whether the two connect.

    An itinerary has as many legs as its longest list; what the shorter lists lack is NULL. A leg
    connects if it departs where the one before arrived, and not earlier; missing values don't connect.
    """
    lists = {name: F.when(F.col(name) != "", elements(F.col(name))).otherwise(F.array().cast("array<string>")) for name in q.SEGMENT_COLS}
    before = lambda name: F.concat(F.array(F.lit(None).cast("string")), lists[name])
    zipped = F.arrays_zip(
        *[each.alias(name) for name, each in lists.items()],
        before("segmentsArrivalAirportCode").alias("airport_before"),
        before("segmentsArrivalTimeEpochSeconds").alias("arrival_before"),
    )
    n_legs = F.greatest(*[count_elements(F.col(name)) for name in q.SEGMENT_COLS])
    legs = raw.select("legId", F.posexplode(F.slice(zipped, F.lit(1), n_legs)).alias("at", "leg"))
    whole = lambda name: F.when(F.col(f"leg.{name}").rlike(WHOLE_NUMBER), F.col(f"leg.{name}").try_cast("bigint"))
    departure = whole("segmentsDepartureTimeEpochSeconds")
    layover = F.try_subtract(departure, whole("arrival_before"))
    connected = (F.col("leg.segmentsDepartureAirportCode") == F.col("leg.airport_before")) & (layover >= 0)
    return legs.select(
        "legId",
        (F.col("at") + 1).alias("leg_no"),
        F.col("leg.segmentsDepartureAirportCode").alias("departure_airport"),
        F.col("leg.segmentsArrivalAirportCode").alias("arrival_airport"),
        F.col("leg.segmentsAirlineCode").alias("carrier"),
        F.col("leg.segmentsCabinCode").alias("cabin"),
        departure.alias("departure_epoch"),
        whole("segmentsArrivalTimeEpochSeconds").alias("arrival_epoch"),
        whole("segmentsDurationInSeconds").alias("duration_seconds"),
        to_number(F.col("leg.segmentsDistance")).alias("distance"),
        layover.alias("layover_seconds"),
        F.when(F.col("at") > 0, F.coalesce(connected, F.lit(False))).alias("connected"),
    )


# ---------------------------------------------------------------- rows fit for modelling


def clean_itineraries(raw: DataFrame) -> DataFrame:
    """Every distinct row with the number of its copies and the names of the checks that it fails.

    The fences of the price check come from all rows, copies included.
    """
    fare = q.numeric(raw, "totalFare")
    quartiles = quantile_struct(raw, fare, [0.25, 0.75], ["q1", "q3"])
    margin = (quartiles["q3"] - quartiles["q1"]) * q.FENCE_IQRS
    outlier = (fare < quartiles["q1"] - margin) | (fare > quartiles["q3"] + margin)
    failed = {name: reduce(Column.__or__, [F.coalesce(v, F.lit(False)) for v in check(raw).values()]) for name, check in q.ROW_CHECKS.items()}
    failed["price_outliers"] = outlier
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    names = [F.when(fails, F.lit(name)) for name, fails in sorted(failed.items())]
    return distinct.withColumn("failed", F.array_compact(F.array(*names)))


def write_clean_itineraries(spark: SparkSession, tables: str, path: str) -> None:
    """The rows that pass every check, and a quarantine of the others with their failed checks."""
    judged = clean_itineraries(read_table(spark, tables, "itineraries"))
    judged.where(F.size("failed") == 0).drop("failed").write.parquet(f"{path}/clean")
    judged.where(F.size("failed") > 0).write.parquet(f"{path}/quarantine")


# ---------------------------------------------------------------- fares


def booking_curve(raw: DataFrame) -> DataFrame:
    """Median fare of each route by whole weeks from search to flight, also as a part of the route's median."""
    lead, route = q.lead_days(raw), list(ROUTE_KEYS)
    fares = raw.select(
        F.col(MARKET[0]).alias("origin"), F.col(MARKET[1]).alias("destination"),
        F.floor(lead / 7).cast("int").alias("weeks_before"), q.numeric(raw, "totalFare").alias("fare"), lead.alias("lead"),
    ).where("lead >= 0 and fare is not null and destination is not null and origin is not null")
    week = [*route, "weeks_before"]
    counts = fares.groupBy(*week).agg(F.count(F.lit(1)).alias("itineraries"))
    medians = quantile_table(fares, F.col("fare"), [0.5], ["median_fare"], by=week)
    usual = quantile_table(fares, F.col("fare"), [0.5], ["usual"], by=route)
    index = F.col("median_fare") / F.nullif("usual", F.lit(0.0))
    return counts.join(medians, week).join(usual, route).select(*week, "itineraries", "median_fare", index.alias("fare_index"))


def driver_rows(raw: DataFrame) -> DataFrame:
    """The logarithm of the fare and the DRIVERS of each itinerary that has all of them."""
    fare, distance = q.numeric(raw, "totalFare"), q.numeric(raw, "totalTravelDistance")
    flag = lambda name: to_bool(F.col(name)).cast("double")
    priced = with_market(raw).where((fare > 0) & (distance > 0) & F.col(CARRIER).isNotNull())
    return priced.select(
        F.log(fare).alias("log_fare"),
        F.log(distance).alias("log_distance"),
        count_elements(F.col(CARRIER)).cast("double").alias("legs"),
        flag("isNonStop").alias("non_stop"),
        flag("isRefundable").alias("refundable"),
        flag("isBasicEconomy").alias("basic_economy"),
        F.forall(elements(F.col("segmentsCabinCode")), lambda cabin: cabin == "coach").cast("double").alias("coach"),
        q.lead_days(raw).cast("double").alias("lead_days"),
        "hhi",
    ).dropna()


def fare_drivers(raw: DataFrame) -> DataFrame:
    """Least-squares coefficients of the logarithm of the fare, with their standard errors.

    One aggregate gives all means and covariances, a few dozen numbers whatever the size of the table;
    the fit is computed from them. Where it isn't unique, coefficients and errors are NULL.
    """
    names = (*DRIVERS, "log_fare")
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    sums = driver_rows(raw).agg(
        F.count(F.lit(1)), *[F.avg(name) for name in names], *[F.covar_pop(names[i], names[j]) for i, j in pairs]
    )
    n, *values = sums.first()
    fit = _least_squares(n, values[: len(names)], dict(zip(pairs, values[len(names) :], strict=True))) if n >= 10 else None
    rows = [(term, *(fit[i] if fit else (None, None)), n) for i, term in enumerate(("intercept", *DRIVERS))]
    return raw.sparkSession.createDataFrame(rows, "term string, coefficient double, std_error double, n bigint")


def _least_squares(n: int, means: list[float], covariances: dict[tuple[int, int], float]) -> list[tuple[float, float]] | None:
    """(coefficient, standard error) of the intercept and each term; the last variable is the one explained."""
    k = len(means) - 1
    cov = np.array([[covariances[min(i, j), max(i, j)] for j in range(k + 1)] for i in range(k + 1)])
    scale = np.sqrt(np.diag(cov)[:k])
    if not scale.all():
        return None
    correlation = cov[:k, :k] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < 1e-10:
        return None
    inverse = np.linalg.inv(correlation) / np.outer(scale, scale)
    slopes, center = inverse @ cov[:k, k], np.array(means[:k])
    residual = max(0.0, cov[k, k] - slopes @ cov[:k, k]) * n / (n - k - 1)
    errors = np.sqrt(residual / n * np.append(1 + center @ inverse @ center, np.diag(inverse)))
    return [(float(b), float(e)) for b, e in zip(np.append(means[k] - slopes @ center, slopes), errors, strict=True)]


# ---------------------------------------------------------------- jobs over a folder of tables


def flight_legs_job(spark: SparkSession, tables: str) -> DataFrame:
    return flight_legs(read_table(spark, tables, "itineraries"))


def clean_itineraries_job(spark: SparkSession, tables: str) -> DataFrame:
    judged = clean_itineraries(read_table(spark, tables, "itineraries"))
    return judged.select("legId", *MARKET, "totalFare", "copies", "failed")


def booking_curve_job(spark: SparkSession, tables: str) -> DataFrame:
    return booking_curve(read_table(spark, tables, "itineraries"))


def fare_drivers_job(spark: SparkSession, tables: str) -> DataFrame:
    return fare_drivers(read_table(spark, tables, "itineraries"))
