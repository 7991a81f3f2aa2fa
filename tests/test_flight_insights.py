"""Jobs on legs, rows fit for modelling, booking curves and fare drivers."""

from __future__ import annotations

from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelroute.operators.quality import SEGMENT_COLS
from reelroute.plans import flight_insights as insights
from reelroute.plans import flights
from reelroute.sources.files import read_table


def test_legs_of_odd_lists(spark):
    # itineraries made up for the test: lists of different lengths, words among numbers, no lists at all
    lists = dict.fromkeys(SEGMENT_COLS, "x||y")
    lists |= {
        "segmentsDepartureAirportCode": "A||B||C", "segmentsArrivalAirportCode": "B||B||D",
        "segmentsDepartureTimeEpochSeconds": "10||30||45", "segmentsArrivalTimeEpochSeconds": "20||40", "segmentsDistance": "1.5||None",
    }
    rows = [("a", *lists.values()), ("b", *[None] * 11, ""), ("c", *[None] * 11, "coach")]
    raw = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in ("legId", *lists)))
    columns = ("legId", "leg_no", "arrival_airport", "cabin", "distance", "layover_seconds", "connected")
    assert sorted(map(tuple, insights.flight_legs(raw).select(*columns).collect())) == [
        ("a", 1, "B", "x", 1.5, None, None),
        ("a", 2, "B", "y", None, 10, True),
        ("a", 3, "D", None, None, 5, False),
        ("c", 1, None, "coach", None, None, None),
    ]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_failed_checks_add_up_to_the_figures(spark, request, folder):
    raw = read_table(spark, request.getfixturevalue(folder), "itineraries")
    judged = insights.clean_itineraries(raw)
    assert judged.agg(F.sum("copies")).first()[0] == raw.count()
    failed = judged.select(F.explode("failed").alias("check"), "copies").groupBy("check").agg(F.sum("copies").alias("n"))
    counts = {r.check: r.n for r in failed.collect()}
    assert counts["distance_check"] == flights.distance_check(raw).first().violations
    assert counts["leg_count_check"] == flights.leg_count_check(raw).first().mismatched_rows
    assert counts["nonstop_check"] == flights.nonstop_check(raw).first().contradictions
    assert counts["price_outliers"] == flights.price_outliers(raw).first().outliers


def test_booking_curve_matches_plain_medians(spark, sf001):
    typed = flights.load_itineraries(read_table(spark, sf001, "itineraries")).where("total_fare is not null and destination_airport is not null")
    routes, weeks = defaultdict(list), defaultdict(list)
    for r in typed.where("flight_date >= search_date").collect():
        route = (r.starting_airport, r.destination_airport)
        routes[route].append(r.total_fare)
        weeks[*route, (r.flight_date - r.search_date).days // 7].append(r.total_fare)
    got = {tuple(r[:3]): tuple(r[3:]) for r in insights.booking_curve_job(spark, sf001).collect()}
    assert got.keys() == weeks.keys()
    for key, fares in weeks.items():
        assert got[key] == pytest.approx((len(fares), median(fares), median(fares) / median(routes[key[:2]])))


def test_fare_drivers_match_a_direct_fit(spark, sf001):
    raw = read_table(spark, sf001, "itineraries")
    rows = insights.driver_rows(raw).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[list(insights.DRIVERS)]])
    expected, residual, _, _ = np.linalg.lstsq(x, rows["log_fare"].to_numpy())
    errors = np.sqrt(residual / (len(rows) - 9) * np.diag(np.linalg.inv(x.T @ x)))
    got = insights.fare_drivers(raw).collect()
    assert [r.coefficient for r in got] == pytest.approx(list(expected))
    assert [r.std_error for r in got] == pytest.approx(list(errors))


def test_fare_drivers_without_a_unique_fit(spark, sf0001):
    raw = read_table(spark, sf0001, "itineraries")
    for some in (raw.limit(0), raw.withColumn("isRefundable", F.lit("True"))):
        got = insights.fare_drivers(some).collect()
        assert len(got) == 9 and all(r.coefficient is None and r.std_error is None for r in got)
