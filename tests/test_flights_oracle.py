"""Flight-fare queries against their DuckDB statements on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from reelroute.plans import flights, flights_sql
from tests.oracle import assert_same_rows

CASES = [
    ("load_itineraries", flights.load_itineraries_job, flights_sql.LOAD_ITINERARIES_SQL),
    ("route_carrier_counts", flights.route_carrier_counts_job, flights_sql.ROUTE_CARRIER_COUNTS_SQL),
    ("carrier_market_share", flights.carrier_market_share_job, flights_sql.CARRIER_MARKET_SHARE_SQL),
    ("market_structure", flights.market_structure_job, flights_sql.MARKET_STRUCTURE_SQL),
    ("market_type_distribution", flights.market_type_distribution_job, flights_sql.MARKET_TYPE_DISTRIBUTION_SQL),
    ("itineraries_with_market", flights.itineraries_with_market_job, flights_sql.ITINERARIES_WITH_MARKET_SQL),
    ("route_fare_summary", flights.route_fare_summary_job, flights_sql.ROUTE_FARE_SUMMARY_SQL),
    ("fare_by_market_type", flights.fare_by_market_type_job, flights_sql.FARE_BY_MARKET_TYPE_SQL),
    ("carrier_route_presence", flights.carrier_route_presence_job, flights_sql.CARRIER_ROUTE_PRESENCE_SQL),
    ("route_concentration_trend", flights.route_concentration_trend_job, flights_sql.ROUTE_CONCENTRATION_TREND_SQL),
    ("duplicate_leg_check", flights.duplicate_leg_check_job, flights_sql.DUPLICATE_LEG_CHECK_SQL),
    ("fare_check", flights.fare_check_job, flights_sql.FARE_CHECK_SQL),
    ("flag_check", flights.flag_check_job, flights_sql.FLAG_CHECK_SQL),
    ("seats_check", flights.seats_check_job, flights_sql.SEATS_CHECK_SQL),
    ("date_check", flights.date_check_job, flights_sql.DATE_CHECK_SQL),
    ("booking_window_check", flights.booking_window_check_job, flights_sql.BOOKING_WINDOW_CHECK_SQL),
    ("leg_count_check", flights.leg_count_check_job, flights_sql.LEG_COUNT_CHECK_SQL),
    ("endpoint_check", flights.endpoint_check_job, flights_sql.ENDPOINT_CHECK_SQL),
    ("nonstop_check", flights.nonstop_check_job, flights_sql.NONSTOP_CHECK_SQL),
    ("duration_check", flights.duration_check_job, flights_sql.DURATION_CHECK_SQL),
    ("distance_check", flights.distance_check_job, flights_sql.DISTANCE_CHECK_SQL),
    ("refundable_uplift", flights.refundable_uplift_job, flights_sql.REFUNDABLE_UPLIFT_SQL),
    ("nonstop_premium", flights.nonstop_premium_job, flights_sql.NONSTOP_PREMIUM_SQL),
    ("cabin_ladder", flights.cabin_ladder_job, flights_sql.CABIN_LADDER_SQL),
    ("missingness", flights.missingness_job, flights_sql.MISSINGNESS_SQL),
    ("top_missing_columns", flights.top_missing_columns_job, flights_sql.TOP_MISSING_COLUMNS_SQL),
    ("price_outliers", flights.price_outliers_job, flights_sql.PRICE_OUTLIERS_SQL),
    ("describe_total_fare", flights.describe_total_fare_job, flights_sql.DESCRIBE_TOTAL_FARE_SQL),
]

ORDERED = {"fare_by_market_type", "market_type_distribution", "cabin_ladder", "missingness", "top_missing_columns"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), sql, tables, ordered=name in ORDERED)
