"""Operators and pipelines on small tables built here, each aimed at one rule."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from reelroute.operators.concentration import class_distribution, firm_counts, hhi, market_share
from reelroute.plans import films, flights

LINE_SCHEMA = "file_name string, line_no bigint, line string"
GOOD = '"Long Road, The",1994,3,0.0,41,1,7,2015-03-02 4:05,1'


def lines_df(spark, lines):
    return spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(lines)], LINE_SCHEMA)


def test_clean_films_rules(spark):
    header = "title,year,rating,dubious,imdbid,id,submitterid,date,visible"
    lines = [
        header,
        GOOD,
        GOOD.replace(",1,7,", ",2,7,"),  # resubmission under another id
        GOOD[:-1],  # empty last field: 8 fields after the split
        GOOD + ",,",  # extra trailing commas are dropped
        GOOD.replace(",3,0.0,", ",4,0.0,"),
        GOOD.replace(",0.0,", ",0,"),
        GOOD.replace(",1994,", ",19x4,"),
        GOOD.replace(",41,", ",tt41,"),
        GOOD.replace("2015-03-02 4:05", "2015"),
        "",
    ]
    out = films.clean_films(lines_df(spark, lines)).collect()
    assert out == [Row(title='"Long Road, The"', year="1994", score="3", dubious="0.0", imdb_id="41", year_submitted="2015")]


def test_record_count_and_labels(spark):
    lines = ["title,year,rating,dubious,x", "A,1,2,0.0,x", "A,1,2,0.0,x", "", "short,1"]
    df = lines_df(spark, lines)
    assert films.score_record_count(df).collect()[0].line_count == 5
    labels = films.score_unique_labels(df).orderBy("title").collect()
    assert [tuple(r) for r in labels] == [("A", "1", "2", "0.0"), ("title", "year", "rating", "dubious")]


def test_mean_of_levels_and_mean_score(spark):
    counts = {0: 1058, 1: 2049, 2: 985, 3: 5442}
    rows = [(s,) for s, n in counts.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "score int")
    assert films.mean_of_score_levels(df).collect()[0][0] == 1.5
    assert films.mean_score(df).collect()[0][0] == pytest.approx(2.1339416823998323, abs=1e-12)


def test_median_kinds(spark):
    df = spark.createDataFrame([(1990, s) for s in (0, 1, 2, 3)], "decade int, score int")
    assert films.score_stats_by_decade(df).collect()[0].median_score == 1
    fares = spark.createDataFrame([(float(s), "True") for s in (0, 1, 2, 3)], "totalFare double, isRefundable string")
    assert flights.refundable_uplift(fares).collect()[0].median_true == 1.5


def test_pivot_fills_zero(spark):
    df = spark.createDataFrame([(2001, 0), (2001, 0), (2002, 5)], "year int, score int")
    rows = films.score_pivot_by_year(df).collect()
    assert [tuple(r) for r in rows] == [(2001, 2, 0, 0, 0), (2002, 0, 0, 0, 0)]


def test_stats_count_columns(spark):
    df = spark.createDataFrame([(1990, 3, 7.0, 10), (1990, 3, None, None)], "decade int, score int, imdb_rating double, imdb_votes int")
    by_score = films.rating_stats_by_score(df).collect()[0]
    assert (by_score.rating_count, by_score.rating_stddev) == (1, None)
    by_decade = films.rating_stats_by_decade_score(df).collect()[0]
    assert (by_decade.rating_count, by_decade.rating_stddev, by_decade.rating_mean) == (2, None, 7.0)


def test_duplicate_ids_survive_normalising(spark):
    meta_cols = ["imdbID", "Title", "Director", "Writer", "Rated", "Genre", "imdbVotes", "imdbRating"]
    meta = spark.createDataFrame(
        [("tt007", "X", "D1", "W", "R", "G", "12", "7.1"), ("tt007", "X", "D0", "W", "R", "G", "1,234", "N/A"), ("tt7", "X", None, "W", "R", "G", "5", "6")],
        ", ".join(f"{c} string" for c in meta_cols),
    )
    clean = spark.createDataFrame([("T", "2000", "2", "0.0", "7", "2010")], "title string, year string, score string, dubious string, imdb_id string, year_submitted string")
    joined = films.enrich_films(clean, meta).orderBy(F.asc_nulls_first("director")).collect()
    assert len(joined) == 2
    assert joined[0].director is None and joined[0].imdb_votes == 5
    assert joined[1].director == "D0" and joined[1].imdb_votes is None and joined[1].imdb_rating is None
    kept = films.dedup_film_meta(meta).where("imdbID = 'tt007'").collect()[0]
    assert kept.Director == "D0"


@pytest.mark.parametrize(
    "counts,expected_hhi,expected_class",
    [((1, 1), 0.5, "Monopoly"), ((1, 1, 1, 1), 0.25, "Oligopoly"), ((4, 4, 3, 3, 2, 2, 1, 1), 0.15, "Competitive")],
)
def test_hhi_thresholds(spark, counts, expected_hhi, expected_class):
    rows = [("A", "B", f"C{i}", n) for i, n in enumerate(counts)]
    df = spark.createDataFrame(rows, "origin string, destination string, carrier string, itinerary_count bigint")
    out = hhi(df, ["origin", "destination"]).collect()[0]
    assert out.hhi == expected_hhi and out.market_type == expected_class and out.carriers == len(counts)
    shares = market_share(df, ["origin", "destination"]).agg(F.sum("share")).collect()[0][0]
    assert shares == pytest.approx(1.0)


def test_carrier_strings_and_null_keys(spark):
    df = spark.createDataFrame([("A", "B", "X"), ("A", "B", "X||X"), ("A", "B", None), ("A", None, "X")], "o string, d string, c string")
    assert firm_counts(df, ["o", "d"], "c").count() == 2


def test_class_distribution_rounds_half_even(spark):
    rows = [("Oligopoly",)] + [("Competitive",)] * 31
    out = {r.market_type: r.route_pct for r in class_distribution(spark.createDataFrame(rows, "market_type string")).collect()}
    assert out == {"Oligopoly": 3.12, "Competitive": 96.88}


ITIN_SCHEMA = (
    "legId string, baseFare double, totalFare double, seatsRemaining double, searchDate string, flightDate string,"
    " totalTravelDistance double, segmentsDistance string, isRefundable string, startingAirport string,"
    " segmentsDepartureAirportCode string"
)


ITIN_COLUMNS = [part.split()[0] for part in ITIN_SCHEMA.split(",")]


def itins(spark, rows):
    defaults = dict.fromkeys(ITIN_COLUMNS)
    return spark.createDataFrame([{**defaults, **r} for r in rows], ITIN_SCHEMA)


def test_duplicate_keys_count_null_once(spark):
    out = flights.duplicate_leg_check(itins(spark, [{"legId": "a"}, {}, {}])).collect()[0]
    assert tuple(out) == (3, 2, 1)


def test_fare_rules_count_missing(spark):
    pairs = [(10.0, 12.0), (0.0, 5.0), (9.0, 8.0), (None, 5.0), (5.0, None), (float("nan"), 5.0)]
    out = flights.fare_check(itins(spark, [{"baseFare": b, "totalFare": t} for b, t in pairs])).collect()[0]
    assert tuple(out) == (3, 4)


def test_seats_rules(spark):
    out = flights.seats_check(itins(spark, [{"seatsRemaining": v} for v in (0.0, -1.0, 2.5, None)])).collect()[0]
    assert (out.negative, out.non_integer, out.seats_n) == (1, 1, 3)


def test_booking_window_edges(spark):
    rows = [{"searchDate": "2026-01-10", "flightDate": f} for f in ("2026-01-09", "2026-01-10", "2027-01-10", "2027-01-11")]
    out = flights.booking_window_check(itins(spark, rows)).collect()[0]
    assert (out.negative, out.over_365, out.lead_min, out.lead_max) == (1, 1, -1.0, 366.0)


def test_endpoint_missing_is_mismatch(spark):
    df = itins(spark, [{}]).withColumn("segmentsArrivalAirportCode", F.lit("B")).withColumn("destinationAirport", F.lit("B"))
    out = flights.endpoint_check(df).collect()[0]
    assert tuple(out) == (1, 0)


def test_distance_tolerance(spark):
    rows = [{"segmentsDistance": "50||50", "totalTravelDistance": t} for t in (110.0, 111.0, None)]
    out = flights.distance_check(itins(spark, rows)).collect()[0]
    assert tuple(out) == (2, 1)


def test_median_gap_without_a_side(spark):
    out = flights.refundable_uplift(itins(spark, [{"isRefundable": "False", "totalFare": 3.0}])).collect()[0]
    assert (out.median_true, out.median_false, out.difference) == (None, 3.0, None)


def test_outlier_fences(spark):
    base = [1.0, 2.0, 3.0, 4.0]
    out = flights.price_outliers(itins(spark, [{"totalFare": v} for v in base + [10.0]])).collect()[0]
    assert (out.low, out.high, out.outliers) == (-4.0, 10.0, 0)
    out = flights.price_outliers(itins(spark, [{"totalFare": v} for v in base + [11.0]])).collect()[0]
    assert out.outliers == 1


def test_audit_of_an_empty_table(spark):
    empty = itins(spark, [{}]).limit(0)
    report = {(r.section, r.metric, r.subject): r.value for r in flights.quality_report(
        empty.withColumn("destinationAirport", F.lit(None).cast("string")).withColumn("segmentsAirlineCode", F.lit(None).cast("string"))
    ).collect()}
    assert report[("fare_check", "base_not_positive", None)] == 0
    assert report[("duplicate_leg_check", "row_count", None)] == 0
    assert report[("seats_check", "seats_mean", None)] is None
    assert report[("missingness", "missing_pct", "legId")] is None
    assert report[("price_outliers", "outliers", None)] == 0


#: The checks that need each column; a column that is missing takes exactly these out of the report.
NEEDED_BY = {
    "legId": {"duplicate_leg_check"},
    "searchDate": {"date_check", "booking_window_check"},
    "flightDate": {"date_check", "booking_window_check"},
    "startingAirport": {"endpoint_check", "market_type_distribution"},
    "destinationAirport": {"endpoint_check", "market_type_distribution"},
    "travelDuration": {"duration_check"},
    "isRefundable": {"refundable_uplift"},
    "isNonStop": {"nonstop_check", "nonstop_premium"},
    "totalFare": {"fare_check", "refundable_uplift", "nonstop_premium", "cabin_ladder", "price_outliers"},
    "baseFare": {"fare_check"},
    "seatsRemaining": {"seats_check"},
    "totalTravelDistance": {"distance_check"},
    "segmentsDepartureTimeRaw": {"nonstop_check"},
    "segmentsArrivalAirportCode": {"endpoint_check"},
    "segmentsDepartureAirportCode": {"endpoint_check"},
    "segmentsAirlineCode": {"market_type_distribution"},
    "segmentsDurationInSeconds": {"duration_check"},
    "segmentsDistance": {"distance_check"},
    "segmentsCabinCode": {"cabin_ladder"},
}


def test_a_missing_column_takes_out_its_checks_only(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/itineraries.parquet").limit(60).checkpoint()

    def sections(df):
        return {r.section for r in flights.quality_report(df).select("section").distinct().collect()}

    whole = sections(raw)
    gone = {name: whole - sections(raw.drop(name)) for name in raw.columns}
    assert gone == {name: NEEDED_BY.get(name, set()) for name in raw.columns}
