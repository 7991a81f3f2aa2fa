"""Fare drops, separate tickets, current scores and refreshed films."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelroute.plans import fare_watch, film_updates
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["fare_drops", "separate_tickets"])
def test_fares_match_sql(spark, sf0001, odd, name):
    job, sql = getattr(fare_watch, f"{name}_job"), getattr(fare_watch, f"{name.upper()}_SQL")
    for tables in (sf0001, odd):
        assert_same_rows(job(spark, tables), sql, tables)


def test_current_scores(spark):
    # lines and responses made up for the test
    line = "Rain,1999,{},0.0,{},5,7,{},1\r"
    told = [(1, "0012", "2020-01-01 9:05"), (3, "12", "2020-01-01 09:05"), (2, "7", "2020-13-01 10:00"), (0, "7", "someday"), (9, "8", "2020-01-01 10:00")]
    lines = spark.createDataFrame([(line.format(*one),) for one in told], "line string")
    fetched = [(5, "12", 2, "2019-01-01 00:00:00"), (6, "9", 1, "2021-01-01 00:00:00"), (7, "x", 1, "2021-01-01 00:00:00")]
    responses = spark.createDataFrame(
        [(i, "movie_by_imdbid", film, 200, f'{{"imdbid": "{film}", "rating": {score}}}', at) for i, film, score, at in fetched],
        "response_id long, endpoint string, requested_imdbid string, http_status int, body string, at string",
    ).withColumn("fetched_at", F.col("at").cast("timestamp_ntz"))
    got = {row.film: tuple(row)[1:] for row in film_updates.current_film_scores(lines, responses.drop("at")).collect()}
    assert got == {"12": (3, datetime(2020, 1, 1, 9, 5), True), "7": (2, None, True), "9": (1, datetime(2021, 1, 1), False)}


def test_refreshed_films(spark, sf0001):
    refreshed = film_updates.refresh_film_dataset_job(spark, sf0001)
    changes = defaultdict(set)
    for row in refreshed.select("imdb_id", "change").collect():
        changes[row.imdb_id].add(row.change)
    assert all(len(own) == 1 for own in changes.values())
    schema = "imdb_id string, title string, year int"
    old = spark.createDataFrame([("1", "A", 1), ("1", "B", None), ("2", "A", 1), ("3", "A", None), ("3", "A", None)], schema)
    new = spark.createDataFrame([("2", "a", 1), ("2", "A", 1), ("3", "A", None), ("4", "A", 1)], schema)
    got = film_updates.refresh_films(old, new)
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("1", "A", 1, "kept"), ("1", "B", None, "kept"), ("2", "A", 1, "changed"), ("2", "a", 1, "changed"),
        ("3", "A", None, "unchanged"), ("4", "A", 1, "added"),
    ]
    again = film_updates.refresh_films(got.drop("change"), new)
    assert {row.change for row in again.collect()} == {"kept", "unchanged"}


def test_rows_without_a_film_number_are_refreshed_as_one_film(spark):
    schema = "imdb_id string, title string, rating double"
    nan = float("nan")
    old = spark.createDataFrame([(None, "A", 1.0), (None, "A", 1.0), (None, None, None), ("", "A", 0.0), ("5", "A", nan), ("6", None, None)], schema)
    new = spark.createDataFrame([(None, "B", 1.0), (None, "A", 1.0), ("", "A", -0.0), ("5", "A", nan), ("5", "A", nan)], schema)
    told = lambda refreshed: sorted(str(tuple(row)) for row in refreshed.collect())
    assert told(film_updates.refresh_films(old, new)) == sorted(map(str, [
        (None, "A", 1.0, "changed"), (None, "B", 1.0, "changed"), ("", "A", 0.0, "unchanged"), ("5", "A", nan, "unchanged"), ("6", None, None, "kept"),
    ]))
    assert told(film_updates.refresh_films(old, new.limit(0))) == sorted(map(str, [
        (None, "A", 1.0, "kept"), (None, None, None, "kept"), ("", "A", 0.0, "kept"), ("5", "A", nan, "kept"), ("6", None, None, "kept"),
    ]))


def test_refreshing_joins_no_more_than_the_metadata(spark, sf0001):
    plan = film_updates.refresh_film_dataset_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join ") == 2
