"""Laws the results obey, and the field split against a plain Python rendering of its rule."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelroute.functions.text import split_fields
from reelroute.plans import films, flights
from reelroute.sources.files import read_table


def python_split(line: str) -> list[str]:
    """Split at commas followed by an even number of quotes, then drop trailing empty fields."""
    if line == "":
        return [""]
    parts = re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*\Z)', line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


lines = st.text(alphabet=st.sampled_from(list('ab,,""  é\r\n\x85\u2028')), min_size=0, max_size=25)


@settings(max_examples=20, deadline=None)
@given(batch=st.lists(lines, min_size=1, max_size=30))
def test_split_matches_the_rule(spark, batch):
    df = spark.createDataFrame([(s,) for s in batch], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert got == [python_split(s) for s in batch]


def test_concentration_laws(spark, sf001):
    raw = read_table(spark, sf001, "itineraries")
    shares = flights.carrier_market_share(raw).groupBy("origin", "destination").agg(F.sum("share").alias("s"))
    assert shares.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    routes = flights.market_structure(raw)
    assert routes.where((F.col("hhi") > 1 + 1e-12) | (F.col("hhi") < 1 / F.col("carriers") - 1e-12)).count() == 0
    attached = flights.itineraries_with_market(raw)
    assert attached.count() == raw.count()


def test_pivot_sums_to_year_counts(spark, sf001):
    joined = films.enrich_films_job(spark, sf001)
    pivot = films.score_pivot_by_year(joined)
    per_year = joined.where(F.col("score").between(0, 3)).groupBy("year").count()
    merged = pivot.join(per_year, "year", "left")
    total = F.col("score_0") + F.col("score_1") + F.col("score_2") + F.col("score_3")
    assert merged.where(total != F.coalesce(F.col("count"), F.lit(0))).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lines = read_table(spark, sf001, "score_lines")
    a = films.clean_films(lines)
    b = films.clean_films(lines.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    raw = read_table(spark, sf001, "itineraries")
    r1 = flights.price_outliers(raw).collect()
    r2 = flights.price_outliers(raw.repartition(5)).collect()
    assert r1 == r2


def test_monthly_concentration_laws(spark, sf001):
    raw = read_table(spark, sf001, "itineraries")
    trend = flights.route_concentration_trend(raw)
    assert trend.where((F.col("hhi") > 1 + 1e-12) | (F.col("hhi") < 1 / F.col("carriers") - 1e-12)).count() == 0
    assert trend.select("origin", "destination", "search_month").distinct().count() == trend.count()
    months = trend.select(F.dayofmonth("search_month").alias("d")).distinct().collect()
    assert [r.d for r in months] == [1]
