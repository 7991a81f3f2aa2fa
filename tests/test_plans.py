"""Physical plans: no Python evaluation, pruned scans, partial aggregation before shuffles."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from reelroute.plans import films, flights, ingest
from reelroute.sources.files import read_table

BATCH_JOBS = [
    (name, getattr(module, name))
    for module in (films, flights, ingest)
    for name in sorted(dir(module))
    if name.endswith("_job") and name != "ingest_score_api_job"
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", BATCH_JOBS, ids=[n for n, _ in BATCH_JOBS])
def test_no_python_evaluation(spark, sf0001, name, job):
    text = plan_text(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, (name, node)


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = flights.fare_check_job(spark, sf0001)
    text = plan_text(df)
    assert "ReadSchema: struct<baseFare:double,totalFare:double>" in text


def test_route_counts_combine_before_the_shuffle(spark, sf0001):
    text = plan_text(flights.route_carrier_counts_job(spark, sf0001))
    assert "partial_count" in text
    assert "PushedFilters: [IsNotNull(startingAirport), IsNotNull(destinationAirport), IsNotNull(segmentsAirlineCode)]" in text


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_the_film_report_joins_metadata_once(spark, sf0001):
    assert final_plan(films.film_stats_report_job(spark, sf0001)).count("Join ") == 1


@pytest.fixture
def small_partitions(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.files.maxPartitionBytes": "64k",
    }
    old = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in old.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_dominant_route_is_split(spark, sf001, small_partitions):
    raw = read_table(spark, sf001, "itineraries").repartition(20)
    most = F.pmod(F.xxhash64("legId"), F.lit(10)) > 0
    hot = raw.withColumns({name: F.when(most, F.lit("AAA")).otherwise(F.col(name)) for name in flights.MARKET})
    assert "skew=true" in final_plan(flights.itineraries_with_market(hot))


@pytest.mark.parametrize("name,job", BATCH_JOBS, ids=[n for n, _ in BATCH_JOBS])
def test_no_cross_joins(spark, sf0001, name, job):
    text = plan_text(job(spark, sf0001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name
