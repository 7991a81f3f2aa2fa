"""Sketch-based quantiles: values present in the data, ranks within n / accuracy of the exact rank."""

from __future__ import annotations

from reelroute.operators.quality import numeric
from reelroute.plans import films, flights
from reelroute.sources.files import read_table


def rank_ok(values, v, p, accuracy=1000) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    target = p * n
    slack = n / accuracy + 1
    return below <= target + slack and at_most >= target - slack and v in set(values)


def fares(spark, tables):
    raw = read_table(spark, tables, "itineraries")
    return [r[0] for r in raw.select(numeric(raw, "totalFare")).collect() if r[0] is not None]


def test_describe_approx(spark, sf001):
    values = fares(spark, sf001)
    exact = flights.describe_total_fare_job(spark, sf001).collect()[0]
    approx = flights.describe_total_fare_approx_job(spark, sf001).collect()[0]
    assert (approx.n, approx.min, approx.max) == (exact.n, exact.min, exact.max)
    assert abs(approx.mean - exact.mean) < 1e-9 * abs(exact.mean)
    for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        assert rank_ok(values, approx[name], p), name


def test_outliers_approx_agree_with_their_fences(spark, sf001):
    values = fares(spark, sf001)
    out = flights.price_outliers_approx_job(spark, sf001).collect()[0]
    assert out.outliers == sum(1 for x in values if x < out.low or x > out.high)
    # the fences are q1 - 3 iqr and q3 + 3 iqr, so they span seven interquartile ranges
    iqr = (out.high - out.low) / 7
    for estimate, p in ((out.low + 3 * iqr, 0.25), (out.high - 3 * iqr, 0.75)):
        nearest = min(values, key=lambda x: abs(x - estimate))
        assert abs(nearest - estimate) < 1e-6
        assert rank_ok(values, nearest, p)


def test_cabin_ladder_approx(spark, sf001):
    raw = read_table(spark, sf001, "itineraries")
    rows = raw.select("segmentsCabinCode", numeric(raw, "totalFare").alias("fare")).collect()
    ladder = flights.cabin_ladder_approx_job(spark, sf001).collect()
    meds = [r.median_fare for r in ladder]
    assert meds == sorted(meds, key=lambda m: (m is None, m))
    for r in ladder:
        values = [x.fare for x in rows if x.segmentsCabinCode == r.cabin_code and x.fare is not None]
        assert rank_ok(values, r.median_fare, 0.5)


def test_decade_median_is_a_lower_median(spark, sf001):
    typed = films.typed_clean_films(films.clean_films_job(spark, sf001))
    got = {r.decade: r.median_score for r in films.score_stats_by_decade(typed).collect()}
    scores = {}
    for r in typed.select("decade", "score").collect():
        scores.setdefault(r.decade, []).append(r.score)
    for d, vals in scores.items():
        assert rank_ok(vals, got[d], 0.5)
