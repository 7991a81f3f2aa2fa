"""Long-form reports agree figure by figure with the single queries they gather."""

from __future__ import annotations

import math

import pytest

from reelroute.plans import films, flights


def figures(df) -> dict:
    out = {}
    for r in df.collect():
        key = (r.section, r.metric, r.subject)
        assert key not in out, key
        out[key] = r.value
    return out


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def check_keyed(report, section, df, keys, metrics):
    rows = df.collect()
    for r in rows:
        subject = ",".join(str(r[k]) for k in keys if r[k] is not None) if keys else None
        for m in metrics:
            value = None if r[m] is None else float(r[m])
            assert close(report[(section, m, subject)], value), (section, m, subject)
    assert sum(1 for k in report if k[0] == section) == len(rows) * len(metrics)


def test_score_trends_report(spark, sf001):
    report = figures(films.score_trends_report_job(spark, sf001))
    check_keyed(report, "score_distribution_clean", films.score_distribution_clean_job(spark, sf001), ["score"], ["film_count"])
    check_keyed(report, "films_by_decade", films.films_by_decade_job(spark, sf001), ["decade"], ["film_count"])
    check_keyed(report, "score_stats_by_decade", films.score_stats_by_decade_job(spark, sf001), ["decade"], ["mean_score", "median_score"])
    check_keyed(report, "submission_lag_histogram", films.submission_lag_histogram_job(spark, sf001), ["lag_years"], ["film_count"])
    check_keyed(report, "mean_of_score_levels", films.mean_of_score_levels_job(spark, sf001), [], ["mean_of_levels"])


def test_film_stats_report(spark, sf001):
    report = figures(films.film_stats_report_job(spark, sf001))
    assert report[("enrich_films", "film_count", None)] == films.enrich_films_job(spark, sf001).count()
    check_keyed(report, "score_pivot_by_year", films.score_pivot_by_year_job(spark, sf001), ["year"], [f"score_{s}" for s in range(4)])
    check_keyed(report, "mean_score", films.mean_score_job(spark, sf001), [], ["mean_score"])
    stats = [f"votes_{s}" for s in ("count", "min", "max", "mean", "stddev")]
    check_keyed(report, "votes_stats_by_decade_score", films.votes_stats_by_decade_score_job(spark, sf001), ["decade", "score"], stats)


SCALAR = [
    ("duplicate_leg_check", flights.duplicate_leg_check_job),
    ("fare_check", flights.fare_check_job),
    ("seats_check", flights.seats_check_job),
    ("date_check", flights.date_check_job),
    ("booking_window_check", flights.booking_window_check_job),
    ("leg_count_check", flights.leg_count_check_job),
    ("endpoint_check", flights.endpoint_check_job),
    ("nonstop_check", flights.nonstop_check_job),
    ("duration_check", flights.duration_check_job),
    ("distance_check", flights.distance_check_job),
    ("refundable_uplift", flights.refundable_uplift_job),
    ("nonstop_premium", flights.nonstop_premium_job),
    ("price_outliers", flights.price_outliers_job),
]


@pytest.fixture(scope="module")
def audit(spark, sf001):
    return figures(flights.quality_report_job(spark, sf001))


@pytest.mark.parametrize("section,job", SCALAR, ids=[s for s, _ in SCALAR])
def test_audit_scalar_sections(spark, sf001, audit, section, job):
    df = job(spark, sf001)
    check_keyed(audit, section, df, [], df.columns)


def test_audit_keyed_sections(spark, sf001, audit):
    check_keyed(audit, "flag_check", flights.flag_check_job(spark, sf001), ["column"], ["invalid_count"])
    check_keyed(audit, "cabin_ladder", flights.cabin_ladder_job(spark, sf001), ["cabin_code"], ["median_fare"])
    check_keyed(audit, "market_type_distribution", flights.market_type_distribution_job(spark, sf001), ["market_type"], ["route_pct"])
    missing = {k[2] for k in audit if k[0] == "missingness"}
    assert len(missing) == 29 and {"hhi", "market_type"} <= missing
