"""Film-score queries against their DuckDB statements on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from reelroute.plans import films, films_sql
from tests.oracle import assert_same_rows

CASES = [
    ("split_score_fields", films.split_score_fields_job, films_sql.SPLIT_SCORE_FIELDS_SQL),
    ("score_record_count", films.score_record_count_job, films_sql.SCORE_RECORD_COUNT_SQL),
    ("score_unique_labels", films.score_unique_labels_job, films_sql.SCORE_UNIQUE_LABELS_SQL),
    ("clean_films", films.clean_films_job, films_sql.CLEAN_FILMS_SQL),
    ("clean_films_by_submission_year", films.clean_films_by_submission_year_job, films_sql.CLEAN_FILMS_BY_SUBMISSION_YEAR_SQL),
    ("score_distribution_clean", films.score_distribution_clean_job, films_sql.SCORE_DISTRIBUTION_CLEAN_SQL),
    ("mean_of_score_levels", films.mean_of_score_levels_job, films_sql.MEAN_OF_SCORE_LEVELS_SQL),
    ("films_by_decade", films.films_by_decade_job, films_sql.FILMS_BY_DECADE_SQL),
    ("score_stats_by_decade", films.score_stats_by_decade_job, films_sql.SCORE_STATS_BY_DECADE_SQL),
    ("submission_lag_histogram", films.submission_lag_histogram_job, films_sql.SUBMISSION_LAG_HISTOGRAM_SQL),
    ("submitter_activity", films.submitter_activity_job, films_sql.SUBMITTER_ACTIVITY_SQL),
    ("dedup_film_meta", films.dedup_film_meta_job, films_sql.DEDUP_FILM_META_SQL),
    ("normalize_meta_ids", films.normalize_meta_ids_job, films_sql.NORMALIZE_META_IDS_SQL),
    ("enrich_films", films.enrich_films_job, films_sql.ENRICH_FILMS_SQL),
    ("score_distribution_joined", films.score_distribution_joined_job, films_sql.SCORE_DISTRIBUTION_JOINED_SQL),
    ("mean_score", films.mean_score_job, films_sql.MEAN_SCORE_SQL),
    ("films_by_submission_year", films.films_by_submission_year_job, films_sql.FILMS_BY_SUBMISSION_YEAR_SQL),
    ("films_by_year_score", films.films_by_year_score_job, films_sql.FILMS_BY_YEAR_SCORE_SQL),
    ("score_pivot_by_year", films.score_pivot_by_year_job, films_sql.SCORE_PIVOT_BY_YEAR_SQL),
    ("rating_stats_by_score", films.rating_stats_by_score_job, films_sql.RATING_STATS_BY_SCORE_SQL),
    ("votes_stats_by_score", films.votes_stats_by_score_job, films_sql.VOTES_STATS_BY_SCORE_SQL),
    ("rating_stats_by_decade_score", films.rating_stats_by_decade_score_job, films_sql.RATING_STATS_BY_DECADE_SCORE_SQL),
    ("votes_stats_by_decade_score", films.votes_stats_by_decade_score_job, films_sql.VOTES_STATS_BY_DECADE_SCORE_SQL),
]

ORDERED = {
    "clean_films_by_submission_year", "score_distribution_clean", "films_by_decade", "score_stats_by_decade",
    "submission_lag_histogram", "score_distribution_joined", "films_by_submission_year", "score_pivot_by_year",
    "rating_stats_by_score", "votes_stats_by_score", "rating_stats_by_decade_score", "votes_stats_by_decade_score",
}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), sql, tables, ordered=name in ORDERED)
