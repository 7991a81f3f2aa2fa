"""Score-service ingest queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from reelroute.plans import ingest, ingest_sql
from tests.oracle import assert_same_rows

CASES = [
    ("ingest_score_api", ingest.ingest_score_api_job, ingest_sql.INGEST_SCORE_API_SQL),
    ("parse_score_responses", ingest.parse_score_responses_job, ingest_sql.PARSE_SCORE_RESPONSES_SQL),
    ("score_detail_lookup", ingest.score_detail_lookup_job, ingest_sql.SCORE_DETAIL_LOOKUP_SQL),
    ("last_listed_details", ingest.last_listed_details_job, ingest_sql.LAST_LISTED_DETAILS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), sql, tables, ordered=name == "last_listed_details")
