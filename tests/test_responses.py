"""Which bodies of saved responses count as JSON. All bodies are made up for the tests."""

from __future__ import annotations

import pytest

from reelroute.sources import responses as r

SCHEMA = "response_id bigint, endpoint string, requested_imdbid string, fetched_at timestamp, http_status int, body string"


def _saved(spark, endpoint: str, body: str):
    return spark.createDataFrame([(1, endpoint, "0000001", None, 200, body)], SCHEMA)


@pytest.mark.parametrize(
    "body,titles",
    [
        ('{"title": "A"}', ["A"]),
        (' {"title": "A"}\n', ["A"]),
        ('{"title": "A", "title": "B"}', ["B"]),
        ("{}", [None]),
        ('{"title": "A"} trailing', []),
        ('{"title": "A"}{"title": "B"}', []),
        ('{"title": "A"}, {"title": "B"}', []),
        ('{"title": "A"}] [{"title": "B"}', []),
        ('{"title": "A"', []),
        ('[{"title": "A"}]', []),
        ("5", []),
        ("", []),
    ],
)
def test_one_object(spark, body, titles):
    assert [row.title for row in r.parse_score_responses(_saved(spark, r.DETAIL, body)).collect()] == titles


@pytest.mark.parametrize(
    "body,titles",
    [
        ('[{"title": "A"}, 5, null, {"title": "B"}]', ["A", "B"]),
        ("[]", []),
        ('[{"title": "A"}] junk', []),
        ('[{"title": "A"}][{"title": "B"}]', []),
        ('[{"title": "A"}', []),
        ('{"title": "A"}', []),
    ],
)
def test_one_list(spark, body, titles):
    assert [row.title for row in r.listing_elements(_saved(spark, r.LISTING, body)).orderBy("pos").collect()] == titles
