"""Jobs on rejected lines, raw files, genres, filmmakers, titles and the web service's scores."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from reelroute.plans import film_insights as insights
from reelroute.sources.files import read_table

HEADER = "title,year,rating,dubious,imdbid,id,submitterid,date,visible"


def test_rejected_lines_name_the_broken_fields(spark):
    # submissions made up for the test, some deliberately broken
    expected = {
        HEADER: None,
        "  ": None,
        "Good,1999,3,0.0,12,1,1,2010-01-01 1:00,1": None,
        "Short,1999,3": ["field_count"],
        "Bad,19x9,4,0,tt12,1,1,2010,1": ["date", "dubious", "imdb_id", "score", "year"],
        '"A, B",1999,,1.0,12,1,1,2010-01-01 1:00,1': ["score"],
    }
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(expected)], "file_name string, line_no long, line string")
    got = {row.line: row.reasons for row in insights.rejected_score_lines(lines).collect()}
    assert got == {line: reasons for line, reasons in expected.items() if reasons}


def test_rejected_and_valid_lines_make_up_all_submissions(spark, odd):
    lines = read_table(spark, odd, "score_lines")
    rejected = insights.rejected_score_lines(lines)
    left = lines.join(rejected, ["file_name", "line_no"], "left_anti")
    assert insights.clean_films(rejected.select("line")).isEmpty()
    assert insights.clean_films(left).count() == insights.clean_films(lines).count()


def test_metadata_lines(spark):
    # export lines made up for the test, the last two deliberately broken off
    rest = ",".join(["x"] * 27)
    lines = [
        ",".join(insights.META_COLUMNS) + "\r", ",".join(insights.META_COLUMNS), "",
        f'1,"Rain, ""The"" \\", 1999 ,{rest}\r', f"2,,,{rest}", f'3,"Rain, The,1999,{rest}', "4,Rain,1999",
    ]
    data = spark.createDataFrame([(line,) for line in lines], "line string")
    got = insights.metadata_records(data).collect()
    good = [(r._c0, r.Title, r.Year, r.totalSeasons) for r in got if r.malformed is None]
    assert good == [("1", 'Rain, "The" \\', " 1999 ", "x"), ("2", None, None, "x")]
    assert [r.malformed for r in got if r.malformed] == lines[-2:]


def test_film_dataset_as_files(spark, sf0001, scratch):
    insights.write_film_dataset(spark, sf0001, os.path.join(scratch, "films"))
    written = spark.read.option("header", True).option("escape", '"').csv(os.path.join(scratch, "films", "joined_films"))
    assert written.count() == insights.film_dataset_from_files_job(spark, sf0001).count() > 0
    lines = [r.value for r in spark.read.text(os.path.join(scratch, "films", "clean_films")).collect()]
    assert lines and all(line.count(",") >= 5 for line in lines)


@pytest.mark.parametrize("key", ["genre", "name"])
def test_score_profiles_match_plain_sets(spark, sf001, key):
    pairs, years = defaultdict(set), defaultdict(set)
    for r in insights._joined(spark, sf001).collect():
        if key == "genre":
            found = [(one.strip(), r.decade) for one in (r.genre or "").split(",")]
        else:
            plain = lambda text: "".join(part.split(")")[-1] for part in (text or "").split("("))
            found = [(one.strip(), role) for role in ("director", "writer") for one in plain(r[role]).split(",")]
        for group in found:
            if group[0] not in ("", "N/A"):
                pairs[group].add((r.imdb_id, r.score))
                years[group].add(r.year)
    expected = {}
    for group, own in pairs.items():
        scores = [score for _, score in own]
        figures = (len({film for film, _ in own}), sum(scores) / len(own), 100 * scores.count(3) / len(own))
        expected[group] = figures if key == "genre" else (*figures, min(years[group]), max(years[group]))
    job = insights.scores_by_genre_job if key == "genre" else insights.scores_by_filmmaker_job
    got = {tuple(r[:2]): tuple(r[2:]) for r in job(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert all(got[group] == pytest.approx(expected[group]) for group in got)


def test_title_keys(spark):
    same = [("Matrix, The", "the MATRIX"), ("Dust &amp; Queen", "Dust & Queen"), ("It&#39;s 38", "its38"), ("&#233;t&#xe9;", "ét&#xe9;")]
    different = [("Été", "Ete"), ("An Heir", "Heir")]
    rows = spark.createDataFrame(same + different + [("!?", None)], "a string, b string")
    keys = rows.select(insights.title_key(F.col("a")), insights.title_key(F.col("b"))).collect()
    assert [a == b for a, b in keys[:-1]] == [True] * len(same) + [False] * len(different)
    assert tuple(keys[-1]) == (None, None)


def test_films_matched_by_title(spark):
    clean = spark.createDataFrame(
        [("1", '"Rain, The"', "1999"), ("2", "Snow", "1999"), ("3", "Known", "1999"), ("4", "?", "1999")], "imdb_id string, title string, year string"
    )
    meta = spark.createDataFrame(
        [("tt09", "The Rain", "1999–2001"), ("tt08", "the rain", "1999"), ("tt07", "The Rain", "1998"), ("tt003", "Known", "1999"), ("tt06", "!", "1999")],
        "imdbID string, Title string, Year string",
    )
    got = {(r.imdb_id, r.title): r.candidates for r in insights.match_films_by_title(clean, meta).collect()}
    assert got == {("1", "Rain, The"): ["tt08", "tt09"], ("2", "Snow"): [], ("4", "?"): []}


def test_score_history_matches_plain_grouping(spark, odd):
    responses = read_table(spark, odd, "score_responses")
    fetches = sorted((r.imdbid, r.fetched_at, r.response_id, r.rating) for r in insights.scored_fetches(responses).collect())
    expected = []
    for film, own in groupby(fetches, lambda r: r[0]):
        runs = [(rating, list(run)) for rating, run in groupby(own, lambda r: r[3])]
        for i, (rating, run) in enumerate(runs):
            until = runs[i + 1][1][0][1] if i + 1 < len(runs) else None
            expected.append((film, i + 1, rating, run[0][1], until, len(run)))
    assert sorted(map(tuple, insights.score_history(responses).collect()), key=lambda r: r[:2]) == expected


def test_reconciled_scores(spark):
    clean = spark.createDataFrame([("1", "3"), ("01", "2"), ("2", "1"), ("3", "0")], "imdb_id string, score string")
    # responses made up for the test
    body = '{{"imdbid": "{}", "rating": {}}}'
    fetched = [(5, "0000002", 1), (4, "0000002", 3), (1, "0000001", 3), (1, "0000009", 2)]
    responses = spark.createDataFrame(
        [(i, "movie_by_imdbid", film, 200, body.format(film, rating), at) for i, (at, film, rating) in enumerate(fetched)],
        "response_id long, endpoint string, requested_imdbid string, http_status int, body string, at int",
    ).withColumn("fetched_at", F.timestamp_seconds("at"))
    got = {tuple(r[:1]): tuple(r[1:]) for r in insights.reconcile_score_sources(clean, responses.drop("at")).collect()}
    assert got == {
        ("1",): ([2, 3], 3, "differs"), ("2",): ([1], 1, "match"), ("3",): ([0], None, "only_files"), ("9",): (None, 2, "only_service"),
    }
