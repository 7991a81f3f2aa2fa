"""Readers and writers: exact round trips through fresh folders."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from reelroute.operators.relational import append_by_name, with_row_index
from reelroute.plans import films, ingest
from reelroute.sources import files
from reelroute.sources.files import read_table


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("k"))
    got = with_row_index(df, ["k"]).orderBy("k").collect()
    assert [r.row_index for r in got] == list(range(5000))
    assert [r.k for r in got] == list(range(5000))


def test_sorted_lines_round_trip(spark, sf0001, scratch):
    clean = films.clean_films(read_table(spark, sf0001, "score_lines"))
    path = os.path.join(scratch, "clean")
    films.write_clean_films(clean, path)
    lines = [r.value for r in files.text_scan(spark, path).collect()]
    expected = sorted(
        (",".join(r) for r in clean.collect()),
        key=lambda s: s.encode("utf-8"),
    )
    # part files hold consecutive ranges, so reading them in name order gives byte order
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    in_order = [line.rstrip("\n") for p in parts for line in open(p, encoding="utf-8")]
    assert in_order == expected
    assert sorted(lines) == sorted(expected)


def test_labels_written_sorted(spark, sf0001, scratch):
    labels = films.score_unique_labels(read_table(spark, sf0001, "score_lines"))
    path = os.path.join(scratch, "labels")
    films.write_unique_labels(labels, path)
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    got = [line.rstrip("\n") for p in parts for line in open(p, encoding="utf-8")]
    assert len(got) == labels.count()
    assert got == sorted(got, key=lambda s: s.encode("utf-8"))
    assert all(s.startswith("Title: ") and " Bechdel Score " in s for s in got)


def test_csv_round_trip_with_quotes(spark, sf0001, scratch):
    joined = films.enrich_films(films.clean_films(read_table(spark, sf0001, "score_lines")), read_table(spark, sf0001, "film_meta"))
    path = os.path.join(scratch, "joined")
    films.write_joined_films(joined, path)
    back = files.csv_scan(spark, path, quoted=True)
    assert back.count() == joined.count()
    as_text = joined.select([F.col(c).cast("string").alias(c) for c in joined.columns])
    assert back.select(as_text.columns).exceptAll(as_text).count() == 0


def test_typed_csv_reads_missing_tokens(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a,b\nN/A,1.5\nx,NaN\n")
    df = files.csv_scan_typed(spark, path, "a string, b double")
    rows = df.collect()
    assert rows[0].a is None and rows[0].b == 1.5 and rows[1].a == "x"


def test_score_ingest_writes_listing_and_details(spark, sf0001, scratch):
    responses = read_table(spark, sf0001, "score_responses")
    paths = ingest.run_score_ingest(spark, responses, scratch)
    listing = files.csv_scan(spark, paths["listing"], quoted=True)
    assert listing.columns[0] == "_c0"
    assert listing.count() == ingest.ingest_score_api_job(spark, sf0001).count()
    details = files.csv_scan(spark, paths["details"], quoted=True).orderBy(F.col("_c0").cast("int")).collect()
    assert [int(r._c0) for r in details] == list(range(len(details)))
    assert [int(r.fetch_order) for r in details] == list(range(1, len(details) + 1))
    assert len(details) == min(9, listing.count())


def test_append_by_name_keeps_new_columns(spark):
    base = spark.createDataFrame([], "a int, b string")
    more = spark.createDataFrame([(2, "x", 1.0)], "a int, b string, c double")
    out = append_by_name(append_by_name(base, more), more).collect()
    assert len(out) == 2 and out[0].c == 1.0


def test_json_scan_with_declared_schema(spark, scratch):
    path = os.path.join(scratch, "responses")
    os.makedirs(path)
    # two saved responses, invented for the test: a listing page and a single object
    with open(os.path.join(path, "a.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"title": "A", "year": 2001, "imdbid": "0000001"}, {"title": "B\\u00e9", "year": 2002, "imdbid": "0000002"}]')
    with open(os.path.join(path, "b.json"), "w", encoding="utf-8") as fh:
        fh.write('{"title": "C", "year": 2003, "imdbid": "0000003", "extra": true}')
    df = files.json_scan(spark, path, "title string, year int, imdbid string")
    got = sorted((r.title, r.year, r.imdbid) for r in df.collect())
    assert got == [("A", 2001, "0000001"), ("Bé", 2002, "0000002"), ("C", 2003, "0000003")]


def test_typed_itineraries_and_routes_round_trip(spark, sf0001, scratch):
    from reelroute.plans import flights

    raw = read_table(spark, sf0001, "itineraries")
    typed = flights.load_itineraries(raw)
    flights.write_typed_itineraries(typed, os.path.join(scratch, "typed"))
    back = spark.read.parquet(os.path.join(scratch, "typed"))
    assert back.schema == typed.schema and back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0
    routes = flights.market_structure(raw)
    flights.write_routes(routes, os.path.join(scratch, "routes"))
    saved = spark.read.parquet(os.path.join(scratch, "routes"))
    assert saved.exceptAll(routes).count() == 0 and routes.exceptAll(saved).count() == 0
