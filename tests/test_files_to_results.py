"""Jobs from raw export files to files in their own format, through the command line."""

from __future__ import annotations

import os

import pytest

from reelroute.__main__ import main
from reelroute.jobs import JOBS
from reelroute.sources.files import csv_scan, csv_scan_typed, read_table, write_csv


@pytest.fixture(scope="module")
def exports(spark, sf0001, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("run") / "exports")
    read_table(spark, sf0001, "score_lines").select("line").write.text(f"{root}/score_lines")
    for name in ("film_meta", "itineraries"):
        write_csv(read_table(spark, sf0001, name), f"{root}/{name}")
    read_table(spark, sf0001, "score_responses").write.json(f"{root}/score_responses")
    return root


def _read(spark, job: str, path: str):
    if job in ("clean_films", "score_unique_labels"):
        return spark.read.text(path)
    if job == "ingest_score_api":
        return csv_scan(spark, os.path.join(path, "listing_csv"), quoted=True)
    return csv_scan(spark, path, quoted=True) if job == "enrich_films" else spark.read.parquet(path)


@pytest.mark.parametrize(
    "job", ["clean_films", "score_unique_labels", "enrich_films", "ingest_score_api", "load_itineraries", "market_structure"]
)
def test_files_in_files_out(spark, sf0001, exports, scratch, job):
    out = os.path.join(scratch, "out")
    assert main(["run", job, "--files", exports, "--out", out, "--format", "own"]) == 0
    got, want = _read(spark, job, out), JOBS[job](spark, sf0001)
    assert got.count() == want.count() > 0
    if job in ("load_itineraries", "market_structure"):
        assert got.exceptAll(want).isEmpty()
    if job == "clean_films":
        assert {row.value for row in got.collect()} == {",".join(row) for row in want.collect()}


def test_types_are_inferred_around_missing_values(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("a,b,c\n1.5,7,x\nNA,8,NA\nNone,9,y\nNaN,1,z\n")
    table = csv_scan_typed(spark, path)
    assert table.dtypes == [("a", "double"), ("b", "int"), ("c", "string")]
    assert [row.a for row in table.collect()] == [1.5, None, None, None]
