"""Raw text files into the cleaner, and the command-line runner."""

from __future__ import annotations

import os

import pytest

from reelroute.__main__ import main
from reelroute.plans import films, flights
from reelroute.sources.files import read_table, text_lines


def test_cleaning_raw_text_files(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "score_lines")
    path = os.path.join(scratch, "files")
    lines.select("line").repartition(3).write.text(path)
    from_files = films.clean_films(text_lines(spark, path))
    from_table = films.clean_films(lines)
    assert from_files.exceptAll(from_table).count() == 0
    assert from_table.exceptAll(from_files).count() == 0


def test_command_line_writes_the_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "routes")
    assert main(["run", "market_structure", "--tables", sf0001, "--out", out]) == 0
    written = spark.read.parquet(out)
    expected = flights.market_structure_job(spark, sf0001)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
