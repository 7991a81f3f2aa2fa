"""Raw export files as the tables that the jobs read."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelroute.sources.files import csv_scan, csv_scan_typed, json_scan, text_lines

RESPONSES = (
    "response_id bigint, endpoint string, requested_imdbid string, fetched_at timestamp, http_status int, body string"
)
#: Columns of the itineraries export that hold numbers; the others are text.
NUMBERS = {
    "elapsedDays": "bigint", "baseFare": "double", "totalFare": "double",
    "seatsRemaining": "double", "totalTravelDistance": "double",
}


def _itineraries(spark: SparkSession, path: str) -> DataFrame:
    columns = csv_scan(spark, path, quoted=True).columns
    return csv_scan_typed(spark, path, ", ".join(f"`{c}` {NUMBERS.get(c, 'string')}" for c in columns))


READERS = {
    "score_lines": text_lines,
    "film_meta": lambda spark, path: csv_scan(spark, path, quoted=True),
    "itineraries": _itineraries,
    "score_responses": lambda spark, path: json_scan(spark, path, RESPONSES, multiline=False),
}


def import_files(spark: SparkSession, files: str, tables: str) -> list[str]:
    """Write a table for every folder of raw files that is there, and return the tables' names.

    ``files`` may hold the folders score_lines (text), film_meta and itineraries (CSV with a header)
    and score_responses (one JSON object per line).
    """
    found = []
    for name, read in READERS.items():
        try:
            table = read(spark, f"{files.rstrip('/')}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        table.write.parquet(f"{tables}/{name}.parquet")
        found.append(name)
    return found
