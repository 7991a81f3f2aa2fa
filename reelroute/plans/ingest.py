"""Score-service ingest: flatten saved listing pages, decode detail responses, look up the latest.

The original ingest called the web service row by row; here the responses are already saved
as a table, so every step is a Spark job over that table and nothing loops on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelroute.operators.relational import append_by_name
from reelroute.sources import responses as r
from reelroute.sources.files import land_in_batches, read_table, write_csv, write_indexed_csv

LAST_N = 9
SAVE_EVERY = 10
DETAIL_SCHEMA = (
    "fetch_order int, imdbid string, title string, year int, rating int, dubious string, id bigint,"
    " submitterid bigint, date timestamp_ntz, visible string"
)


def run_score_ingest(
    spark: SparkSession, responses: DataFrame, out_dir: str, n: int = LAST_N, save_every: int = SAVE_EVERY
) -> dict[str, str]:
    """Write the indexed listing, the last ``n`` films' details and the details as indexed CSV.

    The detail rows are appended by column name to an empty detail table and saved as progress
    files of ``save_every`` rows, then written as CSV with a leading 0-based index.
    Returns the paths written.
    """
    paths = {
        "listing": os.path.join(out_dir, "listing_csv"),
        "progress": os.path.join(out_dir, "detail_progress"),
        "details": os.path.join(out_dir, "details_csv"),
    }
    listing = r.listing_rows(responses)
    write_csv(listing.withColumnRenamed("row_index", "_c0"), paths["listing"])
    base = spark.createDataFrame([], DETAIL_SCHEMA)
    details = append_by_name(base, r.last_listed_details(responses, n))
    land_in_batches(details, paths["progress"], save_every, ["fetch_order"])
    saved = spark.read.parquet(paths["progress"])
    write_indexed_csv(saved, paths["details"], [F.col("fetch_order")])
    return paths


def _responses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "score_responses")


def write_score_ingest(spark: SparkSession, tables: str, out_dir: str) -> None:
    """The listing and the details of the last listed films as indexed CSV files."""
    run_score_ingest(spark, _responses(spark, tables), out_dir)


def ingest_score_api_job(spark: SparkSession, tables: str) -> DataFrame:
    """The flattened, indexed listing table."""
    return r.listing_rows(_responses(spark, tables))


def parse_score_responses_job(spark: SparkSession, tables: str) -> DataFrame:
    return r.parse_score_responses(_responses(spark, tables))


def score_detail_lookup_job(spark: SparkSession, tables: str) -> DataFrame:
    return r.score_detail_lookup(_responses(spark, tables))


def last_listed_details_job(spark: SparkSession, tables: str) -> DataFrame:
    return r.last_listed_details(_responses(spark, tables), LAST_N)
