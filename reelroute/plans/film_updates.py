"""Jobs that bring film data up to date: one current score per film, and a refreshed joined dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelroute.operators.cleaning import field, valid_score_record, with_fields
from reelroute.plans.film_insights import films_from_files, without_line_end
from reelroute.plans.films import clean_films, enrich_films
from reelroute.sources.files import read_table
from reelroute.sources.responses import parse_score_responses

SUBMITTED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}\z"


def submitted_scores(lines: DataFrame) -> DataFrame:
    """(film, score, seen_at) of each valid score line; seen_at is NULL where its time isn't one."""
    rows = with_fields(lines.select(without_line_end(F.col("line")).alias("line"))).where(valid_score_record("fields"))
    time = field("fields", 7)
    seen = F.when(time.rlike(SUBMITTED), F.concat(time, F.lit(":00")).try_cast("timestamp_ntz"))
    return rows.select(field("fields", 4).alias("film"), field("fields", 2).cast("int").alias("score"), seen.alias("seen_at"))


def current_film_scores(submissions: DataFrame, responses: DataFrame) -> DataFrame:
    """The score of each film that was seen last, of equally late ones the greatest, and whether others were seen.

    ``submissions`` are score lines of any files; ``responses`` the saved responses of the web service.
    Sightings without a time are older than all others.
    """
    fetched = parse_score_responses(responses).where(F.col("imdbid").rlike(r"^[0-9]+\z") & F.col("rating").between(0, 3))
    fetched = fetched.select(F.col("imdbid").alias("film"), F.col("rating").cast("int").alias("score"), F.col("fetched_at").cast("timestamp_ntz").alias("seen_at"))
    seen = submitted_scores(submissions).unionByName(fetched).withColumn("film", F.regexp_replace("film", "^0+", ""))
    latest = seen.groupBy("film").agg(
        F.max(F.struct("seen_at", "score")).alias("latest"), (F.min("score") != F.max("score")).alias("disputed")
    )
    return latest.select("film", "latest.score", "latest.seen_at", "disputed")


def refresh_films(old: DataFrame, delivered: DataFrame) -> DataFrame:
    """The joined films after a delivery, with ``change``: added, changed, unchanged or kept, the same for all rows of a film.

    Films that the delivery holds take all their rows from it, the others keep theirs. Repeated rows count once.
    """
    columns = old.columns
    both = old.select("*", F.lit(True).alias("was"), F.lit(False).alias("is")).unionByName(
        delivered.select("*", F.lit(False).alias("was"), F.lit(True).alias("is"))
    )
    rows = both.groupBy(*columns).agg(F.bool_or("was").alias("was"), F.bool_or("is").alias("is"))
    film = Window.partitionBy("imdb_id")
    told = rows.select(
        "*", F.bool_or("was").over(film).alias("known"), F.bool_or("is").over(film).alias("delivered"),
        F.bool_and(F.col("was") == F.col("is")).over(film).alias("same"),
    ).where("is or not delivered")
    change = F.when(~F.col("known"), "added").when(~F.col("delivered"), "kept").when(F.col("same"), "unchanged").otherwise("changed")
    return told.select(*columns, change.alias("change"))


def write_refreshed_films(refreshed: DataFrame, path: str) -> None:
    """The refreshed dataset as Parquet in a new folder, for readers to turn to in place of the old one."""
    refreshed.drop("change").write.parquet(path)


def current_film_scores_job(spark: SparkSession, tables: str) -> DataFrame:
    lines = [read_table(spark, tables, name).select("line") for name in ("score_lines", "score_export")]
    return current_film_scores(lines[0].unionByName(lines[1]), read_table(spark, tables, "score_responses"))


def refresh_film_dataset_job(spark: SparkSession, tables: str) -> DataFrame:
    old = enrich_films(clean_films(read_table(spark, tables, "score_lines")), read_table(spark, tables, "film_meta"))
    delivered = films_from_files(read_table(spark, tables, "score_export"), read_table(spark, tables, "meta_export"))[1]
    return refresh_films(old, delivered)
