"""Further jobs over films: rejected lines, files in and out, scores by genre and by filmmaker,
metadata found by title, and the scores of the web service over time and next to the files'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelroute.functions.text import normalize_id, trim_space, unquote_csv
from reelroute.operators.cleaning import SCORE_FIELDS, broken_rules, with_fields
from reelroute.plans.films import clean_films, enrich_films, write_clean_films, write_joined_films
from reelroute.sources.files import read_table
from reelroute.sources.responses import parse_score_responses

TOP_SCORE = 3
#: Text in round brackets, which may hold further ones up to three deep.
IN_BRACKETS = r"\((?:[^()]|\((?:[^()]|\([^()]*\))*\))*\)"
#: Columns of the metadata export, in file order.
META_COLUMNS = (
    "_c0", "Title", "Year", "Rated", "Released", "Runtime", "Genre", "Director", "Writer", "Actors", "Plot",
    "Language", "Country", "Awards", "Poster", "Ratings", "Metascore", "imdbRating", "imdbVotes", "imdbID", "Type",
    "DVD", "BoxOffice", "Production", "Website", "Response", "Season", "Episode", "seriesID", "totalSeasons",
)


# ---------------------------------------------------------------- score lines


def rejected_score_lines(lines: DataFrame) -> DataFrame:
    """The lines that cleaning drops, each with the names of the fields that break a rule.

    ``field_count`` stands alone where a line doesn't have nine fields. Blank lines and header lines
    are no submissions and are left out.
    """
    written = lines.where((trim_space(F.col("line")) != "") & (F.col("line") != ",".join(SCORE_FIELDS)))
    judged = with_fields(written).withColumn("reasons", broken_rules("fields"))
    return judged.where(F.size("reasons") > 0).select("file_name", "line_no", "line", "reasons")


def write_rejected_lines(rejected: DataFrame, path: str) -> None:
    """The rejected lines with their reasons as Parquet."""
    rejected.write.parquet(path)


# ---------------------------------------------------------------- raw files to the joined dataset


def without_line_end(line: Column) -> Column:
    """A line of a CRLF file without the carriage return that its line feed left behind."""
    return F.regexp_replace(line, r"\r\z", "")


def metadata_records(lines: DataFrame) -> DataFrame:
    """CSV lines of the metadata export as records, with ``malformed`` set to the line where it isn't one.

    A record has exactly the export's columns. Inner quotes are doubled, a backslash is an ordinary
    character, and empty fields are NULL. Header lines are left out.
    """
    line = without_line_end(F.col("line"))
    schema = ", ".join(f"`{name}` string" for name in (*META_COLUMNS, "malformed"))
    options = {"quote": '"', "escape": '"', "columnNameOfCorruptRecord": "malformed", "maxCharsPerColumn": "-1"}
    data = lines.select(line.alias("line")).where(F.col("line") != ",".join(META_COLUMNS))
    records = data.where("line != ''").select(F.from_csv("line", schema, options).alias("record")).select("record.*")
    return records.select(*[F.nullif(name, F.lit("")).alias(name) for name in META_COLUMNS], "malformed")


def films_from_files(score_lines: DataFrame, meta_lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The cleaned films, the films joined to their metadata, and the metadata lines set aside."""
    clean = clean_films(score_lines.withColumn("line", without_line_end(F.col("line"))))
    records = metadata_records(meta_lines)
    joined = enrich_films(clean, records.where("malformed is null").drop("malformed"))
    return clean, joined, records.where("malformed is not null").select("malformed")


def write_film_dataset(spark: SparkSession, tables: str, path: str) -> None:
    """Cleaned films as sorted lines, joined films as CSV and malformed metadata lines, a folder each."""
    clean, joined, malformed = films_from_files(read_table(spark, tables, "score_export"), read_table(spark, tables, "meta_export"))
    write_clean_films(clean, f"{path}/clean_films")
    write_joined_films(joined, f"{path}/joined_films")
    malformed.write.text(f"{path}/malformed_metadata")


# ---------------------------------------------------------------- scores by genre and filmmaker


def listed_names(text: Column) -> Column:
    """The elements of a comma-separated list without surrounding space; empty ones and N/A are left out."""
    names = F.transform(F.split(text, ","), trim_space)
    return F.filter(names, lambda name: (name != "") & (name != "N/A"))


def _score_profile(pairs: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Films, mean score and share of top scores over distinct pairs of film and score."""
    top = 100 * F.count_if(F.col("score") == TOP_SCORE) / F.count(F.lit(1))
    return pairs.groupBy(*keys).agg(
        F.count_distinct("imdb_id").alias("films"), F.avg("score").alias("mean_score"), top.alias("top_score_pct"), *more
    )


def scores_by_genre(joined: DataFrame) -> DataFrame:
    """How the films of each genre and decade score; a film counts once per score under each of its genres."""
    credited = joined.select(F.explode(listed_names(F.col("genre"))).alias("genre"), "decade", "imdb_id", "score")
    return _score_profile(credited.distinct(), ["genre", "decade"])


def scores_by_filmmaker(joined: DataFrame) -> DataFrame:
    """How the films of each director and writer score, and the years they span.

    Notes in round brackets behind a name, such as the kind of a writing credit, are not part of it.
    """
    def credits(role: str) -> Column:
        names = listed_names(F.regexp_replace(role, IN_BRACKETS, ""))
        return F.transform(names, lambda name: F.struct(name.alias("name"), F.lit(role).alias("role")))

    none = F.array().cast("array<struct<name:string,role:string>>")
    credited = joined.select(F.inline(F.concat(*[F.coalesce(credits(role), none) for role in ("director", "writer")])), "imdb_id", "score", "year")
    pairs = credited.groupBy("name", "role", "imdb_id", "score").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    years = F.min("first").alias("first_year"), F.max("last").alias("last_year")
    return _score_profile(pairs, ["name", "role"], *years)


# ---------------------------------------------------------------- metadata by title


def decoded_entities(text: Column) -> Column:
    """Text with ``&amp;`` and decimal character references replaced, each once."""

    def decoded(part: Column) -> Column:
        code = F.regexp_extract(part, r"^&#([0-9]+);\z", 1).try_cast("int")
        is_letter = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        letter = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        return F.when(part == "&amp;", F.lit("&")).when(is_letter, letter).otherwise(part)

    parts = F.regexp_extract_all(text, F.lit(r"&amp;|&#[0-9]+;|[^&]+|&"), F.lit(0))
    return F.when(F.instr(text, "&") == 0, text).otherwise(F.array_join(F.transform(parts, decoded), ""))


def title_key(title: Column) -> Column:
    """What two spellings of a title have in common: its letters and digits, a final article first; NULL for none."""
    plain = F.lower(decoded_entities(title))
    article_first = F.regexp_replace(plain, r"(?s)^(.*), (the|an?)\z", "$2 $1")
    return F.nullif(F.regexp_replace(article_first, r"[^\p{L}\p{Nd}]+", ""), F.lit(""))


def match_films_by_title(clean: DataFrame, meta: DataFrame) -> DataFrame:
    """Clean films whose number no metadata has, with the ids of metadata of the same title and year."""
    films = clean.select("imdb_id", unquote_csv(F.col("title")).alias("title"), "year").distinct()
    numbers = meta.select(normalize_id(F.col("imdbID")).alias("imdb_id"))
    lost = films.join(numbers, "imdb_id", "left_anti").withColumn("key", title_key(F.col("title")))
    known = meta.select(title_key(F.col("Title")).alias("key"), F.col("Year").alias("years"), "imdbID")
    known = known.where("key is not null and imdbID is not null").distinct()
    found = lost.join(known, (lost["key"] == known["key"]) & F.col("years").startswith(F.col("year")), "left")
    return found.groupBy("imdb_id", "title", "year").agg(F.sort_array(F.collect_set("imdbID")).alias("candidates"))


# ---------------------------------------------------------------- scores of the web service


def scored_fetches(responses: DataFrame) -> DataFrame:
    """The successful fetches that say which film they are about and how it scores."""
    return parse_score_responses(responses).where("imdbid is not null and rating is not null")


def _periods(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Neighbouring rows with one rating, in order of time within the keys, put together."""
    order = Window.partitionBy(*keys).orderBy("valid_from", "response_id")
    changed = F.coalesce(F.lag("rating").over(order) != F.col("rating"), F.lit(True))
    numbered = rows.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(order))
    first = F.min(F.struct("valid_from", "response_id")).alias("first")
    told = numbered.groupBy(*keys, "period", "rating").agg(first, F.sum("fetches").alias("fetches"))
    return told.select(*keys, "rating", "first.*", "fetches")


def score_history(responses: DataFrame) -> DataFrame:
    """Which score a film had from when to when, from repeated fetches in any order of arrival.

    Fetches are put together by day first, so what meets for a film that is fetched all the time is
    its days and changes, not its fetches.
    """
    fetches = scored_fetches(responses).select(
        "imdbid", F.col("fetched_at").cast("date").alias("day"), "rating",
        F.col("fetched_at").alias("valid_from"), "response_id", F.lit(1).cast("bigint").alias("fetches"),
    )
    periods = _periods(_periods(fetches, ["imdbid", "day"]).drop("day"), ["imdbid"])
    order = Window.partitionBy("imdbid").orderBy("valid_from", "response_id")
    return periods.select(
        "imdbid", F.row_number().over(order).alias("period_no"), "rating", "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), "fetches",
    )


def reconcile_score_sources(clean: DataFrame, responses: DataFrame) -> DataFrame:
    """Every film of either source with the scores of the files and the latest one of the web service."""
    number = lambda column: F.regexp_replace(column, "^0+", "").alias("film")
    score = F.sort_array(F.collect_set(F.col("score").cast("int")))
    files = clean.groupBy(number("imdb_id")).agg(score.alias("file_scores"))
    latest = F.max(F.struct("fetched_at", "response_id", "rating"))["rating"]
    service = scored_fetches(responses).groupBy(number("imdbid")).agg(latest.alias("service_score"))
    status = (
        F.when(F.col("service_score").isNull(), "only_files")
        .when(F.col("file_scores").isNull(), "only_service")
        .when(F.col("file_scores") == F.array("service_score"), "match")
        .otherwise("differs")
    )
    return files.join(service, "film", "full").select("film", "file_scores", "service_score", status.alias("status"))


# ---------------------------------------------------------------- jobs over a folder of tables


def _clean(spark: SparkSession, tables: str) -> DataFrame:
    return clean_films(read_table(spark, tables, "score_lines"))


def _joined(spark: SparkSession, tables: str) -> DataFrame:
    return enrich_films(_clean(spark, tables), read_table(spark, tables, "film_meta"))


def rejected_score_lines_job(spark: SparkSession, tables: str) -> DataFrame:
    return rejected_score_lines(read_table(spark, tables, "score_lines"))


def film_dataset_from_files_job(spark: SparkSession, tables: str) -> DataFrame:
    return films_from_files(read_table(spark, tables, "score_export"), read_table(spark, tables, "meta_export"))[1]


def scores_by_genre_job(spark: SparkSession, tables: str) -> DataFrame:
    return scores_by_genre(_joined(spark, tables))


def scores_by_filmmaker_job(spark: SparkSession, tables: str) -> DataFrame:
    return scores_by_filmmaker(_joined(spark, tables))


def match_films_by_title_job(spark: SparkSession, tables: str) -> DataFrame:
    return match_films_by_title(_clean(spark, tables), read_table(spark, tables, "film_meta"))


def score_history_job(spark: SparkSession, tables: str) -> DataFrame:
    return score_history(read_table(spark, tables, "score_responses"))


def reconcile_score_sources_job(spark: SparkSession, tables: str) -> DataFrame:
    return reconcile_score_sources(_clean(spark, tables), read_table(spark, tables, "score_responses"))
