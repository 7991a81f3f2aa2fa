"""Film-score workload: clean raw submission lines, join film metadata, summarise the scores.

Every function is ``DataFrame -> DataFrame`` and lazy; the ``*_job`` functions read the tables
of one folder and are what the command line and the query registry call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelroute.functions.parse import decade, decimal_to_double, digits_to_int, votes_to_int
from reelroute.functions.text import format_record, normalize_id, unquote_csv
from reelroute.operators.cleaning import (
    dedup_by_key,
    distinct_records,
    drop_columns,
    field,
    project_score_record,
    valid_score_record,
    with_fields,
)
from reelroute.operators.summaries import (
    five_stats,
    frequency,
    grouped_stats,
    mean_of,
    mean_of_distinct,
    pivot_counts,
)
from reelroute.sources.files import read_table, write_csv, write_sorted_lines

# Metadata columns the analysis does not use.
META_DROPPED = (
    "_c0", "Year", "Released", "Runtime", "Actors", "Plot", "Language", "Country", "Poster",
    "Metascore", "Type", "DVD", "Production", "Website", "Response", "Season", "Episode",
    "seriesID", "totalSeasons", "Awards", "BoxOffice", "Ratings",
)
# Order that picks the surviving metadata row among rows sharing an id.
META_ORDER = ("Title", "Director", "Writer", "Rated", "Genre", "imdbVotes", "imdbRating")
# Labels of the profiling output, one before each of the first four fields.
LABELS = ("Title:", "Year", "Bechdel Score", "Dubious Score")
SCORE_LEVELS = (0, 1, 2, 3)
MEDIAN_ACCURACY = 1000


# ---------------------------------------------------------------- raw lines and profiling


def split_score_fields(lines: DataFrame) -> DataFrame:
    """Every line with its quote-aware field list and the list's length."""
    split = with_fields(lines)
    return split.select("file_name", "line_no", "fields", F.size("fields").cast("int").alias("field_count"))


def score_record_count(lines: DataFrame) -> DataFrame:
    """Number of physical lines, each counted once whatever it holds."""
    return lines.agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))


def score_unique_labels(lines: DataFrame) -> DataFrame:
    """Distinct (title, year, score, dubious) tuples of all lines with at least four fields."""
    split = with_fields(lines).where(F.size("fields") >= 4)
    tuples = split.select(
        field("fields", 0).alias("title"),
        field("fields", 1).alias("year"),
        field("fields", 2).alias("score"),
        field("fields", 3).alias("dubious"),
    )
    return distinct_records(tuples)


def write_unique_labels(labels: DataFrame, path: str) -> None:
    """Each label tuple as one ``Title: .. Year .. Bechdel Score .. Dubious Score ..`` line, sorted."""
    cols = [F.col("title"), F.col("year"), F.col("score"), F.col("dubious")]
    write_sorted_lines(labels, path, [format_record(cols, list(LABELS))])


# ---------------------------------------------------------------- cleaning


def clean_films(lines: DataFrame) -> DataFrame:
    """Distinct valid score records with their submission year, fields as written.

    Validation and projection run before the one shuffle (the distinct), so only valid,
    projected records are exchanged.
    """
    split = with_fields(lines)
    valid = split.where(valid_score_record(F.col("fields")))
    return distinct_records(valid.select(*project_score_record(F.col("fields"))))


def write_clean_films(clean: DataFrame, path: str) -> None:
    """Headerless comma-joined lines in byte order, the cleaner's text output."""
    write_sorted_lines(clean, path, ["title", "year", "score", "dubious", "imdb_id", "year_submitted"])


def typed_clean_films(clean: DataFrame) -> DataFrame:
    """Clean records with year, score and submission year as integers and the release decade."""
    year = digits_to_int(F.col("year"))
    return clean.select(
        "title",
        year.alias("year"),
        digits_to_int(F.col("score")).alias("score"),
        "dubious",
        "imdb_id",
        digits_to_int(F.col("year_submitted")).alias("year_submitted"),
        decade(year).alias("decade"),
    )


def count_by(df: DataFrame, key: str, name: str | None = None) -> DataFrame:
    """Rows per value of ``key`` as ``film_count``, ascending (NULL first)."""
    out = frequency(df, [key], "film_count")
    return out.withColumnRenamed(key, name) if name else out


def score_distribution(films: DataFrame) -> DataFrame:
    return count_by(films, "score")


def mean_of_score_levels(films: DataFrame) -> DataFrame:
    """Unweighted mean of the distinct scores present (1.5 when all of 0-3 occur)."""
    return mean_of_distinct(films, "score", "mean_of_levels")


def films_by_decade(films: DataFrame) -> DataFrame:
    return count_by(films, "decade")


def score_stats_by_decade(films: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Exact mean and sketch-based median score per release decade."""
    out = films.groupBy("decade").agg(
        F.avg("score").alias("mean_score"),
        F.percentile_approx("score", 0.5, accuracy).cast("int").alias("median_score"),
    )
    return out.orderBy(F.asc_nulls_first("decade"))


def films_by_submission_year(films: DataFrame) -> DataFrame:
    return count_by(films, "year_submitted")


def submission_lag_histogram(films: DataFrame) -> DataFrame:
    """Rows per number of years from release to submission (negative when submitted earlier)."""
    lagged = films.select((F.col("year_submitted") - F.col("year")).alias("lag_years"))
    return count_by(lagged, "lag_years")


def submitter_activity(lines: DataFrame) -> DataFrame:
    """Per submitter id of the valid score lines: distinct submissions and films, active years.

    Repeated lines count once (distinct submission ids). The submitter column is heavily
    skewed; both distinct counts are combined per task before the shuffle.
    """
    valid = with_fields(lines).where(valid_score_record(F.col("fields")))
    rows = valid.select(
        field("fields", 6).alias("submitter_id"),
        field("fields", 5).alias("submission_id"),
        field("fields", 4).alias("imdb_id"),
        digits_to_int(field("fields", 7).substr(1, 4)).alias("year_submitted"),
    )
    out = rows.groupBy("submitter_id").agg(
        F.count_distinct("submission_id").alias("submissions"),
        F.count_distinct("imdb_id").alias("films"),
        F.min("year_submitted").alias("first_year"),
        F.max("year_submitted").alias("last_year"),
    )
    return out.orderBy(F.desc("submissions"), F.asc_nulls_first("submitter_id"))


# ---------------------------------------------------------------- metadata and join


def dedup_film_meta(meta: DataFrame) -> DataFrame:
    """Kept metadata columns, one row per raw id: the least by ``META_ORDER``, NULL first."""
    kept = drop_columns(meta, META_DROPPED).select("imdbID", *META_ORDER)
    return dedup_by_key(kept, ["imdbID"], list(META_ORDER))


def normalize_meta_ids(meta: DataFrame) -> DataFrame:
    """Each distinct raw metadata id with the bare film number it joins on."""
    ids = meta.select("imdbID").where(F.col("imdbID").isNotNull()).distinct()
    return ids.select("imdbID", normalize_id(F.col("imdbID")).alias("film_id"))


def enrich_films(clean: DataFrame, meta: DataFrame) -> DataFrame:
    """Clean films joined to de-duplicated metadata on the normalised id, typed.

    De-duplication happens on the raw id before normalising, so two spellings of one number
    both survive and both match. The equi-join shuffles both sides on the film number;
    adaptive execution broadcasts the metadata side only when its measured size allows.
    """
    films = typed_clean_films(clean).withColumn("title", unquote_csv(F.col("title")))
    details = dedup_film_meta(meta).select(
        normalize_id(F.col("imdbID")).alias("imdb_id"),
        F.col("Director").alias("director"),
        F.col("Writer").alias("writer"),
        F.col("Rated").alias("rated"),
        votes_to_int(F.col("imdbVotes")).alias("imdb_votes"),
        decimal_to_double(F.col("imdbRating")).alias("imdb_rating"),
        F.col("Genre").alias("genre"),
    )
    joined = films.join(details, "imdb_id", "inner")
    return joined.select(
        "title", "year", "director", "writer", "imdb_id", "score", "dubious",
        "year_submitted", "decade", "rated", "imdb_votes", "imdb_rating", "genre",
    )


def write_joined_films(joined: DataFrame, path: str, single_file: bool = False) -> None:
    """The joined films as CSV with a header."""
    write_csv(joined, path, single_file=single_file)


def films_by_year_score(joined: DataFrame) -> DataFrame:
    return frequency(joined, ["year", "score"], "film_count")


def score_pivot_by_year(joined: DataFrame) -> DataFrame:
    """One row per release year with a count per score 0-3; absent scores count 0."""
    return pivot_counts(joined, "year", "score", SCORE_LEVELS, "score_")


def mean_score(joined: DataFrame) -> DataFrame:
    return mean_of(joined, "score", "mean_score")


def rating_stats_by_score(joined: DataFrame) -> DataFrame:
    return grouped_stats(joined, ["score"], "imdb_rating", "rating")


def votes_stats_by_score(joined: DataFrame) -> DataFrame:
    return grouped_stats(joined, ["score"], "imdb_votes", "votes")


def rating_stats_by_decade_score(joined: DataFrame) -> DataFrame:
    """Rating statistics per decade and score; the count is of scored rows, rated or not."""
    return grouped_stats(joined, ["decade", "score"], "imdb_rating", "rating", count_col="score")


def votes_stats_by_decade_score(joined: DataFrame) -> DataFrame:
    return grouped_stats(joined, ["decade", "score"], "imdb_votes", "votes")


# ---------------------------------------------------------------- reports


def figures(df: DataFrame, section: str, keys: list[str], metrics: list[str]) -> DataFrame:
    """Reshape a summary into ``(section, metric, subject, value)`` rows.

    ``subject`` is the key values joined with commas, NULL for a one-row summary.
    """
    subject = F.concat_ws(",", *[F.col(k).cast("string") for k in keys]) if keys else F.lit(None).cast("string")
    base = df.select(
        F.lit(section).alias("section"),
        subject.alias("subject"),
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    long = base.unpivot(["section", "subject"], metrics, "metric", "value")
    return long.select("section", "metric", "subject", "value")


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_trends_report(clean: DataFrame) -> DataFrame:
    """The score-trend analysis of clean films as one long table of figures.

    All sections read the same clean-films plan; its shuffle is shared between them by
    exchange reuse, so the raw lines are split and validated once.
    """
    films = typed_clean_films(clean)
    return union_all(
        [
            figures(score_distribution(films), "score_distribution_clean", ["score"], ["film_count"]),
            figures(mean_of_score_levels(films), "mean_of_score_levels", [], ["mean_of_levels"]),
            figures(films_by_decade(films), "films_by_decade", ["decade"], ["film_count"]),
            figures(score_stats_by_decade(films), "score_stats_by_decade", ["decade"], ["mean_score", "median_score"]),
            figures(films_by_submission_year(films), "clean_films_by_submission_year", ["year_submitted"], ["film_count"]),
            figures(submission_lag_histogram(films), "submission_lag_histogram", ["lag_years"], ["film_count"]),
        ]
    )


STATS = ("count", "min", "max", "mean", "stddev")


def film_stats_report(joined: DataFrame) -> DataFrame:
    """The joined-film analysis as one long table: score mix, mean, years, pivot and statistics.

    One aggregate over several groupings makes all sections, so films and metadata are joined once.
    """
    rating, votes = ([f"{prefix}_{s}" for s in STATS] for prefix in ("rating", "votes"))
    pivot = [f"score_{s}" for s in SCORE_LEVELS]
    # section, grouping keys, figures by metric
    sections: list[tuple[str, tuple[str, ...], dict[str, str]]] = [
        ("enrich_films", (), {"film_count": "film_count"}),
        ("mean_score", (), {"mean_score": "mean_score"}),
        ("score_distribution_joined", ("score",), {"film_count": "film_count"}),
        ("rating_stats_by_score", ("score",), {m: m for m in rating}),
        ("votes_stats_by_score", ("score",), {m: m for m in votes}),
        ("films_by_submission_year", ("year_submitted",), {"film_count": "film_count"}),
        ("score_pivot_by_year", ("year",), {m: m for m in pivot}),
        ("films_by_year_score", ("year", "score"), {"film_count": "film_count"}),
        # the rating count per decade and score is of scored rows, rated or not
        ("rating_stats_by_decade_score", ("decade", "score"), {m: m for m in rating} | {"rating_count": "scored"}),
        ("votes_stats_by_decade_score", ("decade", "score"), {m: m for m in votes}),
    ]
    keys = ("score", "year_submitted", "year", "decade")
    groupings = list(dict.fromkeys(grouping for _, grouping, _ in sections))
    told = joined.select(*keys, "imdb_rating", "imdb_votes", F.col("score").alias("level"))
    grouped = told.groupingSets([[F.col(k) for k in g] for g in groupings], *keys).agg(
        F.grouping_id(*keys).alias("grouping"),
        F.count(F.lit(1)).alias("film_count"),
        F.avg("level").alias("mean_score"),
        F.count("level").alias("scored"),
        *five_stats("imdb_rating", "rating"),
        *five_stats("imdb_votes", "votes"),
        *[F.count_if(F.col("level") == s).alias(f"score_{s}") for s in SCORE_LEVELS],
    )
    none = F.array().cast("array<struct<section:string,metric:string,subject:string,value:double>>")
    rows = []
    for section, grouping, figures_ in sections:
        subject = F.concat_ws(",", *[F.col(k).cast("string") for k in grouping]) if grouping else F.lit(None).cast("string")
        own = F.array(*[
            F.struct(
                F.lit(section).alias("section"), F.lit(metric).alias("metric"), subject.alias("subject"),
                F.col(source).cast("double").alias("value"),
            )
            for metric, source in figures_.items()
        ])
        mask = sum((k not in grouping) << (len(keys) - 1 - i) for i, k in enumerate(keys))
        rows.append(F.when(F.col("grouping") == mask, own).otherwise(none))
    return grouped.select(F.inline(F.concat(*rows)))


# ---------------------------------------------------------------- jobs over a folder of tables


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "score_lines")


def _joined(spark: SparkSession, tables: str) -> DataFrame:
    return enrich_films(clean_films(_lines(spark, tables)), read_table(spark, tables, "film_meta"))


def _typed(spark: SparkSession, tables: str) -> DataFrame:
    return typed_clean_films(clean_films(_lines(spark, tables)))


def split_score_fields_job(spark: SparkSession, tables: str) -> DataFrame:
    return split_score_fields(_lines(spark, tables))


def score_record_count_job(spark: SparkSession, tables: str) -> DataFrame:
    return score_record_count(_lines(spark, tables))


def score_unique_labels_job(spark: SparkSession, tables: str) -> DataFrame:
    return score_unique_labels(_lines(spark, tables))


def clean_films_job(spark: SparkSession, tables: str) -> DataFrame:
    return clean_films(_lines(spark, tables))


def clean_films_by_submission_year_job(spark: SparkSession, tables: str) -> DataFrame:
    return films_by_submission_year(_typed(spark, tables))


def score_distribution_clean_job(spark: SparkSession, tables: str) -> DataFrame:
    return score_distribution(_typed(spark, tables))


def mean_of_score_levels_job(spark: SparkSession, tables: str) -> DataFrame:
    return mean_of_score_levels(_typed(spark, tables))


def films_by_decade_job(spark: SparkSession, tables: str) -> DataFrame:
    return films_by_decade(_typed(spark, tables))


def score_stats_by_decade_job(spark: SparkSession, tables: str) -> DataFrame:
    return score_stats_by_decade(_typed(spark, tables))


def submission_lag_histogram_job(spark: SparkSession, tables: str) -> DataFrame:
    return submission_lag_histogram(_typed(spark, tables))


def score_trends_report_job(spark: SparkSession, tables: str) -> DataFrame:
    return score_trends_report(clean_films(_lines(spark, tables)))


def submitter_activity_job(spark: SparkSession, tables: str) -> DataFrame:
    return submitter_activity(_lines(spark, tables))


def dedup_film_meta_job(spark: SparkSession, tables: str) -> DataFrame:
    return dedup_film_meta(read_table(spark, tables, "film_meta"))


def normalize_meta_ids_job(spark: SparkSession, tables: str) -> DataFrame:
    return normalize_meta_ids(read_table(spark, tables, "film_meta"))


def enrich_films_job(spark: SparkSession, tables: str) -> DataFrame:
    return _joined(spark, tables)


def score_distribution_joined_job(spark: SparkSession, tables: str) -> DataFrame:
    return score_distribution(_joined(spark, tables))


def mean_score_job(spark: SparkSession, tables: str) -> DataFrame:
    return mean_score(_joined(spark, tables))


def films_by_submission_year_job(spark: SparkSession, tables: str) -> DataFrame:
    return films_by_submission_year(_joined(spark, tables))


def films_by_year_score_job(spark: SparkSession, tables: str) -> DataFrame:
    return films_by_year_score(_joined(spark, tables))


def score_pivot_by_year_job(spark: SparkSession, tables: str) -> DataFrame:
    return score_pivot_by_year(_joined(spark, tables))


def rating_stats_by_score_job(spark: SparkSession, tables: str) -> DataFrame:
    return rating_stats_by_score(_joined(spark, tables))


def votes_stats_by_score_job(spark: SparkSession, tables: str) -> DataFrame:
    return votes_stats_by_score(_joined(spark, tables))


def rating_stats_by_decade_score_job(spark: SparkSession, tables: str) -> DataFrame:
    return rating_stats_by_decade_score(_joined(spark, tables))


def votes_stats_by_decade_score_job(spark: SparkSession, tables: str) -> DataFrame:
    return votes_stats_by_decade_score(_joined(spark, tables))


def film_stats_report_job(spark: SparkSession, tables: str) -> DataFrame:
    return film_stats_report(_joined(spark, tables))

