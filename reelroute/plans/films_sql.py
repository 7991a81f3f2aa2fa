"""Cross-check SQL (DuckDB dialect) for the film-score queries, used to cross-check the Spark plans.

Each constant reads the raw tables registered as views under their own names (``score_lines``,
``film_meta``) and returns the same columns, types and rows as the function of the same name.
DuckDB's regular expressions have no look-ahead, so the quote-aware split is restated with list
functions: a comma separates fields when the pieces after it hold an even number of quotes.
"""

SPLIT_SCORE_FIELDS_CTE = r"""
_body AS (
    SELECT file_name, line_no, line, regexp_replace(line, ',+$', '') AS b FROM score_lines
),
_pieces AS (
    SELECT *, string_split(b, ',') AS p FROM _body
),
_quotes AS (
    SELECT *, list_transform(p, lambda x: length(x) - length(replace(x, '"', ''))) AS q FROM _pieces
),
_rebuilt AS (
    SELECT file_name, line_no, line, b,
        array_to_string(list_transform(range(1, len(p) + 1), lambda j:
            p[j] || CASE WHEN j < len(p) THEN
                CASE WHEN coalesce(list_sum(list_slice(q, j + 1, len(q))), 0) % 2 = 0 THEN chr(1) ELSE ',' END
            ELSE '' END), '') AS rebuilt
    FROM _quotes
),
split_lines AS (
    SELECT file_name, line_no,
        CASE WHEN b = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rebuilt, chr(1)) END AS fields
    FROM _rebuilt
)"""

CLEAN_FILMS_CTE = SPLIT_SCORE_FIELDS_CTE + r""",
clean_films AS (
    SELECT DISTINCT fields[1] AS title, fields[2] AS year, fields[3] AS score, fields[4] AS dubious,
        fields[5] AS imdb_id, substr(fields[8], 1, 4) AS year_submitted
    FROM split_lines
    WHERE len(fields) = 9
      AND regexp_full_match(fields[2], '[0-9]+')
      AND regexp_full_match(fields[3], '[0-3]')
      AND fields[4] IN ('0.0', '1.0')
      AND regexp_full_match(fields[5], '[0-9]+')
      AND length(fields[8]) > 4
),
typed_films AS (
    SELECT title,
        CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year,
        CAST(score AS INTEGER) AS score,
        dubious, imdb_id,
        CASE WHEN regexp_full_match(year_submitted, '[0-9]+') THEN TRY_CAST(year_submitted AS INTEGER) END
            AS year_submitted
    FROM clean_films
),
typed_clean AS (
    SELECT *, CAST(year - year % 10 AS INTEGER) AS decade FROM typed_films
)"""

DEDUP_META_CTE = r"""
_meta_kept AS (
    SELECT imdbID, Title, Director, Writer, Rated, Genre, imdbVotes, imdbRating,
        row_number() OVER (PARTITION BY imdbID ORDER BY
            Title ASC NULLS FIRST, Director ASC NULLS FIRST, Writer ASC NULLS FIRST,
            Rated ASC NULLS FIRST, Genre ASC NULLS FIRST, imdbVotes ASC NULLS FIRST,
            imdbRating ASC NULLS FIRST) AS rn
    FROM film_meta
),
dedup_meta AS (
    SELECT imdbID, Title, Director, Writer, Rated, Genre, imdbVotes, imdbRating FROM _meta_kept WHERE rn = 1
)"""

ENRICH_FILMS_CTE = CLEAN_FILMS_CTE + ",\n" + DEDUP_META_CTE + r""",
joined_films AS (
    SELECT
        CASE WHEN regexp_full_match(f.title, '(?s)".*"') AND length(f.title) >= 2
            THEN replace(substr(f.title, 2, length(f.title) - 2), '""', '"') ELSE f.title END AS title,
        f.year, m.Director AS director, m.Writer AS writer, f.imdb_id, f.score, f.dubious,
        f.year_submitted, f.decade, m.Rated AS rated,
        CASE WHEN regexp_full_match(m.imdbVotes, '[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(regexp_extract(m.imdbVotes, '^([0-9]+)', 1) AS INTEGER) END AS imdb_votes,
        CASE WHEN regexp_full_match(m.imdbRating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(m.imdbRating AS DOUBLE) END AS imdb_rating,
        m.Genre AS genre
    FROM typed_clean f
    JOIN dedup_meta m ON f.imdb_id = regexp_replace(substr(m.imdbID, 3), '^0+', '')
)"""

SPLIT_SCORE_FIELDS_SQL = (
    "WITH" + SPLIT_SCORE_FIELDS_CTE + "\nSELECT file_name, line_no, fields, CAST(len(fields) AS INTEGER) AS field_count FROM split_lines"
)

SCORE_RECORD_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS line_count FROM score_lines"

SCORE_UNIQUE_LABELS_SQL = (
    "WITH" + SPLIT_SCORE_FIELDS_CTE
    + "\nSELECT DISTINCT fields[1] AS title, fields[2] AS year, fields[3] AS score, fields[4] AS dubious"
    " FROM split_lines WHERE len(fields) >= 4"
)

CLEAN_FILMS_SQL = "WITH" + CLEAN_FILMS_CTE + "\nSELECT * FROM clean_films"


def _count_by(cte: str, source: str, key: str, out_key: str | None = None) -> str:
    out_key = out_key or key
    return (
        "WITH" + cte + f"\nSELECT CAST({key} AS INTEGER) AS {out_key}, CAST(count(*) AS BIGINT) AS film_count"
        f" FROM {source} GROUP BY 1 ORDER BY 1 NULLS FIRST"
    )


CLEAN_FILMS_BY_SUBMISSION_YEAR_SQL = _count_by(CLEAN_FILMS_CTE, "typed_clean", "year_submitted")
SCORE_DISTRIBUTION_CLEAN_SQL = _count_by(CLEAN_FILMS_CTE, "typed_clean", "score")
FILMS_BY_DECADE_SQL = _count_by(CLEAN_FILMS_CTE, "typed_clean", "decade")
SUBMISSION_LAG_HISTOGRAM_SQL = _count_by(CLEAN_FILMS_CTE, "typed_clean", "year_submitted - year", "lag_years")

MEAN_OF_SCORE_LEVELS_SQL = (
    "WITH" + CLEAN_FILMS_CTE + "\nSELECT CAST(avg(DISTINCT score) AS DOUBLE) AS mean_of_levels FROM typed_clean"
)

SCORE_STATS_BY_DECADE_SQL = (
    "WITH" + CLEAN_FILMS_CTE
    + "\nSELECT decade, CAST(avg(score) AS DOUBLE) AS mean_score,"
    " CAST(quantile_disc(score, 0.5) AS INTEGER) AS median_score"
    " FROM typed_clean GROUP BY decade ORDER BY decade NULLS FIRST"
)

DEDUP_FILM_META_SQL = (
    "WITH" + DEDUP_META_CTE
    + "\nSELECT imdbID, Title, Director, Writer, Rated, Genre, imdbVotes, imdbRating FROM dedup_meta"
)

NORMALIZE_META_IDS_SQL = """
SELECT imdbID, regexp_replace(substr(imdbID, 3), '^0+', '') AS film_id
FROM (SELECT DISTINCT imdbID FROM film_meta WHERE imdbID IS NOT NULL)"""

ENRICH_FILMS_SQL = "WITH" + ENRICH_FILMS_CTE + "\nSELECT * FROM joined_films"

SCORE_DISTRIBUTION_JOINED_SQL = _count_by(ENRICH_FILMS_CTE, "joined_films", "score")
FILMS_BY_SUBMISSION_YEAR_SQL = _count_by(ENRICH_FILMS_CTE, "joined_films", "year_submitted")

MEAN_SCORE_SQL = "WITH" + ENRICH_FILMS_CTE + "\nSELECT CAST(avg(score) AS DOUBLE) AS mean_score FROM joined_films"

FILMS_BY_YEAR_SCORE_SQL = (
    "WITH" + ENRICH_FILMS_CTE
    + "\nSELECT year, score, CAST(count(*) AS BIGINT) AS film_count FROM joined_films"
    " GROUP BY year, score ORDER BY year NULLS FIRST, score NULLS FIRST"
)

SCORE_PIVOT_BY_YEAR_SQL = (
    "WITH" + ENRICH_FILMS_CTE
    + "\nSELECT year, "
    + ", ".join(f"CAST(count(*) FILTER (WHERE score = {s}) AS BIGINT) AS score_{s}" for s in range(4))
    + " FROM joined_films GROUP BY year ORDER BY year NULLS FIRST"
)


def _stats(keys: str, value: str, prefix: str, value_type: str, count_col: str | None = None) -> str:
    return (
        "WITH" + ENRICH_FILMS_CTE
        + f"\nSELECT {keys}, CAST(count({count_col or value}) AS BIGINT) AS {prefix}_count,"
        f" CAST(min({value}) AS {value_type}) AS {prefix}_min, CAST(max({value}) AS {value_type}) AS {prefix}_max,"
        f" CAST(avg({value}) AS DOUBLE) AS {prefix}_mean, CAST(stddev_samp({value}) AS DOUBLE) AS {prefix}_stddev"
        f" FROM joined_films GROUP BY {keys} ORDER BY "
        + ", ".join(f"{k.strip()} NULLS FIRST" for k in keys.split(","))
    )


RATING_STATS_BY_SCORE_SQL = _stats("score", "imdb_rating", "rating", "DOUBLE")
VOTES_STATS_BY_SCORE_SQL = _stats("score", "imdb_votes", "votes", "INTEGER")
RATING_STATS_BY_DECADE_SCORE_SQL = _stats("decade, score", "imdb_rating", "rating", "DOUBLE", count_col="score")
VOTES_STATS_BY_DECADE_SCORE_SQL = _stats("decade, score", "imdb_votes", "votes", "INTEGER")

SUBMITTER_ACTIVITY_SQL = (
    "WITH" + SPLIT_SCORE_FIELDS_CTE
    + r"""
SELECT fields[7] AS submitter_id, CAST(count(DISTINCT fields[6]) AS BIGINT) AS submissions,
    CAST(count(DISTINCT fields[5]) AS BIGINT) AS films,
    min(CASE WHEN regexp_full_match(substr(fields[8], 1, 4), '[0-9]+') THEN TRY_CAST(substr(fields[8], 1, 4) AS INTEGER) END)
        AS first_year,
    max(CASE WHEN regexp_full_match(substr(fields[8], 1, 4), '[0-9]+') THEN TRY_CAST(substr(fields[8], 1, 4) AS INTEGER) END)
        AS last_year
FROM split_lines
WHERE len(fields) = 9
  AND regexp_full_match(fields[2], '[0-9]+')
  AND regexp_full_match(fields[3], '[0-3]')
  AND fields[4] IN ('0.0', '1.0')
  AND regexp_full_match(fields[5], '[0-9]+')
  AND length(fields[8]) > 4
GROUP BY fields[7]
ORDER BY submissions DESC, submitter_id NULLS FIRST"""
)
