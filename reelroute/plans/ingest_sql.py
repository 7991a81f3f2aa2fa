"""Cross-check SQL (DuckDB dialect) for the score-service ingest queries over ``score_responses``."""

from __future__ import annotations

_INTS = "('BIGINT', 'UBIGINT')"


def _integral(e: str, path: str, dtype: str) -> str:
    t = f"json_type({e}, '{path}')"
    x = f"json_extract_string({e}, '{path}')"
    return (
        f"(CASE WHEN {t} IN {_INTS} THEN TRY_CAST({x} AS {dtype})"
        f" WHEN {t} = 'DOUBLE' AND CAST({x} AS DOUBLE) = floor(CAST({x} AS DOUBLE)) THEN TRY_CAST(CAST({x} AS DOUBLE) AS {dtype}) END)"
    )


def _integer(e: str, path: str, dtype: str) -> str:
    return f"(CASE WHEN json_type({e}, '{path}') IN {_INTS} THEN TRY_CAST(json_extract_string({e}, '{path}') AS {dtype}) END)"


def _string(e: str, path: str) -> str:
    return f"(CASE WHEN json_type({e}, '{path}') = 'VARCHAR' THEN json_extract_string({e}, '{path}') END)"


def _digits_or_integer(e: str, path: str) -> str:
    s = _string(e, path)
    return f"coalesce({_integer(e, path, 'INTEGER')}, CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"


def _timestamp(e: str, path: str) -> str:
    s = _string(e, path)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
        f" THEN CAST(try_strptime({s}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END)"
    )


LISTING_CTE = f"""
_pages AS (
    SELECT response_id,
        list_filter(CAST(json_extract(body, '$[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT') AS objs
    FROM score_responses
    WHERE endpoint = 'all_movies' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
_elements AS (
    SELECT response_id, unnest(range(1, len(objs) + 1)) AS pos, objs FROM _pages
),
listing AS (
    SELECT response_id, pos, json_extract_string(objs[pos], '$.title') AS title,
        {_integral('objs[pos]', '$.year', 'INTEGER')} AS year,
        {_integral('objs[pos]', '$.rating', 'INTEGER')} AS rating,
        json_extract_string(objs[pos], '$.imdbid') AS imdbid,
        {_integral('objs[pos]', '$.id', 'BIGINT')} AS id
    FROM _elements
)"""

DETAILS_CTE = f"""
details AS (
    SELECT response_id, fetched_at, requested_imdbid,
        {_string('body', '$.title')} AS title,
        {_digits_or_integer('body', '$.year')} AS year,
        {_digits_or_integer('body', '$.rating')} AS rating,
        {_string('body', '$.dubious')} AS dubious,
        {_string('body', '$.imdbid')} AS imdbid,
        {_integer('body', '$.id', 'BIGINT')} AS id,
        {_integer('body', '$.submitterid', 'BIGINT')} AS submitterid,
        {_timestamp('body', '$.date')} AS date,
        {_string('body', '$.visible')} AS visible
    FROM score_responses
    WHERE endpoint = 'movie_by_imdbid' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
_ranked AS (
    SELECT *, regexp_replace(requested_imdbid, '^\\s+|\\s+$', '', 'g') AS k,
        row_number() OVER (PARTITION BY regexp_replace(requested_imdbid, '^\\s+|\\s+$', '', 'g')
                           ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM details WHERE requested_imdbid IS NOT NULL
),
latest AS (SELECT * FROM _ranked WHERE rn = 1)"""

INGEST_SCORE_API_SQL = (
    "WITH" + LISTING_CTE
    + "\nSELECT CAST(row_number() OVER (ORDER BY response_id, pos) - 1 AS BIGINT) AS row_index,"
    " title, year, rating, imdbid, id FROM listing"
)

PARSE_SCORE_RESPONSES_SQL = (
    "WITH" + DETAILS_CTE
    + "\nSELECT response_id, fetched_at, title, year, rating, dubious, imdbid, id, submitterid, date, visible FROM details"
)

SCORE_DETAIL_LOOKUP_SQL = (
    "WITH" + LISTING_CTE + "," + DETAILS_CTE
    + """
SELECT k.imdbid, l.response_id, l.title, l.year, l.rating, l.dubious, l.id, l.submitterid, l.date, l.visible
FROM (SELECT DISTINCT imdbid FROM listing) k LEFT JOIN latest l ON l.k = k.imdbid"""
)

LAST_LISTED_DETAILS_SQL = (
    "WITH" + LISTING_CTE + "," + DETAILS_CTE
    + """,
last_rows AS (
    SELECT CAST(row_number() OVER (ORDER BY response_id DESC, pos DESC) AS INTEGER) AS fetch_order, imdbid
    FROM listing ORDER BY response_id DESC, pos DESC LIMIT 9
)
SELECT r.fetch_order, r.imdbid, l.title, l.year, l.rating, l.dubious, l.id, l.submitterid, l.date, l.visible
FROM last_rows r LEFT JOIN latest l ON l.k = r.imdbid
ORDER BY r.fetch_order"""
)

RESUMABLE_RESPONSE_INGEST_SQL = "SELECT response_id, endpoint, requested_imdbid, fetched_at, http_status, body FROM score_responses"
