"""Decoding saved responses of the score web service.

Bodies are parsed once into Spark's ``VARIANT`` type, which keeps JSON types: integers stay
integers, strings stay strings, so "a JSON integer" and "a string of digits" can be told apart
without a Python parser. Invalid bodies (truncated, for instance) parse to NULL and drop out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelroute.functions.text import trim_space
from reelroute.operators.relational import top_rows, with_row_index

LISTING = "all_movies"
DETAIL = "movie_by_imdbid"
OK = 200
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_LISTING_FIELDS = "struct<title variant, year variant, rating variant, imdbid variant, id variant>"
_DETAIL_FIELDS = (
    "struct<title variant, year variant, rating variant, dubious variant, imdbid variant, id variant,"
    " submitterid variant, date variant, visible variant>"
)
DETAIL_COLUMNS = ("title", "year", "rating", "dubious", "imdbid", "id", "submitterid", "date", "visible")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def json_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_text(v: Column) -> Column:
    """A JSON string as is, any other scalar as its text."""
    return F.try_variant_get(v, "$", "string")


def json_integer(v: Column, dtype: str = "int") -> Column:
    """A JSON integer literal (no fraction or exponent) in range of ``dtype``, else NULL."""
    return F.when(json_type(v).isin(*_INT_TYPES), F.try_variant_get(v, "$", dtype))


def json_integral(v: Column, dtype: str = "int") -> Column:
    """A JSON number with no fractional part (``1999`` or ``1999.0``), else NULL."""
    t = json_type(v)
    as_double = F.try_variant_get(v, "$", "double")
    whole = t.isin(*_INT_TYPES) | t.rlike(r"^DECIMAL\([0-9]+,0\)\z")
    fractional = t.rlike(r"^(DECIMAL|DOUBLE|FLOAT)")
    return (
        F.when(whole, F.try_variant_get(v, "$", dtype))
        .when(fractional & (as_double == F.floor(as_double)), as_double.try_cast(dtype))
    )


def digits_or_integer(v: Column) -> Column:
    """A JSON integer, or a JSON string of ASCII digits, as an int; else NULL."""
    text = json_string(v)
    return F.coalesce(json_integer(v, "int"), F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int")))


def timestamp_text(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a zone-free timestamp; anything else (or a bad date) is NULL."""

    def part(i: int) -> Column:
        return F.regexp_extract(col, TIMESTAMP_TEXT, i).try_cast("int")

    made = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(col.rlike(TIMESTAMP_TEXT), made)


def whole_json(body: Column, kind: str) -> Column:
    """The body as one JSON value of a type, NULL if anything else stands in it.

    A parser stops at the end of the first value, so the body is read as the only element of a list
    and as the only field of an object; text behind the value breaks at least one of them. Of a
    repeated key the last value counts.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{kind}>")
    held = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), f"body {kind}")["body"]
    return F.when((F.size(listed) == 1) & F.get(listed, 0).isNotNull(), held)


def listing_elements(responses: DataFrame) -> DataFrame:
    """Objects of the saved listing pages with their page and dense position in the page.

    Only successful listing responses whose body is a JSON array count; elements that are not
    JSON objects are skipped before positions are assigned.
    """
    pages = responses.where((F.col("endpoint") == LISTING) & (F.col("http_status") == OK))
    arr = whole_json(F.col("body"), "array<variant>")
    objects = F.filter(arr, lambda e: json_type(e).startswith("OBJECT"))
    exploded = pages.select("response_id", F.posexplode(objects).alias("pos", "element"))
    fields = F.try_variant_get(F.col("element"), "$", _LISTING_FIELDS)
    return exploded.select(
        "response_id",
        F.col("pos").cast("bigint").alias("pos"),
        json_text(fields["title"]).alias("title"),
        json_integral(fields["year"]).alias("year"),
        json_integral(fields["rating"]).alias("rating"),
        json_text(fields["imdbid"]).alias("imdbid"),
        json_integral(fields["id"], "bigint").alias("id"),
    )


def listing_rows(responses: DataFrame) -> DataFrame:
    """The flattened listing with a 0-based ``row_index`` in (response, position) order."""
    indexed = with_row_index(listing_elements(responses), ["response_id", "pos"], "row_index")
    return indexed.select("row_index", "title", "year", "rating", "imdbid", "id")


def detail_records(responses: DataFrame) -> DataFrame:
    """Typed records of successful single-film responses whose body is one JSON object."""
    details = responses.where((F.col("endpoint") == DETAIL) & (F.col("http_status") == OK))
    obj = whole_json(F.col("body"), _DETAIL_FIELDS)
    typed = details.select("response_id", "fetched_at", "requested_imdbid", obj.alias("o")).where(
        F.col("o").isNotNull()
    )
    o = F.col("o")
    return typed.select(
        "response_id",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        "requested_imdbid",
        json_string(o["title"]).alias("title"),
        digits_or_integer(o["year"]).alias("year"),
        digits_or_integer(o["rating"]).alias("rating"),
        json_string(o["dubious"]).alias("dubious"),
        json_string(o["imdbid"]).alias("imdbid"),
        json_integer(o["id"], "bigint").alias("id"),
        json_integer(o["submitterid"], "bigint").alias("submitterid"),
        timestamp_text(json_string(o["date"])).alias("date"),
        json_string(o["visible"]).alias("visible"),
    )


def parse_score_responses(responses: DataFrame) -> DataFrame:
    return detail_records(responses).drop("requested_imdbid")


def latest_details(details: DataFrame) -> DataFrame:
    """The latest detail per requested id (greatest fetch time, then greatest response id).

    A struct maximum is combined on the map side, so a film fetched very often does not pull
    all of its responses into one task.
    """
    key = trim_space(F.col("requested_imdbid"))
    payload = [c for c in DETAIL_COLUMNS if c != "imdbid"]
    packed = F.struct("fetched_at", "response_id", *payload)
    latest = details.where(key.isNotNull()).groupBy(key.alias("imdbid")).agg(F.max(packed).alias("m"))
    return latest.select("imdbid", "m.response_id", *[F.col(f"m.{c}").alias(c) for c in payload])


def detail_lookup(keys: DataFrame, details: DataFrame, few_keys: bool = False) -> DataFrame:
    """For each distinct key (``imdbid``), its latest detail fields or NULLs (a left lookup).

    With ``few_keys`` the details are narrowed down to the keys before they are aggregated.
    """
    distinct_keys = keys.select("imdbid").distinct()
    if few_keys:
        wanted = distinct_keys.where(F.col("imdbid").isNotNull())
        details = details.join(wanted, trim_space(details["requested_imdbid"]) == wanted["imdbid"], "left_semi")
    latest = latest_details(details)
    out = distinct_keys.join(latest, "imdbid", "left")
    return out.select("imdbid", "response_id", "title", "year", "rating", "dubious", "id", "submitterid", "date", "visible")


def score_detail_lookup(responses: DataFrame) -> DataFrame:
    return detail_lookup(listing_elements(responses), detail_records(responses))


def last_listed_details(responses: DataFrame, n: int = 9) -> DataFrame:
    """Detail records of the last ``n`` listing rows, last first, numbered from 1."""
    elements = listing_elements(responses)
    last = top_rows(elements, [F.desc("response_id"), F.desc("pos")], n)
    numbered = last.select(
        F.row_number().over(Window.orderBy(F.desc("response_id"), F.desc("pos"))).cast("int").alias("fetch_order"),
        "imdbid",
    )
    found = detail_lookup(numbered, detail_records(responses), few_keys=True).drop("response_id")
    out = numbered.join(found, "imdbid", "left")
    cols = ["fetch_order", "imdbid", "title", "year", "rating", "dubious", "id", "submitterid", "date", "visible"]
    return out.select(*cols).orderBy("fetch_order")
