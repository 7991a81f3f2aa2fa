"""Record cleaning: split, validate, project, de-duplicate and type raw delimited lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelroute.functions.parse import DIGITS
from reelroute.functions.text import split_fields, year_prefix

# Positions of the score-file fields (0-based), in file order.
SCORE_FIELDS = ("title", "year", "rating", "dubious", "imdbid", "id", "submitterid", "date", "visible")
# Fields of a valid score record that hold only ASCII digits, and the values allowed in others.
DIGIT_FIELDS = (1, 4)
ALLOWED_VALUES: Mapping[int, Sequence[str]] = {2: ("0", "1", "2", "3"), 3: ("0.0", "1.0")}
# A field that must be longer than so many characters.
MIN_LENGTH: Mapping[int, int] = {7: 4}
CLEAN_COLUMNS = ("title", "year", "score", "dubious", "imdb_id", "year_submitted")


def with_fields(lines: DataFrame, line_col: str = "line", out_col: str = "fields") -> DataFrame:
    """Add the quote-aware split of ``line_col`` as an array column, computed once per line.

    The split is produced by exploding a one-element array. A generated column is a plan
    boundary, so the validation predicates that read the fields several times refer to the
    computed array instead of each re-running the split (a plain projection would be inlined
    into every predicate when the filter is pushed below it).
    """
    return lines.select("*", F.explode(F.array(split_fields(F.col(line_col)))).alias(out_col))


def field(fields: str | Column, i: int) -> Column:
    """Field ``i`` (0-based) of an array column, NULL past its end."""
    arr = F.col(fields) if isinstance(fields, str) else fields
    return F.get(arr, i)


def has_field_count(fields: str | Column, n: int) -> Column:
    arr = F.col(fields) if isinstance(fields, str) else fields
    return F.size(arr) == n


def matches_rules(
    fields: str | Column, digits: Sequence[int], allowed: Mapping[int, Sequence[str]], min_length: Mapping[int, int] | None = None
) -> Column:
    """True when the listed fields are all digits, have an allowed value, or are longer than their minimum."""
    cond = F.lit(True)
    for i in digits:
        cond = cond & F.coalesce(field(fields, i).rlike(DIGITS), F.lit(False))
    for i, values in allowed.items():
        cond = cond & F.coalesce(field(fields, i).isin(*values), F.lit(False))
    for i, n in (min_length or {}).items():
        cond = cond & F.coalesce(F.length(field(fields, i)) > n, F.lit(False))
    return cond


def valid_score_record(fields: str | Column) -> Column:
    """Nine fields; numeric year and film id; score 0-3; dubious 0.0 or 1.0; a dated submission."""
    return has_field_count(fields, 9) & matches_rules(fields, DIGIT_FIELDS, ALLOWED_VALUES, MIN_LENGTH)


def broken_rules(fields: str | Column) -> Column:
    """The names of the fields that keep a record from being valid, in order; only field_count if there aren't nine."""
    names = {"date": 7, "dubious": 3, "imdb_id": 4, "score": 2, "year": 1}
    checks = []
    for name, i in names.items():
        digits, allowed = [i] if i in DIGIT_FIELDS else [], {i: ALLOWED_VALUES[i]} if i in ALLOWED_VALUES else {}
        kept = matches_rules(fields, digits, allowed, {i: MIN_LENGTH[i]} if i in MIN_LENGTH else {})
        checks.append(F.when(~kept, name))
    return F.when(has_field_count(fields, 9), F.array_compact(F.array(*checks))).otherwise(F.array(F.lit("field_count")))


def project_score_record(fields: str | Column) -> list[Column]:
    """The kept fields of a score record as written, plus the submission year text."""
    return [
        field(fields, 0).alias("title"),
        field(fields, 1).alias("year"),
        field(fields, 2).alias("score"),
        field(fields, 3).alias("dubious"),
        field(fields, 4).alias("imdb_id"),
        year_prefix(field(fields, 7)).alias("year_submitted"),
    ]


def distinct_records(df: DataFrame) -> DataFrame:
    """Rows that are identical in every column collapse to one (hash aggregate with map-side combine)."""
    return df.distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the least by ``order_by`` (NULL before any value), then by the other columns.

    Runs as a two-phase aggregate of a struct minimum, so a key with many rows is combined on the
    map side instead of being gathered into one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ordered = [*order_by, *rest]
    packed = F.struct(*[F.col(f"`{c}`") for c in ordered])
    out = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.min(packed).alias("__least"))
    return out.select(*[F.col(f"`{k}`") for k in keys], *[F.col(f"__least.`{c}`").alias(c) for c in ordered])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns; names that are absent are ignored."""
    return df.drop(*names)
