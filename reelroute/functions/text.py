"""String column expressions: quote-aware field splitting, CSV unquoting, id and label formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma and the field behind it, where commas inside a pair of quotes belong to the field.
QUOTED_FIELD = r',((?:[^",]++|"[^"]*+")*+)'

# Leading and trailing white space, Unicode-aware.
_OUTER_SPACE = r"(?U)^\s+|\s+\z"


def trim_space(col: Column) -> Column:
    """Remove surrounding white space (tabs and Unicode spaces too, unlike ``F.trim``)."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def split_fields(line: Column) -> Column:
    """Split a delimited line into fields, keeping quotes, dropping trailing empty fields.

    Empty text gives one empty field and text of only commas gives none. A comma separates fields
    when an even number of quotes follows it. In a line with an odd number of quotes the text before
    the first one therefore counts as quoted: a quote is put before it for the split and taken off
    again. Either way the line is gone over once.
    """
    body = F.rtrim(line, F.lit(","))
    odd = F.length(F.regexp_replace(body, '[^"]+', "")) % 2 == 1
    quoted = F.regexp_extract_all(F.concat(F.when(odd, F.lit(',"')).otherwise(F.lit(",")), body), F.lit(QUOTED_FIELD), F.lit(1))
    opened = F.transform(quoted, lambda field, i: F.when((i == 0) & odd, F.substring(field, 2, 2**31 - 1)).otherwise(field))
    return (
        F.when(line.isNull(), F.lit(None))
        .when((body == "") & (line != ""), F.array().cast("array<string>"))
        .when(F.instr(body, '"') == 0, F.split(body, ","))
        .otherwise(opened)
    )


def unquote_csv(col: Column) -> Column:
    """Read a field as a CSV reader does: outer quotes removed and doubled quotes made single."""
    quoted = col.startswith('"') & col.endswith('"') & (F.length(col) >= 2)
    inner = col.substr(F.lit(2), F.length(col) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(col)


def normalize_id(col: Column, prefix_len: int = 2) -> Column:
    """Drop a fixed-length prefix unconditionally, then every leading zero (``tt0004170`` -> ``4170``)."""
    rest = col.substr(F.lit(prefix_len + 1), F.lit(2**31 - 1))
    return F.regexp_replace(rest, "^0+", "")


def year_prefix(col: Column) -> Column:
    """First four characters of a date text, unparsed."""
    return col.substr(1, 4)


def format_record(cols: list[Column], labels: list[str] | None = None, sep: str = ",") -> Column:
    """Join fields with a separator, or write each after its label (``Title: x Year y``)."""
    if labels is None:
        return F.concat_ws(sep, *cols)
    parts: list[Column] = []
    for i, (label, col) in enumerate(zip(labels, cols)):
        parts.append(F.lit((" " if i else "") + label + " "))
        parts.append(F.coalesce(col, F.lit("null")))
    return F.concat(*parts)
