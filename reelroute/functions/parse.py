"""Typed parsing of text columns: numbers, flags, dates, durations, decades.

Every parser returns NULL on malformed input instead of raising, so the expressions are safe
under ANSI mode and whatever order Catalyst evaluates predicates in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelroute.functions.text import trim_space

# Tokens a flag column may hold, compared after trimming and lower-casing.
TRUE_TOKENS = ("1", "true", "t", "yes", "y")
FALSE_TOKENS = ("0", "false", "f", "no", "n")

DIGITS = r"^[0-9]+\z"
# Plain decimal or scientific notation, optionally signed and padded with spaces.
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Clock-style duration: optional "N days " prefix, hours, minutes, optional seconds with fraction.
CLOCK_DURATION = r"^ *(?:[0-9]+ days? +)?[0-9]+:[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)? *\z"


def digits_to_int(col: Column) -> Column:
    """ASCII digits to an integer; anything else, or a value past the int range, is NULL."""
    return F.when(col.rlike(DIGITS), col.try_cast("int"))


def to_number(col: Column) -> Column:
    """Numeric text to a double; NULL for words such as ``None``, ``x``, ``nan`` or ``1d``."""
    return F.when(col.rlike(NUMBER), F.trim(col).try_cast("double"))


def nan_to_null(col: Column) -> Column:
    """A double with NaN replaced by NULL."""
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))


def votes_to_int(col: Column) -> Column:
    """Vote counts: digits with an optional fractional tail that is dropped; separators give NULL."""
    whole = F.regexp_extract(col, r"^([0-9]+)(\.[0-9]+)?\z", 1)
    return F.when(col.rlike(r"^[0-9]+(\.[0-9]+)?\z"), whole.try_cast("int"))


def decimal_to_double(col: Column) -> Column:
    """Decimal number text (``7.1``) to a double, else NULL (``N/A``)."""
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))


def to_bool(col: Column) -> Column:
    """Three-valued flag: true and false tokens after trimming and lower-casing, otherwise NULL.

    The value passes through text first, so only the integers 0 and 1 map to booleans.
    """
    token = F.lower(trim_space(col.cast("string")))
    return F.when(token.isin(*TRUE_TOKENS), F.lit(True)).when(token.isin(*FALSE_TOKENS), F.lit(False))


def to_date_ntz(col: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Date text in ``fmt`` to a zone-free timestamp at midnight; other text is NULL."""
    parsed = F.try_to_date(col, fmt).cast("timestamp_ntz")
    if fmt == "yyyy-MM-dd":
        return F.when(col.rlike(ISO_DATE), parsed)
    return parsed


def days_between(start: Column, end: Column) -> Column:
    """Elapsed whole days from ``start`` to ``end``, rounded down (23:00 to 01:00 is 0 days)."""
    return F.floor(F.timestamp_diff("SECOND", start, end) / F.lit(86400)).cast("bigint")


def duration_seconds(col: Column) -> Column:
    """Clock-style duration text (``[D days ]h:mm[:ss[.fff]]``) to seconds.

    Text without a colon, such as ISO ``PT2H29M`` or ``2h 29m``, is NULL. One pattern match
    validates the text; the parts then come from plain splits on spaces and colons.
    """
    text = F.trim(col)
    days = F.when(F.instr(text, " ") > 0, F.substring_index(text, " ", 1).try_cast("double")).otherwise(F.lit(0.0))
    clock = F.split(F.substring_index(text, " ", -1), ":")
    secs = F.coalesce(F.get(clock, 2).try_cast("double"), F.lit(0.0))
    total = days * 86400 + F.get(clock, 0).try_cast("double") * 3600 + F.get(clock, 1).try_cast("double") * 60 + secs
    return F.when(col.rlike(CLOCK_DURATION), total)


def decade(year: Column) -> Column:
    """A year truncated toward zero to a multiple of ten (1999 -> 1990, -5 -> 0)."""
    return year - year % 10
