"""Expressions over packed per-leg lists: one text value with ``||`` between the elements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelroute.functions.parse import to_number

SEP = "||"
SEP_PATTERN = r"\|\|"


def elements(col: Column) -> Column:
    """The list as an array of its text elements (empty elements kept)."""
    return F.split(col, SEP_PATTERN)


def count_elements(col: Column) -> Column:
    """Number of elements; 0 for NULL or empty text. Counts separators without building an array."""
    seps = (F.length(col) - F.length(F.replace(col, F.lit(SEP), F.lit("")))) / 2
    return F.when(col.isNull() | (col == ""), F.lit(0)).otherwise((seps + 1).cast("int"))


def first_element(col: Column) -> Column:
    """Text before the first separator (the whole value when there is none)."""
    return F.substring_index(col, SEP, 1)


def last_element(col: Column) -> Column:
    """The last element of a left-to-right split."""
    return F.try_element_at(elements(col), F.lit(-1))


def list_sum(col: Column) -> Column:
    """Sum of the numeric elements; 0 when none is numeric, NULL when the list is NULL."""
    return F.aggregate(
        elements(col),
        F.lit(0.0),
        lambda acc, x: acc + F.coalesce(to_number(x), F.lit(0.0)),
    )
