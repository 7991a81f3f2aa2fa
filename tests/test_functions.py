"""Column expressions on small hand-made inputs, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelroute.functions import (
    count_elements,
    days_between,
    decade,
    decimal_to_double,
    duration_seconds,
    first_element,
    format_record,
    last_element,
    list_sum,
    normalize_id,
    split_fields,
    to_bool,
    to_date_ntz,
    to_number,
    unquote_csv,
    votes_to_int,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def column(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_split_fields_respects_quotes_and_drops_trailing_empties(spark):
    lines = [
        'a,"b,c",d,,',
        "",
        ",,,",
        '"Long Road, The",1994,3,0.0,41,1,7,2015-03-02 4:05,1',
        'The "Gray Orphan,2003,3',
        ",a",
        'x,"",',
        None,
    ]
    got = column(one_col(spark, lines), split_fields(F.col("x")))
    assert got[0] == ["a", '"b,c"', "d"]
    assert got[1] == [""]
    assert got[2] == []
    assert got[3][0] == '"Long Road, The"' and len(got[3]) == 9
    # an unbalanced quote before the commas leaves every later comma a separator
    assert got[4] == ['The "Gray Orphan', "2003", "3"]
    assert got[5] == ["", "a"]
    assert got[6] == ["x", '""']
    assert got[7] is None


def test_unquote_csv(spark):
    got = column(one_col(spark, ['"Long Road, The"', '"The ""Wild"" One"', 'Plain "x"', '"', None]), unquote_csv(F.col("x")))
    assert got == ["Long Road, The", 'The "Wild" One', 'Plain "x"', '"', None]


def test_decade_truncates_toward_zero(spark):
    got = column(one_col(spark, [1999, 2000, -5, None], "int"), decade(F.col("x")))
    assert got == [1990, 2000, 0, None]


def test_normalize_id(spark):
    got = column(one_col(spark, ["tt0004170", "tt00004170", "tt0000000", "tt", "t", "TT0042"]), normalize_id(F.col("x")))
    assert got == ["4170", "4170", "", "", "", "42"]


def test_votes_and_rating_parsing(spark):
    votes = column(one_col(spark, ["12", "1234.0", "1,234", "N/A", None, "99999999999"]), votes_to_int(F.col("x")))
    assert votes == [12, 1234, None, None, None, None]
    rating = column(one_col(spark, ["7.1", "8", "N/A", "", None]), decimal_to_double(F.col("x")))
    assert rating == [7.1, 8.0, None, None, None]


def test_to_bool_tokens(spark):
    got = column(one_col(spark, [" Y ", "no", "1.0", "2", "on", "TRUE", " false", "t", "N/A", None]), to_bool(F.col("x")))
    assert got == [True, False, None, None, None, True, False, True, None, None]
    ints = column(one_col(spark, [0, 1, 2], "int"), to_bool(F.col("x")))
    assert ints == [False, True, None]


def test_to_number_rejects_words(spark):
    got = column(one_col(spark, ["500", " 7.5 ", "None", "x", "nan", "1d", "-2e3", ""]), to_number(F.col("x")))
    assert got == [500.0, 7.5, None, None, None, None, -2000.0, None]


def test_dates_and_days_between(spark):
    got = column(one_col(spark, ["2026-03-01", "03/01/2026", "unknown", "2026-02-30", "2026-3-1", None]), to_date_ntz(F.col("x")))
    assert got == [dt.datetime(2026, 3, 1), None, None, None, None, None]
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 23), dt.datetime(2026, 1, 2, 1)), (dt.datetime(2026, 1, 2, 1), dt.datetime(2026, 1, 1, 23))],
        "s timestamp_ntz, e timestamp_ntz",
    )
    assert column(df, days_between(F.col("s"), F.col("e"))) == [0, -1]


def test_duration_seconds(spark):
    values = ["2:29:00", "2:29", "PT2H29M", "2h 29m", "1 days 02:00:00", "0:00:01.5", None, "2:5", "1:75", "2 days, 3:00", "1:00:60"]
    got = column(one_col(spark, values), duration_seconds(F.col("x")))
    assert got == [8940.0, 8940.0, None, None, 93600.0, 1.5, None, None, None, None, None]


def test_list_helpers(spark):
    values = [None, "", "a", "a||b", "a|||b", "10||None||5", "None||None"]
    df = one_col(spark, values)
    assert column(df, count_elements(F.col("x"))) == [0, 0, 1, 2, 2, 3, 2]
    assert column(df, first_element(F.col("x"))) == [None, "", "a", "a", "a", "10", "None"]
    assert column(df, last_element(F.col("x"))) == [None, "", "a", "b", "|b", "5", "None"]
    assert column(df, list_sum(F.col("x"))) == [None, 0.0, 0.0, 0.0, 0.0, 15.0, 0.0]


def test_format_record_labels(spark):
    df = spark.createDataFrame([("T", "1999", "3", "0.0")], "a string, b string, c string, d string")
    cols = [F.col(c) for c in "abcd"]
    assert column(df, format_record(cols)) == ["T,1999,3,0.0"]
    labels = ["Title:", "Year", "Bechdel Score", "Dubious Score"]
    assert column(df, format_record(cols, labels)) == ["Title: T Year 1999 Bechdel Score 3 Dubious Score 0.0"]
