"""Documents, made up for the tests, with everything that real tables hold and nobody expects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LONG = " ".join(f"word{i % 997} and" for i in range(40_000))
LINE = "This line stands in several documents, word for word."
TEXTS = [
    None, "", " ", "\n\n", "one", "Two words", f"  {LINE}\t\nOwn text of the first.", f"{LINE.upper()}\nOther text.",
    f"Third.\n{LINE}", LINE, LONG, "é" * 3000, "日本語のテキスト。" * 20, "a b c\x85d\x1ce", "!!! ### $$$ |||" * 30,
    "<|endoftext|> in a text", "\x00 control \x07", "Same text twice.", "Same text twice.",
]
SCHEMA = "doc_id long, text string, source string, n_chars string, kept string, key string, shard string, print string"


def documents(spark: SparkSession) -> DataFrame:
    """The texts with numbers, one row without a number, a repeated row, and columns whose names operators use too."""
    rows = [(i, text, None, "x", "x", "x", "x", "x") for i, text in enumerate(TEXTS)]
    rows += [(None, "No number.", "s", *"xxxxx"), rows[-1]]
    return spark.createDataFrame(rows, SCHEMA)


def texts(spark: SparkSession) -> list[tuple[int | None, str]]:
    return [(row.doc_id, row.text or "") for row in documents(spark).collect()]
