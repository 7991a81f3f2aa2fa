"""Readers and writers: Parquet tables, CSV, text lines and JSON, plus indexed and sorted sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelroute.operators.relational import with_row_index

# Text that a pandas-style CSV reader loads as missing.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A", "n/a", "<NA>")

# Types that the values of a CSV column may turn out to have, narrowest first; text is the last resort.
TYPE_LADDER = ("int", "bigint", "double", "boolean", "date", "timestamp")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def csv_scan(spark: SparkSession, path: str, quoted: bool = False) -> DataFrame:
    """CSV with a header, every column a string. ``quoted`` reads doubled quotes as one quote."""
    reader = spark.read.option("header", True)
    if quoted:
        reader = reader.option("quote", '"').option("escape", '"')
    return reader.csv(path)


def csv_scan_typed(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """CSV with a header and typed columns; the missing-value tokens become NULL.

    With no schema, each column gets the first of TYPE_LADDER that all its other values parse as,
    which costs an extra pass over the files.
    """
    raw = csv_scan(spark, path, quoted=True)
    tokens = [t for t in null_tokens if t]
    text = raw.select(*[F.when(~F.col(f"`{c}`").isin(*tokens), F.col(f"`{c}`")).alias(c) for c in raw.columns])
    if schema is not None:
        wanted = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        kinds = {field.name: field.dataType for field in wanted.fields}
    else:
        kinds = _inferred(text)
    return text.select(*[F.col(f"`{c}`").try_cast(kind).alias(c) for c, kind in kinds.items()])


def _inferred(text: DataFrame) -> dict[str, str]:
    columns = text.columns
    unread = [
        F.count_if(F.col(f"`{c}`").isNotNull() & F.col(f"`{c}`").try_cast(kind).isNull()).alias(f"{i} {kind}")
        for i, c in enumerate(columns)
        for kind in TYPE_LADDER
    ]
    seen = text.agg(*unread, *[F.count(f"`{c}`").alias(str(i)) for i, c in enumerate(columns)]).first()
    fits = lambda i: (kind for kind in TYPE_LADDER if seen[str(i)] and not seen[f"{i} {kind}"])
    return {c: next(fits(i), "string") for i, c in enumerate(columns)}


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per physical line (``value``), headers and blank lines included."""
    return spark.read.text(path)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(file_name, line)``, for the cleaning pipeline over raw files.

    The file name comes from the scan's file metadata; a file is split across tasks like any
    text input, so line order within a file is not kept (the cleaning does not need it).
    """
    df = spark.read.text(path)
    return df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def json_scan(spark: SparkSession, path: str, schema: StructType | str, multiline: bool = True) -> DataFrame:
    """A folder of saved JSON documents read with a declared schema."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """CSV with a header. ``single_file`` funnels the output through one task: small results only."""
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).option("header", True).option("quote", '"').option("escape", '"').csv(path)


def write_indexed_csv(
    df: DataFrame, path: str, order_by: Sequence[str | Column], index_col: str = "_c0", mode: str = "errorifexists"
) -> None:
    """CSV with a header and a leading 0-based row index in ``order_by`` order.

    The index comes from range partitioning plus per-partition offsets, so no single task sees
    every row. ``order_by`` must be a total order for the index to be reproducible.
    """
    indexed = with_row_index(df, order_by, index_col)
    cols = [index_col] + [c for c in df.columns if c != index_col]
    write_csv(indexed.select(*cols), path, mode=mode)


def write_sorted_lines(
    df: DataFrame, path: str, cols: Sequence[str | Column], sep: str = ",", single_file: bool = False
) -> None:
    """Headerless text lines of joined columns in byte order (a global range-partitioned sort)."""
    lines = df.select(F.concat_ws(sep, *cols).alias("value"))
    ordered = lines.orderBy("value")
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.text(path)


def land_in_batches(
    df: DataFrame, path: str, rows_per_file: int, order_by: Sequence[str], mode: str = "errorifexists"
) -> None:
    """Write ``df`` as Parquet files of at most ``rows_per_file`` rows, each a run of ``order_by``.

    A stream that reads one file per trigger then takes at most ``rows_per_file`` rows per batch.
    """
    (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .write.mode(mode)
        .option("maxRecordsPerFile", rows_per_file)
        .parquet(path)
    )
