"""A training corpus from raw documents, in stages that each read what the one before has written.

``STAGES`` lists (name, function); a function takes the session, the documents so far and the folder
of tables, and returns documents again. The last stage returns token ids.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelroute.llm.byte_bpe import with_token_ids
from reelroute.llm.decontamination import drop_contaminated
from reelroute.llm.line_dedup import drop_repeated_lines, index_lines
from reelroute.llm.quality_rules import clean_documents
from reelroute.llm.queries import NEAR_BITS, SHINGLE_WORDS
from reelroute.llm.simhash import drop_near_duplicates
from reelroute.session import stored


def _documents(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars counted anew."""
    counted = docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in columns else docs
    return counted.select(columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of prose, without their lines of navigation, boilerplate and symbols."""
    return _documents(clean_documents(docs), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that several of them share."""
    return _documents(drop_repeated_lines(docs, index_lines(docs)), docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, NEAR_BITS)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as token ids, with a mark that they decode to the same text."""
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    encoded = with_token_ids(docs, ranks).withColumns({"n_tokens": F.size("token_ids").cast("long"), "round_trip": same})
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("byte_bpe_encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
