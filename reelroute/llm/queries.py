"""Jobs that run the text operators over a folder of tables and report digests of their results.

Each takes the session and the folder that holds ``<table>.parquet``. Tokenizer files are looked for
in the folder ``TOKENIZER_DIR`` names, unless the job is given another one.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelroute.llm import byte_bpe, chat, decontamination, line_dedup, ngram_scores, page_text, piece_bpe, quality_rules, sharding, simhash, token_counts

#: Tokens beyond which a text no longer fits a training window.
WINDOW_TOKENS = 512
#: Words of a shingle, and differing bits up to which two fingerprints are near-duplicates.
SHINGLE_WORDS, NEAR_BITS = 3, 2
#: Shards of a training set, and the bytes that a row takes besides its text.
SHARDS, ROW_BYTES = 40, 16


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: turns, text under the loss mask, and sizes per conversation."""
    formatted = chat.format_conversations(chat.canonical_turns(conversations, "conv_id"))
    turns, loss = chat.read_turns(F.col("formatted")), chat.loss_text(F.col("formatted"), F.col("loss_spans"))
    told = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return formatted.withColumns({"turns": turns, "loss": loss}).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _digest(told).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        _digest(F.col("loss")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def repeated_lines_dropped(spark: SparkSession, tables: str) -> DataFrame:
    """Documents after line deduplication: lines before, lines dropped, and the hash of what is left."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_repeated_lines(docs, line_dedup.index_lines(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's score under an n-gram model of all documents."""
    return ngram_scores.score_documents(_table(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items that documents hold, word for word or with a few edits."""
    return decontamination.find_leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every raw page and its length in characters."""
    pages = page_text.with_main_text(_table(spark, tables, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(_table(spark, tables, "documents"), SHINGLE_WORDS, NEAR_BITS)


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures of every document and whether it is worth keeping."""
    return quality_rules.with_quality(_table(spark, tables, "documents").select("doc_id", "text")).drop("text", "cleaned")


def token_counts_per_document(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training window."""
    tokenizer = _tokenizer("byte_bpe_50k.json", tokenizers).decode()
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, tokenizer, WINDOW_TOKENS).drop("text")


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """A shard and a slot for every document, so that all shards have nearly the same size."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("copies"),
    )
    placed = sharding.shard_by_size(docs, SHARDS, F.col("size"), F.col("copies"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def token_ids_per_document(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: the number and the hash of its ids, and the hash of the decoded bytes."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    encoded = byte_bpe.with_token_ids(docs, _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizers))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_ids_per_document(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as sentencepiece ids with an end id, and decoded again: their number and hashes of both."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    encoded = piece_bpe.with_piece_ids(docs, _tokenizer("piece_bpe_32k.model", tokenizers))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )
