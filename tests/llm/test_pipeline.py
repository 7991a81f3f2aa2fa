"""All stages of the corpus pipeline over documents that nobody expects."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from reelroute.session import stored
from tests.llm import odd

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
#: A made-up benchmark item.
ITEM = "Which of the four ships in the story was the last one to leave the inner harbour before the storm broke?"


def _article(first: int) -> str:
    """Twelve lines of words that no other article has."""
    return "\n".join(" ".join(f"word{first + 14 * line + nth}" for nth in range(14)) + "." for line in range(12))


def test_stages_keep_clean_documents_and_drop_the_others(spark, scratch):
    docs = odd.documents(spark).select("doc_id", "text", "source", "n_chars")
    told = [(101, _article(0)), (102, _article(0)), (103, f"{_article(1000)}\n{ITEM}"), (104, _article(2000))]
    more = spark.createDataFrame([(i, text, "s", "9") for i, text in told], docs.schema)
    docs = docs.unionByName(more).selectExpr("doc_id", "text", "'en' as lang", "source", "n_chars")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, scratch), name)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == before.columns
            assert stage(spark, before.limit(0), scratch).count() == 0
    left = {row.doc_id: row for row in docs.collect()}
    assert {101, 104} <= left.keys() and not {102, 103} & left.keys()
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in left.values())
