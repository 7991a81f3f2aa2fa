from __future__ import annotations

import re
from collections import Counter
from math import isclose, log

from reelroute.llm import known_ngrams
from reelroute.llm.ngram_scores import BACKOFF, score_documents
from reelroute.sources.files import read_table


def _plain_scores(docs: dict[int, str], order: int, corpus: list[str] | None = None) -> dict[int, float]:
    told = {doc: text.lower().split() for doc, text in docs.items()}
    known = list(told.values()) if corpus is None else [text.lower().split() for text in corpus]
    counts = Counter(tuple(words[i - n : i]) for words in known for n in range(1, order + 1) for i in range(n, len(words) + 1))
    total = sum(map(len, known))

    def score(gram: tuple[str, ...]) -> float:
        if len(gram) == 1:
            return log(max(counts[gram], 1) / total)
        if counts[gram]:
            return log(counts[gram] / counts[gram[:-1]])
        return log(BACKOFF) + score(gram[1:])

    return {doc: sum(score(tuple(w[max(0, i - order + 1) : i + 1])) for i in range(len(w))) for doc, w in told.items()}


def test_scores_equal_word_by_word_backoff(spark):
    docs = {
        1: "the cat sat on the mat and the cat sat down",
        2: "The cat sat on a chair",
        3: "one",
        4: "the the the the",
        5: "nothing here is known of on the mat",
        6: "",
    }
    rows = [(doc, text, "x") for doc, text in docs.items()] + [(7, None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, gram string")
    for order in (1, 2, 3):
        got = {row.doc_id: row for row in score_documents(table, order).collect()}
        want = _plain_scores(docs, order) | {7: 0.0}
        assert got.keys() == want.keys()
        assert all(isclose(got[doc].log_score, want[doc], abs_tol=1e-9) for doc in want)
        assert got[6].mean_log_score is None


def test_ngrams_that_occur_once_are_known(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a d")], "doc_id long, text string")
    got = {row.doc_id: row.log_score for row in score_documents(docs).collect()}
    assert isclose(got[1], log(2 / 5 * 1 / 2)) and isclose(got[2], log(2 / 5 * 1 / 2))


def test_no_documents(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_unseen_ngrams_fall_back_to_shorter_ones(spark):
    corpus = ["the cat sat on the mat", "a cat sat down on the floor", "the dog"]
    docs = {1: "the cat sat on the floor", 2: "the dog sat on a cat", 3: "nobody knows the cat", 4: "dog", 5: ""}
    table, known = spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame([(text,) for text in corpus], "text string")
    got = {row.doc_id: row.log_score for row in score_documents(table, corpus=known).collect()}
    want = _plain_scores(docs, 3, corpus)
    assert got.keys() == want.keys() and all(isclose(got[doc], want[doc], abs_tol=1e-9) for doc in want)


def test_frequent_ngrams_and_real_texts(spark, sf0001, monkeypatch):
    rows = [(row.doc_id, row.text or "") for row in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    docs = dict(rows) | {10**6 + i: "of the sea of the sea of the sea" for i in range(50)} | {10**7 + i: "sea" for i in range(5)}
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    want = _plain_scores({doc: re.sub(r"[\x1c-\x1f\x85\xa0]", "_", text) for doc, text in docs.items()}, 3)
    for frequent in (1 / 5000, 1 / 300, 2):
        monkeypatch.setattr(known_ngrams, "FREQUENT", frequent)
        got = {row.doc_id: row for row in score_documents(table).collect()}
        assert got.keys() == want.keys()
        assert all(isclose(got[doc].log_score, want[doc], rel_tol=1e-9, abs_tol=1e-6) for doc in want)
