"""Language-model scores by stupid backoff, computed as joins over n-gram counts.

The score of a word is the share of its n-gram among those with the same first words, or, where the
corpus doesn't have the n-gram, a fixed part of its score with one word less before it. So every
n-gram changes the score of its last word by an amount that depends on the n-gram alone: its gain
over the shorter one. Gains are joined to the n-grams of each document and summed.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelroute.llm.known_ngrams import score_known
from reelroute.llm.ngram_hashes import ngrams, word_count
from reelroute.session import stored

#: Words of the longest n-grams, and the part of the shorter n-gram's score that a word falls back to.
ORDER, BACKOFF = 3, 0.4

def ngram_gains(grams: DataFrame, n_words: int) -> DataFrame:
    """(gram, gain) for every n-gram of the corpus of n_words words, however rare.

    The counts are combined before they move, so a very frequent n-gram is no task's burden.
    """
    counted = grams.groupBy("gram").agg(F.count("*").alias("n"), F.min("context").alias("context"), F.min("shorter").alias("shorter"))
    known = stored(counted, "ngram_counts")
    context = known.select(F.col("gram").alias("context"), F.col("n").alias("n_context"))
    score = F.log(F.col("n") / F.coalesce("n_context", F.lit(n_words)))
    scored = stored(known.join(context, "context", "left").select("gram", "shorter", "n", score.alias("score")), "ngram_scores")
    shorter = scored.select(F.col("gram").alias("shorter"), F.col("score").alias("below"))
    gain = F.when(F.col("below").isNull(), F.log("n")).otherwise(F.col("score") - F.col("below") - log(BACKOFF))
    return stored(scored.join(shorter, "shorter", "left").select("gram", gain.alias("gain")), "ngram_gains")


def score_documents(
    docs: DataFrame, order: int = ORDER, doc_id: str = "doc_id", text: str = "text", corpus: DataFrame | None = None
) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) of each document under the n-grams of a corpus.

    Words are runs without ASCII white space, in lower case. The corpus, a table with the same text
    column, is the documents themselves unless another is given; their own n-grams then count like all
    others. Under another corpus, n-grams that it lacks fall back to shorter ones, and a word that it
    lacks counts as one of its words. Rows with one doc_id are scored as one document; a document
    without words has the score 0 and no mean.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    if corpus is None and order > 1:
        return _with_mean(score_known(own, order))
    grams = own.select("doc_id", F.explode(ngrams(F.col("text"), order)).alias("item")).select("doc_id", "item.*")
    sizes = stored(own.select("doc_id", word_count(F.col("text")).alias("n_words")), "word_counts")
    known = own if corpus is None else corpus.select(F.coalesce(text, F.lit("")).alias("text"))
    total = known.agg(F.sum(word_count(F.col("text")))).first()[0] or 1
    counted = known.select(F.explode(ngrams(F.col("text"), order)).alias("item")).select("item.*")
    gains = grams.select("doc_id", "gram").join(ngram_gains(counted, total), "gram")
    gained = gains.groupBy("doc_id").agg(F.sum("gain").alias("gained"))
    n, last = F.col("n_words"), order - 1
    steps = F.when(n <= last, n * (n - 1) / 2).otherwise(n * last - last * (last + 1) / 2)
    least = sizes.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum(steps * log(BACKOFF) - n * log(total)).alias("least"))
    gained = gained.withColumnRenamed("doc_id", "_doc")
    scored = least.join(gained, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    return _with_mean(scored.select("doc_id", "n_words", (F.col("least") + F.coalesce("gained", F.lit(0.0))).alias("log_score")))


def _with_mean(scored: DataFrame) -> DataFrame:
    return scored.withColumn("mean_log_score", F.col("log_score") / F.nullif("n_words", F.lit(0)))
