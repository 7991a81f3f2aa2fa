"""What a film's score tells about its rating and votes once decade and genre are taken into account."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelroute.plans.film_insights import listed_names
from reelroute.plans.films import clean_films, enrich_films
from reelroute.sources.files import read_table

#: Scores that are compared with score 0.
SCORES = (1, 2, 3)
#: The explained measures of a joined film.
OUTCOMES = {"rating": "imdb_rating", "votes": "ln(1 + imdb_votes)"}
#: The kinds of indicators; a term is a kind with its value.
INTERCEPT, SCORE, DECADE, GENRE = "all", "score", "decade", "genre"
#: Smallest eigenvalue, with each indicator scaled to length 1, that isn't taken for zero.
LEAST_EIGENVALUE = 1e-11


def score_effects(joined: DataFrame) -> DataFrame:
    """The difference that scores 1, 2 and 3 make against score 0, per outcome, with its standard error.

    Two least-squares fits on an intercept and indicators of scores, decades and genres; a film has the
    indicator of each of its genres. Since all terms are indicators, the fits need only the number of films
    that have both of two terms and the mean outcome of each term: one aggregate, which is combined before
    it is exchanged. What reaches the driver grows with the numbers of decades and genres, not with the films.
    """
    term = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))
    genres = F.transform(F.array_distinct(F.coalesce(listed_names(F.col("genre")), F.array().cast("array<string>"))), lambda name: term(GENRE, name))
    score = F.when(F.col("score").isin(*SCORES), term(SCORE, F.col("score")))
    decade = F.when(F.col("decade").isNotNull(), term(DECADE, F.col("decade")))
    terms = F.concat(F.array_compact(F.array(term(INTERCEPT, F.lit("")), score, decade)), genres)
    films = joined.select(terms.alias("terms"), *[F.expr(value).alias(name) for name, value in OUTCOMES.items()])
    both = films.select("*", F.explode("terms").alias("a")).select("*", F.explode("terms").alias("b")).where("a <= b")
    figures = [F.struct(F.count(name), F.avg(name), F.var_pop(name)).alias(name) for name in OUTCOMES]
    pairs = both.groupBy("a", "b").agg(*figures).collect()

    rows = []
    for name in OUTCOMES:
        counted = {(tuple(pair.a), tuple(pair.b)): tuple(pair[name]) for pair in pairs if pair[name][0]}
        n = counted.get(((INTERCEPT, ""),) * 2, (0,))[0]
        effects = indicator_effects(counted) if n else {}
        rows += [(name, score, *effects.get((SCORE, str(score)), (None, None)), n) for score in SCORES]
    return joined.sparkSession.createDataFrame(rows, "outcome string, score int, effect double, std_error double, n bigint")


Term = tuple[str, str]


def indicator_effects(pairs: dict[tuple[Term, Term], tuple[int, float, float]]) -> dict[Term, tuple[float | None, float | None]]:
    """(coefficient, standard error) of each term of a least-squares fit on indicators to the outcome less its mean.

    ``pairs`` holds the number of rows that have both terms, and the mean and variance of their outcome.
    Coefficients that the rows don't determine are None; errors also where no degree of freedom is left.
    """
    terms = sorted({a for a, _ in pairs})
    place = {term: i for i, term in enumerate(terms)}
    shared = np.zeros((len(terms), len(terms)))
    for (a, b), (count, _, _) in pairs.items():
        shared[place[a], place[b]] = shared[place[b], place[a]] = count
    n, mean, variance = pairs[(INTERCEPT, ""), (INTERCEPT, "")]
    length = np.sqrt(np.diag(shared))
    outcome = np.array([pairs[term, term][1] - mean for term in terms]) * length
    values, vectors = np.linalg.eigh(shared / np.outer(length, length))
    real = values > LEAST_EIGENVALUE
    free, inverse = vectors[:, ~real], (vectors[:, real] / values[real]) @ vectors[:, real].T
    scaled = inverse @ outcome
    spare = n - int(real.sum())
    residual = max(0.0, n * variance - scaled @ outcome) / spare if spare else None
    found = {}
    for term, i in place.items():
        known = (free[i] ** 2).sum() < 1e-8
        error = float(np.sqrt(residual * inverse[i, i]) / length[i]) if known and spare else None
        found[term] = (float(scaled[i] / length[i]) if known else None, error)
    return found


def score_effects_job(spark: SparkSession, tables: str) -> DataFrame:
    return score_effects(enrich_films(clean_films(read_table(spark, tables, "score_lines")), read_table(spark, tables, "film_meta")))
