"""Hashes of words and n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelroute.llm.texts import codes, sliced, starts, words

GRAM = T.StructType([T.StructField(name, T.LongType()) for name in ("gram", "context", "shorter")])


def mixed(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A hash of an n-gram from those of its first words and its last one."""
    x = before * np.uint64(0x9E3779B97F4A7C15) + word
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all lower-cased words, and the number of words of each text."""
    found, lengths = words(pc.utf8_lower(texts))
    ids, known = codes(found)
    distinct = known.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(known))[ids], lengths


def ngram_lists(texts: pa.Array, order: int) -> pa.Array:
    """A list of GRAM for each text: its n-grams of 1 to order words, repeats included."""
    word, lengths = word_hashes(texts)
    place = np.arange(len(word)) - np.repeat(starts(lengths), lengths)
    gram, context, shorter = (np.zeros((len(word), order), np.uint64) for _ in GRAM)
    gram[:, 0] = word
    for n in range(1, order):
        context[1:, n] = gram[:-1, n - 1]
        shorter[:, n] = gram[:, n - 1]
        gram[:, n] = mixed(context[:, n], word)
    whole = place[:, None] >= np.arange(order)
    ends = np.append(0, np.cumsum(whole.sum(axis=1)))[np.append(0, np.cumsum(lengths))]
    fields = [pa.array(each[whole].view(np.int64)) for each in (gram, context, shorter)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, names=GRAM.names))


def ngrams(text: Column, order: int) -> Column:
    """The n-grams of a lower-cased text, by hash; none for null."""

    @F.arrow_udf(T.ArrayType(GRAM))
    def grams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield sliced(lambda part: ngram_lists(part, order), texts)

    return grams(text)


def word_count(text: Column) -> Column:
    """The number of words of a text."""

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        return sliced(lambda part: pa.array(words(part)[1]), texts)

    return count(text)
