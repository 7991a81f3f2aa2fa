"""Stupid-backoff scores of documents by their own corpus, in one exchange of n-grams.

A corpus has every n-gram of its documents, so each word scores by the longest one: the count of the
n-gram over that of the words before it. Both counts are complete where all rows with the same words
before meet, so one row per word is sent there, partitioned by the hash of these words, and only sums per
document come back. The scores of a document's first words multiply to the count of their n-gram over the
number of all words. Rows are packed: a few bytes of each hash, many rows to a binary value.

N-grams that make up a noticeable part of all words are counted first. Their number is bounded, so their
counts go to all tasks and their rows needn't meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelroute.llm.ngram_hashes import mixed, ngram_lists, word_count, word_hashes
from reelroute.llm.texts import filled, sliced, slices, starts
from reelroute.session import stored

#: N-grams with at least this part of all words are frequent; at most 2 / FREQUENT of each length can be.
FREQUENT = 1 / 5000
#: Bits of the map of n-grams that short texts ask for.
ASKED_BITS = 1 << 20
#: Kinds of rows. What they add: INNER and FIRST the logarithm of the n-gram's count, ONLY that of the count
#: of the words before, which INNER takes off.
INNER, FIRST, LAST, ONLY = range(4)

BLOCKS = "part int, slice long, docs binary, grams binary, kinds binary, ids binary, n_words binary, sums binary"
_FIELDS = [part.split()[0] for part in BLOCKS.split(", ")]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64()] + [pa.binary()] * (len(_FIELDS) - 2)
    columns = list(zip(*rows)) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=_FIELDS)


def _rows(texts: pa.Array, order: int) -> tuple[np.ndarray, ...]:
    """(hash of the words before, hash of the n-gram, kind, text) for every place behind order - 1 words; and words per text.

    The place behind a text's last word counts the words before it and has no n-gram of its own.
    """
    word, lengths = word_hashes(texts)
    begins, n = starts(lengths), order - 1
    before = word.copy()
    for _ in range(n - 1):
        before[1:] = mixed(before[:-1], word[1:])
    # before[i] now is the hash of the n words up to i; each makes one row with the word behind it
    taken = np.maximum(lengths - n + 1, 0)
    text = np.repeat(np.arange(len(lengths)), taken)
    end = np.repeat(begins + n - 1 - starts(taken), taken) + np.arange(len(text))
    first, last = end == (begins + n - 1)[text], end == (begins + lengths - 1)[text]
    following = word[np.minimum(end + 1, len(word) - 1)] if len(word) else word[:0]
    kind = np.where(last, np.where(first, ONLY, LAST), np.where(first, FIRST, INNER))
    return before[end], np.where(last, np.uint64(0), mixed(before[end], following)), kind, text, lengths


def _times(keys: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each key that is known, else 0."""
    if not len(known):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, counts[at], 0)


def _grams_of(texts: pa.Array, order: int) -> np.ndarray:
    before, gram, kind, _, _ = _rows(texts, order)
    return np.concatenate([before, gram[kind < LAST]])


def _counted(docs: DataFrame, per_slice: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Sums of counts by n-gram hash over the slices of all texts."""

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(filled(batch["text"])):
                grams, times = per_slice(part)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(times)], names=["gram", "n"])

    return docs.select("text").mapInArrow(told, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def frequent_ngrams(docs: DataFrame, order: int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes, ascending, and the exact counts of frequent n-grams of order and order - 1 words.

    What is frequent in the whole is so in some slice. Slices tell their own frequent n-grams first; what
    they leave out is at most half of what makes one frequent.
    """

    def common(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        grams, times = np.unique(_grams_of(texts, order), return_counts=True)
        enough = 2 * times > FREQUENT * len(_rows(texts, order)[0])
        return grams[enough], times[enough]

    found = _counted(docs, common).where(2 * F.col("n") > FREQUENT * n_words)
    asked = np.sort(np.array([row.gram for row in found.select("gram").collect()], np.int64).view(np.uint64))

    def exactly(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        grams = _grams_of(texts, order)
        return np.unique(grams[_times(grams, asked, np.ones(len(asked), np.int64)) > 0], return_counts=True)

    exact = {row.gram: row.n for row in _counted(docs, exactly).collect()} if len(asked) else {}
    return asked, np.array([exact[gram] for gram in asked.view(np.int64).tolist()], np.int64)


def _gains(kind: np.ndarray, gram: np.ndarray, before: np.ndarray) -> np.ndarray:
    """What each row adds to its text's score, given the logarithms of both counts."""
    return np.where(kind < LAST, gram, 0) + np.where(kind == ONLY, before, np.where(kind == INNER, -before, 0))


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each key, equal for equal keys, and the count of each number."""
    order = np.argsort(keys).astype(np.int32)
    line = keys[order]
    new = np.append(True, line[1:] != line[:-1])
    numbers = np.empty(len(keys), np.int32)
    numbers[order] = np.cumsum(new, dtype=np.int32) - 1
    return numbers, np.diff(np.append(np.flatnonzero(new), len(keys)))


def _summed_by(docs: np.ndarray, gains: np.ndarray) -> tuple[bytes, bytes]:
    """The distinct neighbouring numbers of documents and the sum of each one's gains."""
    begins = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, np.int64)
    sums = np.add.reduceat(gains, begins) if len(begins) else gains
    return docs[begins].astype("<u4").tobytes(), sums.astype("<f8").tobytes()


def _dealt(order: int, n_parts: int, n_words: int, known: np.ndarray, counts: np.ndarray):
    """Splits texts into packed rows by the hash of the words before; each slice also tells of its documents."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            at = 0
            for texts in slices(filled(batch["text"])):
                own, ids = next(number), batch["doc_id"].slice(at, len(texts))
                at += len(texts)
                before, gram, kind, text, lengths = _rows(texts, order)
                n_before, n_gram = _times(before, known, counts), _times(gram, known, counts)
                # frequent words before are known: what is left to count is the n-gram, which may meet by its own hash
                gains = _gains(kind, np.log(np.where(n_before > 0, np.maximum(n_gram, 1), 1)), np.log(np.maximum(n_before, 1)))
                gains[(kind == FIRST) | (kind == ONLY)] -= np.log(n_words)
                lone = (n_before > 0) & (n_gram == 0) & (kind < LAST)
                before, kind = np.where(lone, gram, before), np.where(lone, ONLY, kind)
                sent = lone | (n_before == 0)
                docs, sums = _summed_by(text, gains)
                yield _batch([(own % n_parts, own, docs, None, None, _ids(ids), lengths.astype("<i8").tobytes(), sums)])
                part = (before & np.uint64(0xFFFFFFFF)).astype(np.int64) % n_parts
                line = np.flatnonzero(sent)
                line = line[np.argsort(part[line], kind="stable")]
                packed = np.hstack([before[line].astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:], gram[line].astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:]])
                edges = np.searchsorted(part[line], np.arange(n_parts + 1))
                docs, kinds = text[line].astype("<u4"), kind[line].astype(np.uint8)
                yield _batch([
                    (p, own, docs[a:b].tobytes(), packed[a:b].tobytes(), kinds[a:b].tobytes(), None, None, None)
                    for p, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if a < b
                ])

    return deal


def _ids(ids: pa.Array) -> bytes:
    """Document ids as an Arrow stream of their own, whatever their type."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("doc_id", ids.type)])) as writer:
        writer.write_batch(pa.record_batch([ids], names=["doc_id"]))
    return sink.getvalue().to_pybytes()


def _scored_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the n-grams of one partition, where all with the same words before are, and sums up gains per document."""
    blocks: list[tuple[int, bytes]] = []
    packed, kinds = [], []
    for batch in batches:
        through = []
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if row[3] is None:
                through.append(row)
            else:
                blocks.append((row[1], row[2]))
                packed.append(np.frombuffer(row[3], np.uint8).reshape(-1, 11))
                kinds.append(np.frombuffer(row[4], np.uint8))
        yield _batch(through)
    if not blocks:
        return
    rows, kind = np.concatenate(packed), np.concatenate(kinds)
    packed.clear()
    wide = np.zeros((len(rows), 8), np.uint8)
    wide[:, :6] = rows[:, :6]
    before, n_before = _numbered(wide.view("<u8").ravel())
    wide[:, :5], wide[:, 5:] = rows[:, 6:], 0
    del rows
    gram = wide.view("<u8").ravel()
    gram |= before.astype(np.uint64) << np.uint64(40)
    each, n_gram = _numbered(gram)
    del wide, gram
    gains = _gains(kind, np.log(n_gram)[each], np.log(n_before)[before])
    at = 0
    for own, listed in blocks:
        docs = np.frombuffer(listed, "<u4")
        places, sums = _summed_by(docs, gains[at : at + len(docs)])
        at += len(docs)
        yield _batch([(0, own, places, None, None, None, None, sums)])


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the sums of a slice's documents together; the row that tells of its documents comes first."""
    ids, sizes, total = None, None, None
    told = lambda: pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(total)], names=["doc_id", "n_words", "log_score"])
    for batch in batches:
        for _, _, docs, _, _, own, n_words, sums in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if own is not None:
                if ids is not None:
                    yield told()
                ids = pa.ipc.open_stream(own).read_all()["doc_id"].combine_chunks()
                sizes = np.frombuffer(n_words, "<i8")
                total = np.zeros(len(sizes))
            total[np.frombuffer(docs, "<u4")] += np.frombuffer(sums, "<f8")
    if ids is not None:
        yield told()


def _short_texts(docs: DataFrame, longest: int, n_words: int) -> DataFrame:
    """(doc_id, n_words, log_score) to add for texts of 1 to ``longest`` words: the share of their only n-gram.

    Each n-gram asked for sets a bit of a map of ASKED_BITS, which keeps most others out of the count.
    """

    @F.arrow_udf("long")
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield sliced(lambda part: _whole_ngram(part, longest), texts)

    short = stored(docs.select("doc_id", whole("text").alias("gram")).where("gram is not null"), "short_texts")
    bits = [row[0] for row in short.select(F.pmod("gram", F.lit(ASKED_BITS))).distinct().collect()]
    asked = np.zeros(ASKED_BITS, bool)
    asked[bits] = True

    def maybe_asked(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        grams = ngram_lists(texts, longest).flatten().field("gram").to_numpy()
        return np.unique(grams[asked[grams % ASKED_BITS]], return_counts=True)

    counts = _counted(docs, maybe_asked) if bits else docs.sparkSession.createDataFrame([], "gram long, n long")
    score = F.log("n") - F.log(F.lit(n_words))
    return short.join(counts, "gram").select("doc_id", F.lit(0).cast("long").alias("n_words"), score.alias("log_score"))


def _whole_ngram(texts: pa.Array, longest: int) -> pa.Array:
    """The hash of each text of 1 to ``longest`` words as one n-gram; null for others."""
    word, lengths = word_hashes(texts)
    few = (lengths > 0) & (lengths <= longest)
    begins = starts(lengths)[few]
    gram = word[begins]
    for nth in range(1, longest):
        more = lengths[few] > nth
        gram[more] = mixed(gram[more], word[begins[more] + nth])
    out = np.zeros(len(texts), np.int64)
    out[few] = gram.view(np.int64)
    return pa.array(out, mask=~few)


def score_known(docs: DataFrame, order: int) -> DataFrame:
    """(doc_id, n_words, log_score) of each document (doc_id, text) under the n-grams of all of them."""
    n_words = docs.agg(F.sum(word_count(F.col("text")))).first()[0] or 1
    known, counts = frequent_ngrams(docs, order, n_words)
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select("doc_id", "text").mapInArrow(_dealt(order, n_parts, n_words, known, counts), BLOCKS)
    summed = dealt.repartitionById(n_parts, "part").mapInArrow(_scored_parts, BLOCKS)
    lined_up = summed.repartition("slice").sortWithinPartitions("slice", F.col("ids").isNull())
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = lined_up.mapInArrow(_added_up, f"doc_id {kind}, n_words long, log_score double")
    if order > 2:
        scored = scored.unionByName(_short_texts(docs, order - 2, n_words))
    return scored.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
