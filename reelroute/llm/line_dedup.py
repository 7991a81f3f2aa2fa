"""Reversible line deduplication: exact reference counts behind sharded cuckoo filters.

Every eligible line of a document is a reference from its key to the document. The counts table
says exactly how many documents hold a key and which is the last one. The filters, one per range of
keys, remember which keys are repeated; a document's lines ask the filter first, and only those it
may hold are looked up in the counts. Documents can join and leave later: only the keys they
touch are counted anew, and the filters gain or lose the keys that cross the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelroute.llm.cuckoo import CuckooFilter
from reelroute.llm.texts import SPACES, filled, flat, owners, sliced, slices, summed
from reelroute.session import stored

MIN_CHARS, MIN_DOCS = 20, 3
#: Repeated keys that one filter takes on average, and the fewest filters.
KEYS_PER_SHARD, MIN_SHARDS = 50_000, 1024
#: A key with more than this share of all references is frequent. There are at most FREQUENT such keys.
FREQUENT = 10_000

KEY = T.StructType([T.StructField("high", T.LongType()), T.StructField("low", T.LongType())])


@dataclass(frozen=True)
class LineIndex:
    """What is known of the lines seen so far.

    references: high, low, doc_id, one row per key and document; counts: high, low, n_docs,
    keeper (the largest doc_id); filters: shard, filter; n_shards: a power of two.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    n_shards: int
    min_docs: int


def _keys(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the eligible lines, and the two halves of each one's key as rows of numbers."""
    plain = pc.ascii_lower(pc.ascii_trim(lines, characters=SPACES))
    eligible = pc.greater_equal(pc.utf8_length(plain), MIN_CHARS)
    digest = xxhash.xxh3_128_digest
    halves = b"".join([digest(line) for line in plain.filter(eligible).cast(pa.binary()).to_pylist()])
    return eligible.to_numpy(zero_copy_only=False), np.frombuffer(halves, "<i8").reshape(-1, 2)


def _distinct_keys(texts: pa.Array) -> pa.Array:
    lines, n_lines = flat(pc.split_pattern(texts, "\n"))
    eligible, keys = _keys(lines)
    owner = owners(n_lines)[eligible]
    rows = np.unique(np.column_stack([owner, keys]), axis=0) if len(keys) else np.zeros((0, 3), np.int64)
    ends = np.append(0, np.cumsum(np.bincount(rows[:, 0], minlength=len(texts)))).astype(np.int32)
    found = pa.StructArray.from_arrays([pa.array(rows[:, 1]), pa.array(rows[:, 2])], names=KEY.names)
    return pa.ListArray.from_arrays(pa.array(ends), found)


def line_keys(text: Column) -> Column:
    """The distinct keys of a text's lines with at least MIN_CHARS characters, trimmed and with A-Z lower-cased."""

    @F.arrow_udf(T.ArrayType(KEY))
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield sliced(_distinct_keys, texts)

    return keys(text)


def _references(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.explode(line_keys(F.col(text))).alias("key"))
    return stored(keyed.select("key.high", "key.low", "doc_id"), "line_references")


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("high", "low").agg(
        F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper")
    )


def _shard(n_shards: int) -> Column:
    return F.col("high").bitwiseAND(F.lit(n_shards - 1)).alias("shard")


def _updated_filters(filters: DataFrame, changes: DataFrame, n_shards: int) -> DataFrame:
    """The filters after changes (high, low, change), where 1 adds a key and -1 takes it out."""

    def update(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        shard = (old if len(old) else new)["shard"].iloc[0]
        own = CuckooFilter.loaded(old["filter"].iloc[0]) if len(old) else CuckooFilter.sized(len(new))
        for change, apply in ((-1, own.delete), (1, own.insert)):
            some = new[new["change"] == change]
            apply((some["high"].to_numpy(np.int64) >> 32 ^ some["low"].to_numpy(np.int64)), some["low"].to_numpy(np.int64))
        return pd.DataFrame({"shard": [shard], "filter": [own.dumped()]})

    sharded = changes.select(_shard(n_shards), "high", "low", "change")
    groups = filters.groupBy("shard").cogroup(sharded.groupBy("shard"))
    return stored(groups.applyInPandas(update, "shard long, filter binary"), "line_filters")


def _regrown(filters: DataFrame, repeated: DataFrame, n_shards: int) -> DataFrame:
    """The filters, of which full ones are built anew from the repeated keys, twice as large as these need."""

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        high, low = (keys[name].to_numpy(np.int64) for name in KEY.names)
        own = CuckooFilter.sized(2 * len(keys))
        own.insert(high >> 32 ^ low, low)
        return pd.DataFrame({"shard": [keys["shard"].iloc[0]], "filter": [own.dumped()]})

    is_full = F.substring("filter", 1, 1) == F.lit(b"\x01")
    full = stored(filters.where(is_full).select("shard"), "full_filters")
    if full.isEmpty():
        return filters
    keys = repeated.select(_shard(n_shards), "high", "low").join(full, "shard", "left_semi")
    rebuilt = keys.groupBy("shard").applyInPandas(build, "shard long, filter binary")
    return stored(filters.where(~is_full).unionByName(rebuilt), "line_filters")


def index_lines(docs: DataFrame, min_docs: int = MIN_DOCS, doc_id: str = "doc_id", text: str = "text") -> LineIndex:
    """An index of all documents' lines. Rows with one doc_id are one document; a null doc_id doesn't count as one."""
    references = _references(docs, doc_id, text)
    counts = stored(_counted(references), "line_counts")
    repeated = counts.filter(F.col("n_docs") >= min_docs)
    n_shards = max(MIN_SHARDS, 1 << (repeated.count() // KEYS_PER_SHARD).bit_length())
    none = docs.sparkSession.createDataFrame([], "shard long, filter binary")
    filters = _updated_filters(none, repeated.select("high", "low", F.lit(1).alias("change")), n_shards)
    return LineIndex(references, counts, filters, n_shards, min_docs)


def _recounted(index: LineIndex, references: DataFrame, touched: DataFrame) -> LineIndex:
    """The index with other references, which differ from the old ones only in the touched keys."""
    key = ["high", "low"]
    touched = stored(touched.select(key).distinct(), "touched_lines")
    new = stored(_counted(references.join(touched, key, "left_semi")), "recounted_lines")
    counts = stored(index.counts.join(touched, key, "left_anti").unionByName(new), "line_counts")
    before = touched.join(index.counts, key, "left").select(*key, (F.coalesce("n_docs", F.lit(0)) >= index.min_docs).alias("was"))
    after = new.select(*key, (F.col("n_docs") >= index.min_docs).alias("is"))
    crossed = before.join(after, key, "left").withColumn("is", F.coalesce("is", F.lit(False))).filter("was != is")
    changes = crossed.select(*key, F.when(F.col("is"), 1).otherwise(-1).alias("change"))
    filters = _updated_filters(index.filters, changes, index.n_shards)
    filters = _regrown(filters, counts.where(F.col("n_docs") >= index.min_docs), index.n_shards)
    return replace(index, references=references, counts=counts, filters=filters)


def insert_documents(index: LineIndex, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> LineIndex:
    """The index after more documents; none of them may be in it yet."""
    new = _references(docs, doc_id, text)
    return _recounted(index, stored(index.references.unionByName(new), "line_references"), new)


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents named in the doc_id column had never been in it."""
    gone = index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    left = index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti")
    return _recounted(index, stored(left, "line_references"), gone)


def _maybe_repeated(references: DataFrame, index: LineIndex) -> DataFrame:
    """The references whose key may be in its shard's filter.

    A filter travels once to the task of its shard and stands before the shard's references, which
    pass by in batches.
    """
    empty = F.lit(None)
    filters = index.filters.select("shard", "filter", empty.cast("long").alias("high"), empty.cast("long").alias("low"), empty.cast(references.schema["doc_id"].dataType).alias("doc_id"))
    asking = references.select(_shard(index.n_shards), empty.cast("binary").alias("filter"), "high", "low", "doc_id")
    lined_up = filters.unionByName(asking).repartition("shard").sortWithinPartitions("shard", F.col("filter").isNull())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, own_shard = None, None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            high, low = (pc.fill_null(batch[name], 0).to_numpy() for name in KEY.names)
            held = np.zeros(len(batch), bool)
            at_filter = np.flatnonzero(batch["filter"].is_valid())
            edges = np.unique(np.concatenate([[0], at_filter, np.flatnonzero(np.diff(shards)) + 1, [len(batch)]]))
            for begin, end in zip(edges[:-1], edges[1:], strict=True):
                if batch["filter"][begin].is_valid:
                    own, own_shard = CuckooFilter.loaded(batch["filter"][begin].as_py()), shards[begin]
                    begin += 1
                if own_shard == shards[end - 1] and begin < end:
                    h, l = high[begin:end], low[begin:end]
                    held[begin:end] = own.may_hold(h >> 32 ^ l, l)
            yield batch.select(["high", "low", "doc_id"]).filter(pa.array(held))

    return lined_up.mapInArrow(ask, references.select("high", "low", "doc_id").schema)


def repeated_references(index: LineIndex) -> DataFrame:
    """The references (high, low, doc_id) whose lines go: repeated keys outside their last document.

    The few frequent keys are known by name, so their references need no filter and no shuffle;
    of the others none is common enough to fill a task.
    """
    repeated = index.counts.filter(F.col("n_docs") >= index.min_docs)
    limit = index.references.count() / FREQUENT
    frequent = F.broadcast(repeated.filter(F.col("n_docs") > limit))
    key, elsewhere = ["high", "low"], ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    common = index.references.join(frequent, key).filter(elsewhere)
    others = _maybe_repeated(index.references.join(frequent, key, "left_anti"), index)
    exact = others.join(repeated, key).filter(elsewhere)
    return common.select(*key, "doc_id").unionByName(exact.select(*key, "doc_id"))


def _without(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """Each text without the lines whose key is among its gone ones, with its line numbers."""
    lines, n_lines = flat(pc.split_pattern(texts, "\n"))
    owner = owners(n_lines)
    asked = pc.greater(pc.fill_null(pc.list_value_length(gone), 0), 0).to_numpy(zero_copy_only=False)
    drop = np.zeros(len(lines), bool)
    if asked.any():
        some = np.flatnonzero(asked[owner])
        eligible, keys = _keys(lines.take(pa.array(some)))
        listed, n_gone = flat(gone.filter(pa.array(asked)))
        pairs = np.column_stack([np.repeat(np.flatnonzero(asked), n_gone), *(listed.field(i).to_numpy() for i in range(2))])
        own = np.column_stack([owner[some[eligible]], keys])
        _, ids = np.unique(np.concatenate([pairs, own]), axis=0, return_inverse=True)
        drop[some[eligible]] = np.isin(ids[len(pairs) :], ids[: len(pairs)])
    ends = np.append(0, np.cumsum(summed(~drop, owner, len(texts)))).astype(np.int32)
    kept = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), lines.filter(pa.array(~drop))), "\n")
    return pa.StructArray.from_arrays([kept, pa.array(n_lines), pa.array(summed(drop, owner, len(texts)))], names=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, index: LineIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their repeated lines, with n_lines (before) and n_dropped.

    A key that min_docs documents of the index hold loses all its lines except in the document with
    the largest doc_id. Other lines stay as they are, in their order. A null or empty text is one
    empty line. Repeated rows of a document lose the same lines; columns of docs named n_lines or
    n_dropped are replaced.
    """
    result = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    @F.arrow_udf(result)
    def without(texts: pa.Array, gone: pa.Array) -> pa.Array:
        done, at = [], 0
        for part in slices(filled(texts)):
            done.append(_without(part, gone.slice(at, len(part))))
            at += len(part)
        return pa.concat_arrays(done) if done else _without(texts, gone)

    listed = repeated_references(index).groupBy("doc_id").agg(F.collect_list(F.struct("high", "low")).alias("_gone"))
    listed = listed.withColumnRenamed("doc_id", "_doc")
    joined = docs.join(listed, F.col(doc_id).eqNullSafe(F.col("_doc")), "left")
    done = joined.withColumn("_done", without(F.col(text), F.col("_gone")))
    new = {text: F.col("_done.text"), "n_lines": F.col("_done.n_lines"), "n_dropped": F.col("_done.n_dropped")}
    return done.withColumns(new).drop("_done", "_gone", "_doc")
