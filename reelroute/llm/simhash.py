"""Near-duplicates by SimHash: fingerprints, links between close ones, and groups of documents.

Fingerprints that differ in at most k of 64 bits agree in all but k of any k + m blocks of bits, so
close pairs meet in a join on the blocks they share. Only distinct fingerprints take part; copies
follow their fingerprint. Where many fingerprints share their blocks, pairs would grow with the
square of their number; those fingerprints meet at the points halfway between them instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelroute.llm.components import components
from reelroute.llm.texts import sliced, starts, words
from reelroute.session import stored

BITS, SEED = 64, 42
#: Blocks that may agree beyond the ones that must differ: more of them make longer join keys.
SPARE_BLOCKS = 3
#: Distinct fingerprints with one join key up to which all their pairs are compared.
MAX_COMPARED = 16


def shingle_hashes(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of n_words words, repeats included, and the number of shingles per text.

    A-Z count as a-z. A text with fewer words is one shingle; one without words has none.
    """
    found, lengths = words(pc.ascii_lower(texts))
    line = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), found), " ")
    content = b" ".join(line.filter(pa.array(lengths > 0)).cast(pa.binary()).to_pylist())
    ends = np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False) + 1) - 1
    begins = np.append(0, ends + 1)[: len(ends)]
    n_shingles = np.where(lengths > 0, np.maximum(lengths - n_words + 1, 1), 0)
    first = np.repeat(starts(lengths) - starts(n_shingles), n_shingles) + np.arange(n_shingles.sum())
    last = first + np.repeat(np.minimum(lengths, n_words), n_shingles) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(begins[first].tolist(), ends[last].tolist(), strict=True)
    return np.fromiter((digest(content[a:b], SEED) for a, b in spans), np.uint64, len(first)), n_shingles


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each run of hashes the number whose bits are those set in over half of them; 0 for none.

    Eight bits are counted at a time in the eight bytes of one number, over at most 255 hashes.
    """
    out = np.zeros(len(lengths), np.uint64)
    full = np.flatnonzero(lengths)
    if not len(full):
        return out
    n_parts = -(-lengths[full] // 255)
    part = np.arange(n_parts.sum()) - np.repeat(starts(n_parts), n_parts)
    begins = np.repeat(starts(lengths)[full], n_parts) + 255 * part
    half = lengths[full] / 2
    for bit in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(0x0101010101010101), begins)
        counts = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), starts(n_parts))
        for byte in range(8):
            out[full] |= (counts[:, byte] > half).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprint(text: Column, n_words: int) -> Column:
    """The SimHash of a text column as a signed 64-bit number; 0 for null and for texts without words."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array(majority_bits(*shingle_hashes(texts, n_words)).view(np.int64))

    @F.arrow_udf(T.LongType())
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield sliced(of, texts)

    return prints(text)


def block_keys(print_: Column, max_distance: int) -> Column:
    """The join keys of a fingerprint: for each choice of blocks that must agree, its other bits set to 0."""
    n = max_distance + SPARE_BLOCKS
    edges = [BITS * i // n for i in range(n + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in kept) for kept in combinations(range(n), SPARE_BLOCKS)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = [F.struct(F.lit(i).alias("choice"), print_.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]
    return F.array(*keys)


def close_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column print) within the distance.

    Every close pair is linked, directly or through fingerprints that are each close to the next.
    """
    keyed = stored(prints.select("print", F.explode(block_keys(F.col("print"), max_distance)).alias("key")), "blocks")
    sizes = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "block_sizes")
    shared = keyed.join(sizes, "key")
    few = shared.filter(F.col("n") <= MAX_COMPARED)
    pairs = few.select("key", F.col("print").alias("a")).join(few.select("key", F.col("print").alias("b")), "key")
    near = pairs.filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
    crowded = shared.filter(F.col("n") > MAX_COMPARED).select("print").distinct()
    return near.select("a", "b").union(halfway_links(crowded, max_distance))


def halfway_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """The same links without comparing pairs: what is close shares a point halfway.

    Each fingerprint goes to every point it reaches by flipping up to half the distance. Whoever
    meets there is close, and a link to the smallest of them connects them all.
    """
    if max_distance % 2:
        raise ValueError("the distance must be even")
    flips = [sum(1 << b for b in bits) for k in range(max_distance // 2 + 1) for bits in combinations(range(BITS), k)]
    signed = [flip - (1 << 64) if flip >> 63 else flip for flip in flips]
    points = F.explode(F.transform(F.lit(signed), lambda flip: flip.bitwiseXOR(F.col("print")))).alias("point")
    meeting = prints.select("print", points).groupBy("point").agg(F.collect_list("print").alias("close"))
    met = meeting.filter(F.size("close") > 1).select(F.array_min("close").alias("a"), F.explode("close").alias("b"))
    return met.filter("a < b").distinct()


def near_duplicates(docs: DataFrame, n_words: int, max_distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's doc_id, fingerprint (16 hex digits) and component_id.

    The component is the smallest doc_id that links of at most max_distance differing bits reach,
    its own included. Null and wordless texts share the fingerprint 0; a null doc_id never names a
    component unless no other is there. Repeated rows stay.
    """
    own = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), n_words).alias("print")), "prints")
    classes = stored(own.groupBy("print").agg(F.min("doc_id").alias("first")), "print_classes")
    linked = components(close_links(classes, max_distance)).withColumnRenamed("node", "print")
    member = classes.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    groups = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(member.join(groups, "component").select("print", "component_id"), "print_components")
    digits = F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint")
    return own.join(named, "print").select("doc_id", digits, "component_id")


def drop_near_duplicates(docs: DataFrame, n_words: int, max_distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest doc_id of each group, in the columns of docs.

    Documents with a null doc_id are one document to this step, kept only without other members.
    """
    groups = near_duplicates(docs, n_words, max_distance, doc_id, text)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col(doc_id).eqNullSafe(F.col("_kept")), "left_semi")
