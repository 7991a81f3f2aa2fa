"""Turns of conversations in order, without bringing a conversation to one task, and digests of ordered rows."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a place that number the rows of one partition; the others number the partition.
PARTITION_BITS = 33


def in_order(turns: DataFrame) -> DataFrame:
    """The turns with ``place``, a number that grows with conv_id, turn (nulls first), role and text.

    Partitions take neighbouring ranges, so a conversation of any length spreads over several. Equal
    rows are told apart by a number, so that a long run of them spreads too. Places have gaps, and are
    fixed once the rows have been written.
    """
    keys = ["conv_id", "turn", "role", "text"]
    numbered = turns.withColumn("_copy", F.monotonically_increasing_id())
    dealt = numbered.repartitionByRange(*keys, "_copy").sortWithinPartitions(*keys, "_copy")
    return dealt.drop("_copy").withColumn("place", F.monotonically_increasing_id())


def sha256_in_order(rows: DataFrame, key: str, content: Column, separator: str) -> DataFrame:
    """(key, digest): the SHA-256 of each key's contents with the separator between them.

    Rows of one key must lie side by side in one partition, in their order. They pass by in batches, so
    a key may have any number of rows.
    """
    between = separator.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_type, own, digest = None, None, None

        def told(keys: list, found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(found, pa.string())], names=[key, "digest"])

        for batch in batches:
            key_type, keys, found = batch.schema.field(0).type, [], []
            for each, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                if digest is None or each != own:
                    if digest is not None:
                        keys.append(own)
                        found.append(digest.hexdigest())
                    own, digest = each, sha256(text)
                else:
                    digest.update(between)
                    digest.update(text)
            yield told(keys, found)
        if digest is not None:
            yield told([own], [digest.hexdigest()])

    told = rows.select(key, F.coalesce(content, F.lit("")).cast("binary").alias("content"))
    return told.mapInArrow(digests, f"`{key}` {rows.schema[key].dataType.simpleString()}, digest string")
