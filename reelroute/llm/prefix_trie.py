"""The tree of conversation openings: which conversations share their first turns, and what sharing saves.

A node is a distinct sequence of first turns, known by a 128-bit digest. A count-min sketch of all
digests proves most of them to be one conversation's own; such nodes are told on the spot. Only openings
that may be shared are shuffled and grouped exactly. Sums over subtrees double their reach in every pass,
so their number grows with the logarithm of the longest shared opening.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelroute.llm import count_min
from reelroute.llm.turn_order import PARTITION_BITS, in_order, sha256_in_order
from reelroute.session import stored

#: The digest of turns t1, t2, ... is the polynomial ... + t1 * BASE + t2 modulo a prime, so that the
#: parts of a long conversation can be joined. BASE is any large number.
PRIME, BASE = (1 << 127) - 1, 0x5851F42D4C957F2D14057B7EF767814F
ROOT = bytes(16)
WORD = r"[^ \t\n\v\f\r]+"


def _bytes(digest: int) -> bytes:
    return digest.to_bytes(16, "little")


def _number(digest: bytes) -> int:
    return int.from_bytes(digest, "little")


def _joined(before: bytes, n_turns: int, digest: bytes) -> bytes:
    """The digest of an opening that is followed by n_turns turns with a digest of their own."""
    return _bytes((_number(before) * pow(BASE, n_turns, PRIME) + _number(digest)) % PRIME)


def _openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every turn of one partition with its number, the digests up to it and before it, and its words."""
    names, held, conv_type = ["conv_id", "place", "depth", "opening", "parent", "words", "last"], None, None

    def told(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [()] * len(names)
        kinds = [conv_type, pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    for batch in batches:
        conv_type, rows = batch.schema.field("conv_id").type, []
        words = pc.count_substring_regex(batch["text"], WORD)
        columns = [column.to_pylist() for column in (batch["conv_id"], batch["place"], batch["role"], batch["text"], words)]
        for conv, place, role, text, n_words in zip(*columns, strict=True):
            depth, parent = 1, ROOT
            if held is not None:
                goes_on = held[0] == conv
                rows.append((*held, not goes_on))
                if goes_on:
                    depth, parent = held[2] + 1, held[3]
            turn = xxhash.xxh3_128_intdigest(f"{len(role)}\n{role}{text}".encode())
            held = conv, place, depth, _bytes((_number(parent) * BASE + turn) % PRIME), parent, n_words
        yield told(rows)
    if held is not None:
        yield told([(*held, True)])


def _split_conversations(openings: DataFrame) -> tuple[dict[int, tuple], set[int]]:
    """What came before partitions that begin inside a conversation (its id, turns and digest), and the
    places of turns that end a partition but no conversation.

    One row per partition reaches the driver.
    """
    part = F.shiftright("place", PARTITION_BITS).alias("part")
    end = F.max_by(F.struct("place", "conv_id", "depth", "opening"), "place")
    before, unfinished, last = {}, set(), None
    for part, first, end in sorted(openings.groupBy(part).agg(F.min_by("conv_id", "place"), end).collect()):
        place, conv, depth, opening = end
        if last is not None and last[1] == first:
            unfinished.add(last[0])
            before[part] = last[1:]
            if conv == first:
                depth, opening = depth + last[2], _joined(last[3], depth, opening)
        last = place, conv, depth, bytes(opening)
    return before, unfinished


def _whole_openings(openings: DataFrame) -> DataFrame:
    """The openings, counted from the first turn also where a conversation began in an earlier partition."""
    before, unfinished = _split_conversations(openings)
    if not before:
        return openings

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                conv, turns, digest = before.get(row["place"] >> PARTITION_BITS, (None, 0, ROOT))
                if turns and row["conv_id"] == conv:
                    row["opening"] = _joined(digest, row["depth"], row["opening"])
                    row["parent"] = _joined(digest, row["depth"] - 1, row["parent"])
                    row["depth"] += turns
                row["last"] &= row["place"] not in unfinished
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return stored(openings.mapInArrow(joined, openings.schema), "whole_openings")


def _screened(openings: DataFrame) -> DataFrame:
    """The openings with ``alone`` and ``parent_alone``: whether they certainly belong to one conversation."""
    sketch = openings.sparkSession.sparkContext.broadcast(
        count_min.count(openings.select("opening"), count_min.cells_for(openings.count()))
    )

    def alone(digest: Column) -> Column:
        @F.arrow_udf("boolean")
        def once(digests: pa.Array) -> pa.Array:
            return pa.array(count_min.seen_once(sketch.value, count_min.digests(digests)))

        return once(digest)

    return openings.withColumns({"alone": alone(F.col("opening")), "parent_alone": alone(F.col("parent")) & (F.col("depth") > 1)})


def _subtree_sums(nodes: DataFrame, *sums: str) -> DataFrame:
    """(node, sums) over each node and everything below it, from rows (node, up, sums).

    In each pass a node adds what the nodes at its reach have summed up, which doubles the reach.
    """
    tree = nodes.select("node", "up", *sums)
    while not tree.where("up is not null").isEmpty():
        below = tree.where("up is not null").groupBy(F.col("up").alias("_node")).agg(*(F.sum(name).alias(f"_{name}") for name in sums))
        further = tree.select(F.col("node").alias("_up"), F.col("up").alias("_further"))
        reached = tree.join(below, F.col("node") == F.col("_node"), "left").join(further, F.col("up") == F.col("_up"), "left")
        added = [(F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in sums]
        tree = stored(reached.select("node", F.col("_further").alias("up"), *added), "subtree_sums")
    return tree.select("node", *sums)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one at depth 0 on.

    ``turns`` has the columns conv_id, turn, role and text; turns are taken in the order of turn (nulls
    first), role and text, and null roles and texts are empty. ``conversations`` lists the ids of all
    conversations where some have no turns. Turns without a conv_id are one conversation.

    A node is named by ``conv_id``, the smallest of the ``n_convs`` conversations that begin with it, and
    by its ``depth``. ``saved_tokens`` is the number of words that need no second reading if conversations
    share what they have in common, over the node and all below it; ``n_leaves`` counts the nodes without
    ``n_children`` there. ``ends_sha256`` is the digest of the ids of conversations that end with the node,
    in ascending order with commas between them. No conversations give no rows.
    """
    own = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    ids = stored((turns if conversations is None else conversations).select("conv_id").distinct(), "conversation_ids")
    conv = ids.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv}, place long, depth long, opening binary, parent binary, words long, last boolean"
    listed = stored(in_order(own).select("conv_id", "place", "role", "text").mapInArrow(_openings, schema), "openings")
    openings = stored(_screened(_whole_openings(listed)), "screened_openings")

    maybe = openings.where("not alone")
    root = F.lit(ROOT)
    grouped = maybe.groupBy("opening").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("parent_alone").alias("parent_alone"), F.count("*").alias("n_convs"), F.first("words").alias("words"),
    )
    top = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        root.alias("opening"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"),
        F.lit(False).alias("parent_alone"), "n_convs", F.lit(0).cast("long").alias("words"),
    )
    shared = stored(grouped.unionByName(top), "shared_openings")

    heads = openings.where("alone and not parent_alone")
    edges = shared.where("parent is not null and not parent_alone").select("parent", F.lit(0).alias("tail")).union(heads.select("parent", F.lit(1)))
    children = edges.groupBy(F.col("parent").alias("_parent")).agg(F.count("*").alias("children"), F.sum("tail").alias("tails"))
    nodes = shared.join(children, F.col("opening") == F.col("_parent"), "left").drop("_parent").withColumns(
        {"n_children": F.coalesce("children", F.lit(0)), "tails": F.coalesce("tails", F.lit(0))}
    )
    leaf = F.col("tails") + (F.col("n_children") == 0).cast("long")
    up = F.when(~F.col("parent_alone"), F.col("parent"))
    saved = (F.col("n_convs") - 1) * F.col("words")
    based = stored(nodes.withColumns({"node": F.col("opening"), "up": up, "n_leaves": leaf, "saved_tokens": saved}), "shared_nodes")
    sums = _subtree_sums(based, "n_leaves", "saved_tokens")

    ends = maybe.where("last").select("opening", "conv_id")
    turnless = ids.join(openings.where("depth = 1").select(F.col("conv_id").alias("_conv")), F.col("conv_id").eqNullSafe(F.col("_conv")), "left_anti")
    ends = ends.unionByName(turnless.select(root.alias("opening"), "conv_id"))
    in_line = ends.repartition("opening").sortWithinPartitions("opening", "conv_id")
    ended = sha256_in_order(in_line, "opening", F.col("conv_id").cast("string"), ",").withColumnRenamed("opening", "_ended")

    names = shared.select(F.col("opening").alias("_parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    summed = based.drop("n_leaves", "saved_tokens", "node").join(sums, F.col("opening") == F.col("node"))
    told = summed.join(ended, F.col("opening") == F.col("_ended"), "left").join(names, F.col("parent") == F.col("_parent"), "left")
    several = told.withColumns({
        "parent_conv_id": F.when(F.col("parent_alone"), F.col("conv_id")).otherwise(F.col("parent_conv_id")),
        "ends_sha256": F.coalesce("digest", nothing),
    }).select(*columns)

    one = {
        "n_convs": F.lit(1).cast("long"), "n_children": (~F.col("last")).cast("long"), "n_leaves": F.lit(1).cast("long"),
        "saved_tokens": F.lit(0).cast("long"),
        "ends_sha256": F.when(F.col("last"), F.sha2(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).cast("binary"), 256)).otherwise(nothing),
    }
    begun = heads.join(names, F.col("parent") == F.col("_parent"), "left").withColumns(one).select(*columns)
    going_on = openings.where("alone and parent_alone").withColumns({**one, "parent_conv_id": F.col("conv_id")}).select(*columns)
    return several.unionByName(begun).unionByName(going_on)
