"""Repair of damaged conversations with the fewest edits, by a Viterbi search that runs in parallel.

A sound conversation has at most one system turn and then pairs of a user and an assistant turn. The
search keeps the least cost of repairing what follows for every state that the turns before may have
led to. Long conversations are cut into chunks that are searched at once, each from a guess of the costs
behind it. What matters of these costs is how they differ between the states, so a chunk is searched
again only where its guess was off by more than a constant, and only up to the turn from which the
costs differ from the earlier ones by a constant. The constants add up to the whole cost, and the
costs lead the way to the first of the cheapest edits in alphabetical order.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelroute.llm.texts import SPACES
from reelroute.llm.turn_order import in_order, sha256_in_order
from reelroute.session import stored

#: Costs of the edits: a turn is deleted, gets another role, or is put in; an unfinished turn that stays costs more.
DELETE, REROLE, INSERT, UNFINISHED = 4, 3, 3, 3
#: A chunk has up to 2 ** CHUNK_BITS turns. A conversation longer than that is searched in parallel.
CHUNK_BITS = 14

#: States: nothing yet, or the role of the last turn. NEXT has the role that an edit gives the next turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
#: Kinds of turns in a mark (kind * 4 + fault), by the first letter of the role; all others are 0.
KINDS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Pairs of neighbouring kinds that may stand in a conversation.
LEGAL = ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))

#: Letters of edits: keep, delete, change the role to user or assistant, put a user or assistant turn in.
KEEP, DROP, TO_ROLE, PUT_IN = "K", "D", {USER: "U", ASSISTANT: "A"}, {USER: "u", ASSISTANT: "a"}
#: The same as reported, without the role.
REPORTED = ("UAua", "RRII")
ROLE_OF = {"U": "user", "A": "assistant", "u": "user", "a": "assistant"}
#: The edits that end with one of the turns there are; insertions behind the last turn belong to it.
ONE_TURN = re.compile(r"[ua]*[KDUA](?:[ua]+$)?")

Costs = tuple[int, int, int, int]


def _with_insertions(costs: list[float]) -> list[float]:
    """The costs if turns may be put in first; two of them lead back to the same state."""
    one = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return [min(cost, INSERT + one[NEXT[state]]) for state, cost in enumerate(one)]


#: Costs behind the last turn: nothing is missing at the start or after an assistant turn.
END: Costs = tuple(map(int, _with_insertions([0, 99, 99, 0])))


def _keeps(state: int, kind: int) -> bool:
    return (state, kind) in LEGAL or state == START and kind in (SYSTEM, USER)


@lru_cache(maxsize=None)
def before_turn(after: Costs, mark: int) -> tuple[Costs, int]:
    """The costs before a turn from those behind it: their differences, and what they have in common."""
    kind, fault = divmod(mark, 4)
    if fault in (BLANK, DUPLICATE):
        return after, DELETE
    more = UNFINISHED if fault == TRUNCATED else 0
    costs = [min(DELETE + after[state], REROLE + more + after[NEXT[state]]) for state in range(4)]
    costs = _with_insertions([min(cost, more + after[kind]) if _keeps(state, kind) else cost for state, cost in enumerate(costs)])
    least = min(costs)
    return tuple(cost - least for cost in costs), least


@lru_cache(maxsize=None)
def first_edits(after: Costs, mark: int, state: int) -> tuple[str, int]:
    """The first of the cheapest edits that lead past a turn, and the state behind it."""
    kind, fault = divmod(mark, 4)
    costs, least = before_turn(after, mark)
    left = costs[state] + least
    if DELETE + after[state] == left:
        return DROP, state
    more = UNFINISHED if fault == TRUNCATED else 0
    if INSERT + costs[NEXT[state]] + least == left:
        letters, end = first_edits(after, mark, NEXT[state])
        return PUT_IN[NEXT[state]] + letters, end
    if _keeps(state, kind) and more + after[kind] == left:
        return KEEP, kind
    return TO_ROLE[NEXT[state]], NEXT[state]


def costs_behind(marks: bytes, after: Costs) -> list[Costs]:
    """The differences of the costs behind every turn of a chunk, given those behind the chunk."""
    behind = [after] * len(marks)
    for i in range(len(marks) - 1, 0, -1):
        behind[i - 1] = before_turn(behind[i], marks[i])[0]
    return behind


def search(marks: bytes, after: Costs) -> Costs:
    """The costs before a chunk, given those behind it."""
    total = 0
    for mark in reversed(marks):
        after, least = before_turn(after, mark)
        total += least
    return tuple(cost + total for cost in after)


def search_again(marks: bytes, old_after: Costs, old_before: Costs, after: Costs) -> Costs:
    """The costs before a chunk, given others behind it than last time.

    As soon as they differ from last time's by a constant, so do all that are left.
    """
    old, old_total, total = old_after, 0, 0
    for mark in reversed(marks):
        if after == old:
            return tuple(cost + total - old_total for cost in old_before)
        (after, least), (old, old_least) = before_turn(after, mark), before_turn(old, mark)
        total, old_total = total + least, old_total + old_least
    return tuple(cost + total for cost in after)


def edits(marks: bytes, after: Costs, state: int, last: bool) -> tuple[str, int]:
    """The edits of a chunk that is entered in a state, and the state behind it."""
    letters = []
    for mark, behind in zip(marks, costs_behind(marks, after), strict=True):
        own, state = first_edits(behind, mark, state)
        letters.append(own)
    while last and state in (SYSTEM, USER):
        state = NEXT[state]
        letters.append(PUT_IN[state])
    return "".join(letters), state


# ---------------------------------------------------------------- chunks on Spark


def _marked(turns: DataFrame) -> DataFrame:
    """(conv_id, place, mark) of every turn that was put in order."""
    letter = F.substring("role", 1, 1)
    kind = F.coalesce(*(F.when(letter == name, code) for name, code in KINDS.items()), F.lit(0))
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    text = F.unhex(F.sha2(F.concat_ws("\n", F.length("role").cast("string"), "role", "text"), 256))
    own = turns.select("conv_id", "place", kind.alias("kind"), fault.alias("fault"), text.alias("said"))
    # only the first turn that says something is looked up by its place, so no frequent text fills a task
    first = own.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    judged = own.join(first, "place", "left")
    fault = F.when(F.col("first").isNull() & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    return judged.select("conv_id", "place", (F.col("kind") * 4 + fault).cast("tinyint").alias("mark"))


def _same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def _chunks(turns: DataFrame, chunk_bits: int) -> DataFrame:
    """The marks of each conversation in chunks, with the number of the next chunk and the mark before this one."""
    chunk = F.shiftright("place", chunk_bits).alias("chunk")
    listed = F.array_sort(F.collect_list(F.struct("place", "mark")))
    chunks = stored(_marked(turns).groupBy("conv_id", chunk).agg(listed["mark"].alias("marks")), "turn_chunks")
    order = Window.partitionBy("conv_id").orderBy("chunk")
    ends = chunks.select("conv_id", "chunk", F.element_at("marks", -1).alias("end"))
    links = ends.select(
        F.col("conv_id").alias("_conv"), F.col("chunk").alias("_chunk"),
        F.lead("chunk").over(order).alias("next"), F.lag("end").over(order).alias("mark_before"),
    ).where("next is not null or mark_before is not null")
    return chunks.join(links, _same(F.col("conv_id"), F.col("_conv")) & (F.col("chunk") == F.col("_chunk")), "left").drop("_conv", "_chunk")


def _per_chunk(function: Callable[..., Sequence[int]], *columns: str) -> Column:
    """Four numbers for each chunk from its marks and further columns of costs."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def numbers(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            told = zip(*(column.to_pylist() for column in batch), strict=True)
            yield pa.array([function(bytes(marks), *map(tuple, costs)) for marks, *costs in told], pa.list_(pa.int32()))

    return numbers("marks", *columns)


def _fitted(chunks: DataFrame) -> DataFrame:
    """The chunks with the costs behind and before them, searched again until no guess was off.

    Costs behind a chunk are given as differences from the least.
    """
    guessed = chunks.withColumn("after", F.array(*map(F.lit, END)))
    chunks = stored(guessed.withColumn("before", _per_chunk(search, "after")), "searched_chunks")
    alone = chunks.where("next is null and mark_before is null")
    linked = chunks.where("next is not null or mark_before is not null")
    changes = not linked.isEmpty()
    while changes:
        least = F.array_min("before")
        ahead = linked.select(
            F.col("conv_id").alias("_conv"), F.col("chunk").alias("_chunk"), F.transform("before", lambda cost: cost - least).alias("_ahead")
        )
        told = linked.join(ahead, _same(F.col("conv_id"), F.col("_conv")) & (F.col("next") == F.col("_chunk")), "left")
        wrong = F.coalesce(F.col("_ahead") != F.col("after"), F.lit(False))
        again = told.where(wrong).withColumns({"before": _per_chunk(search_again, "after", "before", "_ahead"), "after": F.col("_ahead")})
        kept = told.where(~wrong)
        both = again.withColumn("changed", F.lit(True)).unionByName(kept.withColumn("changed", F.lit(False)))
        linked = stored(both.drop("_conv", "_chunk", "_ahead"), "searched_chunks")
        changes = not linked.where("changed").isEmpty()
        linked = linked.drop("changed")
    return alone.unionByName(linked)


def _entered(chunks: DataFrame) -> DataFrame:
    """The chunks with the state in which each is entered; a conversation's chunks are followed by their exits alone."""

    def exits(marks: bytes, after: Costs) -> list[int]:
        return [edits(marks, after, state, False)[1] for state in range(4)]

    def follow(own: pd.DataFrame) -> pd.DataFrame:
        own, state, entries = own.sort_values("_chunk"), START, []
        for leads_to in own["exits"]:
            entries.append(state)
            state = leads_to[state]
        return own.assign(entry=entries)[["_conv", "_chunk", "entry"]]

    linked = chunks.where("next is not null or mark_before is not null")
    led = linked.select(F.col("conv_id").alias("_conv"), F.col("chunk").alias("_chunk"), _per_chunk(exits, "after").alias("exits"))
    conv = chunks.schema["conv_id"].dataType.simpleString()
    entries = led.groupBy("_conv").applyInPandas(follow, f"_conv {conv}, _chunk long, entry int")
    joined = chunks.join(entries, _same(F.col("conv_id"), F.col("_conv")) & (F.col("chunk") == F.col("_chunk")), "left")
    return joined.drop("_conv", "_chunk").withColumn("entry", F.coalesce("entry", F.lit(START)))


FAULTS = ("blank", "duplicate", "truncated", "illegal")


def _judged(marks: pa.Array, mark_before: pa.Array, after: pa.Array, entry: pa.Array, last: pa.Array) -> pa.Array:
    rows = []
    legal = np.zeros((4, 4), bool)
    legal[tuple(zip(*LEGAL))] = True
    columns = (column.to_pylist() for column in (marks, mark_before, after, entry, last))
    for own, before, costs, state, at_end in zip(*columns, strict=True):
        found = np.array(own if before is None else [before, *own], np.int64)
        kinds, faults = found // 4, np.array(own) % 4
        illegal = int((~legal[kinds[:-1], kinds[1:]]).sum())
        letters, _ = edits(bytes(own), tuple(costs), state, at_end)
        rows.append((*(int((faults == fault).sum()) for fault in (BLANK, DUPLICATE, TRUNCATED)), illegal, letters))
    columns = list(zip(*rows)) if rows else [()] * 5
    kinds = [pa.int64()] * 4 + [pa.string()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[*FAULTS, "letters"])


def find_edits(ordered: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """(conv_id, chunk, FAULTS, letters, cost) of every chunk of the ordered turns."""
    judge = F.arrow_udf(_judged, f"{', '.join(f'{name} long' for name in FAULTS)}, letters string").asNondeterministic()
    chunks = _entered(_fitted(_chunks(ordered, chunk_bits)))
    judged = chunks.withColumn("_found", judge("marks", "mark_before", "after", "entry", F.col("next").isNull()))
    cost = F.when(F.col("mark_before").isNull(), F.col("before")[START]).otherwise(F.array_min("before")).cast("long")
    return stored(judged.select("conv_id", "chunk", "_found.*", cost.alias("cost")), "turn_edits")


def _edited(ordered: DataFrame, found: DataFrame, chunk_bits: int, *together: str) -> DataFrame:
    """The repaired turns in order, those with the same values of ``together`` side by side in one partition."""
    none = F.lit(None)
    opening = found.select("conv_id", "chunk", none.cast("long").alias("place"), "letters", none.cast("string").alias("role"), none.cast("string").alias("text"))
    turns = ordered.select("conv_id", F.shiftright("place", chunk_bits).alias("chunk"), "place", none.cast("string").alias("letters"), "role", "text")
    lined_up = opening.unionByName(turns).repartition(*together).sortWithinPartitions("conv_id", "chunk", "place")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps: Iterator[str] = iter(())
        for batch in batches:
            rows: list[tuple] = []
            for conv, chunk, place, letters, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if letters is not None:
                    steps = iter(ONE_TURN.findall(letters))
                    continue
                for nth, letter in enumerate(next(steps)):
                    if letter != DROP:
                        rows.append((conv, place, nth, ROLE_OF.get(letter, role), "" if letter in "ua" else text))
            columns = list(zip(*rows)) if rows else [()] * 5
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int32(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["conv_id", "place", "nth", "role", "text"])

    conv = ordered.schema["conv_id"].dataType.simpleString()
    return lined_up.mapInArrow(edit, f"conv_id {conv}, place long, nth int, role string, text string")


def _ordered(turns: DataFrame) -> DataFrame:
    own = turns.select("conv_id", "turn", *(F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")))
    return stored(in_order(own), "turns_in_order")


def repaired_turns(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """The turns (conv_id, place, nth, role, text) of all conversations after the cheapest edits.

    They stand in the order of place and nth. Long conversations spread over several tasks.
    """
    ordered = _ordered(turns)
    return _edited(ordered, find_edits(ordered, chunk_bits), chunk_bits, "conv_id", "chunk")


def repair_report(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """One row per conversation: gaps, FAULTS, cost, audit and repaired_sha256.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored. Turns are taken in the
    order of turn (nulls first), role and text; a null role or text counts as one space. Each has at
    most one fault: it is blank, repeats an earlier one, or doesn't end with a full stop, exclamation or
    question mark. ``illegal`` counts neighbours whose roles may not follow each other, ``gaps`` the
    numbers missing between the first and the last turn. ``audit`` has a letter for each edit: K kept,
    D deleted, R with another role, I put in. repaired_sha256 covers ``role:text`` of the repaired turns,
    with line feeds between them. Conversations without an id are one; an empty table gives no rows.
    """
    ordered = _ordered(turns)
    found = find_edits(ordered, chunk_bits)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = ordered.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    audit = F.array_join(F.array_sort(F.collect_list(F.struct("chunk", "letters")))["letters"], "")
    summed = [F.sum(name).alias(name) for name in (*FAULTS, "cost")]
    told = found.groupBy(F.col("conv_id").alias("_told")).agg(*summed, F.translate(audit, *REPORTED).alias("audit"))
    repaired = _edited(ordered, found, chunk_bits, "conv_id")
    digests = sha256_in_order(repaired, "conv_id", F.concat_ws(":", "role", "text"), "\n").withColumnRenamed("conv_id", "_repaired")
    joined = gaps.join(told, _same(F.col("conv_id"), F.col("_told"))).join(digests, _same(F.col("conv_id"), F.col("_repaired")), "left")
    digest = F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return joined.select("conv_id", "gaps", *FAULTS, "cost", "audit", digest)
