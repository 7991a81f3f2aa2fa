"""Benchmark decontamination: documents that hold a test item, but for a few edits.

An item with k edits still has one of k + 1 pieces unchanged. So all items, without openings that many
of them share, are cut into one piece more than their error budget, an automaton finds exact hits of all pieces in one run over a text, and
only the text around a hit is compared with the item, by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from os.path import commonprefix

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelroute.llm.texts import sliced

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 16
#: Shorter items must be held word for word: with an edit they would be found by chance.
MIN_CHARS = 20
#: Between letters of scripts written without spaces (Thai to Khmer, kana, Han) a word may end anywhere.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD_EDGE = re.compile(f"^|$|(?<=[ {UNSPACED}])|(?=[ {UNSPACED}])")
#: Items beyond which an opening that they share is common.
COMMON = 16
#: Bytes of items that one run over the documents looks for; more items take further runs.
BLOCK_BYTES = 4 << 20

HIT = T.StructType([T.StructField("item", T.LongType()), T.StructField("edits", T.IntegerType())])


def plain(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with one space for whatever stands between letters and digits."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N}]+", " "), " ")


def allowed_edits(item: str) -> int:
    """The item's error budget."""
    return len(item) // CHARS_PER_EDIT if len(item) >= MIN_CHARS else 0


def pieces(item: str, skipped: int = 0) -> list[tuple[int, str]]:
    """What follows the skipped opening, cut into one piece more than the item's error budget, with their places."""
    n = allowed_edits(item) + 1
    edges = [skipped + (len(item) - skipped) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(edges, edges[1:])]


def common_openings(items: list[str]) -> list[int]:
    """How many characters of each item's opening to skip: what it shares with over COMMON others, up to half of it.

    Any separate pieces serve to find an item, and those of a common opening would find all that share it.
    """
    order = sorted(range(len(items)), key=items.__getitem__)
    shared = [len(commonprefix([items[a], items[b]])) for a, b in zip(order, order[COMMON:])]
    skipped = [0] * len(items)
    for place, at in enumerate(order):
        around = shared[max(0, place - COMMON) : place + 1]
        if len(items[at]) >= MIN_CHARS and around:
            skipped[at] = min(max(around), len(items[at]) // 2)
    return skipped


def fewest_edits(item: str, text: str) -> int:
    """The smallest edit distance between the item and any stretch of the text (Myers' bit vectors)."""
    places: dict[str, int] = defaultdict(int)
    for i, letter in enumerate(item):
        places[letter] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best = score
    for letter in text:
        match = places.get(letter, 0)
        diagonal = ((match & up) + up ^ up) | match | down
        more, less = down | ~(diagonal | up) & full, up & diagonal
        score += (more & last > 0) - (less & last > 0)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(diagonal | more) & full, more & diagonal
        best = min(best, score)
    return best


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[int, str], ...]) -> ahocorasick.Automaton:
    """All pieces; the value of one is the list of (index of the item, place behind the piece)."""
    owners = defaultdict(list)
    openings = common_openings([item for _, item in items])
    for index, (_, item) in enumerate(items):
        for place, piece in pieces(item, openings[index]):
            owners[piece].append((index, place + len(piece)))
    automaton = ahocorasick.Automaton()
    for piece, own in owners.items():
        automaton.add_word(piece, own)
    automaton.make_automaton()
    return automaton


def leaks(text: str, items: tuple[tuple[int, str], ...]) -> dict[int, int]:
    """The items that a plain text holds within their error budget, with their fewest edits."""
    begins = defaultdict(set)
    if not items:
        return {}
    for end, own in _automaton(items).iter(text):
        for index, behind in own:
            begins[index].add(end + 1 - behind)
    found = {}
    for index, places in begins.items():
        number, item = items[index]
        if len(item) < MIN_CHARS:
            if any(WORD_EDGE.match(text, at) and WORD_EDGE.match(text, at + len(item)) for at in places):
                found[number] = 0
            continue
        budget = allowed_edits(item)
        for first, last in _stretches(sorted(places), 2 * budget):
            edits = fewest_edits(item, text[max(0, first - budget) : last + len(item) + budget])
            if edits <= min(budget, found.get(number, budget)):
                found[number] = edits
    return found


def _stretches(places: list[int], gap: int) -> Iterator[tuple[int, int]]:
    """The first and last of neighbouring places that are at most gap apart."""
    first = last = places[0]
    for place in places[1:]:
        if place - last > gap:
            yield first, last
            first = place
        last = place
    yield first, last


def _leaked(text: Column, items: tuple[tuple[int, str], ...]) -> Column:
    def of(texts: pa.Array) -> pa.Array:
        found = [[{"item": i, "edits": k} for i, k in sorted(leaks(one, items).items())] for one in plain(texts).to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("item", pa.int64()), ("edits", pa.int32())])))

    @F.arrow_udf(T.ArrayType(HIT))
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield sliced(of, texts)

    return hits(text)


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[tuple[int, str], ...]]:
    """The plain items in blocks of about BLOCK_BYTES, each brought to the driver on its own."""
    own = items.select(F.col(item_id).cast("long").alias("item"), F.coalesce(text, F.lit("")).alias("text"))
    n_blocks = 1 + (own.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for block in range(n_blocks):
        rows = own.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        texts = plain(pa.array([row.text for row in rows], pa.string())).to_pylist()
        yield tuple(sorted({(row.item, one) for row, one in zip(rows, texts, strict=True) if one and row.item is not None}))


def find_leaks(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """The pairs (doc_id, item_id, edits) of documents and the items they hold.

    Both sides are compared in lower case, letters and digits only. An item counts as held if some
    stretch of the document is at most one edit per CHARS_PER_EDIT characters away from it; one
    with under MIN_CHARS characters must stand there unchanged, as whole words. Null texts hold nothing,
    and items without a number, which no pair could name, or without letters and digits are left out.
    Repeated documents are reported once each.
    """
    found = [
        docs.select(F.col(doc_id).alias("doc_id"), F.explode(_leaked(F.col(text), block)).alias("hit"))
        for block in _blocks(items, item_id, text)
    ]
    hits = reduce(DataFrame.unionByName, found)
    return hits.select("doc_id", F.col("hit.item").alias("item_id"), "hit.edits")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no item, numbered or not, in the columns of docs."""
    clean = docs
    for block in _blocks(items.select(F.lit(0).alias("item_id"), text), "item_id", text):
        clean = clean.filter(F.size(_leaked(F.col(text), block)) == 0)
    return clean
