"""Token counts of whole texts by merging byte pairs in numpy arrays.

All distinct pretokens of a batch lie end to end in one array of symbols. Each pass finds the
lowest-ranked neighbouring pair of every pretoken and merges all these pairs at once; pretokens
without a pair left drop out. The symbols that survive are the tokens. A very long pretoken would keep
the passes going over all its symbols, so it is merged pair by pair, by a queue of ranks and positions.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelroute.llm.pretokens import pretokens
from reelroute.llm.texts import flat, owners, sliced, summed

_NONE = np.iinfo(np.int64).max
#: Bytes beyond which a pretoken is merged pair by pair.
LONG = 1000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary files of byte-level BPE."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


@dataclass(frozen=True)
class MergeTable:
    """Merges by pair of symbols: sorted pair keys, with the rank and the merged symbol of each."""

    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    of_byte: np.ndarray
    by_pair: dict[int, tuple[int, int]]
    width: int
    special: tuple[str, ...]


@lru_cache(maxsize=4)
def merge_table(tokenizer: str) -> MergeTable:
    """The merges of a byte-level BPE tokenizer, given the JSON text of its file."""
    content = json.loads(tokenizer)
    vocab = content["model"]["vocab"]
    pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in content["model"]["merges"]]
    width = len(vocab) + len(content["added_tokens"])
    keys = np.array([vocab[a] * width + vocab[b] for a, b in pairs], np.int64)
    order = np.argsort(keys)
    merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
    special = tuple(token["content"] for token in content["added_tokens"])
    of_byte = np.array([vocab[letter] for letter in byte_letters()], np.int64)
    by_pair = dict(zip(keys.tolist(), enumerate(merged.tolist()), strict=True))
    return MergeTable(keys[order], order, merged[order], of_byte, by_pair, width, special)


def long_merged_length(symbols: list[int], table: MergeTable) -> int:
    """How many symbols are left once no pair can be merged; a merge touches only the pairs beside it."""
    n, width, by_pair = len(symbols), table.width, table.by_pair
    behind, before, left = list(range(1, n + 1)), list(range(-1, n - 1)), n
    pairs = (by_pair.get(a * width + b) for a, b in zip(symbols, symbols[1:]))
    waiting = [pair[0] * n + at for at, pair in enumerate(pairs) if pair]
    heapify(waiting)
    while waiting:
        rank, at = divmod(heappop(waiting), n)
        other = behind[at]
        pair = by_pair.get(symbols[at] * width + symbols[other]) if symbols[at] >= 0 and other < n else None
        if pair is None or pair[0] != rank:
            continue  # one of the two has been merged since
        symbols[at], symbols[other] = pair[1], -1
        behind[at] = further = behind[other]
        left -= 1
        if further < n:
            before[further] = at
            if new := by_pair.get(pair[1] * width + symbols[further]):
                heappush(waiting, new[0] * n + at)
        if before[at] >= 0 and (new := by_pair.get(symbols[before[at]] * width + pair[1])):
            heappush(waiting, new[0] * n + before[at])
    return left


def merged_lengths(pieces: pa.Array, table: MergeTable) -> np.ndarray:
    """How many symbols are left of each piece once no pair can be merged."""
    sizes = pc.binary_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
    long = np.flatnonzero(sizes > LONG)
    if len(long):
        counts = np.zeros(len(pieces), np.int64)
        short = sizes <= LONG
        counts[short] = merged_lengths(pieces.filter(pa.array(short)), table)
        for at in long.tolist():
            counts[at] = long_merged_length(table.of_byte[np.frombuffer(pieces[at].as_py().encode(), np.uint8)].tolist(), table)
        return counts
    raw = np.frombuffer(b"".join(pieces.cast(pa.binary()).to_pylist()), np.uint8)
    symbols, piece = table.of_byte[raw], owners(sizes)
    counts = sizes.copy()
    while len(symbols) > 1:
        keys = symbols[:-1] * table.width + symbols[1:]
        at = np.minimum(np.searchsorted(table.keys, keys), len(table.keys) - 1)
        known = (table.keys[at] == keys) & (piece[:-1] == piece[1:])
        ranks = np.append(np.where(known, table.ranks[at], _NONE), _NONE)
        begins = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
        lengths = np.diff(np.append(begins, len(piece)))
        lowest = np.repeat(np.minimum.reduceat(ranks, begins), lengths)
        merge = _apart((ranks == lowest) & (ranks != _NONE))
        symbols[merge] = table.merged[at[merge[:-1]]]
        stays = lowest != _NONE
        stays[1:] &= ~merge[:-1]
        counts -= np.bincount(piece[merge], minlength=len(counts))
        symbols, piece = symbols[stays], piece[stays]
    return counts


def _apart(marks: np.ndarray) -> np.ndarray:
    """Every second mark of each run of marks, from its first on: pairs that overlap merge from the left."""
    places = np.flatnonzero(marks)
    run = np.cumsum(np.append(True, np.diff(places) > 1)[: len(places)])
    first = np.flatnonzero(np.append(True, np.diff(run) > 0)[: len(places)])
    nth = np.arange(len(places)) - first[run - 1] if len(places) else places
    kept = np.zeros(len(marks), bool)
    kept[places[nth % 2 == 0]] = True
    return kept


def count_tokens(texts: pa.Array, table: MergeTable) -> np.ndarray:
    """Tokens of each text; a special token's own string inside a text counts as that one token."""
    segments, n_special, lengths = texts, np.zeros(len(texts), np.int64), [np.ones(len(texts), np.int64)]
    for token in table.special:
        segments, parts = flat(pc.split_pattern(segments, token))
        n_special += summed(parts - 1, _outer(lengths), len(texts))
        lengths.append(parts)
    known, order, n_pretokens = pretokens(segments)
    tokens = merged_lengths(known, table)[order]
    per_segment = summed(tokens, owners(n_pretokens), len(segments))
    return n_special + summed(per_segment, _outer(lengths), len(texts))


def _outer(levels: list[np.ndarray]) -> np.ndarray:
    """The text that each segment comes from, after several splits one inside the other."""
    owner = owners(levels[-1])
    for lengths in reversed(levels[:-1]):
        owner = owners(lengths)[owner]
    return owner


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of tokens of a text column under a byte-level BPE tokenizer (the JSON text of its file).

    The whole text counts, without begin or end tokens; a null or empty text has no tokens.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = merge_table(tokenizer)
        for texts in batches:
            yield sliced(lambda part: pa.array(count_tokens(part, table)), texts)

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer: str, limit: int, text: str = "text") -> DataFrame:
    """The documents with n_bytes (UTF-8), n_tokens and over_limit (more tokens than the limit).

    Columns of these names that docs already has are replaced; repeated rows stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": token_count(whole, tokenizer)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
