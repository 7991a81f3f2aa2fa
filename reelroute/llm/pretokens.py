"""Splitting texts into the pieces that byte-level BPE encodes one by one.

The split pattern never joins what stands before a space with the space, unless the space lies
inside a longer run of white space. So a text can first be cut before its spaces, and the slow
pattern has to see each distinct cut only once in a batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from reelroute.llm.texts import codes, flat, gathered, owners, starts

#: The published split pattern of the byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: A space that the pattern may leave inside a run of white space, written for Arrow's regular
#: expressions, whose \s covers ASCII only.
_WHITE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_INNER_SPACE = f"{_WHITE} (?:{_WHITE}|$)"

_split = regex.compile(SPLIT_PATTERN).findall


def pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct pretokens of the texts, the number of each one in order, and how many each text has."""
    odd = pc.match_substring_regex(texts, _INNER_SPACE).to_numpy(zero_copy_only=False)
    cuts, n_cuts = flat(pc.split_pattern(texts, " "))
    first = np.zeros(len(cuts), bool)
    first[starts(n_cuts)] = True
    whole = np.repeat(odd, n_cuts)
    cuts = pc.if_else(pa.array(first), cuts, pc.binary_join_element_wise("", cuts, " "))
    if odd.any():
        kept = first | ~whole
        places = (np.cumsum(kept) - 1)[starts(n_cuts)[odd]]
        cuts = pc.replace_with_mask(cuts.filter(pa.array(kept)), _marks(places, kept.sum()), texts.filter(pa.array(odd)))
        n_cuts = np.where(odd, 1, n_cuts)
    ids, distinct = codes(cuts)
    found = [_split(cut) for cut in distinct.to_pylist()]
    parts, known = codes(pa.array([part for each in found for part in each], pa.string()))
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    order, taken = gathered(parts, lengths, ids)
    return known, order, np.bincount(owners(n_cuts), weights=taken, minlength=len(texts)).astype(np.int64)


def _marks(places: np.ndarray, n: int) -> pa.Array:
    marks = np.zeros(n, bool)
    marks[places] = True
    return pa.array(marks)
