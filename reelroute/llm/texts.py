"""Arrow helpers shared by the text operators: words, owners of flattened values, repeats."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"


def filled(texts: pa.Array) -> pa.Array:
    """The texts with an empty one in place of each null."""
    return pc.fill_null(texts, "")


def flat(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The values of all lists in one array, and the number of values of each list."""
    return lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)


def starts(lengths: np.ndarray) -> np.ndarray:
    """Where each of several neighbouring runs begins."""
    return np.cumsum(lengths) - lengths


def owners(lengths: np.ndarray) -> np.ndarray:
    """For each value of the flattened lists, the index of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and the number of words of each text."""
    found, lengths = flat(pc.ascii_split_whitespace(texts))
    real = pc.not_equal(found, "")
    if pc.all(real).as_py() is False:
        lengths = summed(real.to_numpy(zero_copy_only=False), owners(lengths), len(texts))
        found = found.filter(real)
    return found, lengths


def summed(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sum of the values of each of n owners."""
    return np.bincount(owner, weights=values, minlength=n).astype(np.int64)


def codes(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each value, equal for equal values, and the distinct values by number."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


def repeats(ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the values that equal an earlier, and of those that equal a later value of their owner.

    The owners must not decrease: a stable sort by value then leaves equal values of one owner
    side by side.
    """
    order = np.argsort(ids, kind="stable")
    same = (ids[order][1:] == ids[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    earlier, later = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
    earlier[order[1:][same]] = True
    later[order[:-1][same]] = True
    return earlier, later


def gathered(values: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of a ragged array in the order of picks, end to end, and their lengths."""
    taken = lengths[picks]
    shift = np.repeat(starts(lengths)[picks] - starts(taken), taken)
    return values[shift + np.arange(len(shift))], taken


#: Bytes of text that a Python worker takes on at once, so that its arrays stay small whatever the
#: batch size; a single longer text is still taken whole.
SLICE_BYTES = 4 << 20


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The array cut into neighbouring slices of at most SLICE_BYTES, or one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield texts.slice(at, to - at)
        at = to


def sliced(function: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """The function's results over the slices of an array, joined again; nulls count as empty texts."""
    done = [function(part) for part in slices(filled(texts))]
    return pa.concat_arrays(done) if done else function(filled(texts))
