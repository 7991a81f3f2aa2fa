"""SentencePiece BPE encoding by a table of distinct marked words, and decoding.

Sentencepiece marks every space and merges pieces inside the marked text. Where no piece of the model
holds a mark behind another character, nothing can be merged across the place before a mark. So a text
is cut there, every distinct marked word is segmented once by the library, and the ids are put
together again by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelroute.llm.texts import gathered, slices

MARK = "▁"
#: Marked words that a task keeps before it starts its table anew.
TABLE_WORDS = 500_000
#: Appended to a model: its normalisation adds no mark before a text. Later fields override earlier ones.
_NO_FIRST_MARK = bytes([3 << 3 | 2, 2, 3 << 3, 0])


class WordTable:
    """The ids of every marked word seen so far, end to end, with their lengths."""

    def __init__(self, words: sentencepiece.SentencePieceProcessor):
        self.words = words
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def places(self, words: list[str]) -> np.ndarray:
        """Where each word stands in the table; new ones are segmented first."""
        if len(self.place) > TABLE_WORDS:
            self.clear()
        if new := [word for word in words if word not in self.place]:
            found = self.words.encode(new, num_threads=1)
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
            self.lengths = np.append(self.lengths, np.fromiter(map(len, found), np.int64, len(found)))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32))
        return np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))


@dataclass(frozen=True)
class PieceModel:
    """A model as it is, its table of words if its pieces don't cross marks, its end id, and the bytes behind each id."""

    whole: sentencepiece.SentencePieceProcessor
    table: WordTable | None
    end: int
    content: np.ndarray
    lengths: np.ndarray


def _bytes_behind(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    if model.is_control(i) or model.is_unknown(i):
        return b""
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(MARK, " ").encode()


@lru_cache(maxsize=2)
def piece_model(content: bytes) -> PieceModel:
    """The model behind the bytes of its file."""
    whole = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = range(whole.get_piece_size())
    marked_inside = any(MARK in whole.id_to_piece(i).lstrip(MARK) for i in pieces)
    as_it_is = whole.normalize(" A\tB  ") == f"{MARK * 2}A\tB{MARK * 2}"
    words = sentencepiece.SentencePieceProcessor(model_proto=content + _NO_FIRST_MARK)
    separable = as_it_is and not marked_inside and any(map(whole.is_byte, pieces))
    behind = [_bytes_behind(whole, i) for i in pieces]
    lengths = np.fromiter(map(len, behind), np.int64, len(behind))
    return PieceModel(whole, WordTable(words) if separable else None, whole.eos_id(), np.frombuffer(b"".join(behind), np.uint8), lengths)


def marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The marked words of all texts in one array, and the number of words of each text.

    A word begins with its spaces, of which one stands before the first word; an empty text has none.
    """
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", pc.replace_substring(texts, MARK, " "), " "))
    lengths = pc.binary_length(spaced).to_numpy(zero_copy_only=False).astype(np.int64)
    content = np.frombuffer(b"".join(spaced.cast(pa.binary()).to_pylist()), np.uint8)
    ends = np.cumsum(lengths)
    space = content == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[(ends - lengths)[lengths > 0]] = True
    places = np.append(np.flatnonzero(begins), len(content))
    counts = np.diff(np.searchsorted(places[:-1], np.append(0, ends)))
    offsets = pa.py_buffer(places.astype(np.int32) if len(content) else np.zeros(1, np.int32))
    return pa.StringArray.from_buffers(len(places) - 1, offsets, pa.py_buffer(content)), counts


def encode_texts(texts: pa.Array, model: PieceModel) -> pa.Array:
    """The list of ids of each text and the end id."""
    if model.table is None:
        found = model.whole.encode(texts.to_pylist(), add_eos=True, num_threads=1) if len(texts) else []
        return pa.array(found, pa.list_(pa.int32()))
    found, counts = marked_words(texts)
    coded = found.dictionary_encode()
    places = model.table.places(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy(zero_copy_only=False)]
    words, taken = gathered(model.table.ids, model.table.lengths, places)
    ends = np.append(0, np.cumsum(taken))[np.append(0, np.cumsum(counts))]
    ids = np.insert(words, ends[1:], model.end)
    return pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends)), pa.int32()), pa.array(ids, pa.int32()))


def decode_ids(ids: pa.Array, model: PieceModel) -> pa.Array:
    """The text behind each list of ids, as the library decodes it.

    The bytes of all pieces are put together, without the space that encoding puts before a text. Only
    if they are no valid text does the library decode them, which has rules for broken characters.
    """
    numbers, n_ids = ids.flatten().to_numpy(), pc.list_value_length(ids).to_numpy(zero_copy_only=False)
    content, taken = gathered(model.content, model.lengths, numbers.astype(np.int64))
    ends = np.append(0, np.cumsum(taken))[np.append(0, np.cumsum(n_ids))].astype(np.int32)
    joined = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(content)])
    try:
        if model.table is None:
            raise ValueError("the model changes texts")
        return pc.replace_substring_regex(joined.cast(pa.string()), r"\A ", "")
    except ValueError:
        return pa.array([model.whole.decode(each) for each in ids.to_pylist()], pa.string())


def encode_and_decode(text: Column, model_file: bytes) -> Column:
    """Ids of a whole text with the end id, and the text decoded from them."""

    def of(part: pa.Array, model: PieceModel) -> pa.Array:
        ids = encode_texts(part, model)
        return pa.StructArray.from_arrays([ids, decode_ids(ids, model)], names=["token_ids", "decoded"])

    @F.arrow_udf("token_ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = piece_model(model_file)
        for texts in batches:
            done = [of(part, model) for part in slices(pc.fill_null(texts, ""))]
            yield pa.concat_arrays(done) if done else of(texts, model)

    return both.asNondeterministic()(text)


def with_piece_ids(docs: DataFrame, model_file: bytes, text: str = "text") -> DataFrame:
    """The documents with token_ids, the ids of the whole text and an end id, and decoded, the text behind them.

    A null text counts as empty and has the end id alone. Repeated rows stay, and columns of these names
    that docs already has are replaced. A model whose pieces cross marks, or that changes texts before it
    segments them, is applied to whole texts.
    """
    coded = docs.withColumn("_coded", encode_and_decode(F.col(text), model_file))
    return coded.withColumns({name: F.col("_coded")[name] for name in ("token_ids", "decoded")}).drop("_coded")
