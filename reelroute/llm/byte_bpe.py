"""Byte-level BPE encoding and decoding with a sentencepiece model made from a file of ranks.

A ranks file lists byte strings by the order of their merges. Each byte becomes one printable
letter, each byte string a piece scored by its negative rank, and sentencepiece then merges the
pieces of every pretoken in the order of the ranks. Decoding maps the ids back to bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelroute.llm.pretokens import pretokens
from reelroute.llm.texts import gathered, sliced
from reelroute.llm.token_counts import byte_letters


@dataclass(frozen=True)
class ByteVocabulary:
    """All byte strings end to end with their lengths, their ids, and the model that merges."""

    content: np.ndarray
    lengths: np.ndarray
    ids: dict[bytes, int]
    model: sentencepiece.SentencePieceProcessor
    letters: dict[int, str]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def sentencepiece_model(pieces: list[str]) -> bytes:
    """A serialised BPE model whose pieces have the ids, and merge in the order, of the list.

    Field numbers and enumerated values are those of sentencepiece's public model format. The
    required unknown piece comes last, so it takes no id of the vocabulary.
    """
    normal, unknown, bpe = 1, 2, 2
    rows = [(piece, -float(rank), normal) for rank, piece in enumerate(pieces)]
    rows.append(("<unk>", 0.0, unknown))
    body = b"".join(
        _message(1, _message(1, piece.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, kind))
        for piece, score, kind in rows
    )
    trainer = _number(3, bpe) + _number(4, len(rows)) + _number(40, len(pieces))
    no_begin_end_or_padding = b"".join(_number(field, 2**64 - 1) for field in (41, 42, 43))
    as_it_is = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return body + _message(2, trainer + no_begin_end_or_padding) + _message(3, as_it_is)


@lru_cache(maxsize=4)
def byte_vocabulary(ranks_file: bytes) -> ByteVocabulary:
    """The vocabulary of a ranks file: a base64 byte string and its rank on each line."""
    ranked = sorted((int(rank), base64.b64decode(code)) for code, rank in map(bytes.split, ranks_file.splitlines()))
    by_id = [piece for _, piece in ranked]
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("the ranks must run from 0 without gaps")
    letters = dict(enumerate(byte_letters()))
    model = sentencepiece.SentencePieceProcessor(
        model_proto=sentencepiece_model([piece.decode("latin-1").translate(letters) for piece in by_id])
    )
    content = np.frombuffer(b"".join(by_id), np.uint8)
    lengths = np.array([len(piece) for piece in by_id])
    return ByteVocabulary(content, lengths, {piece: i for i, piece in enumerate(by_id)}, model, letters)


def encoded_pieces(pieces: list[str], vocabulary: ByteVocabulary) -> list[list[int]]:
    """The ids of each pretoken; one that the vocabulary holds as a whole is that single id."""
    raw = [piece.encode() for piece in pieces]
    merged = vocabulary.model.encode(
        [each.decode("latin-1").translate(vocabulary.letters) for each in raw], out_type=int, num_threads=1
    )
    whole = vocabulary.ids
    return [[whole[each]] if each in whole else ids for each, ids in zip(raw, merged, strict=True)]


def encode_texts(texts: pa.Array, vocabulary: ByteVocabulary) -> pa.Array:
    """The list of ids of each text."""
    known, order, n_pretokens = pretokens(texts)
    found = encoded_pieces(known.to_pylist(), vocabulary)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ids, taken = gathered(np.array([i for each in found for i in each], np.int32), lengths, order)
    ends = np.append(0, np.cumsum(taken))[np.append(0, np.cumsum(n_pretokens))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


def decode_ids(ids: pa.Array, vocabulary: ByteVocabulary) -> pa.Array:
    """The bytes that each list of ids stands for; a null list stands for no bytes."""
    numbers, n_ids = ids.flatten(), pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    content, taken = gathered(vocabulary.content, vocabulary.lengths, numbers.to_numpy())
    ends = np.append(0, np.cumsum(taken))[np.append(0, np.cumsum(n_ids))]
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(content)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(ids), buffers)


def encode(text: Column, ranks_file: bytes) -> Column:
    """Ids of a whole text without special tokens (array of int); a null text has none."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = byte_vocabulary(ranks_file)
        for texts in batches:
            yield sliced(lambda part: encode_texts(part, vocabulary), texts)

    return ids(text)


def decode(ids: Column, ranks_file: bytes) -> Column:
    """The bytes behind a column of ids; empty for null."""

    @F.arrow_udf("binary")
    def content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = byte_vocabulary(ranks_file)
        for lists in batches:
            yield decode_ids(lists, vocabulary)

    return content(ids)


def encode_and_decode(text: Column, ranks_file: bytes) -> Column:
    """Ids of a whole text and the bytes they stand for, as a struct (token_ids, decoded).

    Both are made in one Python worker: two functions in a row would keep two workers, each with the
    vocabulary, for every running task.
    """

    def of(part: pa.Array, vocabulary: ByteVocabulary) -> pa.Array:
        ids = encode_texts(part, vocabulary)
        return pa.StructArray.from_arrays([ids, decode_ids(ids, vocabulary)], names=["token_ids", "decoded"])

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = byte_vocabulary(ranks_file)
        for texts in batches:
            yield sliced(lambda part: of(part, vocabulary), texts)

    return both.asNondeterministic()(text)


def with_token_ids(docs: DataFrame, ranks_file: bytes, text: str = "text") -> DataFrame:
    """The documents with token_ids, the ids of the whole text, and decoded, the bytes they stand for.

    Empty and null texts have no ids. Columns of these names that docs already has are replaced.
    """
    coded = docs.withColumn("_coded", encode_and_decode(F.col(text), ranks_file))
    return coded.withColumns({name: F.col("_coded")[name] for name in ("token_ids", "decoded")}).drop("_coded")
