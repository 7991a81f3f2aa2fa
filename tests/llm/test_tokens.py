from __future__ import annotations

import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelroute.llm import byte_bpe, piece_bpe, token_counts
from reelroute.llm.pretokens import SPLIT_PATTERN, pretokens
from tests.llm import odd

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
PARTS = ["a", "b", "the", " ", "  ", "é", "\n", "\t", "\xa0", "\x85", "日本", "12", "'s", "!!", "aaaa", "<|endoftext|>", "🙂", "▁"]
some_texts = st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), max_size=40)


def _file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def _tiktoken(ranks: bytes) -> tiktoken.Encoding:
    pairs = {base64.b64decode(code): int(rank) for code, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=pairs, special_tokens={})


@settings(max_examples=100, deadline=None)
@given(texts=some_texts)
def test_pretokens_equal_the_pattern(texts):
    known, order, lengths = pretokens(pa.array(texts, pa.string()))
    found, at = known.take(pa.array(order)).to_pylist(), 0
    for text, n in zip(texts, lengths, strict=True):
        assert found[at : at + n] == regex.findall(SPLIT_PATTERN, text)
        at += n


@settings(max_examples=100, deadline=None)
@given(texts=some_texts)
def test_counts_equal_the_library(texts):
    content = _file("byte_bpe_50k.json").decode()
    got = token_counts.count_tokens(pa.array(texts, pa.string()), token_counts.merge_table(content))
    assert got.tolist() == [len(each.ids) for each in Tokenizer.from_str(content).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("word", ["ab" * 3000, "a" * 5001, "".join(chr(97 + i * i % 26) for i in range(9000)), "é日" * 900, "x" * 1001 + " y"])
def test_counts_of_long_words(word):
    content = _file("byte_bpe_50k.json").decode()
    got = token_counts.count_tokens(pa.array([word, "a b"]), token_counts.merge_table(content)).tolist()
    assert got == [len(each.ids) for each in Tokenizer.from_str(content).encode_batch([word, "a b"], add_special_tokens=False)]


@settings(max_examples=100, deadline=None)
@given(texts=some_texts)
def test_ids_equal_the_library_and_decode(texts):
    ranks = _file("byte_bpe_multi_50k.tiktoken")
    vocabulary = byte_bpe.byte_vocabulary(ranks)
    ids = byte_bpe.encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert ids.to_pylist() == _tiktoken(ranks).encode_ordinary_batch(texts)
    assert byte_bpe.decode_ids(ids, vocabulary).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=100, deadline=None)
@given(texts=some_texts)
def test_piece_ids_equal_the_library_and_decode(texts):
    content = _file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=content)
    ids = piece_bpe.encode_texts(pa.array(texts, pa.string()), model := piece_bpe.piece_model(content))
    assert ids.to_pylist() == (library.encode(texts, add_eos=True) if texts else [])
    assert piece_bpe.decode_ids(ids, model).to_pylist() == [library.decode(own) for own in ids.to_pylist()]


def test_broken_characters_decode_as_in_the_library():
    model = piece_bpe.piece_model(_file("piece_bpe_32k.model"))
    ids = [[model.whole.piece_to_id("<0xE6>"), 300, 2], [300, 2]]
    assert piece_bpe.decode_ids(pa.array(ids, pa.list_(pa.int32())), model).to_pylist() == [model.whole.decode(own) for own in ids]


def test_odd_documents_as_pieces(spark):
    docs, content = odd.documents(spark), _file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=content)
    got = piece_bpe.with_piece_ids(docs, content).collect()
    assert [row.token_ids for row in got] == library.encode([text for _, text in odd.texts(spark)], add_eos=True)
    assert [row.decoded for row in got] == [library.decode(row.token_ids) for row in got]
    assert piece_bpe.with_piece_ids(docs.limit(0), content).count() == 0


def test_odd_documents(spark):
    docs, texts = odd.documents(spark), odd.texts(spark)
    ranks, content = _file("byte_bpe_multi_50k.tiktoken"), _file("byte_bpe_50k.json").decode()
    got = byte_bpe.with_token_ids(docs, ranks).withColumn("same", F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).collect()
    assert all(row.same for row in got)
    assert [row.token_ids for row in got] == _tiktoken(ranks).encode_ordinary_batch([text for _, text in texts])
    counted = token_counts.with_token_counts(docs, content, 512).collect()
    library = Tokenizer.from_str(content).encode_batch([text for _, text in texts], add_special_tokens=False)
    assert [row.n_tokens for row in counted] == [len(each.ids) for each in library]
    empty = docs.limit(0)
    assert token_counts.with_token_counts(empty, content, 512).count() == byte_bpe.with_token_ids(empty, ranks).count() == 0
