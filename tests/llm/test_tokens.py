import os
import random
import time
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termlake.llm import byte_pairs, token_files
from termlake.llm.packed_ints import pack, unpack
from termlake.llm.vocabulary import Vocabulary, library_encoder, vocabulary_file

SCHEMA = "doc_id long, text string, ids string"
# Made up to meet every rule of the splitting: contractions, white space of all kinds, the
# special token's own text, and characters that are neither letters nor digits.
ODD = [
    "don't you'll I'm 's'd", "a  b   c\n\n d \n e\t\r\nf  ", " x  ", "x<|endoftext|>y <|endoftext| <|endoftext|><|endoftext|>",
    "é,è. ö　 a  b\x1c c ", "aaaaaaaaaaaaaaaaaaa     ", "1,2.3 45\n.5\n\n,?", "Привет, 世界! 👩‍👩‍👧 ½²", "", None, "\n", " ",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_file())


def encoders():
    return [library_encoder(vocabulary_file()), byte_pairs._tools(vocabulary_file())[1]]


def test_odd_texts_have_the_tokenizers_own_ids(tokenizer):
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in ODD]
    for encoder in encoders():
        assert [ids.tolist() for ids in encoder.each(pa.array(ODD))] == want


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet="ab'sé1 \n\t.,<|> —", max_size=40), min_size=1, max_size=6))
def test_any_text_has_the_tokenizers_own_ids(tokenizer, texts):
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for encoder in encoders():
        assert [ids.tolist() for ids in encoder.each(pa.array(texts))] == want


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**32 - 1)), max_size=900), st.integers(0, 900), st.integers(0, 900))
def test_packed_ids_come_back_whole_and_in_part(ids, a, b):
    packed = pack(np.array(ids, np.uint32))
    assert unpack(packed).tolist() == ids
    assert unpack(packed, a, b).tolist() == ids[a:b]


def test_words_of_very_many_letters_are_encoded_in_parts(tokenizer):
    pairs, rng = byte_pairs.BytePairs(Vocabulary(vocabulary_file())), random.Random(1)
    for word in ("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=150_000)), "a" * 99_999, "éß東" * 30_000):
        started = time.perf_counter()
        ids, _ = pairs.encode_pieces([word.encode()])
        assert time.perf_counter() - started < 5
        assert ids.tolist() == tokenizer.encode(word, add_special_tokens=False).ids


def test_encoding_and_decoding_a_table(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(ODD)], SCHEMA)
    rows = {r["doc_id"]: r for r in byte_pairs.round_trip(docs, vocabulary_file()).collect()}
    for i, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i]["decoded_sha256"] == sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()
        assert rows[i]["exact"]
    assert byte_pairs.encoded(docs.where("doc_id = 8"), vocabulary_file()).first()["ids"] == []
    assert byte_pairs.round_trip(docs.where("false"), vocabulary_file()).count() == 0


def test_token_files_hold_the_corpus_in_order_of_ids(spark, tokenizer, scratch, monkeypatch):
    rows = [(i * 7 % 31, t) for i, t in enumerate(ODD)] + [(3, "again"), (3, "again"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], SCHEMA).repartition(3)
    token_files.write_tokens(docs, f"{scratch}/tokens", vocabulary_file())
    found = sorted(map(tuple, token_files.read_tokens(spark, f"{scratch}/tokens").collect()), key=lambda r: r[1])
    want, start = [], 0
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), ids))
        start += len(ids)
    assert found == want
    sums = {r["start"]: r["ids_crc32"] for r in token_files.checksums(spark, f"{scratch}/tokens").collect()}
    assert sums == {start: crc32(np.array(ids, "<u4").tobytes()) for _, start, _, ids in want}


def test_token_files_of_no_documents(spark, scratch):
    token_files.write_tokens(spark.createDataFrame([], SCHEMA), f"{scratch}/tokens", vocabulary_file())
    assert token_files.read_tokens(spark, f"{scratch}/tokens").count() == 0
