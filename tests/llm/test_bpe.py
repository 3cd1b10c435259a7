import base64
import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fondsmith.llm import Vocabulary, decode_ids, encode_texts, queries
from fondsmith.llm import vocabulary as vocabularies
from tests.archives import read_stored_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)

# Pre-tokenization regex for byte-level BPE.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r,.'sdtaZ9é€😀\x1c\x85\xa0     　", max_size=25
)
MANY_EXAMPLES = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def multilingual() -> Vocabulary:
    return Vocabulary.load(queries.MULTILINGUAL_VOCABULARY)


@pytest.fixture(scope="module")
def by_ranks():
    contents = Path(
        os.environ["TOKENIZER_DIR"], queries.MULTILINGUAL_VOCABULARY
    ).read_bytes()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, contents.splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_to_lists(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.codec.encode(pa.array(["skipped", *texts])[1:])
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@MANY_EXAMPLES
@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(max_size=12), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_whole_text_encoding(vocabulary, ids_of, texts):
    assert encode_to_lists(vocabulary, texts) == [ids_of(text)[:-1] for text in texts]


@MANY_EXAMPLES
@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text("aab.!- 的是", max_size=40),
        min_size=1,
        max_size=5,
    )
)
def test_merges_derived_from_ranks_match_tiktoken(multilingual, by_ranks, texts):
    assert encode_to_lists(multilingual, texts) == [by_ranks(text) for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(
    multilingual, by_ranks, monkeypatch
):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_WORDS", 3)
    for text in EDGE_CASE_TEXTS[1:] * 2:
        assert encode_to_lists(multilingual, [text]) == [by_ranks(text)]


def test_edge_cases_match_reference_offsets_and_round_trip(
    spark, vocabulary, plain_tokenizer
):
    docs_df = with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    tokens_df = encode_texts(docs_df, vocabulary)
    rows = assert_columns_preserved(
        decode_ids(tokens_df, vocabulary, "tokens.ids"), tokens_df, "decoded"
    )
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        text = row.text or ""
        expected = plain_tokenizer.encode(text, add_special_tokens=False)
        assert row.tokens.ids == expected.ids
        assert (
            list(zip(row.tokens.starts, row.tokens.ends, strict=True))
            == expected.offsets
        )
        assert (bytes(row.decoded.bytes), row.decoded.text) == (text.encode(), text)


def test_decode_preserves_bytes_of_character_split_across_rows(
    spark, vocabulary, ids_of
):
    first, *rest = ids_of("😀")[:-1]
    id_lists = [[first], rest, None, [None, -1, 99_999], [50_256]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = decode_ids(ids_df, vocabulary).collect()
    head, tail, empty, unknown, special = (row.decoded for row in decoded)
    assert (head.bytes + tail.bytes).decode() == "😀"
    assert (head.text, empty.text, unknown.text) == ("�", "", "�" * 3)
    assert special.text == "<|endoftext|>"


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary, ids_of):
    # The text is intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert encode_texts(invalid_df, vocabulary).first().tokens.ids == ids_of("a�b")[:-1]


def test_empty_input_returns_no_rows(spark, vocabulary):
    empty_df = encode_texts(create_documents_df(spark, []), vocabulary)
    assert decode_ids(empty_df, vocabulary, "tokens.ids").collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")


def test_round_trip_query_hashes_token_ids_and_text(spark, sample_archive, by_ranks):
    expected = []
    for doc in read_stored_rows(sample_archive, "documents"):
        ids = np.array(by_ranks(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests, len(doc["text"])))
    actual = queries.token_round_trips(spark, sample_archive).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
