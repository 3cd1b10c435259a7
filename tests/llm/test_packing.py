import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from fondsmith.llm import pack_documents, queries
from tests.archives import read_stored_rows
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def of_length(tokens: int) -> str:
    """Return text that encodes to the given number of tokens, including the EOS token."""
    return " a" * (tokens - 1)


def get_piece_lengths(sequences) -> list[list[int]]:
    sorted_sequences = sorted(sequences.collect())
    return [
        [piece.length for piece in sequence.pieces] for sequence in sorted_sequences
    ]


@pytest.mark.parametrize("max_padding", [0, 5, 100])
def test_packs_every_token_exactly_once(spark, vocabulary, ids_of, max_padding):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, rng.randrange(60))) for n in range(300)
    ] + edge_case_rows()
    rows += [(500, of_length(100)), (501, of_length(200)), (502, of_length(101))]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    options = {
        "length": 100,
        "open_windows": 4,
        "max_padding": max_padding,
        "pad_id": 7,
    }
    sequences = pack_documents(docs, vocabulary, **options).collect()

    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    packed_tokens = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            offset += piece.length
            piece_tokens = enumerate(ids[piece.offset : offset], piece.start)
            packed_tokens.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in piece_tokens
            )
        assert offset == sequence.n_tokens <= 100
        assert ids[offset:] == ([] if offset.bit_count() == 1 else [7] * (100 - offset))
    assert packed_tokens == Counter(
        (doc_id, len(ids_of(text)), *token)
        for doc_id, text in rows
        for token in enumerate(ids_of(text))
    )
    assert sum(100 - sequence.n_tokens > max_padding for sequence in sequences) <= 1
    if max_padding == 100:
        assert all(
            piece.start % 100 == 0
            for sequence in sequences
            for piece in sequence.pieces
        )


def test_uses_best_fit_window_and_evicts_fullest(spark, vocabulary):
    docs = create_documents_df(
        spark, enumerate(map(of_length, [6, 7, 2, 5, 4]))
    ).coalesce(1)
    padded_df = pack_documents(
        docs, vocabulary, length=10, open_windows=2, max_padding=10
    )
    assert get_piece_lengths(padded_df) == [[7, 2], [6, 4], [5]]
    split_df = pack_documents(
        docs, vocabulary, length=10, open_windows=2, max_padding=0
    )
    assert get_piece_lengths(split_df) == [[7, 2, 1], [6, 4], [4]]


def test_merges_partial_sequences_across_partitions(spark, vocabulary):
    docs = create_documents_df(spark, enumerate([of_length(3)] * 6)).repartition(6)
    assert (
        get_piece_lengths(pack_documents(docs, vocabulary, length=9)) == [[3, 3, 3]] * 2
    )


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_documents(create_documents_df(spark, []), vocabulary).collect() == []


def test_packed_pieces_query_covers_all_documents_with_low_padding(
    spark, sample_archive, ids_of
):
    ids = {
        doc["doc_id"]: ids_of(doc["text"])
        for doc in read_stored_rows(sample_archive, "documents")
    }
    pieces = queries.packed_pieces(spark, sample_archive).collect()
    token_counts = defaultdict(int)
    for piece in sorted(pieces):
        piece_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            token_counts[piece.doc_id],
            zlib.crc32(piece_ids),
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert sum(token_counts.values()) > 0.995 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )
