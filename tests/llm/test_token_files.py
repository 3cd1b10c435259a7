import random
import zlib
from collections import Counter

import numpy as np
import pytest

from fondsmith.llm import TokenShard, Vocabulary, read_token_files, write_token_files
from fondsmith.llm.__main__ import main
from fondsmith.llm.token_files import pack_bits, unpack_bits
from tests.archives import read_stored_rows
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_contiguous_and_lsb_first(bits):
    rng = random.Random(bits)
    for count in (0, 1, 7, 8, 9, 100):
        ids = [rng.choice([2**bits - 1, rng.getrandbits(bits)]) for _ in range(count)]
        expected = sum(value << index * bits for index, value in enumerate(ids))
        packed = pack_bits(np.array(ids, "<u4"), bits)
        assert packed.tobytes() == expected.to_bytes(-(-count * bits // 8), "little")
        assert unpack_bits(packed, bits)[:count].tolist() == ids


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, as_on_a_cluster, vocabulary, ids_of, tmp_path
):
    rng = random.Random(3)
    rows = [
        (n, generate_text(rng, rng.randrange(80)))
        for n in rng.sample(range(-50, 20_000), 200)
    ]
    rows += edge_case_rows()
    path = str(tmp_path / "with a space")
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    write_token_files(docs, vocabulary, path, block_tokens=999, shard_tokens=1000)
    (tmp_path / "with a space" / "of-a-lost-task.tokens").write_bytes(b"half a file")

    actual = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    assert spark.read.parquet(f"{path}/manifest").count() > 4
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*non_null_doc_ids, None, None]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == Counter(
        (doc_id, np.array(ids_of(text), "<u4").tobytes()) for doc_id, text in rows
    )


def test_nine_bit_shard_supports_arbitrary_range_reads(spark, tmp_path):
    small_vocab = Vocabulary.from_ranks(
        {bytes([byte]): byte for byte in range(256)} | {b"ab": 256}
    )
    docs = create_documents_df(spark, [(5, "abc" * 9), (2, "xab"), (8, None)])
    write_token_files(docs, small_vocab, str(tmp_path), block_tokens=5)
    [shard_path] = tmp_path.glob("*.tokens")
    ids = [120, 256, 0, *[256, 99] * 9, 0, 0]
    with TokenShard(str(shard_path)) as shard:
        assert shard.bits == 9
        assert shard.document(5).tolist() == ids[3:-1]
        for start in range(len(ids) + 1):
            for stop in range(start, len(ids) + 1):
                assert shard.tokens(start, stop).tolist() == ids[start:stop]
        with pytest.raises(KeyError):
            shard.document(3)
        with pytest.raises(IndexError):
            shard.tokens(0, len(ids) + 1)
    shard_path.write_bytes(shard_path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="not a whole"):
        TokenShard(str(shard_path))


def test_empty_input_writes_empty_dataset(spark, vocabulary, tmp_path):
    write_token_files(create_documents_df(spark, []), vocabulary, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_cli_report_matches_stored_tokens(spark, sample_archive, ids_of, tmp_path):
    output_args = [
        f"--output={tmp_path / 'tokens'}",
        f"--result={tmp_path / 'report.parquet'}",
    ]
    main(["stored_tokens", f"--input={sample_archive}", *output_args])
    expected, start = [], 0
    for doc in sorted(
        read_stored_rows(sample_archive, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array(ids_of(doc["text"]), "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(tuple(row.values()) for row in read_stored_rows(tmp_path, "report"))
        == expected
    )
