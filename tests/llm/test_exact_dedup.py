import hashlib
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from fondsmith.llm import drop_copies, mark_copies, queries
from fondsmith.llm.exact_dedup import find_heavy_hitters
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)


def rows_with_duplicates() -> list[tuple]:
    rng = random.Random(1)
    texts = (
        ["hot text", "hot  text", "ho t\ttext"] * 60 + ["warm", "wa rm"] * 10 + ["Warm"]
    )
    texts += [f"rare {rng.randrange(150)}" for _ in range(200)] + [
        "é😀 ",
        "é 😀",
        "é😀",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return [*rows, *rows[:40], *edge_case_rows(), (None, "hot  text"), (-1, "hottext")]


def expected_dedup_results(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        digest = hashlib.sha256(re.sub("[ \t-\r]", "", text or "").encode()).digest()
        groups[digest].append((-len(text or ""), doc_id is None, doc_id))
    return Counter(
        (member[2], min(group)[2], len(group), rank == 0, digest)
        for digest, group in groups.items()
        for rank, member in enumerate(sorted(group))
    )


@pytest.mark.parametrize("counters", [1, 30, 20_000])
def test_duplicate_flags_are_independent_of_heavy_hitter_detection(
    spark, as_on_a_cluster, counters
):
    rows = rows_with_duplicates()
    actual = mark_copies(
        with_conflicting_columns(create_documents_df(spark, rows)), counters=counters
    ).collect()
    assert Counter(
        (*row[:4], bytes(row.digest)) for row in actual
    ) == expected_dedup_results(rows)


def test_removes_duplicates_and_preserves_columns(spark, as_on_a_cluster):
    rows = rows_with_duplicates()
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_rows = assert_columns_preserved(
        drop_copies(docs_df, counters=30), docs_df
    )
    expected_ids = Counter(
        result[0] for result in expected_dedup_results(rows) if result[3]
    )
    assert Counter(row.doc_id for row in deduplicated_rows) == expected_ids


def test_finds_all_heavy_hitters_regardless_of_distribution_across_partitions(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 700 THEN -2 WHEN id % 20 = 1 THEN -3 ELSE id END"
    digests_df = spark.range(6000, numPartitions=5).select(
        F.expr(f"binary(string({key_expr})) AS digest"),
        F.col("id").alias("rank"),
        F.lit(0).alias("row"),
    )
    heavy_hitters = find_heavy_hitters(digests_df, counters=19).collect()
    assert {
        (bytes(row.digest), row.group_size, row.winner.rank) for row in heavy_hitters
    } == {
        (b"-1", 2000, 0),
        (b"-2", 466, 1),
    }


def test_empty_input_returns_no_rows(spark):
    assert mark_copies(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_archive):
    with duckdb.connect() as connection:
        connection.read_parquet(str(sample_archive / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    actual = queries.exact_copies(spark, sample_archive).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
