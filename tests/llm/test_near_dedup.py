import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from fondsmith.llm import (
    cluster_near_copies,
    drop_near_copies,
    frames,
    near_dedup,
    queries,
)
from fondsmith.llm.hyperminhash import (
    estimate_jaccard,
    expected_collisions,
    hash_shingles,
    build_sketch,
)
from fondsmith.llm.near_dedup import Similarity
from fondsmith.llm.rare_shingles import rare_shingle_buckets
from fondsmith.llm.tiles import TILE_KEYS, iter_comparisons, into_tiles, map_groups
from fondsmith.llm.workers import prepare_workers
from tests.archives import read_stored_rows
from tests.brute_force import components_of
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_dedup(rows: list[tuple], width: int) -> Counter:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if shingle_set and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y))
        and 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    component_ids = components_of(edges)
    return Counter(
        (n, len(shingle_set), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, shingle_set in shingle_sets
    )


def rows_with_near_duplicates() -> list[tuple]:
    """Generate a large cluster, a chain, texts sharing a passage, and pairs near the threshold."""
    rng = random.Random(4)
    base, chain, passage = (
        generate_text(rng, words).split() for words in (150, 300, 60)
    )
    token_lists = [[*base[:n], f"edit{n}", *base[n + 1 :]] for n in range(100)] + [
        base
    ] * 40
    token_lists += [chain[start : start + 100] for start in range(0, 200, 8)]
    token_lists += [
        passage + generate_text(rng, rng.randrange(4, 25)).split() for _ in range(150)
    ]
    for size in range(1, 31):
        words = [f"w{size}x{n}" for n in range(5 * size + 1)]
        token_lists += [words, words[:-size], words[size + 1 :]]
    texts = [" ".join(words) for words in token_lists] + [
        "One  TWO",
        "one\ttwo",
        "Été",
        "été",
        "one",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows(), (0, texts[0]), (None, " ".join(base))]


@pytest.mark.parametrize("small_tiles", [False, True])
def test_components_match_brute_force(spark, as_on_a_cluster, monkeypatch, small_tiles):
    if small_tiles:
        monkeypatch.setattr(near_dedup, "_BLOCK_WEIGHT", 15_000)
        monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    rows = rows_with_near_duplicates()
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    actual = cluster_near_copies(docs, similarity=Similarity(words=2)).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows, 2)


def test_sparse_cluster_is_merged_before_final_pass(spark, monkeypatch):
    """Each text picks one of two variants for twelve phrases, so it matches only a few others."""
    rng = random.Random(10)
    unsettled_counts = []
    original_join_up = near_dedup._join_up

    def spy_join_up(members_df, *args):
        unsettled_counts.append(
            members_df.filter("NOT settled").select("id").distinct().count()
        )
        return original_join_up(members_df, *args)

    monkeypatch.setattr(near_dedup, "_join_up", spy_join_up)
    monkeypatch.setattr(near_dedup, "_BLOCK_WEIGHT", 400_000)
    passage = generate_text(rng, 70)
    variants = [(generate_text(rng, 7), generate_text(rng, 7)) for _ in range(12)]
    rows = [(n, " ".join([passage, *map(rng.choice, variants)])) for n in range(300)]
    actual = cluster_near_copies(
        create_documents_df(spark, rows), similarity=Similarity(words=2)
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows, 2)
    _, after_star_pass, *after_later_passes = unsettled_counts
    assert after_star_pass > 0 and not after_later_passes


def test_texts_sharing_only_a_passage_are_not_replicated_per_block(spark, monkeypatch):
    rng = random.Random(11)
    tile_row_counts = []
    similarity = Similarity(words=2)

    def spy_into_tiles(*args):
        tiles_df = into_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_dedup, "into_tiles", spy_into_tiles)
    monkeypatch.setattr(near_dedup, "_BLOCK_WEIGHT", 20_000)
    passage = generate_text(rng, 100)
    rows = [
        (n, f"{passage} {generate_text(rng, rng.randrange(12, 24))}")
        for n in range(500)
    ]
    actual = cluster_near_copies(
        create_documents_df(spark, rows), similarity=similarity
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows, 2)
    assert max(tile_row_counts) <= similarity.bands * len(rows)


def test_similar_sets_on_different_sides_share_a_rare_shingle_bucket(spark):
    rng = random.Random(12)
    shingle_sets = [
        {
            *rng.sample(range(20), rng.randint(18, 20)),
            *rng.sample(range(20, 60), 1 + n % 6),
        }
        for n in range(300)
    ]
    sides = [n * (n % 5 > 0) for n in range(len(shingle_sets))]
    members_df = spark.createDataFrame(
        [
            (0, n, sides[n], list(shingle_set))
            for n, shingle_set in enumerate(shingle_sets)
        ],
        "crowd long, id long, side long, shingles array<long>",
    )
    buckets_by_id = defaultdict(set)
    for row in rare_shingle_buckets(members_df, 0.8).collect():
        buckets_by_id[row.id].add(row.bucket)
    similar_pairs = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if sides[a] != sides[b] and 5 * len(x & y) >= 4 * len(x | y)
    ]
    assert len(similar_pairs) > 100
    assert all(buckets_by_id[a] & buckets_by_id[b] for a, b in similar_pairs)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = rows_with_near_duplicates()
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_rows = assert_columns_preserved(drop_near_copies(docs), docs)
    expected_ids = Counter(
        doc_id for doc_id, _, _, is_kept in brute_force_dedup(rows, 5) if is_kept
    )
    assert Counter(row.doc_id for row in deduplicated_rows) == expected_ids


def test_query_matches_brute_force(spark, sample_archive):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_stored_rows(sample_archive, "documents")
    ]
    actual = queries.near_copies(spark, sample_archive).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows, 2)


def test_word_order_matters_only_within_a_shingle():
    assert len(hash_shingles(b"a b b a a b", 2)) == 4
    assert hash_shingles(b"a b a", 2).tolist() == hash_shingles(b"B\n A b", 2).tolist()


@pytest.mark.parametrize("size", [10, 200, 20_000])
def test_estimates_and_register_match_rates_approximate_jaccard(size):
    rng = np.random.default_rng(size)
    estimates = []
    match_rates = []
    for _ in range(200):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        left = np.sort(hashes[: size * 8 // 10])
        right = np.sort(hashes[size * 2 // 10 :])
        left_sketch = build_sketch(left, 240)
        right_sketch = build_sketch(right, 240)
        estimate, _ = estimate_jaccard(
            left_sketch, len(left), right_sketch[None], np.array([len(right)])
        )
        estimates.append(estimate)
        match_rates.append(np.mean(left_sketch == right_sketch))
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.01)
    assert np.mean(match_rates) == pytest.approx(0.6, abs=0.01)
    assert np.std(estimates) < 0.04


def test_expected_collisions_match_observed_for_disjoint_sets():
    rng = np.random.default_rng(5)
    hash_sets = np.sort(rng.integers(0, 2**64, (300, 3000), np.uint64))
    sketches = np.array([build_sketch(hashes, 240) for hashes in hash_sets])
    collisions = [(left == right).sum() for left, right in combinations(sketches, 2)]
    assert np.mean(collisions) == pytest.approx(
        expected_collisions(3000, 3000, 240), rel=0.1
    )


def test_tiles_are_bounded_and_cover_each_pair_with_an_unsettled_member_once(
    spark, set_conf
):
    def iter_pairs(tile):
        for row, others in iter_comparisons(tile):
            yield from (
                (tile["id"][row], other_id, len(tile["id"]))
                for other_id in tile["id"][others]
            )

    prepare_workers(spark)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    rows = [(n // 200 + n // 250, n, n % 200 > 24 and n < 270) for n in range(275)]
    members_df = spark.createDataFrame(rows, "key long, id long, settled boolean")
    tiles_df = into_tiles(members_df, ["key"], "1", 10)
    actual = map_groups(
        tiles_df, ["key", *TILE_KEYS], iter_pairs, "a long, b long, rows long"
    ).collect()
    groups = defaultdict(list)
    for key, *member in rows:
        groups[key].append(member)
    pairs = (pair for group in groups.values() for pair in combinations(group, 2))
    expected = [
        [a, b]
        for (a, a_settled), (b, b_settled) in pairs
        if not (a_settled and b_settled)
    ]
    assert sorted(sorted(row[:2]) for row in actual) == sorted(expected)
    assert max(row.rows for row in actual) < 60
