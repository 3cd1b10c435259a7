import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fondsmith.llm import cluster_embeddings, embedding_dedup, queries
from fondsmith.llm.embedding_dedup import max_hamming_distance, required_passes
from tests.archives import read_stored_rows
from tests.brute_force import components_of
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, kind int"


def brute_force_dedup(rows: list[tuple], threshold: float) -> Counter:
    unit_vectors = {}
    for index, (vec_id, vector, label) in enumerate(rows):
        values = np.array(vector or [], float)
        if None not in (vec_id, label) and values.any() and np.isfinite(values).all():
            unit_vectors[index] = (label, len(values)), values / math.hypot(*values)
    edges = [
        (a, b)
        for a, (blocking_key, x) in unit_vectors.items()
        for b, (other_blocking_key, y) in unit_vectors.items()
        if a != b and blocking_key == other_blocking_key and x @ y >= threshold
    ]
    degrees = Counter(a for a, _ in edges)
    component_ids = components_of([(rows[a][0], rows[b][0]) for a, b in edges])
    return Counter(
        (n, degrees[index], component_ids.get(n, n), component_ids.get(n, n) == n)
        for index, (n, _, _) in enumerate(rows)
    )


def rotate_vector(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_edges_and_components_match_brute_force(spark, as_on_a_cluster, monkeypatch):
    """The large cluster far exceeds the window size, and not all of its pairs share an edge."""
    monkeypatch.setattr(embedding_dedup, "_VECTORS_PER_BLOCK", 25)
    rng = np.random.default_rng(6)
    vectors = list(rng.normal(size=(200, 24)))
    vectors += [
        rotate_vector(rng, vectors[0], cosine)
        for cosine in np.linspace(0.955, 0.999, 200)
    ]
    vectors += [
        rotate_vector(rng, vectors[n], 0.93 + (-1) ** n * 1e-6) for n in range(1, 41)
    ]
    vectors += (
        [vectors[0]] * 20
        + [vectors[50]] * 3
        + [1e200 * vectors[51], 1e-200 * vectors[51]]
    )
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 2.0],
    ] * 2
    rows += [(n, vector, 1) for n, vector in enumerate(edge_cases, 1000)]
    rows += [
        (2000, rows[0][1], 2),
        (2001, rows[0][1], None),
        (None, rows[0][1], 1),
        rows[60],
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    options = {"label_col": "kind", "threshold": 0.93, "window": 16, "recall": 0.9999}
    actual = cluster_embeddings(df, **options).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows, 0.93)


@pytest.mark.parametrize("bystanders", [0, 500])
def test_finds_single_edges_at_boundary_of_large_cluster(
    spark, as_on_a_cluster, monkeypatch, bystanders
):
    """Each outer vector matches one cluster member and is just below the threshold for the rest."""
    monkeypatch.setattr(embedding_dedup, "_VECTORS_PER_SEARCH_BLOCK", 30)
    rng = np.random.default_rng(13)
    centre = np.eye(64)[0]
    vectors = [rotate_vector(rng, centre, 0.99) for _ in range(400)]
    angle = math.acos(0.99) + math.acos(0.9301)
    for member in vectors[:40]:
        orthogonal = member - 0.99 * centre
        vectors.append(
            math.cos(angle) * centre
            + math.sin(angle) * orthogonal / np.linalg.norm(orthogonal)
        )
    vectors += [rotate_vector(rng, vectors[-1], 0.995) for _ in range(30)]
    vectors += [rotate_vector(rng, centre, 0.88) for _ in range(bystanders)]
    vectors[0], vectors[401] = 1e200 * vectors[0], 1e-200 * vectors[401]
    vectors += [rotate_vector(rng, np.ones(5), 0.999) for _ in range(20)]
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]
    rows.append((2000, centre.tolist(), 2))
    df = spark.createDataFrame(rows, SCHEMA)
    actual = cluster_embeddings(
        df, label_col="kind", threshold=0.93, window=8
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows, 0.93)


def test_meets_target_recall_for_pairs_at_threshold(spark):
    rng = np.random.default_rng(7)
    vectors = list(rng.normal(size=(2000, 64)))
    vectors += [rotate_vector(rng, vector, 0.9301) for vector in vectors]
    df = spark.createDataFrame(
        [(n, v.tolist(), None) for n, v in enumerate(vectors)], SCHEMA
    )
    duplicates_df = cluster_embeddings(
        df, threshold=0.93, window=16, recall=0.95
    ).filter("NOT kept")
    pairs = duplicates_df.collect()
    assert all(row.vec_id == row.component_id + 2000 for row in pairs)
    assert len(pairs) >= 0.95 * 2000


@pytest.mark.parametrize("directions, block", [(1, 1000), (40, 80)])
def test_meets_target_recall_for_correlated_vectors(
    spark, monkeypatch, directions, block
):
    """One dense region is cheaper to compare exhaustively; many small ones, range by range."""
    monkeypatch.setattr(embedding_dedup, "_VECTORS_PER_SEARCH_BLOCK", block)
    rng = np.random.default_rng(14)
    centres = rng.normal(size=(directions, 64))
    vectors = [rotate_vector(rng, centres[n % directions], 0.9) for n in range(2000)]
    vectors += [rotate_vector(rng, vector, 0.9301) for vector in vectors]
    df = spark.createDataFrame(
        [(n, v.tolist(), None) for n, v in enumerate(vectors)], SCHEMA
    )
    duplicates_df = cluster_embeddings(
        df, threshold=0.93, window=4, recall=0.99
    ).filter("NOT kept")
    pairs = duplicates_df.collect()
    assert all(
        row.vec_id == row.component_id + 2000 and row.n_links == 1 for row in pairs
    )
    assert len(pairs) >= 0.99 * 2000


def test_required_passes_increase_with_vector_count():
    assert (
        required_passes(10, 0.93, 128, 0.999)
        < required_passes(10**6, 0.93, 128, 0.999)
        < 50
    )
    assert required_passes(10**6, 1.0, 128, 0.999) == 1


@pytest.mark.parametrize("batch_rows", [1, 7, 8, 300])
def test_candidate_filter_keeps_near_neighbours_and_partition_boundary_rows(batch_rows):
    signatures = np.random.default_rng(8).integers(-(2**63), 2**63, (300, 4))
    sides = np.arange(300)
    signatures[58] = signatures[50] ^ np.array([0b111, 0, 0, 1 - 2**63])
    signatures[109] = signatures[100]
    signatures[151], sides[151] = signatures[150], sides[150]
    signatures[201] = signatures[200] ^ np.array([0b111, 0, 0b1, 0b11])
    columns = dict.fromkeys(["pass", "family", "key", "handle"], np.arange(300))
    table = pa.table(columns | {"side": sides, "signature": signatures.tolist()})
    config = embedding_dedup._SearchConfig(threshold=0.93, window=8, differing_bits=5)
    candidates = embedding_dedup._filter_candidates(
        config, iter(table.to_batches(batch_rows))
    )
    candidate_ids = pa.Table.from_batches(candidates)["handle"].to_pylist()
    assert candidate_ids == [*range(8), 50, 58, *range(292, 300)]


def test_simhash_bounds_false_negative_rate_and_separates_unrelated_vectors():
    rng = np.random.default_rng(9)
    vectors = list(rng.normal(size=(3000, 256)))
    neighbours = [rotate_vector(rng, vector, 0.93) for vector in vectors]
    hashes, neighbour_hashes = (
        embedding_dedup._simhash(range(4), pa.array(v)) for v in (vectors, neighbours)
    )
    neighbour_dists, unrelated_dists = np.bitwise_count(
        (hashes ^ [neighbour_hashes, hashes[::-1]]).view(np.uint64)
    ).sum(axis=2)
    assert 0.02 < np.mean(neighbour_dists > max_hamming_distance(0.93, 0.05)) < 0.06
    assert (
        neighbour_dists.max()
        <= max_hamming_distance(0.93, 1e-6)
        < unrelated_dists.min()
    )
    assert max_hamming_distance(1.0, 1e-6) == 0


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_embeddings(spark.createDataFrame([], SCHEMA), threshold=93)


def test_query_matches_brute_force(spark, sample_archive):
    rows = [
        tuple(row.values()) for row in read_stored_rows(sample_archive, "embeddings")
    ]
    actual = queries.embedding_clusters(spark, sample_archive).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows, 0.93)
