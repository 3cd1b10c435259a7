"""Near-duplicate detection for embeddings, using multi-pass sorted-neighbourhood LSH.

Each pass computes a SimHash key per vector from the signs of random projections. Similar vectors
share a long key prefix, so after sorting by key each vector is compared only with its neighbours
in a sliding window. Verified edges from all passes are merged into connected components. See
Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (STOC 2002).

The passes sort 32-byte signatures, regardless of the vector dimension. A full vector is fetched
only if its signature is close to that of a neighbour it is not yet connected to.

A component larger than the window saturates the windows of nearby vectors, so every vector close
enough to match one of its members is compared with all of them, tile by tile. The remaining
vectors are compared pairwise wherever a key prefix has more rows than a window spans, which
happens when vectors share a direction. The recall guarantee therefore holds for any distribution.

A window cannot cover all edges of a large component, so those are counted exactly afterwards.
Members within half the threshold angle of the component's centroid all match each other and need
no comparison; the rest are compared with every member, tile by tile.
"""

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.llm.batches import row_lists
from fondsmith.llm.frames import filter_by_ids
from fondsmith.llm.tiles import (
    TILE_KEYS,
    Group,
    iter_comparisons,
    into_tiles,
    map_groups,
)
from fondsmith.llm.workers import prepare_workers
from fondsmith.operators.components import connected_components
from fondsmith.operators.execution import save_step
from fondsmith.operators.frames import extend, lookup_join, project, summarise, union
from fondsmith.operators.ordered import with_row_number

_KEY_BITS = 64
_SIGNATURE_WORDS = 4
_WINDOWS_PER_SEGMENT = 8
_INITIAL_PASSES = 2
_PASSES_PER_JOB = 16
_VECTORS_PER_BLOCK = 1000
_VECTORS_PER_SEARCH_BLOCK = 4000
_ROWS_PER_MATMUL = 250
_COMPONENT_KEYS = ["component", "family"]
_RANGE_KEYS = ["family", "prefix"]
_SORT_KEYS = ["pass", "family", "key", "handle"]


class _SearchConfig(NamedTuple):
    threshold: float
    window: int
    differing_bits: int


def cluster_embeddings(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    threshold: float = 0.95,
    window: int = 128,
    recall: float = 0.999,
) -> DataFrame:
    """Cluster vectors whose double-precision cosine similarity is at least `threshold`.

    Vectors are compared only if they have the same dimension and, with `label_col`, the same label.
    A row has no matches if its id or label is null, or if its vector is null, empty, zero or
    contains a null or non-finite value. Identical vectors always match, and duplicate rows count
    as separate vectors. Distinct vectors should have distinct ids, or their components may be
    merged. Other columns are not read, and empty input produces empty output.

    Args:
        window: Number of following vectors that each vector is compared with in a pass.
        recall: Minimum probability of finding a pair exactly at the threshold; determines the
            number of passes. Densely clustered vectors take longer, up to an all-pairs comparison.

    Returns:
        One row per input row with its integer id, `n_links` (the number of other rows it matches),
        `component_id` (the smallest id in its component), and `kept` (whether the ids are equal).
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold must lie in (0, 1], recall in (0, 1), and window above 0"
        )
    prepare_workers(vectors.sparkSession)
    rows = _with_points(vectors, id_col, vector_col, label_col)
    valid_rows = rows.filter("point IS NOT NULL")
    points = save_step(
        summarise(
            valid_rows, "point", "family", "vector", id="min(id)", copies="count(*)"
        )
    )
    family_sizes = summarise(points, "family", members="count(*)")
    max_family_size = (
        summarise(family_sizes, largest="coalesce(max(members), 1)").first().largest
    )
    search = _SearchConfig(
        threshold, window, max_hamming_distance(threshold, (1 - recall) / 1000)
    )
    num_passes = required_passes(max_family_size, threshold, window, recall)
    components = _find_components(
        points, num_passes, _prefix_bits(max_family_size, window), search
    )
    membership = project(components, "component", id="explode(array(node, component))")
    counts = _count_neighbours(
        lookup_join(points, membership.distinct(), "id", "inner"), threshold
    )
    results = project(
        lookup_join(points, counts, "point"),
        "point",
        n_links="copies - 1 + coalesce(links, 0)",
        component_id="coalesce(component, id)",
    )
    invalid_rows = extend(rows.filter("point IS NULL"), n_links="0L", component_id="id")
    return union(lookup_join(valid_rows, results, "point"), invalid_rows).select(
        F.col("id").alias(id_col),
        "n_links",
        "component_id",
        F.expr("id <=> component_id").alias("kept"),
    )


def required_passes(vectors: int, threshold: float, window: int, recall: float) -> int:
    """Return the number of passes needed to reach `recall` at the threshold for this many vectors.

    A pair is compared, in a window or in a tile, if its keys share a prefix in any pass.
    """
    miss_probability = 1 - (1 - math.acos(threshold) / math.pi) ** _prefix_bits(
        vectors, window
    )
    return math.ceil(math.log(1 - recall) / math.log(max(miss_probability, 1e-12)))


def _prefix_bits(vectors: int, window: int) -> int:
    """Return the prefix length that splits uniform keys into buckets of at most half a window."""
    return math.ceil(math.log2(max(2 * vectors / window, 2)))


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the signature Hamming distance cutoff that loses at most `miss_rate` of true matches.

    Each bit differs independently, with probability equal to the angle between the vectors over pi.
    """
    bits = _SIGNATURE_WORDS * _KEY_BITS
    p = math.acos(threshold) / math.pi
    pmf = (math.comb(bits, n) * p ** (bits - n) * (1 - p) ** n for n in range(bits))
    return sum(tail > miss_rate for tail in accumulate(pmf))


def _with_points(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Add a `family` blocking key and a `point` digest shared by identical vectors in a family."""
    label = F.col(label_col).cast("string") if label_col else F.lit("")
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).alias("vector"),
        F.concat(F.size(vector_col).cast("string"), F.lit(":"), label).alias("family"),
    )
    is_valid = """
        id IS NOT NULL AND family IS NOT NULL AND exists(vector, x -> x <> 0)
        AND forall(vector, x -> abs(x) < double('Infinity'))"""
    digest = "concat(hex(xxhash64(family, vector)), ':', hex(xxhash64(vector, family)))"
    return extend(rows, point=f"if({is_valid}, {digest}, NULL)")


def _find_components(
    points: DataFrame, num_passes: int, prefix_bits: int, search: _SearchConfig
) -> DataFrame:
    """Compute connected components from sliding-window edges and those the windows cannot cover."""
    points = project(points, "id", "family", "vector", handle="xxhash64(point)")
    seeds = range(_SIGNATURE_WORDS, _SIGNATURE_WORDS + num_passes)
    components = _find_window_components(points, seeds, search)
    labelled = save_step(_with_component_labels(points, components, search.window))
    oversized = _find_oversized_ranges(labelled, seeds, prefix_bits, search.window)
    range_edges = _find_edges_by_tile(
        extend(oversized, settled="false"), _RANGE_KEYS, points, search.threshold
    )
    extra_edges = save_step(
        union(_find_large_component_edges(labelled, search.threshold), range_edges)
    )
    if extra_edges.isEmpty():
        return components
    return connected_components(
        union(project(components, a="node", b="component"), extra_edges)
    )


def _find_window_components(
    points: DataFrame, seeds: Sequence[int], search: _SearchConfig
) -> DataFrame:
    """Build components from all passes. The initial passes connect most of any large cluster."""
    initial = extend(_hash_points(points, seeds[:_INITIAL_PASSES]), side="id")
    components = connected_components(_find_neighbour_edges(initial, points, search))
    edges = [project(components, a="node", b="component")]
    for seed_batch in batched(seeds[_INITIAL_PASSES:], _PASSES_PER_JOB):
        labelled = lookup_join(
            _hash_points(points, seed_batch),
            components.withColumnRenamed("node", "id"),
            "id",
        )
        labelled = extend(labelled, side="coalesce(component, id)")
        edges.append(save_step(_find_neighbour_edges(labelled, points, search)))
    return connected_components(union(*edges))


def _hash_points(points: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Replace each point's vector with its SimHash `signature` and sort `keys`, one per seed."""

    @F.arrow_udf("struct<signature: array<long>, keys: array<long>>")
    def compute_hashes(vectors: pa.Array) -> pa.Array:
        words = _simhash([*range(_SIGNATURE_WORDS), *seeds], vectors)
        parts = map(row_lists, np.hsplit(words, [_SIGNATURE_WORDS]))
        return pa.StructArray.from_arrays(list(parts), ["signature", "keys"])

    hashed = points.withColumn("hashes", compute_hashes("vector"))
    return hashed.select(*points.drop("vector").columns, "hashes.*")


def _find_neighbour_edges(
    hashed: DataFrame, points: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Prefilter each pass by signature, then verify candidates in segments overlapping by a window.

    Filtering only moves the remaining rows closer together, so neighbours stay within a window.
    """
    keyed = hashed.select("*", F.posexplode("keys").alias("pass", "key"))
    keyed = keyed.select(*_SORT_KEYS, "side", "signature")
    sorted_rows = keyed.repartitionByRange(*_SORT_KEYS).sortWithinPartitions(
        *_SORT_KEYS
    )
    candidates = save_step(
        sorted_rows.mapInArrow(
            partial(_filter_candidates, search), keyed.select(_SORT_KEYS).schema
        )
    )
    vectors = filter_by_ids(
        points.drop("family"), "handle", project(candidates, id="handle"), "left_semi"
    )
    ranked = with_row_number(candidates, _SORT_KEYS[0], _SORT_KEYS[1:], "rank")
    ranked_vectors = lookup_join(ranked.drop("key"), vectors, "handle", "inner").drop(
        "handle"
    )
    size = search.window * _WINDOWS_PER_SEGMENT
    segment_ids = (
        f"sequence(greatest(rank - {search.window}, 0) DIV {size}, rank DIV {size})"
    )
    return map_groups(
        extend(ranked_vectors, stretch=f"explode({segment_ids})"),
        ["pass", "family", "stretch"],
        partial(_find_segment_edges, search.threshold, search.window),
        "a long, b long",
    )


def _filter_candidates(
    search: _SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of a sorted partition that may match a neighbour in another component.

    The first and last `window` rows are always kept, as they have neighbours in other partitions.
    """
    carryover, is_candidate, rows_seen = [], np.zeros(0, bool), 0
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        is_candidate = np.append(
            is_candidate, rows_seen + np.arange(len(batch)) < search.window
        )
        rows_seen += len(batch)
        signatures = rows["signature"].flatten().to_numpy().view(np.uint64)
        words = signatures.reshape(len(rows), -1).T.copy()
        component_ids = rows["side"].to_numpy()
        for lag in range(1, min(search.window + 1, len(rows))):
            distances = np.bitwise_count(words[:, lag:] ^ words[:, :-lag]).sum(
                0, np.uint16
            )
            is_close = (distances <= search.differing_bits) & (
                component_ids[lag:] != component_ids[:-lag]
            )
            is_candidate[lag:] |= is_close
            is_candidate[:-lag] |= is_close
        num_ready = max(len(rows) - search.window, 0)
        yield rows.select(_SORT_KEYS)[:num_ready].filter(
            pa.array(is_candidate[:num_ready])
        )
        carryover, is_candidate = [rows[num_ready:]], is_candidate[num_ready:]
    yield from (rows.select(_SORT_KEYS) for rows in carryover)


def _simhash(seeds: Sequence[int], vectors: pa.Array) -> np.ndarray:
    """Pack the signs of `_KEY_BITS` random projections into one integer per vector and seed."""
    lengths = pc.list_value_length(vectors).to_numpy()
    words = np.zeros((len(vectors), len(seeds)), np.int64)
    for length in np.unique(lengths):
        unit_vectors = _normalize_vectors(
            vectors.filter(lengths == length).to_numpy(zero_copy_only=False)
        )
        for seed_index, seed in enumerate(seeds):
            signs = np.packbits(
                unit_vectors @ _random_projections(seed, length) > 0, axis=1
            )
            words[lengths == length, seed_index] = signs.view(">i8").ravel()
    return words


@lru_cache(maxsize=_SIGNATURE_WORDS + _PASSES_PER_JOB)
def _random_projections(seed: int, length: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((length, _KEY_BITS))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return a matrix of L2-normalized rows. Rescaling first avoids overflow when squaring."""
    matrix = np.concatenate(vectors, dtype=np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_segment_edges(
    threshold: float, window: int, stretch: Group
) -> Iterator[tuple[int, int]]:
    """Compare each vector with the next `window` vectors, returning at most one edge per vector."""
    order = np.argsort(stretch["rank"])
    unit_vectors = _normalize_vectors(stretch["vector"][order])
    ids, nodes = np.unique(stretch["id"][order], return_inverse=True)
    pairs = []
    for start in range(0, len(unit_vectors), window):
        cosines = (
            unit_vectors[start : start + window]
            @ unit_vectors[start : start + 2 * window].T
        )
        row, col = np.nonzero(cosines >= threshold)
        in_window = (col > row) & (col <= row + window)
        pairs.append(nodes[start + np.array([row[in_window], col[in_window]])])
    roots = ids[_find_roots(len(ids), *np.hstack(pairs))]
    return zip(ids[ids != roots].tolist(), roots[ids != roots].tolist(), strict=True)


def _find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the edges and return the smallest node in each node's component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        endpoint_roots = roots[left[unmerged]], roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _with_component_labels(
    points: DataFrame, components: DataFrame, window: int
) -> DataFrame:
    """Add each point's component id as `side`, flagged `large` if its size exceeds the window."""
    labelled = lookup_join(points, components.withColumnRenamed("node", "id"), "id")
    labelled = project(labelled, *points.columns, side="coalesce(component, id)")
    sizes = summarise(labelled, "family", "side", members="count(*)")
    with_sizes = lookup_join(
        labelled, save_step(sizes.filter(f"members > {window}")), ["family", "side"]
    )
    return project(with_sizes, *labelled.columns, large="members IS NOT NULL")


def _find_oversized_ranges(
    labelled: DataFrame, seeds: Sequence[int], prefix_bits: int, window: int
) -> DataFrame:
    """Return the points in each pass's `prefix` ranges that hold more keys than a window spans.

    Members of large components count towards the range size, but are handled by
    `_find_large_component_edges`.
    """
    parts = []
    for seed_batch in batched(seeds, _PASSES_PER_JOB):
        keyed = _hash_points(labelled, seed_batch).select(
            "*", F.posexplode("keys").alias("pass", "key")
        )
        prefix = f"xxhash64(pass + {seed_batch[0]}, shiftright(key, {_KEY_BITS - prefix_bits}))"
        parts.append(project(keyed, "family", "handle", "side", "large", prefix=prefix))
    rows = union(*parts)
    oversized = summarise(rows, *_RANGE_KEYS, members="count(*)").filter(
        f"members > {window + 1}"
    )
    range_points = lookup_join(
        rows.filter("NOT large"), save_step(oversized), _RANGE_KEYS, "left_semi"
    )
    return _merge_ranges_if_cheaper(save_step(range_points.drop("large")))


def _merge_ranges_if_cheaper(range_points: DataFrame) -> DataFrame:
    """Merge a family's overlapping ranges into one, unless that would produce more tiled rows."""
    tile_cost = f"members * ceil(members / {_VECTORS_PER_SEARCH_BLOCK})"
    range_sizes = summarise(range_points, *_RANGE_KEYS, members="count(*)")
    unmerged_costs = summarise(range_sizes, "family", apart=f"sum({tile_cost})")
    merged_sizes = summarise(range_points, "family", members="count(DISTINCT handle)")
    merge_flags = project(
        lookup_join(merged_sizes, unmerged_costs, "family"),
        "family",
        merged=f"{tile_cost} <= apart",
    )
    rekeyed = extend(
        lookup_join(range_points, merge_flags, "family"),
        prefix="if(merged, 0L, prefix)",
    )
    return save_step(rekeyed.drop("merged").distinct())


def _find_large_component_edges(labelled: DataFrame, threshold: float) -> DataFrame:
    """Find edges connecting each large component to every component that its members match."""
    candidates = save_step(_find_pivot_candidates(labelled, threshold))
    sizes = summarise(
        candidates,
        *_COMPONENT_KEYS,
        inside="count_if(side = component)",
        outside="count_if(side <> component)",
    )
    # Only member/non-member pairs matter, so mark the larger set `settled` to skip pairs within it.
    rows = project(
        lookup_join(candidates, sizes.filter("outside > 0"), _COMPONENT_KEYS, "inner"),
        *candidates.columns,
        settled="(side = component) = (inside >= outside)",
    )
    return _find_edges_by_tile(rows, _COMPONENT_KEYS, labelled, threshold)


def _find_pivot_candidates(labelled: DataFrame, threshold: float) -> DataFrame:
    """Return the members of each large `component` and all points that could match one of them.

    One member serves as the pivot. By the triangle inequality, a point that matches any member is
    no farther from the pivot than the farthest member plus the threshold angle.
    """
    members = labelled.filter("large")
    pivots = save_step(
        summarise(members, "family", "side", pivot="min_by(vector, handle)")
    )
    cosine = F.arrow_udf(_cosine_similarities, "double")("vector", "pivot")
    scored = lookup_join(members, pivots, ["family", "side"], "inner").withColumn(
        "cosine", cosine
    )
    radii = save_step(summarise(scored, "family", "side", radius="acos(min(cosine))"))
    pivot_queries = project(
        lookup_join(pivots, radii, ["family", "side"], "inner"),
        "family",
        "side",
        id="side",
        vector="pivot",
        large="true",
        settled="false",
        reach=f"cos(least(radius + {math.acos(threshold)}D, pi())) - 1e-6",
    )
    targets = project(
        labelled,
        "family",
        "side",
        "vector",
        "large",
        id="handle",
        settled="true",
        reach="1D",
    )
    return map_groups(
        into_tiles(
            union(pivot_queries, targets), ["family"], "1", _VECTORS_PER_SEARCH_BLOCK
        ),
        ["family", *TILE_KEYS],
        _find_pivot_candidates_in_tile,
        "component long, family string, handle long, side long",
    )


def _cosine_similarities(vectors: pa.Array, others: pa.Array) -> pa.Array:
    """Compute row-wise cosine similarity. Both vectors in a row must have the same dimension."""
    lengths = pc.list_value_length(vectors).to_numpy()
    left, right = (
        column.to_numpy(zero_copy_only=False) for column in (vectors, others)
    )
    cosines = np.zeros(len(vectors))
    for length in np.unique(lengths):
        mask = lengths == length
        cosines[mask] = np.vecdot(
            _normalize_vectors(left[mask]), _normalize_vectors(right[mask])
        )
    return pa.array(cosines.clip(-1, 1))


def _find_pivot_candidates_in_tile(tile: Group) -> Iterator[tuple[int, str, int, int]]:
    component_ids = tile["side"]
    for pivots, rows in _find_similar_pairs(tile, tile["reach"]):
        # Two matching large components are candidates of each other, so compare them only once.
        mask = tile["settled"][rows] & (
            ~tile["large"][rows] | (component_ids[rows] >= component_ids[pivots])
        )
        columns = (
            component_ids[pivots],
            tile["family"][rows],
            tile["id"][rows],
            component_ids[rows],
        )
        yield from zip(*(column[mask].tolist() for column in columns), strict=True)


def _find_edges_by_tile(
    rows: DataFrame, keys: Sequence[str], points: DataFrame, threshold: float
) -> DataFrame:
    """Find edges between components, comparing rows that share `keys` unless both are `settled`."""
    tiles = into_tiles(extend(rows, id="handle"), keys, "1", _VECTORS_PER_SEARCH_BLOCK)
    return map_groups(
        lookup_join(
            tiles,
            points.select("family", "handle", "vector"),
            ["family", "handle"],
            "inner",
        ),
        [*keys, *TILE_KEYS],
        partial(_find_edges_in_tile, threshold),
        "a long, b long",
    )


def _find_edges_in_tile(threshold: float, tile: Group) -> Iterator[tuple[int, int]]:
    """Merge the components of matching rows, returning at most one edge per component."""
    ids, nodes = np.unique(tile["side"], return_inverse=True)
    parents = np.arange(len(ids))
    for rows, matches in _find_similar_pairs(tile, np.full(len(nodes), threshold)):
        parents = _find_roots(len(ids), parents[nodes[rows]], parents[nodes[matches]])[
            parents
        ]
    roots = ids[parents]
    return zip(ids[ids != roots].tolist(), roots[ids != roots].tolist(), strict=True)


def _find_similar_pairs(
    tile: Group, least: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of the tile's query rows (those not `settled`) and of their matches.

    `least` holds each row's minimum cosine similarity; the query row's value applies to a pair.
    """
    unit_vectors = _normalize_vectors(tile["vector"])
    block = tile["block"]
    settled = tile["settled"]
    low, high = (tile[key][0] for key in TILE_KEYS)
    for query_block in np.unique(block[~settled]):
        query_rows = np.flatnonzero((block == query_block) & ~settled)
        target_rows = np.flatnonzero(
            block == high if query_block == low else (block == low) & settled
        )
        target_vectors = unit_vectors[target_rows].T
        for start in range(0, len(query_rows), _ROWS_PER_MATMUL):
            rows = query_rows[start : start + _ROWS_PER_MATMUL]
            matches = np.flatnonzero(
                unit_vectors[rows] @ target_vectors >= least[rows, None]
            )
            yield rows[matches // len(target_rows)], target_rows[
                matches % len(target_rows)
            ]


def _count_neighbours(members: DataFrame, threshold: float) -> DataFrame:
    """Return each `point` with its `component` and `links`, the count of other points' matching rows."""
    members = save_step(_with_core_flag(members, threshold))
    core_sizes = summarise(
        members, *_COMPONENT_KEYS, core="sum(if(settled, copies, 0))"
    )
    core_counts = project(
        lookup_join(members, core_sizes, _COMPONENT_KEYS),
        "point",
        "component",
        links="if(settled, core - copies, 0)",
    )
    tile_counts = map_groups(
        into_tiles(members, _COMPONENT_KEYS, "1", _VECTORS_PER_BLOCK),
        [*_COMPONENT_KEYS, *TILE_KEYS],
        partial(_count_neighbours_in_tile, threshold),
        "point string, component long, links long",
    )
    return summarise(
        union(core_counts, tile_counts), "point", "component", links="sum(links)"
    )


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Flag members within half the threshold angle of their component's centroid as `settled`."""
    coordinates = members.select(
        *_COMPONENT_KEYS, F.posexplode("vector").alias("axis", "number")
    )
    means = summarise(coordinates, *_COMPONENT_KEYS, "axis", mean="avg(number)")
    centroids = summarise(
        means, *_COMPONENT_KEYS, centre="sort_array(collect_list(struct(axis, mean)))"
    )

    def dot(left: str, right: str) -> str:
        products = f"zip_with({left}, {right}, (x, y) -> double(x) * y)"
        return f"aggregate({products}, 0D, (total, x) -> total + x)"

    with_dot_products = extend(
        lookup_join(members, centroids, _COMPONENT_KEYS),
        along=dot("vector", "centre.mean"),
        square=dot("vector", "vector"),
        centre_square=dot("centre.mean", "centre.mean"),
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    is_core = f"""
        least(square, centre_square) > 1e-100 AND greatest(square, centre_square) < 1e100
        AND along >= {half_angle_cosine}D * sqrt(square * centre_square)"""
    return project(with_dot_products, *members.columns, settled=is_core)


def _count_neighbours_in_tile(
    threshold: float, tile: Group
) -> Iterator[tuple[str, int, int]]:
    unit_vectors = _normalize_vectors(tile["vector"])
    copies = tile["copies"]
    is_query = ~tile["settled"]
    match_masks = dict(
        zip(
            np.flatnonzero(is_query),
            unit_vectors[is_query] @ unit_vectors.T >= threshold,
            strict=True,
        )
    )
    counts = np.zeros(len(unit_vectors), np.int64)
    for row, target_rows in iter_comparisons(tile):
        neighbours = target_rows[match_masks[row][target_rows]]
        counts[row] += copies[neighbours].sum()
        counts[neighbours] += copies[row]
    columns = (tile["point"], tile["component"], counts)
    return zip(*(column[counts > 0].tolist() for column in columns), strict=True)
