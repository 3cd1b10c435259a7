"""Near-duplicate detection using LSH banding of HyperMinHash sketches.

Documents with identical shingle sets are deduplicated first. The rest share a bucket if one band
of their registers matches, and three passes cover every pair in a bucket:

1. Compare each member with the bucket's smallest set. This connects most near-duplicate
   clusters, regardless of size, with one comparison per member.
2. If a bucket still spans several components, mark the largest as `settled`. Split the bucket
   into small sub-buckets and compare the other members within their sub-bucket. This also
   connects sparsely linked clusters, and the cost stays linear in their size.
3. If a bucket was split, its unmatched members must still be compared with every member they
   could match. Group buckets by settled component (`crowd`) and rebucket each group by its rare
   shingles. This loses no matches and separates texts that only share a passage. A group without
   rare shingles keeps its original buckets.

Pairs are first filtered by the collision-corrected Jaccard estimate. Texts are fetched only for
documents that pass, and every match is verified on the full sets of 64-bit shingle hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fondsmith.llm.frames import filter_by_ids, unique_column_name, sanitize_text
from fondsmith.llm.hyperminhash import (
    REGISTER_TYPE,
    estimate_jaccard,
    hash_shingles,
    build_sketch,
)
from fondsmith.llm.rare_shingles import rare_shingle_buckets
from fondsmith.llm.tiles import (
    TILE_KEYS,
    Group,
    iter_comparisons,
    into_tiles,
    map_groups,
)
from fondsmith.llm.workers import make_text_udf
from fondsmith.operators.components import connected_components
from fondsmith.operators.execution import save_step
from fondsmith.operators.frames import extend, lookup_join, project, summarise

_SKETCH_TYPE = pa.struct(
    {"size": pa.int64(), "fingerprint": pa.binary(), "registers": pa.binary()}
)
_BUCKET_KEYS = ["band", "bucket"]
_ANY_BAND = -1
# A block holds up to about 2,000 short documents, or fewer long ones with 16 MB of shingles.
_BLOCK_WEIGHT = 2_000_000
_MEMBER_WEIGHT = "size + 1000"
_PARTS_PER_BLOCK = 8
# Pairs estimated up to this many standard errors below the threshold are still verified.
_TOLERANCE = 4.5


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity `s` shares no bucket with probability `(1 - s ** rows) ** bands`. With
    the defaults that is 5 in a million at 0.8, and less than 1 in a trillion at 0.9.

    Attributes:
        words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two shingle sets to match.
        bands: Number of LSH bands. Each document falls into one bucket per band.
        rows: Number of registers per band.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.words, self.bands - 1, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"{self} needs words, rows, several bands and a threshold in (0, 1]"
            )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return the `size`, `fingerprint` and `registers` of each text's shingle set.

        A text without words has size 0 and a null fingerprint and registers.
        """
        rows = []
        for text in texts.cast(pa.large_binary()).to_pylist():
            shingles = hash_shingles(text, self.words)
            if len(shingles):
                registers = build_sketch(shingles, self.bands * self.rows)
                rows.append(
                    (len(shingles), xxh3_128_digest(shingles), registers.tobytes())
                )
            else:
                rows.append((0, None, None))
        return pa.array(rows, _SKETCH_TYPE)

    def sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's `hash_shingles` result serialized as bytes."""
        sets = (
            hash_shingles(text, self.words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array([shingles.tobytes() for shingles in sets], pa.binary())

    def lists(self, texts: pa.Array) -> pa.Array:
        """Return each text's `hash_shingles` result as signed integers, for Spark compatibility."""
        hashes = [
            np.frombuffer(shingles, np.int64)
            for shingles in self.sets(texts).to_pylist()
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    def candidates(
        self, tile: Group, side: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield tile rows with their sketch-based candidates from other components (`side`)."""
        sizes, band = tile["size"], tile["band"][0]
        registers = np.frombuffer(b"".join(tile["registers"]), REGISTER_TYPE)
        registers = registers.reshape(len(sizes), -1)
        for row, others in iter_comparisons(tile):
            ratio = np.minimum(sizes[others], sizes[row]) / np.maximum(
                sizes[others], sizes[row]
            )
            others = others[
                (side[others] != side[row]) & (ratio > self.threshold - 1e-9)
            ]
            if len(others) and band != _ANY_BAND:
                # Compare a pair that shares several buckets only in its first matching band.
                matches = (registers[others] == registers[row]).reshape(
                    -1, self.bands, self.rows
                )
                others = others[matches.all(axis=2).argmax(axis=1) == band]
            if len(others):
                estimate, num_filled = estimate_jaccard(
                    registers[row], sizes[row], registers[others], sizes[others]
                )
                min_estimate = self._least_estimate(
                    num_filled, sizes[row] + sizes[others]
                )
                yield row, others[estimate >= min_estimate]

    def suspects(self, tile: Group) -> np.ndarray:
        """Return a mask of the tile rows that belong to at least one candidate pair."""
        has_candidate = np.zeros(len(tile["id"]), bool)
        for row, others in self.candidates(tile, tile["side"]):
            has_candidate[others] = True
            has_candidate[row] |= len(others) > 0
        return has_candidate

    def links(self, tile: Group) -> Iterator[tuple[int, int]]:
        """Yield a tile's edges verified by exact Jaccard, skipping rows already connected."""
        threshold = Fraction(str(self.threshold))
        labels = tile["side"].copy()
        sets = [np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"]]
        for row, others in self.candidates(tile, labels):
            for other in others:
                if labels[other] == labels[row]:
                    continue
                intersection_size = len(
                    np.intersect1d(sets[row], sets[other], assume_unique=True)
                )
                union_size = len(sets[row]) + len(sets[other]) - intersection_size
                if (
                    intersection_size * threshold.denominator
                    >= union_size * threshold.numerator
                ):
                    labels[labels == labels[other]] = labels[row]
                    yield tile["side"][row], tile["side"][other]

    def _least_estimate(
        self, num_filled: np.ndarray, combined_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the minimum Jaccard estimate that qualifies a pair for verification.

        Filled buckets sample the union without replacement, so small sets have a lower error.
        """
        unsampled = np.maximum(
            1 - num_filled * (1 + self.threshold) / combined_sizes, 0
        )
        std_error = np.sqrt(
            self.threshold * (1 - self.threshold) * unsampled / num_filled
        )
        return self.threshold - _TOLERANCE * std_error - 1 / num_filled


def cluster_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates.

    Texts without words, including null and empty ones, never match. Long texts are compared in
    full. Rows with a null id never match either; they get a null component and are kept.
    Duplicate rows get identical results. Different texts should have different ids, or their
    components may be merged. Other columns are not read, and empty input gives empty output.

    Returns:
        One row per input row, with its integer id, `n_shingles`, `component_id`, and `kept`,
        which is true if the id equals `component_id`.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )
    sketch_udf = make_text_udf(
        docs.sparkSession,
        similarity.sketches,
        "size long, fingerprint binary, registers binary",
    )
    sketches = texts.select("id", sketch_udf("text").alias("sketch")).select(
        "id", "sketch.*"
    )
    sketches = save_step(sketches)
    is_matchable = "id IS NOT NULL AND size > 0"
    sets = save_step(
        summarise(
            sketches.filter(is_matchable),
            "fingerprint",
            "size",
            "registers",
            id="min(id)",
        )
    )
    components = _find_components(sets, texts, similarity)
    component_lookup = project(
        lookup_join(sets, components, "id"),
        "fingerprint",
        component_id="coalesce(component, id)",
    )
    clustered = lookup_join(
        sketches.filter(is_matchable), component_lookup, "fingerprint"
    )
    unmatchable = extend(sketches.filter(f"NOT ({is_matchable})"), component_id="id")
    return clustered.unionByName(unmatchable).select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        "component_id",
        F.expr("id <=> component_id").alias("kept"),
    )


def drop_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Return the rows that `cluster_near_copies` keeps, preserving all columns regardless of name.

    Kept rows with the same non-null id and text are deduplicated.
    """
    clusters = cluster_near_copies(docs, id_col, text_col, similarity).dropna(
        subset=id_col
    )
    id_summary = summarise(
        clusters.withColumnRenamed(id_col, "id"),
        "id",
        kept="bool_or(kept)",
        rows="count(*)",
    )
    duplicate_ids = save_step(id_summary.filter("NOT kept OR rows > 1"))
    unique_docs = filter_by_ids(docs, id_col, duplicate_ids, "left_anti")
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    row_number_col = unique_column_name(docs, "place")
    ranked_docs = filter_by_ids(
        docs, id_col, duplicate_ids.filter("kept"), "left_semi"
    ).withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(id_col, text_col).orderBy(id_col)),
    )
    return unique_docs.union(
        ranked_docs.filter(F.col(row_number_col) == 1).drop(row_number_col)
    )


def _find_components(
    sets: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the `component` of each `id`, omitting the smallest id in each component."""
    members = _find_candidate_buckets(sets, similarity)
    components = _join_up(
        save_step(_build_star_buckets(members)), sets, texts, similarity
    )

    mixed = save_step(_find_mixed_buckets(_with_component_labels(members, components)))
    sub_buckets = extend(
        mixed, bucket="xxhash64(bucket, pmod(xxhash64(band, id), parts))"
    )
    components = _merged(components, _join_up(sub_buckets, sets, texts, similarity))

    oversized = save_step(
        _find_mixed_buckets(
            _with_component_labels(mixed.filter("parts > 1"), components)
        )
    )
    if oversized.isEmpty():
        return components
    rebucketed = save_step(_rebucket_oversized(oversized, texts, similarity))
    if rebucketed.isEmpty():
        return components
    return _merged(components, _join_up(rebucketed, sets, texts, similarity))


def _build_star_buckets(members: DataFrame) -> DataFrame:
    """Build one bucket per `smallest` set, pairing it once with each member of its LSH buckets."""
    stars = project(
        members.filter("id <> smallest.id"),
        "inline(array(struct(id, size, true AS settled),"
        " struct(smallest.id, smallest.size, false AS settled)))",
        band=str(_ANY_BAND),
        bucket="smallest.id",
    )
    return extend(stars.distinct(), side="id")


def _with_component_labels(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's current component as `side`, defaulting to its own id."""
    return project(
        lookup_join(members, components, "id"),
        *_BUCKET_KEYS,
        "id",
        "size",
        side="coalesce(component, id)",
    )


def _find_mixed_buckets(labelled_members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components.

    Adds the bucket's largest component (`main`), its number of sub-buckets (`parts`), and whether
    the member belongs to that component (`settled`).
    """
    bucket_stats = summarise(
        summarise(
            labelled_members, *_BUCKET_KEYS, "side", weight=f"sum({_MEMBER_WEIGHT})"
        ),
        *_BUCKET_KEYS,
        sides="count(*)",
        main="max(struct(weight, side)).side",
        parts=f"ceil(sum(weight) * {_PARTS_PER_BLOCK} / {_BLOCK_WEIGHT})",
    )
    mixed = lookup_join(
        labelled_members, bucket_stats.filter("sides > 1"), _BUCKET_KEYS, "inner"
    )
    return project(
        mixed, *labelled_members.columns, "main", "parts", settled="side = main"
    )


def _rebucket_oversized(
    oversized: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Rebucket each `crowd` group by rare shingles, unless its LSH buckets yield fewer pairs."""
    by_band = extend(oversized, crowd="main")
    shingles_udf = make_text_udf(texts.sparkSession, similarity.lists, "array<long>")
    shingled = filter_by_ids(texts, "id", oversized, "left_semi").withColumn(
        "shingles", shingles_udf("text")
    )
    groups = by_band.select("crowd", "id", "side").distinct()
    members = lookup_join(shingled.drop("text").distinct(), groups, "id", "inner")
    buckets = save_step(rare_shingle_buckets(members, similarity.threshold))
    by_shingle = _find_mixed_buckets(extend(buckets, band=str(_ANY_BAND)))

    combined = extend(by_band.unionByName(by_shingle), banded=f"band <> {_ANY_BAND}")
    costs = summarise(
        combined,
        "crowd",
        "banded",
        *_BUCKET_KEYS,
        pairs="count_if(NOT settled) * sum(1D)",
    )
    best_strategy = summarise(
        costs, "crowd", banded="sum(if(banded, pairs, -pairs)) < 0"
    )
    return lookup_join(
        combined, save_step(best_strategy), ["crowd", "banded"], "left_semi"
    )


def _merged(components: DataFrame, joined: DataFrame) -> DataFrame:
    """Apply the component merges in `joined` to the existing `components` mapping."""
    remapped = lookup_join(
        components, project(joined, component="id", joined="component"), "component"
    )
    return project(remapped, "id", component="coalesce(joined, component)").unionByName(
        joined
    )


def _find_candidate_buckets(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the members of non-singleton LSH buckets, each with its bucket's `smallest` set."""
    band_bytes = similarity.rows * REGISTER_TYPE.itemsize
    band_hashes = (
        F.xxhash64(F.substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    )
    banded = sets.select(
        "id", "size", F.posexplode(F.array(*band_hashes)).alias(*_BUCKET_KEYS)
    )
    shared_buckets = summarise(banded, *_BUCKET_KEYS, members="count(*)").filter(
        "members > 1"
    )
    members = save_step(lookup_join(banded, shared_buckets, _BUCKET_KEYS, "left_semi"))
    smallest_sets = summarise(members, *_BUCKET_KEYS, smallest="min(struct(size, id))")
    return lookup_join(members, smallest_sets, _BUCKET_KEYS)


def _join_up(
    members: DataFrame, sets: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare members within each bucket and map `side` labels to their merged `component`."""
    keys = [*_BUCKET_KEYS, *TILE_KEYS]
    members = members.select(*_BUCKET_KEYS, "id", "size", "side", "settled")
    registers = filter_by_ids(
        sets.select("id", "size", "registers"), "id", members, "left_semi"
    )
    tiles = into_tiles(members, _BUCKET_KEYS, _MEMBER_WEIGHT, _BLOCK_WEIGHT)
    tiles = lookup_join(tiles, registers, ["id", "size"], "inner")

    def filter_candidates(tile: Group) -> Iterator[tuple]:
        has_candidate = similarity.suspects(tile)
        return zip(
            *(column[has_candidate].tolist() for column in tile.values()), strict=True
        )

    candidates = save_step(map_groups(tiles, keys, filter_candidates, tiles.schema))
    shingles_udf = make_text_udf(texts.sparkSession, similarity.sets, "binary")
    shingled = filter_by_ids(texts, "id", candidates, "left_semi").withColumn(
        "shingles", shingles_udf("text")
    )
    candidate_shingles = lookup_join(
        candidates, shingled.drop("text").distinct(), "id", "inner"
    )
    edges = map_groups(candidate_shingles, keys, similarity.links, "a long, b long")
    return connected_components(edges).withColumnRenamed("node", "id")
