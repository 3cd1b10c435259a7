"""Candidate bucketing by rare shingles, for large groups of documents with heavy text overlap.

Implements prefix and positional filtering; see Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (WWW 2008). With shingles sorted by ascending frequency, the overlap of two
sets is bounded by the number of shingles remaining in either at their first shared shingle. Each
set therefore needs buckets only for a short prefix, which excludes group-wide boilerplate.
"""

from pyspark.sql import DataFrame

from fondsmith.operators.execution import save_step
from fondsmith.operators.frames import extend, lookup_join, project, summarise

_MEMBER_COLUMNS = ["crowd", "id", "size", "side"]


def rare_shingle_buckets(members_df: DataFrame, threshold: float) -> DataFrame:
    """Bucket each group's sets so that any similar pair from different components shares a bucket.

    Args:
        members_df: Rows with an `id`, its distinct numeric `shingles`, and its known component
            (`side`). `crowd` identifies the group by its majority component.
        threshold: Minimum Jaccard similarity at which two sets must share a bucket.

    Returns:
        One row per member and `bucket`, with `crowd`, `id`, `size` and `side`.
    """
    min_similarity = f"{threshold - 1e-9}D"
    postings_df = _explode_weighted_shingles(members_df)
    bucket_stats_df = summarise(
        postings_df, "bucket", holders="count(*)", mixed="min(side) <> max(side)"
    )
    ranked_df = extend(
        lookup_join(postings_df, bucket_stats_df.filter("mixed"), "bucket", "inner"),
        remaining="""sum(weight) OVER (
            PARTITION BY crowd, id, digest ORDER BY holders DESC, bucket)""",
    )
    prefixes_df = save_step(ranked_df.filter(f"remaining >= {min_similarity} * size"))
    min_sizes_df = summarise(
        prefixes_df,
        "bucket",
        smallest="min(size)",
        smallest_outsider="min(size) FILTER (WHERE side <> crowd)",
    )
    min_candidate_size = "if(side = crowd, smallest_outsider, smallest)"
    positional_filter = (
        f"remaining >= {min_similarity} * (size + {min_candidate_size} - remaining)"
    )
    return (
        lookup_join(prefixes_df, min_sizes_df, "bucket", "inner")
        .filter(positional_filter)
        .select(*_MEMBER_COLUMNS, "bucket")
    )


def _explode_weighted_shingles(members_df: DataFrame) -> DataFrame:
    """Explode each set into one row per shingle, with its `bucket` and `weight` in the set.

    A group's core is the smallest set in its majority component. All shingles that a set shares
    with the core collapse into one weighted row, so common text is counted but never exploded.
    """
    sets_df = save_step(
        extend(members_df, size="bigint(size(shingles))", digest="xxhash64(shingles)")
    )
    cores_df = summarise(
        sets_df.filter("side = crowd"), "crowd", core="min_by(shingles, size)"
    )
    with_core_df = lookup_join(sets_df, save_step(cores_df), "crowd", "inner")
    non_core_df = project(
        with_core_df, *_MEMBER_COLUMNS, "digest", own="array_except(shingles, core)"
    )
    exploded_df = project(
        extend(non_core_df, of_core="size - size(own)"),
        "* EXCEPT (own)",
        shingle="explode(array_append(own, bigint(NULL)))",
    )
    postings_df = extend(
        exploded_df,
        bucket="xxhash64(crowd, shingle)",
        weight="if(shingle IS NULL, of_core, 1)",
    )
    return save_step(postings_df.drop("shingle", "of_core"))
