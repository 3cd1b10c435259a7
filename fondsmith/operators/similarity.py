"""Exact similarity join for strings within a Levenshtein distance of 2.

Each entry is split into segments. Two edits affect at most two segments, so an entry gets one
blocking key for each way of omitting two segments, and a probe gets the keys of every entry it
could match. Edit distance is computed only for pairs that share a key. Each key covers two thirds
of the string, so common words such as `family` rarely produce false candidates.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame

from fondsmith.functions.values import array_expr, struct_expr
from fondsmith.operators.execution import checkpoint, run_concurrently
from fondsmith.operators.frames import lookup_join, project, summarise, union

MAX_EDITS = 2

_SEGMENTS = 6
_TEXTS_PER_SALT = 200
_SALTED_KEY = ["kind", "key", "probe_salt", "entry_salt"]


def within_two_edits(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Return all probe-entry pairs of the same kind with an edit distance of at most 2.

    Args:
        probes: DataFrame with `kind` and `text` columns.
        entries: DataFrame with `kind` and `text` columns.

    Returns:
        One row per distinct pair, with `kind`, `probe`, `entry` and `distance` (in code points).
    """
    pairs = candidate_pairs(probes, entries)
    with_distance = project(
        pairs, "*", distance=f"levenshtein(probe, entry, {MAX_EDITS})"
    )
    return with_distance.filter("distance >= 0").distinct()


def candidate_pairs(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Return candidate pairs (`kind`, `probe`, `entry`), one row per shared blocking key.

    A hot key is small in bytes but produces many pairs, so adaptive query execution cannot detect
    the skew. Each side is therefore salted according to its own row count, replicated across the
    other side's salts, and explicitly repartitioned so that the partitions are not coalesced.
    """
    spark = probes.sparkSession
    probes, entries = run_concurrently(
        spark,
        lambda: _repartition_distinct_texts(probes),
        lambda: _repartition_distinct_texts(entries),
    )
    keys_by_side = {
        "probe": _generate_blocking_keys(probes, edited=True),
        "entry": _generate_blocking_keys(entries, edited=False),
    }
    all_keys = union(
        *(project(df, "key", side=f"'{side}'") for side, df in keys_by_side.items())
    )
    salt_counts = {
        f"{side}_salts": f"ceil(count_if(side = '{side}') / {_TEXTS_PER_SALT})"
        for side in keys_by_side
    }
    shared_keys = checkpoint(
        summarise(all_keys, "key", **salt_counts).filter(
            "probe_salts * entry_salts > 0"
        )
    )

    def salt_side(side: str, other_side: str) -> DataFrame:
        return project(
            # Force a sort-merge join: Spark estimates the size of the exploded keys from the much
            # smaller input and might otherwise broadcast them.
            lookup_join(keys_by_side[side].hint("merge"), shared_keys, "key", "inner"),
            "key",
            "kind",
            f"text AS {side}",
            f"pmod(xxhash64(text), {side}_salts) AS {side}_salt",
            f"explode(sequence(0, {other_side}_salts - 1)) AS {other_side}_salt",
        ).repartition(_shuffle_partition_count(shared_keys), *_SALTED_KEY)

    pairs = salt_side("probe", "entry").join(
        salt_side("entry", "probe").hint("merge"), _SALTED_KEY
    )
    return pairs.select("kind", "probe", "entry")


def _shuffle_partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _repartition_distinct_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate texts and repartition them before each is exploded into many blocking keys."""
    distinct_texts = texts.select("kind", "text").distinct()
    return checkpoint(
        distinct_texts.repartition(_shuffle_partition_count(texts), "text")
    )


def _generate_blocking_keys(texts: DataFrame, edited: bool) -> DataFrame:
    """Generate 15 blocking keys per text, or 115 covering its possible originals if `edited`.

    Edits in the `earlier` omitted segment offset the following text by `shift`, and edits across
    both omitted segments change the length by `growth`. Two edits in one segment are treated as
    edits in that segment and an adjacent one.
    """

    def get_edit_offsets(earlier: int, later: int) -> list[tuple[int, int]]:
        if not edited:
            return [(0, 0)]
        if later == earlier + 1:
            return [(0, growth) for growth in range(-MAX_EDITS, MAX_EDITS + 1)]
        return [
            (first, first + second) for first, second in product((-1, 0, 1), repeat=2)
        ]

    variants = (
        struct_expr(
            earlier=str(earlier), later=str(later), shift=str(shift), growth=str(growth)
        )
        for earlier, later in combinations(range(_SEGMENTS), 2)
        for shift, growth in get_edit_offsets(earlier, later)
    )
    exploded = project(
        project(texts, "*", size="length(text)"),
        "*",
        f"inline({array_expr(*variants)})",
    )

    def segment_start(segment: str) -> str:
        return f"int(bigint({segment}) * (size - growth) DIV {_SEGMENTS})"

    middle_start = segment_start("earlier + 1")
    head = f"left(text, {segment_start('earlier')})"
    middle = f"substring(text, {middle_start} + shift + 1, {segment_start('later')} - {middle_start})"
    tail = f"substring(text, {segment_start('later + 1')} + growth + 1)"
    return project(
        exploded.filter("size >= growth"),
        "kind",
        "text",
        key=f"xxhash64(kind, size - growth, earlier, later, {head}, {middle}, {tail})",
    )
