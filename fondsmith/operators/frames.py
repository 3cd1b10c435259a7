"""Shorthands for naming SQL expressions, and joins for hot keys and for wide rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap of `split_off` has so many words of 64 bits. As a hash table that is about 50 MB.
_BITMAP_WORDS = 2**20


def _alias_expressions(columns: dict[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in columns.items()]


def project(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """`selectExpr` that takes the names of computed columns as keywords."""
    return rows.selectExpr(*kept, *_alias_expressions(columns))


def extend(rows: DataFrame, /, **columns: str) -> DataFrame:
    """`withColumns` for SQL expressions: add or replace columns and keep the others."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def summarise(rows: DataFrame, /, *keys: str, **aggregates: str) -> DataFrame:
    """`groupBy(...).agg(...)` that takes the names of the aggregates as keywords."""
    return rows.groupBy(*keys).agg(*map(F.expr, _alias_expressions(aggregates)))


def union(*frames: DataFrame) -> DataFrame:
    """All rows of frames that have the same column names."""
    combined, *others = frames
    for frame in others:
        combined = combined.unionByName(frame)
    return combined


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join many `rows` per key to the few that `table` has for it. Null keys match nothing.

    Adaptive execution splits the partition of a hot key only if both sides of the join come
    straight from a shuffle and no later step relies on the join's partitioning. A plain
    equality loses that whenever an aggregate on the same key comes before or after. Null-safe
    equality is partitioned on keys of its own, so here the split is always possible.

    Args:
        spread_by: A column with many values. Rows whose text key is null are spread by it,
            instead of all meeting in one partition.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    conditions = []
    for key, alias in aliases.items():
        probe = f"coalesce({key}, string({spread_by}))" if spread_by else key
        conditions.append(f"{probe} <=> {alias} AND {key} IS NOT NULL")
    joined = rows.join(
        table.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def hint_hash_build_side(rows: DataFrame) -> DataFrame:
    """Mark rows, one per key, that wide rows are joined to. The wide ones then need no sorting.

    Nor are they broadcast, which the size of their compressed files would suggest far too long.
    """
    return rows.hint("shuffle_hash")


def split_by_bloom_filter(
    rows: DataFrame, key: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Part the rows, without a shuffle, into those whose `key` may be in `keys` and the rest.

    The keys are hashed into a bitmap of fixed size, which is broadcast. The first part so holds
    some other rows too: about one in 67 for each million keys. Without keys it costs no scan.
    """
    word = f"pmod(xxhash64({key}), {_BITMAP_WORDS})"
    bit = f"pmod(hash({key}), 64)"
    slots = project(keys, _word=word, _bit=f"shiftleft(1L, {bit})")
    bitmap = summarise(slots, "_word", _bits="bit_or(_bit)")
    marked = rows.join(F.broadcast(bitmap), F.expr(f"{word} = _word"), "left")
    named = marked.filter(f"getbit(_bits, {bit}) = 1")
    rest = marked.filter(f"getbit(coalesce(_bits, 0L), {bit}) = 0")
    return named.drop(*bitmap.columns), rest.drop(*bitmap.columns)
