"""Exact pairwise comparisons within groups of any size, split into bounded tiles.

Members marked `settled` are compared only with unsettled members, not with each other. A skewed
group of duplicates is almost entirely settled, so its cost is linear rather than quadratic.
Each group is hashed into blocks, and a tile is a pair of blocks. Row pairs are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fondsmith.operators.frames import extend, lookup_join, project, summarise

# Column arrays for rows that share the same grouping keys.
Group = dict[str, np.ndarray]

TILE_KEYS = ["low_block", "high_block"]

_MAX_SPLIT_FACTOR = 16


def into_tiles(
    members_df: DataFrame, keys: Sequence[str], weight_expr: str, block_size: int
) -> DataFrame:
    """Replicate each member to every tile it belongs to, adding `block` and `TILE_KEYS`.

    Args:
        members_df: Rows with the grouping `keys`, an `id` and a `settled` flag.
        weight_expr: SQL expression for a member's weight. A block holds a weight of about
            `block_size` each of settled and unsettled members. When unsettled members are few,
            they are cheap to replicate, so the settled members are split into smaller blocks.
    """
    unsettled_weight = f"sum(if(settled, 0, {weight_expr}))"
    settled_block_size = f"least(greatest({unsettled_weight}, {block_size / _MAX_SPLIT_FACTOR}D), {block_size})"
    block_counts_df = summarise(
        members_df,
        *keys,
        open_blocks=f"ceil({unsettled_weight} / {block_size})",
        settled_blocks=f"ceil(sum(if(settled, {weight_expr}, 0)) / {settled_block_size})",
    )
    assigned_df = extend(
        lookup_join(
            members_df, block_counts_df.where("open_blocks > 0"), keys, "inner"
        ),
        block="pmod(xxhash64(id), if(settled, settled_blocks, open_blocks))",
    )
    num_partner_blocks = (
        "if(settled, open_blocks, greatest(open_blocks, settled_blocks))"
    )
    return project(
        extend(assigned_df, partner=f"explode(sequence(0, {num_partner_blocks} - 1))"),
        *members_df.columns,
        "block",
        low_block="least(block, partner)",
        high_block="greatest(block, partner)",
    )


def iter_comparisons(tile: Group) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each unsettled row index with its candidates. Each pair occurs once across tiles."""
    settled, block = tile["settled"], tile["block"]
    is_diagonal = tile["low_block"][0] == tile["high_block"][0]
    indices = np.arange(len(block))
    for index in indices[~settled]:
        candidates = indices[
            (settled | (indices > index)) & (is_diagonal | (block != block[index]))
        ]
        if len(candidates):
            yield index, candidates


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Group], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` like `groupBy(keys).applyInArrow`, but send small groups to Python in batches."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (row for group in _iter_groups(batches, keys) for row in func(group))
        for chunk in batched(results, 10_000):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), arrow_schema
            )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Group]:
    pending_group: Group = {}
    for batch in filter(len, batches):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
        }
        if pending_group:
            columns = {
                name: np.concatenate([pending_group[name], columns[name]])
                for name in columns
            }
        key_changed = np.any(
            [columns[key][1:] != columns[key][:-1] for key in keys], axis=0
        )
        group_starts = [0, *(np.flatnonzero(key_changed) + 1)]
        for start, stop in pairwise(group_starts):
            yield {name: values[start:stop] for name, values in columns.items()}
        pending_group = {
            name: values[group_starts[-1] :] for name, values in columns.items()
        }
    if pending_group:
        yield pending_group
