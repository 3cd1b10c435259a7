"""Skew-tolerant running and look-ahead aggregates per key.

A window function processes each key in a single task, which does not scale to global row numbering
(one key holds all rows) or to a package stuck in retries. These operators first range-partition
the rows evenly, apply windows within each partition, then add the carry-over for keys that span
partition boundaries.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.operators.execution import checkpoint
from fondsmith.operators.frames import project, summarise


class Scan(NamedTuple):
    """A window aggregate over the preceding or following rows, excluding the current row."""

    function: str
    value: str
    direction: str
    combination: str

    def over(self, value: str, keys: Sequence[str], order_by: Sequence[str]) -> str:
        order_clause = ", ".join(f"{column} {self.direction}" for column in order_by)
        return f"""
            {self.function}({value}) OVER (
                PARTITION BY {", ".join(keys)} ORDER BY {order_clause}
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def sum_preceding(value: str = "1") -> Scan:
    """Sum `value` over the key's preceding rows. The default gives a zero-based row number."""
    return Scan("sum", value, "ASC", "coalesce({inside}, 0) + coalesce({outside}, 0)")


def sum_following(value: str) -> Scan:
    """Sum `value` over the key's following rows."""
    return sum_preceding(value)._replace(direction="DESC")


def min_following(value: str) -> Scan:
    """Take the minimum non-null `value` over the key's following rows."""
    return Scan("min", value, "DESC", "least({inside}, {outside})")


def with_row_number(
    rows: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, shuffling the rows only once.

    `group_col` must have low cardinality, because the broadcast offset table has about one row
    per partition plus one per group.
    """
    sort_cols = list(map(F.expr, [group_col, *order_by]))
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    partitioned = checkpoint(
        project(
            sorted_df,
            "*",
            _slice="spark_partition_id()",
            _row="monotonically_increasing_id()",
        )
    )
    partition_stats = summarise(
        partitioned, group_col, "_slice", _first="min(_row)", _rows="count(*)"
    )
    running_count = f"sum(_rows) OVER (PARTITION BY {group_col} ORDER BY _slice)"
    offsets = project(
        partition_stats, group_col, "_slice", _shift=f"{running_count} - _rows - _first"
    )
    with_offsets = partitioned.join(F.broadcast(offsets), [group_col, "_slice"], "left")
    return project(with_offsets, *rows.columns, **{output_col: "_row + _shift"})


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add a column for each scan. `order_by` should uniquely order the rows within each key."""
    repartitioned = rows.repartitionByRange(*map(F.expr, [*keys, *order_by]))
    # Range boundaries are sampled, so checkpoint to give all consumers the same partitioning.
    partitioned = checkpoint(project(repartitioned, "*", _slice="spark_partition_id()"))
    num_partitions = max(partitioned.rdd.getNumPartitions(), 1)
    group_cols = ["_slice", *keys]
    local_aggregates = project(
        partitioned.repartitionById(num_partitions, "_slice"),
        "*",
        **{
            f"_inside_{name}": scan.over(scan.value, group_cols, order_by)
            for name, scan in scans.items()
        },
    )
    if num_partitions == 1:
        with_carry_over = project(
            local_aggregates, "*", **{f"_outside_{name}": "NULL" for name in scans}
        )
    else:
        join_condition = F.expr(
            " AND ".join(f"{column} <=> _of_{column}" for column in group_cols)
        )
        with_carry_over = local_aggregates.join(
            F.broadcast(_partition_carry_over(partitioned, keys, scans)),
            join_condition,
            "left",
        )
    combined_exprs = {
        name: scan.combination.format(
            inside=f"_inside_{name}", outside=f"_outside_{name}"
        )
        for name, scan in scans.items()
    }
    return project(with_carry_over, *rows.columns, **combined_exprs)


def _partition_carry_over(
    partitioned: DataFrame, keys: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Compute each key's carry-over into a partition from its rows in other partitions.

    Only the first and last key of a partition can span a boundary, so the result has at most two
    rows per partition regardless of the data, which makes the broadcasts safe.
    """
    key_struct = f"struct({', '.join(keys)})"
    group_cols = ["_slice", *keys]
    boundary_keys = summarise(
        partitioned, "_slice", _first=f"min({key_struct})", _last=f"max({key_struct})"
    )
    boundary_rows = partitioned.join(F.broadcast(boundary_keys), "_slice").filter(
        f"{key_struct} = _first OR {key_struct} = _last"
    )
    totals = summarise(
        boundary_rows,
        *group_cols,
        **{name: f"{scan.function}({scan.value})" for name, scan in scans.items()},
    )
    return project(
        totals,
        **{f"_of_{column}": column for column in group_cols},
        **{
            f"_outside_{name}": scan.over(name, keys, ["_slice"])
            for name, scan in scans.items()
        },
    )
