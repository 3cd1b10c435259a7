"""Exact deduplication that handles heavy hitters separately to avoid skew.

Texts are duplicates if they are identical after removing ASCII whitespace. The longest text in
each group is kept, with ties broken by the smallest id.

Shuffling by digest would send all duplicates of a very common text to one task. Instead, a
Misra-Gries sketch finds candidate frequent digests, an exact count verifies them and selects the
rows to keep, and those few rows are broadcast so their duplicates are resolved without a shuffle.
Any digest that is still shuffled accounts for at most `1 / (counters + 1)` of the rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fondsmith.llm.frames import unique_column_name, sanitize_text
from fondsmith.llm.workers import prepare_workers
from fondsmith.operators.execution import save_step
from fondsmith.operators.frames import summarise

_WHITE_SPACE = " \t\n\v\f\r"


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = 20_000,
) -> DataFrame:
    """Label each row with the id of the row kept from its duplicate group.

    Null, empty and blank texts are treated as equal, and long texts are compared in full. Null ids
    sort last when breaking ties. Identical rows are each counted, but only one can be kept. Other
    columns are not read, and empty input produces empty output.

    Args:
        counters: Size of the Misra-Gries sketch, which also caps the number of broadcast rows.

    Returns:
        Each row's id, `keep_id`, `group_size`, `kept` and `digest` (binary SHA-256).
    """
    digests = _compute_digests(docs, id_col, text_col)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    infrequent_rows = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "group_size": F.count("*").over(digest_window),
            "winner": F.min(F.struct("rank", "row")).over(digest_window),
        }
    )
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(infrequent_rows)
        .select(
            F.col("rank.id").alias(id_col),
            F.col("winner.rank.id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("winner.row")).alias("kept"),
            "digest",
        )
    )


def drop_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = 20_000,
) -> DataFrame:
    """Return the rows that `mark_copies` keeps, preserving all input columns regardless of name."""
    digest_col, rank_col, best_rank_col, row_number_col = (
        unique_column_name(docs, name) for name in ("digest", "rank", "winner", "place")
    )
    heavy_hitters = find_heavy_hitters(
        _compute_digests(docs, id_col, text_col), counters
    ).select(
        F.col("digest").alias(digest_col), F.col("winner.rank").alias(best_rank_col)
    )
    candidates = (
        docs.withColumns(
            {
                digest_col: _text_digest(text_col),
                rank_col: _dedup_sort_key(id_col, text_col),
            }
        )
        .join(F.broadcast(heavy_hitters), digest_col, "left")
        .filter(
            F.col(best_rank_col).isNull() | (F.col(rank_col) == F.col(best_rank_col))
        )
    )
    # Spark also applies the window group limit before the shuffle, so even a top-ranked row with
    # many identical copies is shuffled only once per partition.
    ranked = candidates.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(digest_col).orderBy(rank_col)),
    )
    return ranked.filter(F.col(row_number_col) == 1).drop(
        digest_col, rank_col, best_rank_col, row_number_col
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return `group_size` and `winner` for duplicated digests in over 1 / (counters + 1) of rows.

    Sketches are merged by summing their counts and keeping the largest; see Agarwal et al.,
    "Mergeable Summaries" (PODS 2012).
    """
    prepare_workers(digests.sparkSession)
    sketches = digests.select("digest").mapInArrow(
        partial(_misra_gries, counters), "digest binary, weight long"
    )
    merged = summarise(sketches, "digest", weight="sum(weight)")
    candidates = (
        merged.orderBy(F.desc("weight"), "digest").limit(counters).select("digest")
    )
    verified = summarise(
        digests.join(F.broadcast(candidates), "digest"),
        "digest",
        group_size="count(*)",
        winner="min(struct(rank, row))",
    )
    return save_step(
        verified.filter(f"group_size > {max(1, digests.count() // (counters + 1))}")
    )


def _misra_gries(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sketch = pa.schema({"digest": pa.binary(), "weight": pa.int64()}).empty_table()
    for batch in batches:
        new_rows = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=sketch.schema
        )
        grouped = pa.concat_tables([sketch, new_rows]).group_by(
            "digest", use_threads=False
        )
        counts = grouped.aggregate([("weight", "sum")])
        weights = counts["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        sketch = pa.table([counts["digest"], weights], schema=sketch.schema).filter(
            weights > 0
        )
    yield from sketch.to_batches()


def _compute_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Compute each document's digest and sort key, materialized so unique `row` ids stay stable."""
    return save_step(
        docs.select(
            _text_digest(text_col).alias("digest"),
            _dedup_sort_key(id_col, text_col).alias("rank"),
            F.monotonically_increasing_id().alias("row"),
        )
    )


def _text_digest(text_col: str) -> Column:
    text = sanitize_text(text_col)
    for character in _WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return F.unhex(F.sha2(text, 256))


def _dedup_sort_key(id_col: str, text_col: str) -> Column:
    """Build the sort key that ranks duplicates. The row with the smallest key is kept."""
    return F.struct(
        (-F.char_length(sanitize_text(text_col))).alias("shortness"),
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("spelling"),
    )
