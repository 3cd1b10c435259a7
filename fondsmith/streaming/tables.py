"""Append-only tables written by a streaming query, one partition per micro-batch.

Each batch writes only its own rows, once, to `<table>/batch=<id>`. Replays are idempotent: a
replayed batch reads the same earlier rows and finds its own partition already written, so no
rows are duplicated and no table is rewritten.
"""

import os
from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from fondsmith.operators.frames import project, summarise, union
from fondsmith.plans.sequences import get_last_numbers
from fondsmith.settings import Settings
from fondsmith.sources.archive import create_empty_df
from fondsmith.sources.folders import Folder
from fondsmith.sources.output import TableBuilder, Output
from fondsmith.sources.schemas import parsed

# Tiered compaction: every MERGE_EVERY batches, and every MERGE_EVERY of those groups, the rows are
# also written to a single directory. Readers therefore open O(log n) directories for n batches.
MERGE_EVERY = 16

Selection = Callable[[DataFrame], DataFrame]


def batch_output(output: Output, batch_id: int) -> Output:
    """Return the output for one batch's partition of each table."""
    return output.laid_out(f"{{table}}/batch={batch_id}")


def count_written_batches(output: Output, table: str) -> int:
    """Count the written batches by binary search, relying on batches being written in order."""

    def is_missing(batch_id: int) -> bool:
        return not batch_output(output, batch_id).has(table)

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(upper_bound), True, key=is_missing)


def read_latest_rows(
    spark: SparkSession,
    output_dir: str | os.PathLike,
    table: str,
    key: Sequence[str] = (),
) -> DataFrame:
    """Read the latest row per `key` from outside the stream. Safe while the stream is running."""
    output = Output(spark, Folder(spark, output_dir))
    return StreamTable(
        output, table, batch_output(output, 0).read(table).schema, key
    ).read()


class StreamTable:
    """A table that a stream writes and reads back. With a `key`, writes act as upserts."""

    def __init__(
        self,
        output: Output,
        name: str,
        schema: str | StructType,
        key: Sequence[str] = (),
    ):
        self._output = output
        self._name = name
        self._schema = (
            parsed(schema) if isinstance(schema, str) else schema.toNullable()
        )
        self._key = key

    def write(self, batch_id: int, rows: DataFrame | TableBuilder) -> DataFrame:
        """Write a batch's rows, which must be unique per key, and return them as stored."""
        stored_df = batch_output(self._output, batch_id).write(self._name, rows)
        self.merge_if_due(batch_id)
        return stored_df

    def receive(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write an incoming micro-batch. Can be used as a `foreachBatch` function.

        The returned DataFrame is planned like any batch job, with adaptive query execution and
        size statistics.
        """
        if batch_output(self._output, batch_id).commit(self._name):
            # Stateful streaming operators commit their state only when their output is consumed.
            rows.write.format("noop").mode("append").save()
        return self.write(batch_id, rows)

    def read(
        self, before: int | None = None, only: Selection | None = None
    ) -> DataFrame:
        """Read the table as of the start of batch `before`, or its current state by default.

        Args:
            only: A filter on values that never change for a key. It is applied before
                deduplication, so only versions of the matching rows are shuffled.
        """
        before = (
            count_written_batches(self._output, self._name)
            if before is None
            else before
        )
        return self._latest(0, before, only).drop("batch")

    def merge_if_due(self, batch_id: int) -> None:
        end = batch_id + 1
        num_batches = _compacted_batch_count(end)
        if num_batches > 1:
            self._merged_output(end).write(
                self._name, lambda: self._latest(end - num_batches, end)
            )

    def _latest(self, start: int, end: int, only: Selection | None = None) -> DataFrame:
        versions = self._versions(start, end)
        if only:
            versions = only(versions)
        if not self._key or end - start <= 1:
            return versions
        return summarise(versions, *self._key, _row="max_by(struct(*), batch)").select(
            "_row.*"
        )

    def _versions(self, start: int, end: int) -> DataFrame:
        """Read all row versions in batches [start, end).

        The last batch is read from its own partition, as its compaction may still be running.
        """
        spark = self._output.spark
        schema = StructType([*self._schema, StructField("batch", LongType())])
        batch_paths, merged_paths = [], []
        position = end
        while position > start:
            num_batches = 1 if position == end else _compacted_batch_count(position)
            if num_batches == 1:
                batch_paths.append(
                    batch_output(self._output, position - 1).path(self._name)
                )
            else:
                merged_paths.append(self._merged_output(position).path(self._name))
            position -= num_batches
        if not batch_paths:
            return create_empty_df(spark, schema)
        base_path = self._output.folder / self._name
        recent_df = (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*batch_paths)
        )
        return (
            union(recent_df, spark.read.schema(schema).parquet(*merged_paths))
            if merged_paths
            else recent_df
        )

    def _merged_output(self, end: int) -> Output:
        return self._output.laid_out(f"_merged/{{table}}/before-{end}")


class SequenceTracker:
    """Tracks each sequence's high-water mark per batch, scanning the catalogue only once."""

    def __init__(self, output: Output, in_use: DataFrame, settings: Settings):
        self._output = output
        self._in_use = in_use
        self._settings = settings

    def before(self, batch_id: int) -> DataFrame:
        if batch_id:
            return self._folder(batch_id).read("sequences")
        return self._folder(0).write(
            "sequences", get_last_numbers(self._in_use, self._settings)
        )

    def past(self, last: DataFrame, identifiers: DataFrame) -> DataFrame:
        """Return the sequences in `last` advanced past the `identifier` column of `identifiers`."""
        previous_df = project(last, identifier="concat(prefix, last_number)")
        return get_last_numbers(union(previous_df, identifiers), self._settings)

    def advance(self, batch_id: int, issued: DataFrame) -> None:
        """Advance the sequences past the identifiers issued by this batch."""
        self._folder(batch_id + 1).write(
            "sequences", self.past(self.before(batch_id), issued)
        )

    def _folder(self, batch_id: int) -> Output:
        return self._output.laid_out(f"{{table}}/before_batch={batch_id}")


def _compacted_batch_count(end: int) -> int:
    """Return the number of batches in the compaction ending before `end`, or 1 if there is none."""
    num_batches = 1
    while end % (num_batches * MERGE_EVERY) == 0:
        num_batches *= MERGE_EVERY
    return num_batches
