"""Helpers for running streaming queries and deduplicating streams."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fondsmith.settings import Settings
from fondsmith.sources.output import Output

Clock = Callable[[], datetime]

# State never expires, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_conf_lock = threading.Lock()


def start_stream(
    writer: DataStreamWriter, output: Output, settings: Settings
) -> StreamingQuery:
    """Start a query from its checkpoint. Unless polling, it stops when its input is exhausted."""
    if settings.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.poll_seconds} seconds")
    with _use_state_store_defaults(output.spark):
        return writer.option("checkpointLocation", output.folder / "_progress").start()


def run_stream(writer: DataStreamWriter, output: Output, settings: Settings) -> None:
    """Start a query and block until it terminates."""
    await_termination(start_stream(writer, output, settings))


def await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def batch_settings(
    output: Output, batch_id: int, settings: Settings, clock: Clock | None = None
) -> Settings:
    """Return the settings with `as_of` set to the batch timestamp, persisted for reuse on replay.

    Without a `clock`, polling streams use the current time and others use `settings.as_of`.
    """
    default_time = (
        settings.as_of if settings.poll_seconds is None else datetime.now(UTC)
    )
    batch_time = output.note(
        f"times/{batch_id}", (clock() if clock else default_time).isoformat()
    )
    return replace(settings, as_of=datetime.fromisoformat(batch_time))


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key, regardless of how late duplicates arrive.

    Unlike an aggregation, streaming `dropDuplicates` shuffles every row before dropping any.
    Each task therefore deduplicates its Arrow batches first, so a hot key does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [pa.arange(0, len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    with _conf_lock:
        unset_keys = [
            key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_DEFAULTS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
