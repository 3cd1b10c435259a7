"""Helpers for running Python UDFs on the executors in batches of bounded size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fondsmith.llm.batches import BATCH_BYTES, split_batch
from fondsmith.operators.execution import ship_library

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and set the Arrow batch size unless already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))
    ship_library(spark)


def make_text_udf(
    spark: SparkSession, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `batch_fn` on about `BATCH_BYTES` of whole texts at a time."""
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in split_batch(texts):
                yield batch_fn(texts[batch_slice])
        # The worker is reused by other stages, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)
