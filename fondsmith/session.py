"""Default SparkSession configuration. The jobs also run in any caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.app.name": "fondsmith",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Every micro-batch of the cataloguing stream reuses the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; `conf` overrides the library's defaults."""
    builder = SparkSession.builder.config(map={**_DEFAULTS, **(conf or {})})
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
