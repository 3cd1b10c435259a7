"""Tables maintained incrementally from the stream of status messages.

Duplicates can arrive arbitrarily late, so deduplication state never expires. Each batch only
touches the state and table rows for its own keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.times import MICROS_PER_SECOND, utc_date
from fondsmith.functions.values import array_expr, is_in, struct_expr
from fondsmith.operators.frames import extend, project, summarise
from fondsmith.plans.messages import PHASES, message_keys
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import InputDir
from fondsmith.sources.output import Output, OutputDir, open_run
from fondsmith.streaming.queries import deduplicate_stream, run_stream
from fondsmith.streaming.tables import StreamTable


def status_dedup_stream(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate status messages by service, package and phase.

    Appends each status to the `delivered` table exactly once and returns that table.
    """
    archive, output = open_run(
        "status_dedup_stream", spark, input_dir, output_dir, settings
    )
    key_columns = ["service", "package_id", "outcome"]
    messages_df = archive.stream("status_messages", settings.files_per_batch)
    statuses_df = messages_df.filter(is_in("outcome", PHASES)).select(
        *key_columns, "message_id", "sent_at"
    )
    message_key_exprs = message_keys()
    delivered_df = extend(
        deduplicate_stream(statuses_df, key_columns), **message_key_exprs
    )
    delivered_df = delivered_df.select(
        *key_columns, *message_key_exprs, "message_id", "sent_at"
    )
    path = output.folder / "delivered"
    run_stream(
        delivered_df.writeStream.format("parquet").option("path", path),
        output,
        settings,
    )
    return spark.read.schema(delivered_df.schema).parquet(path)


def package_status_stream(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the latest status per package and service in the `package_status` table.

    Out-of-order messages are counted but never overwrite a newer status. Returns the table.
    """
    archive, output = open_run(
        "package_status_stream", spark, input_dir, output_dir, settings
    )
    key_columns = ["package_id", "service"]
    messages_df = archive.stream("status_messages", settings.files_per_batch).drop(
        "queued_at"
    )
    statuses_df = summarise(
        deduplicate_stream(messages_df, ["message_id"]),
        *key_columns,
        last="max(struct(sent_at, message_id, outcome, message))",
        first_seen="min(sent_at)",
        starts="count_if(outcome = 'STARTED')",
        failures="count_if(outcome = 'FAILURE')",
    ).selectExpr(
        *key_columns,
        "last.outcome",
        "last.message",
        "last.sent_at AS updated_at",
        "first_seen",
        "starts",
        "failures",
    )
    return _upsert_aggregates(
        statuses_df, output, "package_status", key_columns, settings
    )


def daily_outcomes_stream(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track starts, successes and the failure rate per service and day in `daily_outcomes`.

    Messages are grouped by the UTC date they were sent, so late arrivals update earlier days.
    Returns the table.
    """
    archive, output = open_run(
        "daily_outcomes_stream", spark, input_dir, output_dir, settings
    )
    key_columns = ["service", "event_day"]
    delay_expr = "unix_micros(queued_at) - unix_micros(sent_at)"
    # Streaming aggregations do not support distinct counts. Each failure therefore emits an extra
    # row for its package, deduplicated like the messages so it counts once per service and day.
    message_struct = struct_expr(
        message_id="message_id",
        failed_package="string(NULL)",
        outcome="outcome",
        late=f"{delay_expr} > {settings.response_seconds * MICROS_PER_SECOND}",
    )
    failure_struct = struct_expr(
        message_id="NULL", failed_package="package_id", outcome="NULL", late="false"
    )
    facts_df = project(
        archive.stream("status_messages", settings.files_per_batch),
        "service",
        f"inline(if(outcome = 'FAILURE', {array_expr(message_struct, failure_struct)}, {array_expr(message_struct)}))",
        event_day=utc_date("sent_at"),
    )
    daily_counts_df = summarise(
        deduplicate_stream(facts_df, [*key_columns, "message_id", "failed_package"]),
        *key_columns,
        started="count_if(outcome = 'STARTED')",
        succeeded="count_if(outcome = 'SUCCESS')",
        failed="count_if(outcome = 'FAILURE')",
        failed_packages="count(failed_package)",
        late="count_if(late)",
    )
    metrics_df = project(
        daily_counts_df, "*", failure_rate="try_divide(failed, succeeded + failed)"
    )
    return _upsert_aggregates(
        metrics_df, output, "daily_outcomes", key_columns, settings
    )


def _upsert_aggregates(
    aggregates_df: DataFrame,
    output: Output,
    name: str,
    key_columns: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Upsert each batch's changed rows from a streaming aggregation and return the table."""
    table = StreamTable(output, name, aggregates_df.schema, key_columns)
    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(table.receive)
    run_stream(writer, output, settings)
    return table.read()
