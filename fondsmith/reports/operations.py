"""Operational reports on service attempts, recurring failures and wait times."""

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.times import (
    MICROS_PER_SECOND,
    millis_between,
    parse_epoch_micros,
)
from fondsmith.functions.values import struct_expr
from fondsmith.operators.execution import checkpoint
from fondsmith.operators.frames import lookup_join, project, summarise
from fondsmith.operators.ordered import (
    min_following,
    with_running_aggregates,
    sum_following,
    sum_preceding,
)
from fondsmith.sources.archive import Archive, InputDir


def run_attempts(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Reconstruct the attempts for each service and package from status messages.

    Only the message immediately after a start can end an attempt. The attempt is `abandoned` if
    that message has no terminal outcome, and `open` if there is no next message.
    """
    messages = Archive(spark, input_dir).status_messages.drop("message", "queued_at")
    sequenced = with_running_aggregates(
        messages.distinct(),
        ["package_id", "service"],
        ["sent_at", "message_id"],
        earlier_starts=sum_preceding("int(outcome = 'STARTED')"),
        successor=min_following("struct(sent_at, message_id, outcome)"),
    )
    has_ended = "successor.outcome IN ('SUCCESS', 'FAILURE')"
    return project(
        sequenced.filter("outcome = 'STARTED'"),
        "message_id",
        "package_id",
        "service",
        attempt="earlier_starts + 1",
        started_at="sent_at",
        result=f"""
            CASE WHEN successor IS NULL THEN 'open'
                 WHEN {has_ended} THEN successor.outcome
                 ELSE 'abandoned' END""",
        ended_at=f"if({has_ended}, successor.sent_at, NULL)",
        duration_ms=f"if({has_ended}, {millis_between('sent_at', 'successor.sent_at')}, NULL)",
    )


def failure_reason_summary(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Group failure messages by reason and count the packages that recovered.

    A reason is a message's first line, with the package's id and all numbers masked.
    """
    messages = Archive(spark, input_dir).status_messages
    first_line = r"substring_index(coalesce(message, ''), '\n', 1)"
    failures = project(
        messages.filter("outcome = 'FAILURE'"),
        "message_id",
        "service",
        "package_id",
        "sent_at",
        reason=f"regexp_replace(replace({first_line}, package_id, '<id>'), '[0-9]+', '#')",
    ).distinct()
    failures_by_package = summarise(
        failures,
        "service",
        "reason",
        "package_id",
        failures="count(*)",
        first_seen="min(sent_at)",
        last_seen="max(sent_at)",
    )
    latest_successes = summarise(
        messages.filter("outcome = 'SUCCESS'"),
        "service",
        "package_id",
        last_success="max(sent_at)",
    )
    reasons = checkpoint(
        summarise(
            lookup_join(
                failures_by_package, latest_successes, ["service", "package_id"]
            ),
            "service",
            "reason",
            failures="sum(failures)",
            packages="count(*)",
            recovered="count_if(last_success > last_seen)",
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
        )
    )
    # Rank the distinct package counts instead of the reasons. With n failures there are at
    # most sqrt(2n) such counts, so the window stays small regardless of the number of reasons.
    ranks = project(
        summarise(reasons, "service", "packages", tied="count(*)"),
        "service",
        "packages",
        reason_rank="int(sum(tied) OVER (PARTITION BY service ORDER BY packages DESC) - tied + 1)",
    )
    return lookup_join(reasons, ranks, ["service", "packages"])


def transfer_step_durations(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Measure how long transfers wait between intake steps. The median is exact."""
    group_cols = ["from_step", "to_step"]
    wait_counts = summarise(
        _get_status_transitions(Archive(spark, input_dir).transfers),
        *group_cols,
        "wait",
        moves="count(*)",
        rejected="count_if(rejected)",
    )
    cumulative_counts = with_running_aggregates(
        wait_counts,
        group_cols,
        ["wait"],
        shorter=sum_preceding("moves"),
        longer=sum_following("moves"),
    )
    # A wait time is a median value if at most half of all transitions fall on either side of it.
    is_median = "abs(shorter - longer) <= moves"
    total_wait = "sum(CAST(wait AS DECIMAL(18)) * moves)"
    return summarise(
        cumulative_counts,
        *group_cols,
        moves="sum(moves)",
        rejected="sum(rejected)",
        mean_seconds=f"double({total_wait}) / sum(moves) / {MICROS_PER_SECOND}",
        median_seconds=f"avg(wait) FILTER (WHERE {is_median}) / {MICROS_PER_SECOND}",
        max_seconds=f"max(wait) / {MICROS_PER_SECOND}",
    )


def _get_status_transitions(transfers: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive events, sorting each event array within its row."""
    event_struct = struct_expr(
        instant=parse_epoch_micros("event.end_time"),
        from_the_end="-position",
        step="event.summary",
        rejected="event.type <=> 'Reject'",
    )
    events = f"transform(events, (event, position) -> {event_struct})"
    histories = project(
        transfers,
        "url",
        history=f"sort_array(filter({events}, seen -> seen.instant IS NOT NULL))",
    ).distinct()
    transition = struct_expr(
        from_step="history[position].step",
        to_step="reached.step",
        wait="reached.instant - history[position].instant",
        rejected="reached.rejected",
    )
    next_events = "slice(history, 2, array_size(history))"
    return histories.selectExpr(
        f"inline(transform({next_events}, (reached, position) -> {transition}))"
    )
