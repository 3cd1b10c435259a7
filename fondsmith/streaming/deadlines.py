"""Track response deadlines from request to start, and from start to terminal status.

A stream-stream join would pair every start of a retried package with every terminal status, and
would need a watermark that drops late rows. Instead, events are logged and each batch recomputes
the matches for its own packages and event-time range.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.times import MICROS_PER_SECOND
from fondsmith.functions.values import quoted
from fondsmith.operators.frames import lookup_join, project, union
from fondsmith.operators.ordered import min_following, with_running_aggregates
from fondsmith.plans.messages import IS_TERMINAL
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import InputDir
from fondsmith.sources.output import Output, OutputDir, open_run
from fondsmith.streaming.queries import run_stream
from fondsmith.streaming.tables import StreamTable

_SUBJECT_KEY = ["package_id", "service"]

# Timestamps are stored as microseconds so Parquet scans can skip files outside a time range.
_EVENT_SCHEMA = "message_id bigint, package_id string, service string, sent bigint"


def arrival_start_delay_stream(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure start latency by matching the request stream against the status stream.

    Maintains and returns the `matches` table: every request with the first start of its package
    within `settings.response_seconds`, or null if there is none.
    """
    archive, output = open_run(
        "arrival_start_delay_stream", spark, input_dir, output_dir, settings
    )
    service_expr = quoted(settings.service)
    arrivals_df = archive.stream("package_arrivals", settings.files_per_batch)
    messages_df = archive.stream("status_messages", settings.files_per_batch)
    starts_df = messages_df.filter(f"service = {service_expr} AND outcome = 'STARTED'")
    events_df = union(
        _messages_to_events(
            arrivals_df.filter("package_id IS NOT NULL"),
            service_expr,
            is_answer="false",
        ),
        _messages_to_events(starts_df, service_expr, is_answer="true"),
    )
    matcher = _ResponseMatcher(output, settings)
    run_stream(events_df.writeStream.foreachBatch(matcher.update), output, settings)
    return project(
        matcher.matches.read(),
        "message_id",
        "package_id",
        requested_at="timestamp_micros(sent)",
        started_at="timestamp_micros(answered)",
        delay_ms="(answered - sent) DIV 1000",
    )


def stalled_runs_stream(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Alert on every start that has no terminal status within `settings.response_seconds`.

    An alert is written to the `alerts` table once any message's event time passes the deadline.
    It is retracted if a terminal status sent within the deadline arrives late. Returns the
    active alerts.
    """
    archive, output = open_run(
        "stalled_runs_stream", spark, input_dir, output_dir, settings
    )
    events_df = _messages_to_events(
        archive.stream("status_messages", settings.files_per_batch),
        "service",
        is_answer=f"CASE WHEN {IS_TERMINAL} THEN true WHEN outcome = 'STARTED' THEN false END",
    )
    monitor = _DeadlineMonitor(output, _ResponseMatcher(output, settings))
    run_stream(events_df.writeStream.foreachBatch(monitor.update), output, settings)
    return project(
        monitor.alerts.read().filter("stalled"),
        "message_id",
        *_SUBJECT_KEY,
        started_at="timestamp_micros(sent)",
        deadline=f"timestamp_micros(sent + {monitor.matcher.patience})",
    )


class _TimeRange(NamedTuple):
    first: int
    last: int


_EMPTY_TIME_RANGE = _TimeRange(first=2**62, last=-(2**62))


class _ResponseMatcher:
    """Maintains `matches`: each event expecting a response, with its first on-time response."""

    def __init__(self, output: Output, settings: Settings):
        self.patience = settings.response_seconds * MICROS_PER_SECOND
        self.events = StreamTable(
            output, "events", f"{_EVENT_SCHEMA}, is_answer boolean"
        )
        self.matches = StreamTable(
            output, "matches", f"{_EVENT_SCHEMA}, answered bigint", ["message_id"]
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> _TimeRange:
        """Log a batch of events, update the matches and return the batch's event-time range."""
        received_df = self.events.receive(batch_df, batch_id)
        min_sent, max_sent = received_df.selectExpr("min(sent)", "max(sent)").first()
        time_range = (
            _EMPTY_TIME_RANGE if min_sent is None else _TimeRange(min_sent, max_sent)
        )
        self.matches.write(
            batch_id, lambda: self._match(received_df, batch_id, time_range)
        )
        return time_range

    def _match(
        self, received_df: DataFrame, batch_id: int, time_range: _TimeRange
    ) -> DataFrame:
        time_filter = f"sent BETWEEN {time_range.first - self.patience} AND {time_range.last + self.patience}"
        history_df = self.events.read(batch_id).filter(time_filter)
        related_df = lookup_join(
            history_df,
            received_df.select(_SUBJECT_KEY).distinct(),
            _SUBJECT_KEY,
            "semi",
        )
        sequenced_df = with_running_aggregates(
            union(received_df, related_df).filter("is_answer IS NOT NULL").distinct(),
            _SUBJECT_KEY,
            ["sent", "is_answer", "message_id"],
            next_answer=min_following("if(is_answer, sent, NULL)"),
        )
        return project(
            sequenced_df.filter(f"NOT is_answer AND sent <= {time_range.last}"),
            "message_id",
            *_SUBJECT_KEY,
            "sent",
            answered=f"if(next_answer <= sent + {self.patience}, next_answer, NULL)",
        )


class _DeadlineMonitor:
    """Maintains `alerts`: unmatched events whose deadline is before the latest event time seen."""

    def __init__(self, output: Output, matcher: _ResponseMatcher):
        self._output = output
        self.matcher = matcher
        self.alerts = StreamTable(
            output, "alerts", f"{_EVENT_SCHEMA}, stalled boolean", ["message_id"]
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        time_range = self.matcher.update(batch_df, batch_id)
        timeout_micros = self.matcher.patience
        prior_max_time = (
            self._output.read_note(f"clock/{batch_id - 1}")
            if batch_id
            else time_range.last
        )
        max_time = self._output.note(
            f"clock/{batch_id}", max(prior_max_time, time_range.last)
        )

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            """Filter to the time range that can change: rematched or newly overdue events."""
            lower_bound = min(time_range.first, prior_max_time) - timeout_micros
            return df.filter(f"sent BETWEEN {lower_bound} AND {time_range.last}")

        current_df = project(
            self.matcher.matches.read(batch_id + 1, only=filter_affected_rows),
            "message_id",
            *_SUBJECT_KEY,
            "sent",
            stalled=f"answered IS NULL AND sent + {timeout_micros} < {max_time}",
        )
        prior_df = project(
            self.alerts.read(batch_id, only=filter_affected_rows),
            "message_id",
            was="stalled",
        )
        joined_df = current_df.join(prior_df, "message_id", "left")
        self.alerts.write(
            batch_id, joined_df.filter("stalled <> coalesce(was, false)").drop("was")
        )


def _messages_to_events(
    messages_df: DataFrame, service_expr: str, is_answer: str
) -> DataFrame:
    """Convert messages to events. Events with a null `is_answer` only advance event time."""
    return project(
        messages_df,
        "message_id",
        "package_id",
        service=service_expr,
        sent="unix_micros(sent_at)",
        is_answer=is_answer,
    )
