"""Build a run's downstream outputs: status messages, failures and staged archives to remove."""

from pyspark.sql import DataFrame

from fondsmith.functions.identifiers import staging_key
from fondsmith.functions.values import array_expr, quoted, struct_expr, map_value
from fondsmith.operators.frames import (
    lookup_join,
    project,
    split_by_bloom_filter,
    summarise,
)
from fondsmith.plans.judging import FAILURE_COLUMNS, OUTCOME, SUCCEEDED
from fondsmith.settings import Settings

# Maps each outcome to the phase that consumers use to distinguish a package's messages.
PHASES = {"STARTED": "start", "SUCCESS": "success", "FAILURE": "failure"}

IS_TERMINAL = "outcome IN ('SUCCESS', 'FAILURE')"

# Consumers of status messages expect these exact strings.
_START_MESSAGE = "Transformation of package data started."
_START_BODY = "Transformation for %s started."
_SUCCESS_MESSAGE = "Data from package transformed and saved."


def message_keys(subject: str = "package_id") -> dict[str, str]:
    """Return the `dedup_id` and `group_id` expressions for a message.

    Consumers use `dedup_id` to drop duplicates and `group_id` to preserve order per subject.
    """
    group_id = f"concat(service, '-', {subject})"
    return {
        "dedup_id": f"concat({group_id}, '-', {map_value('outcome', PHASES)})",
        "group_id": group_id,
    }


def build_run_messages(
    ledger: DataFrame, packages: DataFrame, settings: Settings
) -> DataFrame:
    """Build a start message and a terminal message for each request.

    The body of a success message is the matching row of `packages` as JSON. A request without a
    package identifier is reported under its message ID.
    """
    candidate_packages, _ = split_by_bloom_filter(
        packages, "identifier", ledger.filter(SUCCEEDED)
    )
    payloads = project(candidate_packages, "identifier", package="struct(*)")
    package_json = "to_json(package, map('ignoreNullFields', 'false'))"
    start_message = struct_expr(
        outcome="'STARTED'",
        message=quoted(_START_MESSAGE),
        body=f"format_string({quoted(_START_BODY)}, {_subject_id('identifier')})",
    )
    terminal_message = struct_expr(
        outcome=OUTCOME,
        message=f"if({SUCCEEDED}, {quoted(_SUCCESS_MESSAGE)}, cause)",
        body=f"if({SUCCEEDED}, {package_json}, to_json(struct({', '.join(FAILURE_COLUMNS)})))",
    )
    messages = project(
        lookup_join(ledger, payloads, "identifier", spread_by="request_id"),
        "request_id",
        f"inline({array_expr(start_message, terminal_message)})",
        package_id="identifier",
        service=quoted(settings.service),
    )
    return project(messages, "*", **message_keys(_subject_id("package_id")))


def build_failures(ledger: DataFrame) -> DataFrame:
    """Return failed requests with their cause and the offending row for staff to review."""
    return ledger.filter(f"NOT {SUCCEEDED}").select(
        "identifier", "request_id", *FAILURE_COLUMNS
    )


def build_removals(packages: DataFrame, settings: Settings) -> DataFrame:
    """Return the staged archive to remove for each processed package, including failed ones.

    Packages without an origin have no staged archive and are skipped.
    """
    return project(
        packages.filter("origin IS NOT NULL"),
        "identifier",
        object_key=staging_key("identifier", "origin", settings.staging_folders),
    )


def get_latest_statuses(
    messages: DataFrame, service: str, **aggregates: str
) -> DataFrame:
    """Return a service's latest message (`sent_at`, `outcome`) per `package_id` as `last`."""
    return summarise(
        messages.filter(f"service = {quoted(service)}"),
        "package_id",
        last="max(struct(sent_at, message_id, outcome))",
        **aggregates,
    )


def _subject_id(package_id_column: str) -> str:
    return f"coalesce({package_id_column}, 'message-' || request_id)"
