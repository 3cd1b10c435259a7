"""Validate packages against the pre-run state of the tables to determine which stages they pass.

A package goes through the stages in order and stops at the first failure. Records created by
earlier stages are not rolled back. Only intake packages need processing before `digital_object`.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from fondsmith.functions.faults import (
    ACCESSION_CHECKS,
    HAS_VALID_RIGHTS,
    TRANSFER_CHECKS,
    validation_message,
)
from fondsmith.functions.identifiers import link_target
from fondsmith.functions.times import timestamp_sort_key
from fondsmith.functions.values import (
    size_or_zero,
    null_if_blank,
    is_in,
    quoted,
    struct_expr,
)
from fondsmith.operators.execution import run_concurrently
from fondsmith.operators.frames import extend, lookup_join, project, union
from fondsmith.settings import Settings
from fondsmith.sources.archive import DIGITIZATION, INTAKE_SOURCE, Archive
from fondsmith.sources.schemas import KEYS

STAGES = ("read", "accession", "group", "component", "digital_object", "link")

FROM_INTAKE = f"(origin <=> '{INTAKE_SOURCE}')"
IS_PUBLIC = f"(origin <=> '{DIGITIZATION}')"
USABLE_AIP = "(error_code IS NULL AND resource_uri IS NOT NULL)"
SUCCEEDED = "(failed_stage IS NULL)"
OUTCOME = f"if({SUCCEEDED}, 'SUCCESS', 'FAILURE')"

# Avoids skew in `lookup_join` from the many packages with no transfer or no archival object yet.
PROCESSING_ORDER_HASH = "hash(turn)"

_TRANSFER_VALIDATION_COLUMNS = {
    "transfer_title": "metadata.title",
    "transfer_faults": validation_message(TRANSFER_CHECKS),
    "transfer_rights_sound": HAS_VALID_RIGHTS,
}
_ACCESSION_VALIDATION_COLUMNS = {
    "accession_faults": validation_message(ACCESSION_CHECKS),
    "accession_rights_sound": HAS_VALID_RIGHTS,
}


class _FailureRule(NamedTuple):
    stage: str
    table: str
    when: str
    cause: str


# Maps each table to the validated package column that holds the key of the offending row.
_FAILURE_KEY_BY_TABLE = {
    "packages": "identifier",
    "transfers": "linked_transfer_url",
    "accessions": "linked_accession_url",
    "aips": "aip_uuid",
    "archival_objects": "object_uri",
}
FAILURE_COLUMNS = ("failed_stage", "cause", "faulty_table", "faulty_key")


def _source_validation_rules(
    kind: str, fields_of: str, rights_of: str
) -> list[_FailureRule]:
    """Build the failure rules for creating a missing record.

    The `fields_of` source must have valid fields and the `rights_of` source must have valid rights.
    """
    return [
        _FailureRule(
            kind,
            f"{fields_of}s",
            f"given_{kind} IS NULL AND {fields_of}_faults <> ''",
            f"'{fields_of.title()} has faults: ' || {fields_of}_faults",
        ),
        _FailureRule(
            kind,
            f"{rights_of}s",
            f"given_{kind} IS NULL AND NOT {rights_of}_rights_sound",
            f"'{rights_of.title()} has unsound rights'",
        ),
    ]


_read = partial(_FailureRule, "read")
_digital_object_rule = partial(_FailureRule, "digital_object")
_link_rule = partial(_FailureRule, "link")

# Rules in each list are evaluated in order, and only the first match is reported.
_INTAKE_FAILURE_RULES = (
    _read("packages", "from_intake IS NULL", "'Package is not registered'"),
    _read(
        "packages",
        "from_intake AND linked_transfer_url IS NULL",
        "'Package names no transfer'",
    ),
    _read("transfers", "from_intake AND transfer_url IS NULL", "'Transfer not found'"),
    _read(
        "transfers",
        "from_intake AND linked_accession_url IS NULL",
        "'Transfer names no accession'",
    ),
    _read(
        "accessions", "from_intake AND accession_url IS NULL", "'Accession not found'"
    ),
    *_source_validation_rules(
        "accession", fields_of="accession", rights_of="accession"
    ),
    *_source_validation_rules("group", fields_of="accession", rights_of="transfer"),
    *_source_validation_rules("component", fields_of="transfer", rights_of="transfer"),
)
_ATTACHMENT_FAILURE_RULES = (
    _digital_object_rule("packages", "origin IS NULL", "'Package has no origin'"),
    _digital_object_rule(
        "packages", "aip_uuid IS NULL", "'Package names no stored package'"
    ),
    _digital_object_rule(
        "aips", "aip_error IS NOT NULL", "'Storage reports error ' || aip_error"
    ),
    _digital_object_rule("aips", "aip_uri IS NULL", "'Stored package not found'"),
    _digital_object_rule(
        "packages",
        "NOT from_intake AND object_uri IS NULL",
        "'Package names no archival object'",
    ),
    _digital_object_rule(
        "archival_objects",
        "object_title IS NULL",
        "'Archival object is absent or has no title'",
    ),
    _link_rule(
        "archival_objects",
        "NOT object_is_whole",
        "'Archival object lacks instances or rights'",
    ),
    _link_rule(
        "packages",
        "NOT from_intake AND NOT object_has_rights AND NOT own_rights_sound",
        "'Package has unsound rights'",
    ),
)


def passed_stage(stage: str) -> str:
    """Return a SQL predicate that is true if a validated package passed `stage`."""
    return f"(NOT {is_in('failed_stage', STAGES[: STAGES.index(stage) + 1])})"


def filter_archive_to_packages(
    packages: DataFrame,
    archive: Archive,
    settings: Settings,
    fetch: Callable[[str, DataFrame], DataFrame],
) -> Archive:
    """Filter the archive to these packages and the linked rows needed to validate them.

    Args:
        fetch: Takes a table name and keys, and returns at least the rows matching those keys.
    """

    def fetch_referenced_rows(
        table: str, *foreign_keys: tuple[DataFrame, str]
    ) -> DataFrame:
        return fetch(
            table,
            union(
                *(
                    project(df, **{KEYS[table]: key_expr})
                    for df, key_expr in foreign_keys
                )
            ),
        )

    resolve_link = partial(link_target, intake_url=settings.intake_url)
    transfers = fetch_referenced_rows(
        "transfers", (packages, resolve_link("identifiers.aurora_package"))
    )
    foreign_keys_by_table = {
        "accessions": [(transfers, resolve_link("accession"))],
        "aips": [(packages, "identifiers.archivematica_uuid")],
        "archival_objects": [
            (packages, "identifiers.archivesspace_archival_object"),
            (transfers, "archivesspace_identifier"),
        ],
    }
    fetch_tasks = (
        partial(fetch_referenced_rows, table, *foreign_keys)
        for table, foreign_keys in foreign_keys_by_table.items()
    )
    linked_tables = dict(
        zip(
            foreign_keys_by_table,
            run_concurrently(archive.spark, *fetch_tasks),
            strict=True,
        )
    )
    return archive.replacing(packages=packages, transfers=transfers, **linked_tables)


def join_linked_records(
    archive: Archive,
    settings: Settings,
    requests: DataFrame | None = None,
    checked: bool = False,
) -> DataFrame:
    """Join each package to its transfer and accession.

    Args:
        requests: Distinct (`identifier`, `request_id`) pairs, used to process a subset of packages
            or the same package more than once. By default, each registered package runs once.
        checked: Whether to include the transfer and accession validation columns, which requires
            reading much more of both tables.

    Returns:
        One row per request, with `turn` as a unique sort key. `transfer_url` and `accession_url`
        are null when unmatched; their `linked_` counterparts hold the original join keys.
        `given_accession`, `given_group` and `given_component` are the URIs already stored in
        intake, or null when blank.
    """
    packages = _select_package_attributes(archive, settings)
    if requests is None:
        packages = project(packages, "*", request_id="0L")
    else:
        packages = lookup_join(requests, packages, "identifier", spread_by="request_id")
    # Project before deduplicating to avoid shuffling the wide rows.
    transfers = project(
        archive.transfers,
        transfer_url="url",
        accession_url=link_target("accession", settings.intake_url),
        given_component=null_if_blank("archivesspace_identifier"),
        **(_TRANSFER_VALIDATION_COLUMNS if checked else {}),
    ).distinct()
    accessions = project(
        archive.accessions,
        "resource",
        accession_url="url",
        given_accession=null_if_blank("archivesspace_identifier"),
        given_group=null_if_blank("archivesspace_group_identifier"),
        **(_ACCESSION_VALIDATION_COLUMNS if checked else {}),
    )
    linked = project(
        packages, "* EXCEPT (created)", turn="struct(created, identifier, request_id)"
    )
    for lookup_df, join_key in (
        (transfers, "transfer_url"),
        (accessions, "accession_url"),
    ):
        joined = lookup_join(
            linked,
            project(lookup_df, "*", found="true"),
            join_key,
            spread_by=PROCESSING_ORDER_HASH,
        )
        url_columns = {
            f"linked_{join_key}": join_key,
            join_key: f"if(found, {join_key}, NULL)",
        }
        linked = extend(joined, **url_columns).drop("found")
    return linked


def route_packages(
    archive: Archive, settings: Settings, requests: DataFrame | None = None
) -> DataFrame:
    """Validate each package up to and including the `component` stage.

    Extends the output of `join_linked_records` with `failed_stage`, its `cause` and the offending
    row (`faulty_table`, `faulty_key`). These columns are null if no stage failed.
    """
    linked = join_linked_records(archive, settings, requests, checked=True)
    unvalidated = project(linked, "*", **dict.fromkeys(FAILURE_COLUMNS, "string(NULL)"))
    return _with_first_failure(unvalidated, _INTAKE_FAILURE_RULES).drop(
        *_ACCESSION_VALIDATION_COLUMNS,
        "transfer_faults",
        "transfer_rights_sound",
        "linked_transfer_url",
        "linked_accession_url",
    )


def judge_packages(
    archive: Archive, settings: Settings, requests: DataFrame | None = None
) -> DataFrame:
    """Validate each package through all stages.

    Extends the output of `route_packages` with the stored package's URI (`aip_uri`) and the
    archival object's attributes: `object_uri` (null if not yet created), `object_title`,
    `object_has_rights` and `instances_held`.
    """
    routed = extend(
        route_packages(archive, settings, requests),
        object_uri="if(from_intake, given_component, object_uri)",
        object_is_new="from_intake AND given_component IS NULL",
    )
    aips = project(
        archive.aips, aip_uuid="uuid", aip_uri="resource_uri", aip_error="error_code"
    )
    with_aips = lookup_join(routed, aips, "aip_uuid", spread_by=PROCESSING_ORDER_HASH)
    with_objects = extend(
        lookup_join(
            with_aips,
            _select_object_attributes(archive),
            "object_uri",
            spread_by=PROCESSING_ORDER_HASH,
        ),
        object_title="if(object_is_new, transfer_title, object_title)",
        object_has_rights="coalesce(object_has_rights, false)",
        instances_held="coalesce(instances_held, 0)",
    )
    return _with_first_failure(with_objects, _ATTACHMENT_FAILURE_RULES).drop(
        "aip_error",
        "object_is_new",
        "object_is_whole",
        "own_rights_sound",
        "transfer_title",
    )


def _select_package_attributes(archive: Archive, settings: Settings) -> DataFrame:
    transfer_url = link_target("identifiers.aurora_package", settings.intake_url)
    return project(
        archive.packages,
        "identifier",
        "origin",
        from_intake=FROM_INTAKE,
        created=timestamp_sort_key("created_time"),
        transfer_link="identifiers.aurora_package",
        transfer_url=f"if({FROM_INTAKE}, {transfer_url}, NULL)",
        aip_uuid="identifiers.archivematica_uuid",
        object_uri="identifiers.archivesspace_archival_object",
        catalogued_before=f"{size_or_zero('identifiers.archivesspace_digital_objects')} > 0",
        offers_rights=f"NOT {FROM_INTAKE} AND {size_or_zero('rights_statements')} > 0",
        own_rights_sound=HAS_VALID_RIGHTS,
    )


def _select_object_attributes(archive: Archive) -> DataFrame:
    # One nested field is enough to get each array's size, and lets Spark prune the other fields.
    instances = "instances.instance_type"
    rights = "rights_statements.rights_type"
    return project(
        archive.archival_objects,
        object_uri="uri",
        object_title="display_string",
        object_is_whole=f"{instances} IS NOT NULL AND {rights} IS NOT NULL",
        object_has_rights=f"{size_or_zero(rights)} > 0",
        instances_held=size_or_zero(instances),
    )


def _with_first_failure(
    packages: DataFrame, rules: Sequence[_FailureRule]
) -> DataFrame:
    """Fill the failure columns from the first matching rule, preserving any earlier failure."""
    branches = []
    for stage, table, condition, cause in rules:
        details = struct_expr(
            failed_stage=quoted(stage),
            cause=cause,
            faulty_table=quoted(table),
            faulty_key=_FAILURE_KEY_BY_TABLE[table],
        )
        branches.append(f"WHEN {condition} THEN {details}")
    failure_expr = (
        f"CASE WHEN failed_stage IS NOT NULL THEN NULL {' '.join(branches)} END"
    )
    return extend(
        project(packages, "*", failure=failure_expr),
        **{
            column: f"coalesce({column}, failure.{column})"
            for column in FAILURE_COLUMNS
        },
    ).drop("failure")
