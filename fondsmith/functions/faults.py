"""Validation checks that a source record must pass before it can be mapped.

A set of checks maps each field to an expression that returns an error code, or null if valid.
Package validation and staff reports share these checks so their results stay consistent.
"""

from collections.abc import Callable, Mapping

from fondsmith.functions.names import is_valid_creator
from fondsmith.functions.rights import are_rights_valid
from fondsmith.functions.times import parse_date, parse_epoch_micros
from fondsmith.functions.values import is_blank, array_expr, matches, struct_expr

Checks = Mapping[str, str]


def _check_required(
    value: str, problem: str | None = None, when: str | None = None
) -> str:
    extra_clause = f"WHEN {when} THEN '{problem}'" if problem else ""
    return f"CASE WHEN {value} IS NULL THEN 'missing' {extra_clause} END"


def _check_date(value: str) -> str:
    return _check_required(value, "unreadable", when=f"{parse_date(value)} IS NULL")


def _check_timestamp(value: str) -> str:
    return _check_required(
        value, "unreadable", when=f"{parse_epoch_micros(value)} IS NULL"
    )


def _check_non_empty_array(value: str) -> str:
    return _check_required(value, "empty", when=f"array_size({value}) = 0")


def _check_payload(value: str) -> str:
    return _check_required(
        value, "malformed", when=f"NOT {matches(value, '[^.]*[.][^.]*')}"
    )


def _check_creators(value: str) -> str:
    is_valid = is_valid_creator("creator.type", "creator.name")
    return _check_required(
        value, "invalid", when=f"NOT forall({value}, creator -> {is_valid})"
    )


def _build_checks(prefix: str, **rules: Callable[[str], str]) -> dict[str, str]:
    return {field: rule(prefix + field) for field, rule in rules.items()}


ACCESSION_CHECKS = _build_checks(
    "",
    title=_check_required,
    organization=_check_required,
    language=_check_required,
    resource=_check_required,
    accession_date=_check_required,
    start_date=_check_timestamp,
    end_date=_check_timestamp,
    description=_check_required,
    access_restrictions=_check_required,
    use_restrictions=_check_required,
    acquisition_type=_check_required,
    extent_size=_check_required,
    extent_files=_check_required,
    creators=_check_creators,
)

TRANSFER_CHECKS = _build_checks(
    "metadata.",
    title=_check_required,
    source_organization=_check_required,
    internal_sender_description=_check_required,
    date_start=_check_date,
    date_end=_check_date,
    payload_oxum=_check_payload,
    language=_check_non_empty_array,
    record_creators=_check_creators,
)

HAS_VALID_RIGHTS = are_rights_valid("rights_statements")
RIGHTS_CHECKS = {"rights_statements": f"if({HAS_VALID_RIGHTS}, NULL, 'unsound')"}


def validation_errors(checks: Checks) -> str:
    """Return an array with one (field, problem) struct per failed check."""
    entries = (
        struct_expr(field=f"'{field}'", problem=check)
        for field, check in checks.items()
    )
    return f"filter({array_expr(*entries)}, fault -> fault.problem IS NOT NULL)"


def validation_message(checks: Checks) -> str:
    """The failing checks in words, such as `title missing, end_date unreadable`; else empty."""
    messages = ", ".join(
        f"concat('{field} ', {check})" for field, check in checks.items()
    )
    return f"concat_ws(', ', {messages})"


def passes_checks(checks: Checks) -> str:
    return f"(coalesce({', '.join(checks.values())}) IS NULL)"


# True for accessions that pass validation and have no catalogue record yet.
IS_READY_TO_CATALOG = f"{is_blank('archivesspace_identifier')} AND {passes_checks(ACCESSION_CHECKS)} AND {HAS_VALID_RIGHTS}"
