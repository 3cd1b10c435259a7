"""Rights statement validation, open-ended date handling and mapping to the catalogue schema."""

from fondsmith.functions.times import parse_date
from fondsmith.functions.values import (
    size_or_zero,
    is_blank,
    array_expr,
    null_if_blank,
    array_or_empty,
    struct_expr,
)


def is_statement_open_ended(statement: str) -> str:
    """Check whether a statement's end date is `open` (case-insensitive)."""
    return f"(translate({statement}.end_date, 'OPEN', 'open') <=> 'open')"


def is_act_open_ended(act: str) -> str:
    """Check whether an act's end date is `open` (case-sensitive)."""
    return f"({act}.end_date <=> 'open')"


def statement_end_date(statement: str) -> str:
    return f"if({is_statement_open_ended(statement)}, NULL, {statement}.end_date)"


def act_end_date(act: str) -> str:
    return f"if({is_act_open_ended(act)}, NULL, {act}.end_date)"


def flatten_acts(rights: str, field: str = "rights_granted") -> str:
    """Flatten all statements' acts into one array. Catalogue records use the `acts` field."""
    return f"flatten(transform({array_or_empty(rights)}, statement -> {array_or_empty(f'statement.{field}')}))"


def are_rights_valid(rights: str) -> str:
    """Check that every statement has its required fields and no unparseable dates."""

    def are_null_or_parseable(*dates: str) -> str:
        return " AND ".join(
            f"({text} IS NULL OR {parse_date(text)} IS NOT NULL)" for text in dates
        )

    statement_dates_valid = are_null_or_parseable(
        "statement.determination_date",
        "statement.start_date",
        statement_end_date("statement"),
    )
    return f"""
        forall({array_or_empty(rights)}, statement ->
            statement.rights_basis IS NOT NULL
            AND statement.rights_granted IS NOT NULL
            AND {statement_dates_valid}
            AND forall(statement.rights_granted, granted ->
                granted.act IS NOT NULL
                AND granted.grant_restriction IS NOT NULL
                AND {are_null_or_parseable("granted.start_date", act_end_date("granted"))}))"""


def open_end_count(rights: str) -> str:
    """Count the statements and acts whose end date is `open`."""
    open_statements = (
        f"filter({rights}, statement -> {is_statement_open_ended('statement')})"
    )
    open_acts = (
        f"filter({flatten_acts(rights)}, granted -> {is_act_open_ended('granted')})"
    )
    return f"({size_or_zero(open_statements)} + {size_or_zero(open_acts)})"


def has_not_ended(act: str, as_of_date: str) -> str:
    """Check whether an act has no end date, or a valid one on or after `as_of_date`."""
    end_date = act_end_date(act)
    return (
        f"coalesce({end_date} IS NULL OR {parse_date(end_date)} >= {as_of_date}, false)"
    )


def is_in_effect(act: str, as_of_date: str) -> str:
    """Check whether `as_of_date` is in the act's own date range; false for unparseable dates."""
    start_date = f"{act}.start_date"
    has_started = f"coalesce({start_date} IS NULL OR {parse_date(start_date)} <= {as_of_date}, false)"
    return f"({has_started} AND {has_not_ended(act, as_of_date)})"


def to_catalogue_rights(rights: str) -> str:
    """Map valid source statements to the catalogue schema, converting `open` end dates to null."""
    act_note = _note(
        "note_rights_statement_act", "additional_information", "granted.granted_note"
    )
    act = struct_expr(
        act_type="granted.act",
        restriction="granted.grant_restriction",
        start_date="granted.start_date",
        end_date=act_end_date("granted"),
        notes=f"if({is_blank('granted.granted_note')}, array(), {array_expr(act_note)})",
    )
    statement = struct_expr(
        rights_type=f"lower({null_if_blank('statement.rights_basis')})",
        other_rights_basis=f"lower({null_if_blank('statement.other_basis')})",
        jurisdiction=f"upper({null_if_blank('statement.jurisdiction')})",
        status="statement.copyright_status",
        license_terms="statement.terms",
        statute_citation="statement.statute_citation",
        determination_date="statement.determination_date",
        start_date="statement.start_date",
        end_date=statement_end_date("statement"),
        notes=array_expr(
            _note("note_rights_statement", "type_note", "statement.basis_note")
        ),
        acts=f"transform(statement.rights_granted, granted -> {act})",
    )
    return f"transform({array_or_empty(rights)}, statement -> {statement})"


def _note(jsonmodel_type: str, note_type: str, text: str) -> str:
    return struct_expr(
        jsonmodel_type=f"'{jsonmodel_type}'",
        type=f"'{note_type}'",
        publish="false",
        content=array_expr(text),
        subnotes=array_expr(),
    )
