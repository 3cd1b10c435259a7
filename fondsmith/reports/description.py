"""Flatten all source records into catalogue subrecords: one row per name, date, note, statement or act."""

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.description import (
    ACCESSION_DATES,
    COMPONENT_NOTES,
    GROUP_NOTES,
    TRANSFER_DATES,
)
from fondsmith.functions.faults import HAS_VALID_RIGHTS
from fondsmith.functions.rights import to_catalogue_rights
from fondsmith.functions.times import parse_date, parse_epoch_micros
from fondsmith.operators.frames import extend, project, union
from fondsmith.plans.agents import get_distinct_agent_names
from fondsmith.plans.mappings import map_agents
from fondsmith.sources.archive import Archive, InputDir


def agent_name_records(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Map every mentioned name to a person, family or corporate body name record."""
    names = get_distinct_agent_names(Archive(spark, input_dir))
    agents = map_agents(
        extend(names, uri="NULL", creator_type="agent_type"), keep=["creator_type"]
    )
    return agents.selectExpr(
        "creator_type", "title AS name", "agent_type", "inline(names)"
    )


def creation_dates(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Convert the parseable date ranges of accessions and transfers to catalogue dates.

    A range whose end is not after its start becomes a single date.
    """
    archive = Archive(spark, input_dir)
    accessions = archive.accessions.filter(
        f"{parse_epoch_micros('start_date')} IS NOT NULL AND {parse_epoch_micros('end_date')} IS NOT NULL"
    )
    transfers = archive.transfers.filter(
        f"{parse_date('metadata.date_start')} IS NOT NULL"
        f" AND {parse_date('metadata.date_end')} IS NOT NULL"
    )
    date_ranges = project(
        transfers, "url", metadata="struct(metadata.date_start, metadata.date_end)"
    )
    dates = union(
        project(accessions, "url", f"inline({ACCESSION_DATES})", source="'accession'"),
        project(
            date_ranges.distinct(),
            "url",
            f"inline({TRANSFER_DATES})",
            source="'transfer'",
        ),
    )
    return dates.selectExpr(
        "source",
        "url AS record_key",
        "date_type",
        "begin AS date_begin",
        "end AS date_end",
        "expression",
        "label",
    )


def descriptive_notes(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Map restrictions, descriptions and appraisals to group and component notes."""
    archive = Archive(spark, input_dir)
    descriptions = project(
        archive.transfers.filter("metadata.internal_sender_description <> ''"),
        "url",
        metadata="struct(metadata.internal_sender_description)",
    ).distinct()
    notes = union(
        project(archive.accessions, "url", level="'recordgrp'", notes=GROUP_NOTES),
        project(descriptions, "url", level="'file'", notes=COMPONENT_NOTES),
    )
    return notes.selectExpr(
        "*", "posexplode(notes) AS (note_position, note)"
    ).selectExpr(
        "level",
        "url AS record_key",
        "note_position",
        "note.type AS note_type",
        "note.subnotes[0].content AS content",
        "note.jsonmodel_type AS note_model",
        "note.subnotes[0].jsonmodel_type AS subnote_model",
        "note.publish",
    )


def rights_statement_records(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Map the statements of all records with valid rights to the catalogue schema."""
    return project(
        _explode_catalogue_statements(Archive(spark, input_dir)),
        "source",
        "record_key",
        "statement_position",
        "mapped.rights_type",
        "mapped.other_rights_basis",
        "mapped.jurisdiction",
        "mapped.status",
        "mapped.license_terms",
        "mapped.statute_citation",
        determination_date="date(mapped.determination_date)",
        start_date="date(mapped.start_date)",
        end_date="date(mapped.end_date)",
        note_type="mapped.notes[0].type",
        note="mapped.notes[0].content[0]",
        act_count="array_size(mapped.acts)",
    )


def rights_act_records(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Map the acts granted or restricted by valid rights statements to the catalogue schema."""
    statements = _explode_catalogue_statements(Archive(spark, input_dir))
    return project(
        statements.selectExpr("*", "posexplode(mapped.acts) AS (act_position, act)"),
        "source",
        "record_key",
        "statement_position",
        "act_position",
        "act.act_type",
        "act.restriction",
        start_date="date(act.start_date)",
        end_date="date(act.end_date)",
        note_type="get(act.notes, 0).type",
        note="get(act.notes, 0).content[0]",
    )


def _explode_catalogue_statements(archive: Archive) -> DataFrame:
    def select_rights(df: DataFrame, source: str, key: str) -> DataFrame:
        with_rights = df.filter("array_size(rights_statements) > 0")
        return project(
            with_rights, "rights_statements", source=f"'{source}'", record_key=key
        )

    records = union(
        select_rights(archive.accessions, "accession", "url"),
        select_rights(archive.transfers, "transfer", "url").distinct(),
        select_rights(archive.packages, "package", "identifier"),
    )
    return records.filter(HAS_VALID_RIGHTS).selectExpr(
        "source",
        "record_key",
        f"posexplode({to_catalogue_rights('rights_statements')}) AS (statement_position, mapped)",
    )
