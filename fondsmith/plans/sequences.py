"""Sequence number allocation for catalogue identifiers. Each sequence is keyed by its prefix."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.functions.identifiers import parse_accession_serial, accession_year
from fondsmith.functions.values import matches, quoted
from fondsmith.operators.frames import extend, project, summarise, union
from fondsmith.operators.ordered import with_row_number
from fondsmith.settings import Settings
from fondsmith.sources.archive import Archive
from fondsmith.sources.schemas import TABLES

AGENT_PREFIXES = {
    "person": "/agents/people/",
    "organization": "/agents/corporate_entities/",
    "family": "/agents/families/",
}


def record_prefixes(settings: Settings) -> dict[str, str]:
    """Map each identifier kind to its sequence prefix. Groups and components share a sequence."""
    return {
        "accession": f"{settings.repository}/accessions/",
        "accession_number": f"{settings.year}:",
        "group": f"{settings.repository}/archival_objects/",
        "component": f"{settings.repository}/archival_objects/",
        "digital_object": f"{settings.repository}/digital_objects/",
    }


def get_used_identifiers(
    archive: Archive, kinds: Collection[str], tables: Collection[str] = tuple(TABLES)
) -> DataFrame:
    """Return all identifiers of the given kinds in `tables` as a single `identifier` column.

    A URI also counts as used if any row references it, because reusing it would point that
    reference at an unrelated new record. Archival objects are normally numbered consecutively
    from the catalogue's last number, so their references are a separate kind, `object_reference`.
    """
    accession_number_expr = f"concat({accession_year('identifier')}, ':', {parse_accession_serial('identifier')})"
    sources_by_kind = {
        "accession": [
            ("catalog_accessions", "uri"),
            ("accessions", "archivesspace_identifier"),
            ("packages", "identifiers.archivesspace_accession"),
        ],
        "accession_number": [("catalog_accessions", accession_number_expr)],
        "group": [("archival_objects", "uri")],
        "component": [("archival_objects", "uri")],
        "object_reference": [
            ("archival_objects", "parent.ref"),
            ("accessions", "archivesspace_group_identifier"),
            ("transfers", "archivesspace_identifier"),
            ("transfers", "archivesspace_parent_identifier"),
            ("packages", "identifiers.archivesspace_group"),
            ("packages", "identifiers.archivesspace_archival_object"),
        ],
        "digital_object": [
            ("digital_objects", "uri"),
            ("packages", "explode(identifiers.archivesspace_digital_objects)"),
            ("archival_objects", "explode(instances.digital_object.ref)"),
        ],
        "agent": [
            ("catalog_agents", "uri"),
            ("archival_objects", "explode(linked_agents.ref)"),
        ],
    }
    sources = sorted(
        {
            source
            for kind in kinds
            for source in sources_by_kind[kind]
            if source[0] in tables
        }
    )
    return union(
        *(project(archive.table(table), identifier=expr) for table, expr in sources)
    )


def get_last_numbers(identifiers: DataFrame, settings: Settings) -> DataFrame:
    """Return the `last_number` per `prefix`, for six URI prefixes and at most 10,000 years.

    This processes every reference in the archive. References that match no sequence are dropped
    after the aggregation, because filtering earlier would parse each identifier several times.
    """
    known_prefixes = {*record_prefixes(settings).values(), *AGENT_PREFIXES.values()}
    prefix_cases = (
        f"WHEN startswith(identifier, {prefix}) THEN {prefix}"
        for prefix in map(quoted, known_prefixes)
    )
    year_case = "WHEN identifier RLIKE '^[0-9]{4}:' THEN left(identifier, 5)"
    with_prefix = extend(
        identifiers, prefix=f"CASE {' '.join(sorted(prefix_cases))} {year_case} END"
    )
    parts = project(
        with_prefix, "prefix", digits="substring(identifier, length(prefix) + 1)"
    )
    number_expr = (
        f"if({matches('digits', '[0-9]{1,18}')}, try_cast(digits AS BIGINT), NULL)"
    )
    return summarise(parts, "prefix", last_number=f"max({number_expr})").filter(
        "last_number IS NOT NULL"
    )


def assign_next_numbers(
    df: DataFrame, last_numbers: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Add a `number` column that continues each `prefix` sequence in `order`, without gaps."""
    numbered = with_row_number(df, "prefix", order, "number")
    return extend(
        numbered.join(F.broadcast(last_numbers), "prefix", "left"),
        number="coalesce(last_number, 0) + number + 1",
    ).drop("last_number")
