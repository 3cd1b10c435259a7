"""Integrity reports across the registry, intake, storage and catalogue tables."""

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.description import TRANSFER_DATES, build_extents, split_payload
from fondsmith.functions.faults import TRANSFER_CHECKS, passes_checks
from fondsmith.functions.identifiers import (
    accession_number,
    parse_accession_serial,
    accession_year,
    link_target,
)
from fondsmith.functions.times import timestamp_sort_key
from fondsmith.functions.values import is_blank, array_expr, quoted, struct_expr
from fondsmith.operators.frames import extend, lookup_join, project, summarise, union
from fondsmith.plans.judging import USABLE_AIP
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import Archive, InputDir
from fondsmith.sources.schemas import KEYS

# Maps each controlled vocabulary to the archival object values it applies to.
_CONTROLLED_VALUES = {
    "level": "array(level)",
    "date_type": "dates.date_type",
    "date_label": "dates.label",
    "extent_type": "extents.extent_type",
    "portion": "extents.portion",
    "agent_role": "linked_agents.role",
    "relator": "linked_agents.relator",
    "instance_type": "instances.instance_type",
    "container_type": "instances.sub_container.type_2",
}

# Foreign keys referencing each table, as (source table, field name, value expression).
_FOREIGN_KEYS_BY_TARGET = {
    "transfers": [("packages", "aurora_package", "identifiers.aurora_package")],
    "accessions": [("transfers", "accession", "accession")],
    "catalog_accessions": [
        ("accessions", "archivesspace_identifier", "archivesspace_identifier")
    ],
    "archival_objects": [
        (
            "packages",
            "archivesspace_archival_object",
            "identifiers.archivesspace_archival_object",
        ),
        ("transfers", "archivesspace_identifier", "archivesspace_identifier"),
        (
            "accessions",
            "archivesspace_group_identifier",
            "archivesspace_group_identifier",
        ),
        ("archival_objects", "parent", "parent.ref"),
    ],
    "digital_objects": [
        (
            "packages",
            "archivesspace_digital_objects",
            "explode(identifiers.archivesspace_digital_objects)",
        ),
        ("archival_objects", "instances", "explode(instances.digital_object.ref)"),
    ],
    "catalog_agents": [
        ("archival_objects", "linked_agents", "explode(linked_agents.ref)")
    ],
}
_LINKED_TABLES = ("transfers", "accessions")


def vocabulary_violations(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Find values in source and catalogue records that are not in their controlled vocabulary."""
    archive = Archive(spark, input_dir)

    def explode_terms(source: str, **term_exprs: str) -> DataFrame:
        table = f"{source}s"
        structs = (
            struct_expr(vocabulary=quoted(name), terms=terms)
            for name, terms in term_exprs.items()
        )
        return project(
            archive.table(table).selectExpr(
                KEYS[table], f"inline({array_expr(*structs)})"
            ),
            "vocabulary",
            "posexplode(terms) AS (position, term)",
            source=quoted(source),
            record_key=KEYS[table],
        )

    used_terms = union(
        explode_terms("accession", creator_type="creators.type"),
        explode_terms("transfer", creator_type="metadata.record_creators.type"),
        explode_terms("archival_object", **_CONTROLLED_VALUES),
    ).filter("term IS NOT NULL")
    invalid_terms = lookup_join(
        used_terms, archive.vocabularies, ["vocabulary", "term"], "anti"
    )
    # Counting distinct positions ignores duplicate transfer rows, and only violations are shuffled.
    return summarise(
        invalid_terms.withColumnRenamed("term", "bad_value"),
        "source",
        "record_key",
        "vocabulary",
        "bad_value",
        occurrences="count(DISTINCT position)",
    )


def dangling_references(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find links and URIs in the registry, intake and catalogue that reference a missing row."""
    archive = Archive(spark, input_dir)

    def select_references(table: str, field: str, value_expr: str) -> DataFrame:
        return project(
            archive.table(table),
            source_table=quoted(table),
            record_key=KEYS[table],
            field=quoted(field),
            target=value_expr,
        ).filter("target <> ''")

    def find_dangling(target_table: str) -> DataFrame:
        refs = union(
            *(select_references(*fk) for fk in _FOREIGN_KEYS_BY_TARGET[target_table])
        )
        keys = project(archive.table(target_table), wanted=KEYS[target_table])
        join_key = "target"
        if target_table in _LINKED_TABLES:
            keys = keys.distinct()
            join_key = link_target("target", settings.intake_url)
        return lookup_join(extend(refs, wanted=join_key), keys, "wanted", "anti").drop(
            "wanted"
        )

    return union(*map(find_dangling, _FOREIGN_KEYS_BY_TARGET)).distinct()


def component_drift(
    spark: SparkSession,
    input_dir: InputDir,
    components_table: str = "component_descriptions",
) -> DataFrame:
    """Find file components whose metadata no longer matches their transfer.

    A component is created once and then reused, so later corrections on either side are not
    propagated. Returns one row per valid transfer and mismatched field.

    Args:
        components_table: The table with the current component descriptions: either the
            catalogue's export or `archival_objects`.
    """
    archive = Archive(spark, input_dir)
    size, file_count = split_payload("metadata.payload_oxum")
    transfers = project(
        archive.transfers.filter(
            f"archivesspace_identifier <> '' AND {passes_checks(TRANSFER_CHECKS)}"
        ),
        transfer_url="url",
        uri="archivesspace_identifier",
        intake=_compared_fields(
            "metadata.title", TRANSFER_DATES, build_extents(size, file_count)
        ),
    ).distinct()
    components = project(
        archive.table(components_table),
        "uri",
        catalogue=_compared_fields("title", "dates", "extents"),
    )
    field_pairs = (
        struct_expr(
            field=quoted(name),
            in_intake=f"intake.{name}",
            in_catalogue=f"catalogue.{name}",
        )
        for name in transfers.schema["intake"].dataType.names
    )
    return (
        lookup_join(transfers, components, "uri", "inner")
        .selectExpr("transfer_url", "uri", f"inline({array_expr(*field_pairs)})")
        .filter("NOT in_intake <=> in_catalogue")
    )


def surplus_digital_objects(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """List digital objects duplicated by reruns or left unattached by failed runs.

    Among objects with the same id, the one to keep is the oldest attached to an archival object.
    """
    archive = Archive(spark, input_dir)
    reference_counts = summarise(
        project(archive.holdings, uri="ref"), "uri", holders="count(*)"
    )
    objects = project(
        archive.digital_objects.join(reference_counts, "uri", "left"),
        "uri",
        "digital_object_id",
        created=timestamp_sort_key("create_time"),
        holders="coalesce(holders, 0)",
    )
    canonical = summarise(
        objects.filter("holders > 0"),
        "digital_object_id",
        keep_uri="min(struct(created, uri)).uri",
    )
    surplus = lookup_join(objects, canonical, "digital_object_id").filter(
        "NOT uri <=> keep_uri"
    )
    return surplus.selectExpr(
        "uri",
        "digital_object_id",
        "if(holders = 0, 'unattached', 'duplicate') AS reason",
        "holders",
        "keep_uri",
    )


def storage_reconciliation(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Report the storage status of each registered package, along with any unregistered AIPs."""
    archive = Archive(spark, input_dir)
    packages = project(
        archive.packages,
        package_id="identifier",
        aip_uuid="identifiers.archivematica_uuid",
    )
    aips = project(
        archive.aips, "size_bytes", "error_code", aip_uuid="uuid", usable=USABLE_AIP
    )
    registered = extend(
        lookup_join(packages, aips, "aip_uuid", spread_by="package_id"),
        status=f"""
            CASE WHEN usable THEN 'stored'
                 WHEN NOT usable THEN 'error'
                 WHEN {is_blank("aip_uuid")} THEN 'no_uuid'
                 ELSE 'missing' END""",
    )
    unregistered = extend(
        aips.join(packages.select("aip_uuid").distinct(), "aip_uuid", "anti"),
        package_id="NULL",
        status="'unregistered'",
    )
    return union(registered, unregistered).select(
        "package_id", "aip_uuid", "status", "size_bytes", "error_code"
    )


def accession_number_audit(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Report gaps, duplicates and the next available accession number for each year."""
    serials = project(
        Archive(spark, input_dir).catalog_accessions,
        accession_year=accession_year("identifier"),
        serial=parse_accession_serial("identifier"),
    ).filter("serial IS NOT NULL")
    return summarise(
        summarise(serials, "accession_year", "serial", uses="count(*)"),
        "accession_year",
        records="sum(uses)",
        lowest="min(serial)",
        highest="max(serial)",
        unused="max(serial) - min(serial) + 1 - count(*)",
        repeated="count_if(uses > 1)",
        next_number=accession_number("accession_year", "max(serial) + 1"),
    )


def _compared_fields(title: str, dates: str, extents: str) -> str:
    """Build a struct of the fields mapped from a transfer, ignoring staff-added dates and extents."""
    creation_date = f"get(filter({dates}, entry -> entry.label = 'creation'), 0)"

    def get_extent(unit: str) -> str:
        return (
            f"get(filter({extents}, entry -> entry.extent_type = '{unit}'), 0).number"
        )

    return struct_expr(
        title=title,
        date_begin=f"{creation_date}.begin",
        date_end=f"{creation_date}.end",
        extent_bytes=get_extent("bytes"),
        extent_files=get_extent("files"),
    )
