"""Preview the numbers and URIs that the next cataloguing run will allocate. Nothing is written."""

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.values import array_expr, struct_expr
from fondsmith.operators.frames import project
from fondsmith.plans.judging import route_packages
from fondsmith.plans.ledger import allocate_identifiers, description_ledger
from fondsmith.plans.sequences import get_used_identifiers, get_last_numbers
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import Archive, InputDir


def accession_numbering(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign gapless sequential numbers to new accessions, in package arrival order.

    Numbering continues from the catalogue's numerically largest accession number for
    `settings.year`, and replaces any existing intake number.
    """
    archive = Archive(spark, input_dir)
    last_numbers = get_last_numbers(
        get_used_identifiers(archive, ["accession_number"]), settings
    )
    routed = route_packages(archive, settings).filter("from_intake")
    allocated = allocate_identifiers(
        routed, last_numbers, settings, ["accession_number"]
    )
    return project(
        allocated.withColumnRenamed("source", "url").join(archive.accessions, "url"),
        "url",
        first_package="turn.identifier",
        id_0="substring_index(issued, ':', 1)",
        id_1="substring_index(issued, ':', -1)",
        accession_number="issued",
        replaced_number="accession_number",
    )


def allocate_component_uris(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate URIs for new groups and file components from a single shared sequence.

    URIs are allocated in package order, with a package's group before its component. Each
    component's parent is its accession's group.
    """
    group = struct_expr(
        is_new="creates_group",
        level="'recordgrp'",
        source_url="accession_url",
        package_id="identifier",
        uri="group_uri",
        parent_uri="NULL",
    )
    component = struct_expr(
        is_new="creates_component",
        level="'file'",
        source_url="transfer_url",
        package_id="identifier",
        uri="component_uri",
        parent_uri="group_uri",
    )
    ledger = description_ledger(Archive(spark, input_dir), settings)
    return (
        ledger.selectExpr(f"inline({array_expr(group, component)})")
        .filter("is_new")
        .drop("is_new")
    )
