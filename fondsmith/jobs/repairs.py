"""Repair and backfill data that earlier runs left incorrect or stale."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.description import (
    build_public_versions,
    remove_public_versions,
)
from fondsmith.functions.identifiers import link_target
from fondsmith.functions.times import timestamp_sort_key
from fondsmith.functions.values import is_blank, quoted, map_value
from fondsmith.operators.frames import extend, lookup_join, project, summarise, union
from fondsmith.plans.judging import IS_PUBLIC
from fondsmith.plans.writebacks import fill_blank
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import INTAKE_SOURCE, Archive, InputDir
from fondsmith.sources.output import OutputDir, open_run

# URI column for each record kind, by intake table.
_URI_COLUMNS = {
    "accessions": {
        "accession": "archivesspace_identifier",
        "group": "archivesspace_group_identifier",
    },
    "transfers": {"component": "archivesspace_identifier"},
}
_KIND_BY_LEVEL = {"recordgrp": "group", "file": "component"}


def repair_lost_writebacks(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recover URIs that were never written back to intake, so reruns do not create duplicates.

    Catalogue records reference their source row in their external ids. A source row with a
    blank identifier gets the URI of the oldest record that references it. Writes the repaired
    accessions and transfers, and returns the recovered URIs.
    """
    archive, output = open_run(
        "repair_lost_writebacks", spark, input_dir, output_dir, settings
    )
    sources_without_uri = [
        project(
            archive.table(table).filter(is_blank(column)),
            kind=quoted(kind),
            source_url="url",
        )
        for table, columns in _URI_COLUMNS.items()
        for kind, column in columns.items()
    ]
    join_keys = ["kind", "source_url"]
    oldest_records = summarise(
        _find_source_references(archive, settings),
        *join_keys,
        candidates="count(*)",
        recovered_uri="min(struct(created, uri)).uri",
    )
    recovered = output.write(
        "recovered",
        oldest_records.join(union(*sources_without_uri).distinct(), join_keys),
    )
    output.write_all(
        {
            name: partial(_apply_repairs, archive, name, recovered)
            for name in _URI_COLUMNS
        }
    )
    return recovered


def backfill_public_links(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill current viewer links on the digital objects of digitized packages.

    Old manifest and download links are dropped, and other file versions keep their order.
    Writes all digital objects, and returns the file versions of those that were relinked.
    """
    archive, output = open_run(
        "backfill_public_links", spark, input_dir, output_dir, settings
    )
    digitized = project(
        archive.packages.filter(IS_PUBLIC),
        digital_object_id="identifier",
        uri="identifiers.archivesspace_archival_object",
    )
    linkable = lookup_join(
        digitized, archive.archival_objects.select("uri"), "uri", "inner"
    )
    digital_objects = archive.whole_rows("digital_objects")
    links = project(
        linkable,
        "digital_object_id",
        file_versions=build_public_versions(
            "uri", settings.manifest_url, settings.download_url
        ),
    ).to(digital_objects.select("digital_object_id", "file_versions").schema)
    other_versions = remove_public_versions("file_versions")
    relinked = extend(
        lookup_join(
            digital_objects,
            links.withColumnRenamed("file_versions", "_links"),
            "digital_object_id",
        ),
        file_versions=f"if(_links IS NULL, file_versions, concat({other_versions}, _links))",
    )
    written = output.write("digital_objects", relinked.drop("_links"))
    versions = lookup_join(
        written, linkable.drop("uri"), "digital_object_id", "semi"
    ).selectExpr("uri", "posexplode(file_versions) AS (version_position, version)")
    return versions.select(
        "uri", "version_position", "version.use_statement", "version.file_uri"
    )


def _find_source_references(archive: Archive, settings: Settings) -> DataFrame:
    """Return one row per pair of catalogue record and the intake row it references as a source."""
    columns = ("uri", "create_time", "external_ids")
    records = union(
        project(archive.catalog_accessions, *columns, kind="'accession'"),
        project(
            archive.archival_objects, *columns, kind=map_value("level", _KIND_BY_LEVEL)
        ),
    )
    links = f"filter(external_ids, id -> id.source = '{INTAKE_SOURCE}').external_id"
    source_urls = (
        f"transform({links}, link -> {link_target('link', settings.intake_url)})"
    )
    return project(
        records.filter("kind IS NOT NULL"),
        "kind",
        "uri",
        created=timestamp_sort_key("create_time"),
        source_url=f"explode(array_distinct({source_urls}))",
    )


def _apply_repairs(archive: Archive, table: str, recovered: DataFrame) -> DataFrame:
    columns = _URI_COLUMNS[table]
    updates = summarise(
        recovered.withColumnRenamed("source_url", "url"),
        "url",
        **{
            f"_{kind}": f"max(recovered_uri) FILTER (WHERE kind = '{kind}')"
            for kind in columns
        },
    )
    candidates, unaffected = archive.parted(table, updates)
    repaired = extend(
        candidates.join(updates, "url", "left"),
        **{column: fill_blank(column, f"_{kind}") for kind, column in columns.items()},
    )
    return union(unaffected, repaired.drop(*(f"_{kind}" for kind in columns)))
