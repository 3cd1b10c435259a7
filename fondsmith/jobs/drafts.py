"""Draft records for staff to review before a cataloguing run creates them.

Drafts use the catalogue's nested schema, but have no URI, accession number or agent links yet.
"""

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.faults import IS_READY_TO_CATALOG
from fondsmith.functions.names import ACCESSION_MENTIONS, TRANSFER_MENTIONS
from fondsmith.operators.execution import checkpoint
from fondsmith.operators.frames import extend, project
from fondsmith.plans import mappings
from fondsmith.plans.judging import judge_packages, route_packages
from fondsmith.plans.ledger import select_creating_packages
from fondsmith.plans.records import (
    get_component_sources,
    get_group_sources,
    new_digital_objects,
)
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import InputDir
from fondsmith.sources.output import OutputDir, open_run

_PLACEHOLDER_COLUMNS = {"uri": "string(NULL)", "linked_agents": "array()"}
_EXTENT_COLUMNS = {
    "extent_bytes": "extents[0].number",
    "extent_files": "extents[1].number",
}


def accession_records(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Draft a record for each valid accession that lacks one, even if no package has arrived.

    Returns the main fields of the written records.
    """
    archive, output = open_run(
        "accession_records", spark, input_dir, output_dir, settings
    )
    sources = extend(
        archive.accessions.filter(IS_READY_TO_CATALOG),
        **_PLACEHOLDER_COLUMNS,
        new_number="string(NULL)",
        agent_count=f"array_size({ACCESSION_MENTIONS})",
    )
    drafts = mappings.map_accessions(sources, settings, keep=["agent_count"])
    return project(
        output.write("accession_records", drafts),
        external_id="external_ids[0].external_id",
        external_source="external_ids[0].source",
        title="title",
        accession_date="accession_date",
        acquisition_type="acquisition_type",
        language="lang_materials[0].language_and_script.language",
        content_description="content_description",
        access_restrictions_note="access_restrictions_note",
        use_restrictions_note="use_restrictions_note",
        related_resource="related_resources[0].ref",
        **_EXTENT_COLUMNS,
        date_type="dates[0].date_type",
        date_begin="dates[0].begin",
        date_end="dates[0].end",
        rights_count="array_size(rights_statements)",
        agent_count="agent_count",
        repository="repository.ref",
        publish="publish",
    )


def group_components(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Draft the grouping components that a run would create for accessions.

    A group inherits the rights of its donor package: the first package linked to the accession
    through a transfer with valid rights. Returns the main fields of the written records.
    """
    archive, output = open_run(
        "group_components", spark, input_dir, output_dir, settings
    )
    routed = route_packages(archive, settings)
    donor_packages = select_creating_packages(
        routed, "group", "identifier AS donor_package", "transfer_url"
    )
    sources = extend(
        get_group_sources(archive, checkpoint(donor_packages)), **_PLACEHOLDER_COLUMNS
    )
    drafts = mappings.map_groups(sources, settings, keep=["donor_package"])
    return project(
        output.write("group_components", drafts),
        external_id="external_ids[0].external_id",
        donor_package="donor_package",
        title="title",
        language="language",
        resource="resource.ref",
        level="level",
        publish="publish",
        **_EXTENT_COLUMNS,
        rights_count="array_size(rights_statements)",
        rights_types="array_join(rights_statements.rights_type, '|', '')",
        note_types="array_join(notes.type, '|')",
    )


def file_components(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Draft the file components that a run would create for transfers.

    The parent is set only if the group already exists. Returns the main fields of the
    written records.
    """
    archive, output = open_run(
        "file_components", spark, input_dir, output_dir, settings
    )
    first_packages = select_creating_packages(
        route_packages(archive, settings),
        "component",
        "aip_uuid",
        "transfer_link",
        "resource",
        "given_group AS group_uri",
    )
    sources = extend(
        get_component_sources(archive, checkpoint(first_packages)),
        **_PLACEHOLDER_COLUMNS,
        transfer_url="url",
        agent_count=f"array_size({TRANSFER_MENTIONS})",
    )
    drafts = mappings.map_components(
        sources, settings, keep=["transfer_url", "agent_count"]
    )
    return project(
        output.write("file_components", drafts),
        "transfer_url",
        storage_id="external_ids[0].external_id",
        intake_id="external_ids[1].external_id",
        title="title",
        level="level",
        resource="resource.ref",
        existing_parent="parent.ref",
        language="language",
        lang_materials="array_join(lang_materials.language_and_script.language, '|')",
        **_EXTENT_COLUMNS,
        date_type="dates[0].date_type",
        scope_note="get(notes, 0).subnotes[0].content",
        rights_count="array_size(rights_statements)",
        agent_count="agent_count",
    )


def digital_object_records(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Draft each package's digital object from its stored package and its archival object.

    Digitized packages are published, with links to the public viewer. Returns the main fields
    of the written records.
    """
    archive, output = open_run(
        "digital_object_records", spark, input_dir, output_dir, settings
    )
    validated = extend(
        judge_packages(archive, settings), digital_object_uri="string(NULL)"
    )
    return project(
        output.write(
            "digital_object_records", new_digital_objects(validated, settings)
        ),
        "digital_object_id",
        "title",
        "publish",
        aip_uri="file_versions[0].file_uri",
        manifest_uri="get(file_versions, 1).file_uri",
        download_uri="get(file_versions, 2).file_uri",
        jsonmodel_type="jsonmodel_type",
        repository="repository.ref",
    )
