"""Jobs that write individual tables of a cataloguing run.

URIs and numbers are deterministic given the input, so each job writes exactly the table that
`catalog_packages` would. This lets a table's owner inspect or rebuild it independently.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.rights import open_end_count
from fondsmith.functions.values import size_or_zero
from fondsmith.operators.frames import project, summarise
from fondsmith.plans.judging import SUCCEEDED, judge_packages
from fondsmith.plans.ledger import catalogue_ledger, description_ledger
from fondsmith.plans.run import Run
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import InputDir
from fondsmith.sources.output import OutputDir, open_run


def accession_writeback(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge new catalogue identifiers, accession numbers and the started status into accessions.

    Returns each accession as read back from the output table.
    """
    archive, output = open_run(
        "accession_writeback", spark, input_dir, output_dir, settings
    )
    run = Run(archive, output, settings, partial(description_ledger, archive, settings))
    run.write("accessions")
    changes = summarise(
        run.ledger.withColumnRenamed("accession_url", "url"),
        "url",
        record_created="bool_or(creates_accession)",
        group_created="bool_or(creates_group)",
    )
    return _with_run_changes(run.written["accessions"], changes, "url").selectExpr(
        "url",
        "record_created",
        "group_created",
        "process_status",
        f"{open_end_count('rights_statements')} AS open_ends",
        "accession_number",
        "archivesspace_identifier",
        "archivesspace_group_identifier",
    )


def transfer_writeback(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge component and group identifiers and the complete status into transfers.

    Returns each distinct transfer as read back from the output table.
    """
    archive, output = open_run(
        "transfer_writeback", spark, input_dir, output_dir, settings
    )
    build_ledger = partial(description_ledger, archive, settings, judge=judge_packages)
    run = Run(archive, output, settings, build_ledger)
    run.write("transfers")
    changes = summarise(
        run.ledger.withColumnRenamed("transfer_url", "url"),
        "url",
        component_created="bool_or(creates_component)",
        completed=f"bool_or({SUCCEEDED})",
    )
    return _with_run_changes(run.written["transfers"], changes, "url").selectExpr(
        "url",
        "component_created",
        "completed",
        "process_status",
        f"{open_end_count('rights_statements')} AS open_ends",
        "archivesspace_identifier",
        "archivesspace_parent_identifier",
    )


def registry_writeback(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the catalogue identifiers of successful packages into the package registry.

    Returns each package's identifiers as read back from the output table.
    """
    archive, output = open_run(
        "registry_writeback", spark, input_dir, output_dir, settings
    )
    run = Run(archive, output, settings, partial(catalogue_ledger, archive, settings))
    run.write("packages")
    changes = project(run.ledger, "identifier", updated=SUCCEEDED)
    return _with_run_changes(run.written["packages"], changes, "identifier").selectExpr(
        "identifier",
        "updated",
        f"{size_or_zero('identifiers.archivesspace_digital_objects')} AS digital_objects",
        "identifiers.aurora_accession",
        "identifiers.archivesspace_resource",
        "identifiers.archivesspace_accession",
        "identifiers.archivesspace_group",
        "identifiers.archivesspace_archival_object",
    )


def archival_object_upsert(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert archival objects: insert new groups and components, add instances and missing rights.

    No updates are lost when multiple packages share an object. Returns the additions to each
    pre-existing object and its array lengths as read back from the output table.
    """
    archive, output = open_run(
        "archival_object_upsert", spark, input_dir, output_dir, settings
    )
    run = Run(archive, output, settings, partial(catalogue_ledger, archive, settings))
    run.resolve_agents()
    run.write("new_groups", "new_components")
    run.write("archival_objects")
    changes = summarise(
        run.ledger.filter(SUCCEEDED).withColumnRenamed("object_uri", "uri"),
        "uri",
        instances_added="int(count(*))",
        last_package="max_by(identifier, instance_position)",
        rights_from="max(identifier) FILTER (WHERE gave_rights)",
    )
    array_lengths = project(
        run.written["archival_objects"],
        "uri",
        instance_count=size_or_zero("instances"),
        rights_count=size_or_zero("rights_statements"),
    )
    existing_objects = array_lengths.join(archive.archival_objects.select("uri"), "uri")
    return _with_run_changes(existing_objects, changes, "uri").select(
        "uri",
        "instances_added",
        "last_package",
        "rights_from",
        "instance_count",
        "rights_count",
    )


def status_notifications(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each package's start and final status messages to the outbox.

    `dedup_id` lets consumers deduplicate, and `group_id` keeps a package's messages in order.
    Returns the messages as read back from the outbox.
    """
    archive, output = open_run(
        "status_notifications", spark, input_dir, output_dir, settings
    )
    run = Run(archive, output, settings, partial(catalogue_ledger, archive, settings))
    run.write("packages")
    run.write("outbox")
    return run.written["outbox"].select(
        "package_id", "outcome", "service", "group_id", "dedup_id", "message", "body"
    )


def _with_run_changes(df: DataFrame, changes: DataFrame, join_key: str) -> DataFrame:
    """Left-join the run's changes to `df`; unchanged rows get false flags and zero counts."""
    change_cols = [name for name in changes.columns if name != join_key]
    joined = df.drop(*change_cols).join(changes, join_key, "left")
    return joined.fillna(False, change_cols).fillna(0, change_cols)
