"""The end-to-end cataloguing job, plus standalone jobs for its intake and direct routes."""

import hashlib
import json
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.values import size_or_zero
from fondsmith.operators.execution import run_concurrently
from fondsmith.operators.frames import lookup_join, project, summarise, union
from fondsmith.plans.judging import (
    FROM_INTAKE,
    IS_PUBLIC,
    OUTCOME,
    SUCCEEDED,
    judge_packages,
    passed_stage,
)
from fondsmith.plans.ledger import (
    SHARED_RECORDS,
    catalogue_ledger,
    complete_ledger,
    description_ledger,
)
from fondsmith.plans.messages import get_latest_statuses
from fondsmith.plans.run import DESCRIPTION_TABLES, RECORD_TABLES, Run
from fondsmith.plans.sequences import get_used_identifiers, get_last_numbers
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import Archive, InputDir
from fondsmith.sources.output import Output, OutputDir, open_run


def catalog_packages(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
    package_ids: Collection[str] | None = None,
) -> DataFrame:
    """Catalogue all registered packages, or only those in `package_ids`.

    Creates any missing agents, accessions, groups and components, plus one digital object per
    package. Merges the records and their identifiers into the archive's tables, and writes status
    messages, failures and the list of staged archives to delete; see `fondsmith.plans.run`.
    Rerunning with the same `output_dir` resumes an interrupted run.

    Returns each package's outcome and the record URIs for the stages it passed.
    """
    requests = digest = None
    if package_ids is not None:
        unique_ids = sorted(set(package_ids))
        digest = hashlib.sha256(json.dumps(unique_ids).encode()).hexdigest()
        requests = spark.createDataFrame(
            [(identifier, 0) for identifier in unique_ids],
            "identifier string, request_id bigint",
        )
    archive, output = open_run(
        "catalog_packages", spark, input_dir, output_dir, settings, digest
    )
    run = begin_run(archive, output, settings, requests)
    run.complete()
    return run.ledger.selectExpr(
        "identifier",
        f"{OUTCOME} AS outcome",
        "failed_stage",
        "accession_uri",
        "group_uri",
        "component_uri",
        "digital_object_uri",
    )


def begin_run(
    archive: Archive,
    output: Output,
    settings: Settings,
    requests: DataFrame | None = None,
) -> Run:
    """Create a run, computing its ledger unless a previous attempt already wrote it."""
    return Run(
        archive,
        output,
        settings,
        partial(catalogue_ledger, archive, settings, requests),
    )


def resume_interrupted_run(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resume an interrupted run and report counts to check for lost or duplicated records.

    Pass the `output_dir` of the interrupted `catalog_packages` run. With a new directory, this
    acts as a recovery test: the run is stopped after writing its new records, resumed from the
    directory alone, and then rerun to check idempotency.

    Returns per-package counts of new instances, listed digital objects and messages.
    """
    archive, output = open_run(
        "catalog_packages", spark, input_dir, output_dir, settings
    )
    begin_run(archive, output, settings).make_records()
    begin_run(archive, output, settings).complete()
    rerun = begin_run(archive, output, settings)
    rerun.complete()
    return _count_changes(rerun.written)


def retry_failed_packages(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retry registered packages whose last cataloguing run failed or did not finish.

    Reuses records created by those runs. Writes the same tables as `catalog_packages`, and
    returns each retried package's history and new outcome.
    """
    archive, output = open_run(
        "retry_failed_packages", spark, input_dir, output_dir, settings
    )
    latest_statuses = get_latest_statuses(
        archive.status_messages,
        settings.service,
        earlier_failures="count(DISTINCT if(outcome = 'FAILURE', message_id, NULL))",
    )
    retry_candidates = project(
        latest_statuses.filter("last.outcome <> 'SUCCESS'"),
        "earlier_failures",
        identifier="package_id",
        last_outcome="last.outcome",
    )
    retried = output.write(
        "retried", retry_candidates.join(archive.packages, "identifier", "semi")
    )
    run = begin_run(
        archive, output, settings, project(retried, "identifier", request_id="0L")
    )
    run.complete()
    reused_count = " + ".join(
        f"int(given_{record_type} IS NOT NULL)" for record_type in SHARED_RECORDS
    )
    return project(
        run.ledger.join(retried, "identifier"),
        "identifier",
        "last_outcome",
        "earlier_failures",
        outcome=OUTCOME,
        records_reused=f"if(from_intake AND {SUCCEEDED}, {reused_count}, NULL)",
        digital_object_uri=f"if({SUCCEEDED}, digital_object_uri, NULL)",
    )


def describe_transfers(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Create missing accession records, groups and file components (the intake route).

    Writes the new records and the failed packages. For each accession referenced by a package,
    returns whether its record and group were reused, created or blocked.
    """
    archive, output = open_run(
        "describe_transfers", spark, input_dir, output_dir, settings
    )
    run = Run(archive, output, settings, partial(description_ledger, archive, settings))
    run.resolve_agents()
    run.write(*DESCRIPTION_TABLES, "failures")

    def build_action_expr(record_type: str) -> str:
        return f"""
            CASE WHEN bool_or(given_{record_type} IS NOT NULL) THEN 'reused'
                 WHEN bool_or(creates_{record_type}) THEN 'created'
                 ELSE 'blocked' END"""

    return summarise(
        run.ledger.filter("accession_url IS NOT NULL"),
        "accession_url",
        packages="count(*)",
        accession_action=build_action_expr("accession"),
        group_action=build_action_expr("group"),
        group_package="max(identifier) FILTER (WHERE creates_group)",
        components_created="count_if(creates_component)",
        packages_stopped="count(failed_stage)",
        accession_uri="max(coalesce(given_accession, accession_uri))",
        group_uri="max(coalesce(given_group, group_uri))",
    )


def attach_digitized_packages(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Attach digitized and legacy packages to their existing archival objects (the direct route).

    Writes the new digital objects, the archival objects with their new instances and rights,
    the updated packages and the failures. Returns each package's outcome.
    """
    archive, output = open_run(
        "attach_digitized_packages", spark, input_dir, output_dir, settings
    )
    direct_archive = archive.without("transfers", "accessions").replacing(
        packages=archive.packages.filter(f"NOT {FROM_INTAKE}")
    )
    last_numbers = get_last_numbers(
        get_used_identifiers(archive, ["digital_object"]), settings
    )
    build_ledger = partial(
        complete_ledger,
        judge_packages(direct_archive, settings),
        last_numbers,
        settings,
    )
    run = Run(archive, output, settings, build_ledger)
    run.write("new_digital_objects", "failures")
    run.write("digital_objects_added", "archival_objects", "packages")
    return run.ledger.selectExpr(
        "identifier",
        "failed_stage",
        "digital_object_uri",
        f"if({passed_stage('digital_object')}, {IS_PUBLIC}, NULL) AS publish",
        "int(instance_position) AS instance_position",
        "gave_rights",
    )


def catalog_json_export(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export a run's new records as JSON documents for the catalogue importer.

    Writes JSON Lines, including null fields, to `json/<record type>`. Returns the documents
    read back from those files.
    """
    archive, output = open_run(
        "catalog_json_export", spark, input_dir, output_dir, settings
    )
    run = Run(archive, output, settings, partial(catalogue_ledger, archive, settings))
    run.resolve_agents()
    json_output = output.laid_out("json/{table}")

    def export_table(table: str) -> DataFrame:
        record_type = table.removeprefix("new_")
        json_output.save(
            record_type, partial(run.derive(table).write.json, ignoreNullFields=False)
        )
        return project(
            spark.read.text(json_output.path(record_type)),
            record_type=f"'{record_type}'",
            uri="get_json_object(value, '$.uri')",
            document="value",
        )

    return union(
        *run_concurrently(
            spark, *(partial(export_table, table) for table in RECORD_TABLES)
        )
    )


def _count_changes(output_tables: dict[str, DataFrame]) -> DataFrame:
    instance_refs = project(
        output_tables["archival_objects"], uri="explode(instances.digital_object.ref)"
    )
    new_objects = project(
        output_tables["new_digital_objects"], "uri", identifier="digital_object_id"
    )
    instance_counts = summarise(
        lookup_join(instance_refs, new_objects, "uri", "inner"),
        "identifier",
        instances="count(*)",
    )
    message_summary = summarise(
        output_tables["outbox"].withColumnRenamed("package_id", "identifier"),
        "identifier",
        outcome="max(outcome) FILTER (WHERE outcome <> 'STARTED')",
        messages="count(*)",
    )
    packages = output_tables["packages"].select("identifier", "identifiers")
    return project(
        packages.join(instance_counts, "identifier", "left").join(
            message_summary, "identifier", "left"
        ),
        "identifier",
        "outcome",
        new_instances="coalesce(instances, 0)",
        listed_objects=f"bigint({size_or_zero('identifiers.archivesspace_digital_objects')})",
        messages="coalesce(messages, 0)",
    )
