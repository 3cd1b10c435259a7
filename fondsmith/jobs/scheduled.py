"""Scheduled incremental cataloguing: each dated run processes the packages still pending."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.times import (
    date_literal,
    parse_epoch_micros,
    timestamp_literal,
)
from fondsmith.functions.values import size_or_zero
from fondsmith.operators.frames import project, split_by_bloom_filter, summarise, union
from fondsmith.plans.judging import OUTCOME, judge_packages, filter_archive_to_packages
from fondsmith.plans.ledger import ALL_IDENTIFIERS, complete_ledger
from fondsmith.plans.run import Run
from fondsmith.plans.sequences import get_used_identifiers, get_last_numbers
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import InputDir
from fondsmith.sources.output import OutputDir, open_run
from fondsmith.sources.schemas import KEYS

_DEFAULT_DATES = (date(2024, 12, 31), date(2025, 3, 31), DEFAULTS.day)


def catalog_pending_packages(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir,
    run_date: date,
    settings: Settings = DEFAULTS,
    only_older: bool = False,
) -> DataFrame:
    """Catalogue packages that reference no digital object yet, as of midnight UTC on `run_date`.

    Previously failed packages are retried. With `only_older`, only packages created before the
    run are processed. Writes the same tables as `catalog_packages`, and never allocates a URI
    that any row already references. Returns each package's outcome and the number of the
    accession record it created.
    """
    settings = replace(settings, as_of=datetime.combine(run_date, time(), UTC))
    selection = "older" if only_older else None
    archive, output = open_run(
        "catalog_pending_packages", spark, input_dir, output_dir, settings, selection
    )
    pending = archive.packages.filter(
        f"{size_or_zero('identifiers.archivesspace_digital_objects')} = 0"
    )
    if only_older:
        cutoff_micros = f"unix_micros({timestamp_literal(settings.as_of)})"
        pending = pending.filter(
            f"{parse_epoch_micros('created_time')} < {cutoff_micros}"
        )

    def prefilter_table(table: str, keys: DataFrame) -> DataFrame:
        return split_by_bloom_filter(archive.table(table), KEYS[table], keys)[0]

    def build_ledger() -> DataFrame:
        filtered_archive = filter_archive_to_packages(
            pending, archive, settings, prefilter_table
        )
        validated = judge_packages(
            filtered_archive, settings, project(pending, "identifier", request_id="0L")
        )
        used_ids = get_used_identifiers(archive, [*ALL_IDENTIFIERS, "object_reference"])
        return complete_ledger(
            validated, get_last_numbers(used_ids, settings), settings
        )

    run = Run(archive, output, settings, build_ledger)
    run.complete()
    return project(
        run.ledger,
        "identifier",
        run_date=date_literal(run_date),
        outcome=OUTCOME,
        failed_stage="failed_stage",
        accession_number="if(creates_accession, accession_number, NULL)",
    )


def catalog_scheduled_runs(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
    run_dates: Sequence[date] = _DEFAULT_DATES,
) -> DataFrame:
    """Backfill a schedule: run `catalog_pending_packages` per date, on the previous run's output.

    Every run except the last processes only packages created before its date, so accession
    numbers use the year in which they were due. Each run writes to a subfolder named after its
    date. Returns each package's attempt count, its latest outcome, and the number of the
    accession record it created in any run.
    """
    sorted_dates = sorted(set(run_dates))
    selection = ",".join(map(str, sorted_dates))
    archive, output = open_run(
        "catalog_scheduled_runs",
        spark,
        input_dir,
        output_dir,
        settings,
        selection,
        dated=False,
    )
    input_dirs, attempts = archive.folders, []
    for run_date in sorted_dates:
        run_dir = output.folder / run_date.isoformat()
        attempts.append(
            catalog_pending_packages(
                spark,
                input_dirs,
                run_dir,
                run_date,
                settings,
                run_date != sorted_dates[-1],
            )
        )
        input_dirs = [run_dir, *input_dirs]
    attempt_summary = summarise(
        union(*attempts),
        "identifier",
        attempts="int(count(*))",
        last="max(struct(run_date, outcome, failed_stage))",
        accession_number="max(accession_number)",
    )
    return project(
        archive.packages.select("identifier").join(
            attempt_summary, "identifier", "left"
        ),
        "identifier",
        attempts="coalesce(attempts, 0)",
        run_date="last.run_date",
        outcome="coalesce(last.outcome, 'SKIPPED')",
        failed_stage="last.failed_stage",
        accession_number="accession_number",
    )
