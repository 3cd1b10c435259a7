"""Reports on intake volume, pending work, and reconciliation of accessions with their transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.functions.description import parse_payload_numbers
from fondsmith.functions.identifiers import link_target
from fondsmith.functions.times import parse_date, parse_epoch_micros, local_date
from fondsmith.functions.values import null_if_blank
from fondsmith.operators.execution import checkpoint
from fondsmith.operators.frames import extend, lookup_join, project, summarise, union
from fondsmith.plans.judging import (
    SUCCEEDED,
    USABLE_AIP,
    join_linked_records,
    judge_packages,
)
from fondsmith.plans.ledger import SHARED_RECORDS
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import Archive, InputDir

_PAYLOAD_BYTES, _PAYLOAD_FILES = parse_payload_numbers("metadata.payload_oxum")


def package_work_plan(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Perform a dry run: route each package, resolve its links, and report missing records."""
    return project(
        join_linked_records(Archive(spark, input_dir), settings),
        "identifier",
        "if(from_intake, 'intake', 'direct') AS route",
        "transfer_url",
        "accession_url",
        **{
            f"needs_{kind}": f"if(accession_url IS NULL, NULL, given_{kind} IS NULL)"
            for kind in SHARED_RECORDS
        },
        catalogued_before="catalogued_before",
    )


def blocking_records(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the rows that would cause packages to fail, so staff can prioritise fixes by impact.

    Each failure is attributed to the first row that blocks the package, which may be a missing
    row. Returns one row per blocking row, stage and cause, with the number of blocked packages
    and the oldest of them.
    """
    outcomes = judge_packages(Archive(spark, input_dir), settings)
    return summarise(
        outcomes.filter(f"NOT {SUCCEEDED}"),
        "faulty_table",
        "faulty_key",
        "failed_stage",
        "cause",
        packages="count(*)",
        oldest_package="min(turn).identifier",
    )


def intake_volume_rollup(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report transfers, bytes and files by organization and record type, with subtotals.

    `grain` identifies which of the three rollup levels a row belongs to, because null is also
    a valid grouping value.
    """
    transfers = project(
        Archive(spark, input_dir).transfers,
        "url",
        organization=null_if_blank("metadata.source_organization"),
        record_type=null_if_blank("metadata.record_type"),
        transfers="1",
        complete=f"int(process_status <=> {settings.complete_status})",
        total_bytes=_PAYLOAD_BYTES,
        total_files=_PAYLOAD_FILES,
    ).distinct()
    measures = ("transfers", "complete", "total_bytes", "total_files")
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in measures}
    by_type = checkpoint(
        summarise(transfers, "organization", "record_type", **sum_exprs)
    )
    grand_total = summarise(
        by_type, grain="'total'", organization="NULL", record_type="NULL", **sum_exprs
    )
    rollup = union(
        by_type.selectExpr("'type' AS grain", "*"),
        summarise(
            by_type,
            "organization",
            grain="'organization'",
            record_type="NULL",
            **sum_exprs,
        ),
        grand_total,
    )
    grand_total_bytes = grand_total.select("total_bytes").scalar()
    return rollup.withColumn(
        "byte_share", F.try_divide("total_bytes", grand_total_bytes)
    )


def accession_reconciliation(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each accession's declared size and date range with its transfers."""
    archive = Archive(spark, input_dir)
    has_valid_dates = f"{parse_epoch_micros('start_date')} IS NOT NULL AND {parse_epoch_micros('end_date')} IS NOT NULL"
    date_ranges = project(
        archive.accessions.filter(has_valid_dates),
        "url",
        first_day=parse_date(local_date("start_date")),
        last_day=parse_date(local_date("end_date")),
    )
    transfers = project(
        archive.transfers,
        transfer_url="url",
        url=link_target("accession", settings.intake_url),
        complete=f"process_status <=> {settings.complete_status}",
        payload_bytes=_PAYLOAD_BYTES,
        payload_files=_PAYLOAD_FILES,
        starts=parse_date("metadata.date_start"),
        ends=parse_date("metadata.date_end"),
    ).distinct()
    measures = {
        "transfers": "count(*)",
        "complete": "count_if(complete)",
        "unmeasured": "count_if(payload_bytes IS NULL)",
        "total_bytes": "sum(payload_bytes)",
        "total_files": "sum(payload_files)",
        "outside_dates": "count_if(starts < first_day OR ends > last_day)",
    }
    transfers_with_ranges = lookup_join(
        transfers, date_ranges, "url", spread_by="transfer_url"
    )
    declared_extents = project(
        archive.accessions, "url", "extent_size", "extent_files", dated=has_valid_dates
    )
    comparison = declared_extents.join(
        summarise(transfers_with_ranges, "url", **measures), "url", "left"
    )
    return project(
        comparison.fillna(0, list(measures)),
        "url",
        "transfers",
        "complete",
        "unmeasured",
        "total_bytes",
        "total_files",
        extent_matches="""if(
            extent_size IS NULL OR extent_files IS NULL,
            NULL,
            total_bytes = extent_size AND total_files = extent_files)""",
        outside_dates="if(dated, outside_dates, NULL)",
    )


def accession_membership_mismatches(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find mismatches between each accession's transfer list and the transfers' accession links.

    Cataloguing follows the transfer's link, so a mismatch can put a component in the wrong group.
    """
    archive = Archive(spark, input_dir)
    transfer_links = project(
        archive.transfers,
        transfer_url="url",
        url=link_target("accession", settings.intake_url),
    ).distinct()
    accessions = project(archive.accessions, "url", claimed_accession="url")
    resolved_links = lookup_join(
        transfer_links, accessions, "url", spread_by="transfer_url"
    ).drop("url")
    accession_transfers = project(
        project(archive.accessions, "url", link="explode(transfers.url)"),
        accession_url="url",
        transfer_url=link_target("link", settings.intake_url),
    ).distinct()
    listed = lookup_join(accession_transfers, resolved_links, "transfer_url", "inner")
    claimed = extend(resolved_links, accession_url="claimed_accession").filter(
        "accession_url IS NOT NULL"
    )
    not_claimed = listed.filter("NOT accession_url <=> claimed_accession")
    not_listed = claimed.join(
        accession_transfers, ["accession_url", "transfer_url"], "anti"
    )
    return union(
        extend(not_claimed, problem="'not_claimed'"),
        extend(not_listed, problem="'not_listed'"),
    ).select("accession_url", "transfer_url", "problem", "claimed_accession")


def approx_package_size_quantiles(
    spark: SparkSession, input_dir: InputDir
) -> DataFrame:
    """Estimate p50, p90 and p99 stored package sizes per origin, for storage planning.

    Each quantile is an observed size (up to 8 PiB), with a relative rank error of at most 1/10,000.
    """
    archive = Archive(spark, input_dir)
    packages = project(
        archive.packages, "origin", uuid="identifiers.archivematica_uuid"
    )
    aips_with_size = archive.aips.filter(f"{USABLE_AIP} AND size_bytes IS NOT NULL")
    quantiles = "percentile_approx(size_bytes, array(0.5, 0.9, 0.99), 10000)"
    return summarise(
        lookup_join(packages, aips_with_size, "uuid", "inner"),
        "origin",
        packages="count(*)",
        max_bytes="max(size_bytes)",
        p50_bytes=f"{quantiles}[0]",
        p90_bytes=f"{quantiles}[1]",
        p99_bytes=f"{quantiles}[2]",
    )
