"""Parse and validate source records, quarantining invalid ones with the failure reason."""

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.faults import (
    ACCESSION_CHECKS,
    RIGHTS_CHECKS,
    TRANSFER_CHECKS,
    Checks,
    validation_errors,
    passes_checks,
)
from fondsmith.functions.rights import flatten_acts
from fondsmith.functions.values import size_or_zero
from fondsmith.operators.execution import run_concurrently
from fondsmith.operators.frames import extend, project, union
from fondsmith.sources.archive import InputDir
from fondsmith.sources.output import OutputDir, open_run
from fondsmith.sources.package_json import parse_packages
from fondsmith.sources.schemas import KEYS


def load_package_json(
    spark: SparkSession, input_dir: InputDir, output_dir: OutputDir = None
) -> DataFrame:
    """Parse JSON arrival messages with the package schema, quarantining unparseable ones.

    Writes `package_bodies`, partitioned by status: `status=ok` holds the parsed packages and
    the other partitions hold the quarantined raw bodies. Returns each message's status and
    the main fields of its package.
    """
    archive, output = open_run("load_package_json", spark, input_dir, output_dir)
    messages = archive.package_arrivals.select("message_id", "body").distinct()
    parsed = extend(parse_packages(messages), body="if(status = 'ok', NULL, body)")
    rights_col = "package.rights_statements"
    return project(
        output.write("package_bodies", parsed, partition_by=["status"]),
        "message_id",
        "status",
        "package.identifier",
        "package.origin",
        "package.title",
        "package.identifiers.archivematica_uuid",
        rights_count=f"if(status = 'ok', {size_or_zero(rights_col)}, NULL)",
        act_count=f"if(status = 'ok', {size_or_zero(flatten_acts(rights_col))}, NULL)",
    )


def validate_sources(
    spark: SparkSession, input_dir: InputDir, output_dir: OutputDir = None
) -> DataFrame:
    """Validate source records before mapping and report every invalid field.

    Writes each distinct accession, transfer and package, unchanged, to `checked_<table>` in the
    `verdict=clean` or `verdict=quarantined` partition. Returns one row per invalid field.
    """
    archive, output = open_run("validate_sources", spark, input_dir, output_dir)

    def validate_source(source: str, checks: Checks) -> DataFrame:
        table = f"{source}s"
        verdict_expr = f"if({passes_checks(checks)}, 'clean', 'quarantined')"
        validated = extend(archive.distinct_rows(table), verdict=verdict_expr)
        written = output.write(f"checked_{table}", validated, partition_by=["verdict"])
        return written.filter("verdict = 'quarantined'").selectExpr(
            f"'{source}' AS source",
            f"{KEYS[table]} AS record_key",
            f"inline({validation_errors(checks)})",
        )

    errors = run_concurrently(
        spark,
        lambda: validate_source("accession", ACCESSION_CHECKS | RIGHTS_CHECKS),
        lambda: validate_source("transfer", TRANSFER_CHECKS | RIGHTS_CHECKS),
        lambda: validate_source("package", RIGHTS_CHECKS),
    )
    return union(*errors)
