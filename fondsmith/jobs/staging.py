"""List objects that can be deleted from the staging bucket. Deletion is left to its owner."""

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.identifiers import package_id_from_key
from fondsmith.operators.frames import extend, lookup_join, project
from fondsmith.plans.messages import IS_TERMINAL, get_latest_statuses, build_removals
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import InputDir
from fondsmith.sources.output import OutputDir, open_run


def staging_cleanup(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the staged archive to remove and the bytes freed for every package, even failed ones.

    Writes the removal list and the bucket listing that remains after those removals.
    """
    archive, output = open_run(
        "staging_cleanup", spark, input_dir, output_dir, settings
    )
    removal_keys = build_removals(archive.packages, settings)
    removals = project(
        removal_keys.join(archive.staged_archives, "object_key", "left"),
        "identifier",
        "object_key",
        staged="size_bytes IS NOT NULL",
        freed_bytes="coalesce(size_bytes, 0)",
    )
    remaining = archive.whole_rows("staged_archives").join(
        removal_keys, "object_key", "anti"
    )
    return output.write_all({"removals": removals, "staged_archives": remaining})[
        "removals"
    ]


def stale_staged_archives(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Scan the staging bucket for archives missed by cleanup and orphaned files with no package.

    An archive is a `leftover` if its package's last cataloguing run ended after it was staged;
    those are written as a removal list. Returns the state of every staged object.
    """
    archive, output = open_run(
        "stale_staged_archives", spark, input_dir, output_dir, settings
    )
    latest_statuses = get_latest_statuses(
        archive.status_messages, settings.service
    ).select("package_id", "last.*")
    finished_runs = project(
        latest_statuses.filter(IS_TERMINAL), "package_id", ended_at="sent_at"
    )
    packages = project(archive.packages, package_id="identifier", registered="true")
    staged = lookup_join(
        extend(archive.staged_archives, package_id=package_id_from_key("object_key")),
        packages.join(finished_runs, "package_id", "left"),
        "package_id",
        spread_by="object_key",
    )
    classified = project(
        staged,
        "object_key",
        "size_bytes",
        "package_id",
        state="""
            CASE WHEN package_id IS NULL THEN 'foreign'
                 WHEN registered IS NULL THEN 'unregistered'
                 WHEN ended_at >= last_modified THEN 'leftover'
                 ELSE 'waiting' END""",
        finished_at="if(ended_at >= last_modified, ended_at, NULL)",
    )
    written = output.write("sweep", classified)
    stale_archives = written.filter("state = 'leftover'")
    output.write(
        "removals", stale_archives.selectExpr("package_id AS identifier", "object_key")
    )
    return written
