"""The archive's input tables."""

import copy
import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fondsmith.operators.frames import split_by_bloom_filter, summarise, union
from fondsmith.sources.folders import Folder
from fondsmith.sources.schemas import KEYS, TABLES, parsed, widen_schema

InputDir = str | os.PathLike | Sequence[str | os.PathLike]

# Values that identify the source of a package or an external id.
INTAKE_SOURCE = "aurora"
STORAGE_SOURCE = "archivematica"
DIGITIZATION = "digitization"

# Append-only tables. A run writes only the new rows, to the table `<name>_added`.
APPENDED_TABLES = ("digital_objects", "catalog_agents", "catalog_accessions")

# Written last to mark a table as committed.
COMMIT_MARKER = "_COMMITTED"

_TABLES_WITH_DUPLICATES = {"transfers", "package_arrivals", "status_messages"}


def staging_marker_path(table_path: str) -> str:
    """Return the path of the marker recording that a run has started to publish a table."""
    return f"_notes/staged/{table_path}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.range(1).limit(0).drop("id").to(schema)


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return summarise(df, key, copies="count(*)").filter("copies > 1").select(key)


def _table_property(name: str) -> property:
    return property(lambda archive: archive.table(name))


class Archive:
    """Reads an archive's tables, each a file or folder `<name>.parquet` with a declared schema.

    With multiple input folders, a table is read from the first one that contains it, along with
    any appended rows in the preceding folders. A run writes only what it changes or adds, so
    `[output_dir, input_dir]` represents the archive after the run.

    `transfers` and the two message tables may contain exact duplicate rows.
    """

    packages = _table_property("packages")
    transfers = _table_property("transfers")
    accessions = _table_property("accessions")
    aips = _table_property("aips")
    archival_objects = _table_property("archival_objects")
    digital_objects = _table_property("digital_objects")
    catalog_agents = _table_property("catalog_agents")
    catalog_accessions = _table_property("catalog_accessions")
    package_arrivals = _table_property("package_arrivals")
    status_messages = _table_property("status_messages")
    staged_archives = _table_property("staged_archives")
    vocabularies = _table_property("vocabularies")

    def __init__(self, spark: SparkSession, input_dir: InputDir):
        folders = [input_dir] if isinstance(input_dir, str | os.PathLike) else input_dir
        self.spark = spark
        self.folders = [os.fspath(folder).rstrip("/") for folder in folders]
        self._folders = [Folder(spark, path) for path in self.folders]
        self._declared: dict[str, DataFrame] = {}
        self._whole: dict[str, DataFrame] = {}

    @property
    def holdings(self) -> DataFrame:
        """Distinct pairs of archival object (`uri`) and attached digital object (`ref`)."""
        refs = "explode(array_distinct(instances.digital_object.ref)) AS ref"
        return self.archival_objects.selectExpr("uri", refs).filter("ref IS NOT NULL")

    def table(self, name: str) -> DataFrame:
        """Return a table with only its declared columns."""
        if name not in self._declared:
            self._declared[name] = self._read(name)
        return self._declared[name]

    def whole_rows(self, name: str) -> DataFrame:
        """Return a table including undeclared columns and fields, which write-backs must keep."""
        if name not in self._whole:
            self._whole[name] = self._read_whole(name)
        return self._whole[name]

    def distinct_rows(self, name: str) -> DataFrame:
        """Return `whole_rows`, deduplicated if the table may contain duplicates."""
        if name not in _TABLES_WITH_DUPLICATES:
            return self.whole_rows(name)
        return union(*self.parted(name, self.table(name).limit(0)))

    def parted(self, name: str, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `distinct_rows` into candidate matches for `keys_df` and the remaining rows.

        Duplicates are detected by key and treated as candidates, so the rest is never shuffled.
        """
        key = KEYS[name]
        if name not in _TABLES_WITH_DUPLICATES:
            return split_by_bloom_filter(self.whole_rows(name), key, keys_df)
        filter_keys = union(
            keys_df.select(key), _find_duplicate_keys(self.table(name), key)
        )
        candidates, remaining = split_by_bloom_filter(
            self.whole_rows(name), key, filter_keys
        )
        return candidates.dropDuplicates([key]), remaining

    def rows_named(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the `whole_rows` that may match `keys_df`, deduplicated by key.

        See `split_by_bloom_filter`. Only the key column is read from files with no candidate
        match, and rows are shuffled only for duplicate keys.
        """
        key = KEYS[name]
        file_col = F.col("_metadata.file_path")
        candidates, _ = split_by_bloom_filter(
            self.table(name).select(key, file_col), key, keys_df
        )
        files = [
            row.file_path for row in candidates.select("file_path").distinct().collect()
        ]
        df, _ = split_by_bloom_filter(
            self.whole_rows(name).filter(file_col.isin(files)), key, keys_df
        )
        duplicates, unique_rows = split_by_bloom_filter(
            df, key, _find_duplicate_keys(df, key)
        )
        return union(duplicates.dropDuplicates([key]), unique_rows)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a file stream, oldest files first."""
        folder, _, basename = self._paths(name)[-1].rpartition("/")
        reader = self.spark.readStream.schema(TABLES[name])
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            f"{folder}/{{{basename}}}"
        )

    def replacing(self, **tables: DataFrame) -> "Archive":
        """Return a copy that uses the given DataFrames instead of reading those tables."""
        archive = copy.copy(self)
        archive._declared = self._declared | tables
        archive._whole = self._whole | tables
        return archive

    def without(self, *names: str) -> "Archive":
        """Return a copy in which the named tables are empty."""
        return self.replacing(
            **{
                name: create_empty_df(self.spark, parsed(TABLES[name]))
                for name in names
            }
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(*self._paths(name))

    def _read_whole(self, name: str) -> DataFrame:
        paths = self._paths(name)
        try:
            stored_schema = (
                self.spark.read.option("mergeSchema", True).parquet(*paths).schema
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.table(name)
        return self.spark.read.schema(
            widen_schema(parsed(TABLES[name]), stored_schema)
        ).parquet(*paths)

    def _paths(self, name: str) -> list[str]:
        """Return the paths of any appended rows, followed by the path of the base table."""
        base_entry = f"{name}.parquet"
        appended_entry = f"{name}_added.parquet"
        paths = []
        for folder in self._folders:
            for entry in (
                [appended_entry, base_entry]
                if name in APPENDED_TABLES
                else [base_entry]
            ):
                if (
                    staging_marker_path(entry) in folder
                    and f"{entry}/{COMMIT_MARKER}" not in folder
                ):
                    raise FileNotFoundError(
                        f"{folder / entry} is not whole; resume its run first"
                    )
                if entry in folder:
                    paths.append(folder / entry)
            if folder / base_entry in paths:
                return paths
        return [*paths, f"{self.folders[-1]}/{base_entry}"]
