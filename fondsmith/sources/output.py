"""A run's output folder and its commit protocol.

Each table is written once: the data goes to a hidden staging path recorded in a staging marker,
is moved into place, and finally gets a commit marker. Only committed tables are read, so partial
tables are not exposed even on file systems without atomic folder renames. A resumed run skips
committed tables and finishes moving staged ones. Nothing is overwritten or deleted.
"""

import json
import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fondsmith.operators.execution import get_checkpoint_dir, run_concurrently
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import (
    COMMIT_MARKER,
    Archive,
    InputDir,
    staging_marker_path,
)
from fondsmith.sources.folders import Folder

TableBuilder = Callable[[], DataFrame]
OutputDir = str | os.PathLike | None


class Output:
    """Write-once tables in one folder. `layout` is the template for a table's relative path."""

    def __init__(
        self, spark: SparkSession, folder: Folder, layout: str = "{table}.parquet"
    ):
        self.spark = spark
        self.folder = folder
        self._layout = layout

    def laid_out(self, layout: str) -> "Output":
        return Output(self.spark, self.folder, layout)

    @property
    def work(self) -> "Output":
        """The output for intermediate tables used only by this run or batch."""
        return self.laid_out(f"_work/{self._layout}")

    def path(self, table: str) -> str:
        return self.folder / self._layout.format(table=table)

    def has(self, table: str) -> bool:
        """Return whether the table is committed."""
        return f"{self._layout.format(table=table)}/{COMMIT_MARKER}" in self.folder

    def commit(self, table: str) -> bool:
        """Publish the table if it is staged, and return whether it is now committed."""
        if self.has(table):
            return True
        table_path = self._layout.format(table=table)
        if staging_marker_path(table_path) not in self.folder:
            return False
        pending_path = self.folder.read_text(staging_marker_path(table_path))
        if table_path not in self.folder:
            self.folder.move(pending_path, table_path)
        else:
            self._move_rest(pending_path, table_path)
        self.folder.write_text(f"{table_path}/{COMMIT_MARKER}", "")
        return True

    def stage(self, table: str, write_fn: Callable[[str], None]) -> None:
        """Write the table to a hidden staging folder with `write_fn`, unless already staged."""
        table_path = self._layout.format(table=table)
        if staging_marker_path(table_path) in self.folder:
            return
        if table_path in self.folder:
            raise FileExistsError(
                f"{self.folder / table_path} is in the way and is not a whole table"
            )
        pending_path = _new_pending_path()
        write_fn(self.folder / pending_path)
        self._write_whole(staging_marker_path(table_path), pending_path)

    def save(self, table: str, write_fn: Callable[[str], None]) -> None:
        """Stage the table and commit it."""
        self.stage(table, write_fn)
        self.commit(table)

    def write(
        self,
        table: str,
        data: DataFrame | TableBuilder,
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Write a Parquet table unless it is already committed, and return the stored data.

        Pass a callable as `data` if building the DataFrame triggers Spark jobs; it is not
        called when an earlier attempt already wrote the table.
        """
        if not isinstance(data, DataFrame):
            if self.commit(table):
                return self.read(table)
            data = data()
        self.save(table, lambda path: write_table(data, path, partition_by))
        return self.spark.read.schema(data.schema).parquet(self.path(table))

    def write_all(
        self, tables: Mapping[str, DataFrame | TableBuilder]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        tasks = (partial(self.write, table, data) for table, data in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *tasks), strict=True))

    def read(self, table: str) -> DataFrame:
        if not self.has(table):
            raise FileNotFoundError(f"{self.path(table)} is not a whole table")
        return self.spark.read.parquet(self.path(table))

    def note(self, name: str, value: Any) -> Any:
        """Store a small JSON metadata value if `name` is unset, and return the stored value."""
        if _metadata_path(name) in self.folder:
            return self.read_note(name)
        self._write_whole(_metadata_path(name), json.dumps(value, indent=2))
        return value

    def read_note(self, name: str) -> Any:
        return json.loads(self.folder.read_text(_metadata_path(name)))

    def _write_whole(self, name: str, text: str) -> None:
        pending_path = _new_pending_path()
        self.folder.write_text(pending_path, text)
        self.folder.move(pending_path, name)

    def _move_rest(self, source: str, target: str) -> None:
        """Move the files remaining after an interrupted move."""
        for file in self.folder.files_in(source):
            if f"{target}/{file}" not in self.folder:
                self.folder.move(f"{source}/{file}", f"{target}/{file}")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> None:
    """Write Parquet with the session's compression codec if set, otherwise with Zstandard.

    These tables consist largely of UUIDs, which Snappy cannot compress.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    df.write.parquet(path, partitionBy=partition_by, compression=codec)


def open_run(
    job: str,
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir,
    settings: Settings = DEFAULTS,
    selection: str | None = None,
    dated: bool = True,
) -> tuple[Archive, Output]:
    """Open a run's input and output. Output defaults to a new folder in the checkpoint directory.

    Each output folder belongs to one run, and reusing it resumes that run. The folder is rejected
    if the job, inputs, settings or package `selection` differ from the original run. If `dated`
    is false, because each batch has its own timestamp, the run may resume with any `as_of`.
    """
    archive = Archive(spark, input_dir)
    if output_dir is None:
        run_dir = f"{get_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
        return archive, Output(spark, Folder(spark, run_dir))
    output = Output(spark, Folder(spark, output_dir))
    if output.folder.path in archive.folders:
        raise ValueError("A run cannot write to one of its own input folders")
    run_config = {"job": job, "input": archive.folders, "selection": selection}
    run_config |= settings.affecting_results() | ({} if dated else {"as_of": None})
    stored_config = output.note("run", run_config)
    if changed_keys := [
        key for key in run_config if stored_config.get(key) != run_config[key]
    ]:
        raise ValueError(
            f"{output.folder.path} holds a run with another {', '.join(changed_keys)}"
        )
    return archive, output


def _new_pending_path() -> str:
    return f"_pending/{uuid.uuid4().hex}"


def _metadata_path(name: str) -> str:
    return f"_notes/{name}.json"
