"""Reliable checkpoints that survive executor loss, and concurrent Spark job submission."""

import io
import os
import re
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fondsmith.sources.folders import Folder, ScratchFolder

Result = TypeVar("Result")

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()
_checkpoint_dirs = weakref.WeakKeyDictionary()
_contexts_with_library = weakref.WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`, which every executor can reach.

    A cluster must have the setting. On one machine, `$FONDSMITH_SCRATCH` or else the warehouse
    stands in for it.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        current = sc.getCheckpointDir()
        if current and (
            not configured or urlparse(configured).path.rstrip("/") + "/" in current
        ):
            return current
        if not configured and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        fallback = os.environ.get("FONDSMITH_SCRATCH") or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
        sc.setCheckpointDir(configured or fallback)
        return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` once in the checkpoint directory and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    # Any action writes the checkpoint. An eager checkpoint would compute all rows twice.
    saved_df = rows.checkpoint(eager=False)
    saved_df.isEmpty()
    return saved_df


def save_step(rows: DataFrame) -> DataFrame:
    """Checkpoint one step of an iterative algorithm as Parquet in the checkpoint directory.

    `checkpoint` keeps the plan's size estimate, which every self-join squares until the huge
    values stall query planning. Parquet files report their actual size. They are deleted when
    the application exits.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, get_checkpoint_dir(spark))
    rows.write.parquet(folder.path)
    folder.remove_at_exit()
    saved_df = spark.read.schema(rows.schema).parquet(folder.path)
    _checkpoint_dirs[saved_df] = folder
    return saved_df


def delete_checkpoint(saved_df: DataFrame) -> None:
    """Delete a result of `save_step` early. Call only once nothing depends on it."""
    _checkpoint_dirs.pop(saved_df).remove()


def ship_library(spark: SparkSession) -> None:
    """Ship this library as a zip so that Python workers can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    # If it is not a directory, the package came from an archive that Spark has already distributed.
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, get_checkpoint_dir(spark))
    name = f"fondsmith-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder / name)
    _contexts_with_library.add(spark.sparkContext)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently so that stragglers do not leave the cluster idle.

    Waits for all tasks to finish before raising the first error.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
