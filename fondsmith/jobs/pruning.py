"""Remove duplicate digital objects created by reruns."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.functions.values import quoted
from fondsmith.operators.frames import (
    extend,
    lookup_join,
    project,
    split_by_bloom_filter,
    summarise,
    union,
)
from fondsmith.reports.integrity import surplus_digital_objects
from fondsmith.sources.archive import Archive, InputDir
from fondsmith.sources.output import OutputDir, open_run
from fondsmith.sources.schemas import KEYS


class _ReferenceArray(NamedTuple):
    """Column paths of a table's digital object references, and a function to set an entry's URI."""

    entries: str
    refs: str
    repointed: Callable[[Column, Column], Column]


_REFERENCE_ARRAYS = {
    "archival_objects": _ReferenceArray(
        "instances",
        "instances.digital_object.ref",
        lambda instance, uri: instance.withField("digital_object.ref", uri),
    ),
    "packages": _ReferenceArray(
        "identifiers.archivesspace_digital_objects",
        "identifiers.archivesspace_digital_objects",
        lambda _, uri: uri,
    ),
}


def prune_surplus_digital_objects(
    spark: SparkSession, input_dir: InputDir, output_dir: OutputDir = None
) -> DataFrame:
    """Remove digital objects duplicated by reruns and repoint references to the canonical ones.

    An object is removed if `surplus_digital_objects` gives it a `keep_uri`. References to it are
    repointed in place, or dropped if their array already references the canonical object. Writes
    `removed` and the three updated tables. Idempotent: pruning the output removes nothing.

    Returns each removed object with its canonical URI, and each changed array as read back.
    """
    archive, output = open_run(
        "prune_surplus_digital_objects", spark, input_dir, output_dir
    )
    duplicates = surplus_digital_objects(spark, input_dir).filter(
        "keep_uri IS NOT NULL"
    )
    removed = output.write("removed", duplicates.select("uri", "keep_uri"))
    edits = output.work.write_all(
        {table: _plan_edits(archive, table, removed) for table in _REFERENCE_ARRAYS}
    )
    candidates, unaffected = archive.parted("digital_objects", removed)
    written = output.write_all(
        {
            "digital_objects": union(
                unaffected, candidates.join(removed, "uri", "anti")
            ),
            **{
                table: _apply_edits(archive, table, edits[table])
                for table in _REFERENCE_ARRAYS
            },
        }
    )
    removal_report = project(
        removed,
        source_table="'digital_objects'",
        record_key="uri",
        keep_uri="keep_uri",
        **dict.fromkeys(("repointed", "dropped", "entries", "refs"), "NULL"),
    )
    return union(
        removal_report,
        *(_changed(written[table], table, edits[table]) for table in _REFERENCE_ARRAYS),
    )


def _plan_edits(archive: Archive, table: str, removed: DataFrame) -> DataFrame:
    """Compute which entries to repoint or drop in each affected row, shuffling only the URIs."""
    key = KEYS[table]
    refs = _REFERENCE_ARRAYS[table].refs
    entries = archive.table(table).selectExpr(
        key, f"posexplode({refs}) AS (position, ref)"
    )
    joined = lookup_join(
        entries.filter("ref IS NOT NULL"),
        removed.withColumnRenamed("uri", "ref"),
        "ref",
    )
    resolved = extend(joined, target="coalesce(keep_uri, ref)")
    # Repoint the first entry that resolves to each canonical URI, unless the array already has it.
    per_target = summarise(
        resolved,
        key,
        "target",
        repointed_at="if(bool_and(keep_uri IS NOT NULL), min(position), NULL)",
        positions="collect_list(position) FILTER (WHERE keep_uri IS NOT NULL)",
    )
    entry_edits = extend(
        per_target.selectExpr(
            key, "target", "repointed_at", "explode(positions) AS position"
        ),
        new_uri="if(position = repointed_at, target, NULL)",
    )
    sparse_edits = summarise(
        entry_edits,
        key,
        repointed="int(count(new_uri))",
        dropped="int(count_if(new_uri IS NULL))",
        edits="sort_array(collect_list(struct(position, new_uri)))",
    )
    gap_size = "edit.position - coalesce(get(edits, i - 1).position, -1) - 1"
    padded_edits = f"transform(edits, (edit, i) -> concat(array_repeat(NULL, {gap_size}), array(edit)))"
    return extend(sparse_edits, edits=f"flatten({padded_edits})")


def _apply_edits(archive: Archive, table: str, edits: DataFrame) -> DataFrame:
    key = KEYS[table]
    ref_array = _REFERENCE_ARRAYS[table]

    def apply_edit(entry: Column, edit: Column) -> Column:
        repointed = F.array(ref_array.repointed(entry, edit["new_uri"]))
        replacement = F.when(edit["new_uri"].isNull(), F.array()).otherwise(repointed)
        return F.when(edit.isNull(), F.array(entry)).otherwise(replacement)

    entries = F.flatten(F.zip_with(ref_array.entries, "_edits", apply_edit))
    column, _, field = ref_array.entries.partition(".")
    new_value = F.col(column).withField(field, entries) if field else entries
    candidates, unaffected = archive.parted(table, edits)
    merged = candidates.join(
        project(edits, key, _edits="edits"), key, "left"
    ).withColumn(column, F.when(F.isnull("_edits"), F.col(column)).otherwise(new_value))
    return union(unaffected, merged.drop("_edits"))


def _changed(written: DataFrame, table: str, edits: DataFrame) -> DataFrame:
    key = KEYS[table]
    ref_array = _REFERENCE_ARRAYS[table]
    return project(
        split_by_bloom_filter(written, key, edits)[0].join(edits, key),
        source_table=quoted(table),
        record_key=key,
        keep_uri="NULL",
        repointed="repointed",
        dropped="dropped",
        entries=f"array_size({ref_array.entries})",
        refs=f"array_join({ref_array.refs}, '|')",
    )
