"""Reports on the archival object hierarchy, supporting arbitrary depth, missing parents and cycles."""

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.rights import flatten_acts
from fondsmith.functions.values import size_or_zero, null_if_blank, struct_expr
from fondsmith.operators.forest import fold_ancestors, subtree_totals
from fondsmith.operators.frames import project
from fondsmith.sources.archive import Archive, InputDir

_PARENT = null_if_blank("parent.ref")


def component_ancestry(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Resolve each archival object's ancestors and flag whether any of them is unpublished.

    `status` identifies invalid hierarchies: `orphaned` for descendants of a missing parent, and
    `looped` for objects in or below a cycle.
    """
    objects = project(
        Archive(spark, input_dir).archival_objects,
        node="uri",
        parent=_PARENT,
        depth=f"int({_PARENT} IS NOT NULL)",
        top_uri="uri",
        ancestors=_PARENT,
        unpublished="NOT publish <=> true",
        has_unpublished_ancestor="false",
    )
    return fold_ancestors(
        objects,
        depth="depth + above.depth",
        top_uri="above.top_uri",
        ancestors="concat_ws('|', ancestors, above.ancestors)",
        unpublished="unpublished OR above.unpublished",
        has_unpublished_ancestor="has_unpublished_ancestor OR above.unpublished",
    ).selectExpr(
        "node AS uri",
        "ending AS status",
        "depth",
        "top_uri",
        "if(depth = 0, '', ancestors) AS ancestors",
        "has_unpublished_ancestor",
    )


def inherited_rights(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Resolve each archival object's effective rights: its own, or its nearest ancestor's."""
    has_rights = f"{size_or_zero('rights_statements')} > 0"
    disallows_publishing = (
        "act.act_type <=> 'publish' AND act.restriction <=> 'disallow'"
    )
    rights = struct_expr(
        uri="uri",
        types="array_join(sort_array(array_distinct(rights_statements.rights_type)), '|')",
        ban=f"exists({flatten_acts('rights_statements', 'acts')}, act -> {disallows_publishing})",
    )
    objects = project(
        Archive(spark, input_dir).archival_objects,
        node="uri",
        parent=f"if({has_rights}, NULL, {_PARENT})",
        distance=f"if({has_rights}, 0, 1)",
        rights=f"if({has_rights}, {rights}, NULL)",
    )
    return project(
        fold_ancestors(
            objects, distance="distance + above.distance", rights="above.rights"
        ),
        uri="node",
        rights_uri="rights.uri",
        distance="if(rights IS NULL, NULL, distance)",
        rights_types="rights.types",
        restricts_publishing="rights.ban",
    )


def subtree_digital_coverage(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Compute the share of archival objects in each subtree that have digital objects."""
    archive = Archive(spark, input_dir)
    objects = project(archive.archival_objects, node="uri", parent=_PARENT)
    digital_object_refs = project(
        archive.holdings.filter("ref <> ''"), node="uri", tag="ref"
    )
    return project(
        subtree_totals(objects, digital_object_refs).filter("members > 1"),
        uri="node",
        members="members",
        digitized="tagged",
        digital_objects="tags",
        coverage="tagged / members",
    )
