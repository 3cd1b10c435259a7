"""Hierarchy traversal by pointer jumping: a depth of d takes about log2(d) iterations.

Each iteration processes only unfinished nodes, so a few deep chains are cheap. The parent
pointers need not form a valid forest: dangling references and cycles are supported.
"""

from functools import partial

from pyspark.sql import DataFrame

from fondsmith.operators.execution import delete_checkpoint, save_step, run_concurrently
from fondsmith.operators.frames import extend, lookup_join, project, summarise, union

_SUM_AGGREGATES = {name: f"sum({name})" for name in ("members", "tagged", "tags")}
_TOTAL_AGGREGATES = _SUM_AGGREGATES | {"tags": "sum(tags) + count(tag)"}


def fold_ancestors(nodes: DataFrame, **folds: str) -> DataFrame:
    """Fold values along the path from each node to its root.

    Args:
        nodes: One row per `node`, with its `parent` (null for a root) and an initial value
            for each fold.
        folds: For each value, a SQL expression that combines a path segment with the segment
            directly above it, available as the struct `above`, e.g. `depth + above.depth`.

    Returns:
        `node`, the folded values, and `ending`: `rooted` if the path reaches a root,
        `orphaned` if a parent does not exist, `looped` if it enters a cycle. The values are
        null unless the path is `rooted`.
    """
    has_parent = "parent IS NOT NULL"
    segment_fields = ", ".join(["parent", "ending", *folds])
    segments = save_step(project(nodes, "node", "parent", *folds, ending="'rooted'"))
    num_active = segments.filter(has_parent).count()
    prev_num_active = None
    finished, anchors = [], []
    # Terminating paths occur in every length up to the longest, so if an iteration finishes
    # no path, all remaining paths lead into cycles.
    while num_active not in (0, prev_num_active):
        parent_segments = project(
            segments, parent="node", above=f"struct({segment_fields})"
        )
        doubled = project(
            lookup_join(
                segments.filter(has_parent), union(parent_segments, *anchors), "parent"
            ),
            "node",
            parent="above.parent",
            **folds,
            ending="coalesce(above.ending, 'orphaned')",
            anchor="if(above IS NOT NULL AND above.parent IS NULL, struct(parent, above), NULL)",
        )
        finished.append(segments.filter(f"NOT ({has_parent})"))
        saved_df = save_step(doubled)
        num_active, prev_num_active = saved_df.filter(has_parent).count(), num_active
        # A previously finished node can be a jump target again only if it was one in this iteration.
        anchors = [saved_df.filter("anchor IS NOT NULL").select("anchor.*").distinct()]
        segments = saved_df.drop("anchor")
    paths = extend(
        union(segments, *finished), ending=f"if({has_parent}, 'looped', ending)"
    )
    return project(
        paths,
        "node",
        "ending",
        **{name: f"if(ending = 'rooted', {name}, NULL)" for name in folds},
    )


def subtree_totals(nodes: DataFrame, tags: DataFrame) -> DataFrame:
    """Count the nodes and distinct tags in each node's subtree, including the node itself.

    Counts are propagated upwards, so ancestor-descendant pairs are never materialized. All nodes
    in a cycle share one subtree.

    Args:
        nodes: One row per `node`, with its `parent`.
        tags: Distinct pairs of `node` and `tag`.

    Returns:
        `node`, `members`, `tagged` (the number of members with any tag) and `tags`.
    """
    spark = nodes.sparkSession
    edges = project(
        nodes.filter("parent IS NOT NULL"),
        "node",
        target="parent",
        lowest="node",
        lowered="false",
    )
    contributions, (jumps, num_targets, _) = run_concurrently(
        spark,
        partial(save_step, _node_contributions(nodes, tags)),
        partial(_checkpoint_jumps, edges),
    )
    active, finished = contributions, []
    converged = False
    while num_targets and not converged:
        prev_num_targets, prev_jumps = num_targets, jumps
        with_targets, (jumps, num_targets, num_min_updates) = run_concurrently(
            spark,
            partial(
                save_step, lookup_join(active, jumps.select("node", "target"), "node")
            ),
            partial(_checkpoint_jumps, _double_jumps(jumps)),
        )
        delete_checkpoint(prev_jumps)
        finished.append(with_targets.filter("target IS NULL").drop("target"))
        to_propagate = with_targets.filter("target IS NOT NULL")
        active = _sum_contributions(
            extend(to_propagate, node="explode(array(node, target))")
        )
        # The set of jump targets shrinks with each doubling until only cycle nodes remain.
        converged = num_targets == prev_num_targets and not num_min_updates

    # Propagating around a cycle counts contributions more than once, so recompute cycle totals.
    cycle_totals = _cycle_totals(contributions, jumps)
    non_cycle_nodes = nodes.select("node").join(
        project(jumps, node="target").distinct(), "node", "anti"
    )
    totals = summarise(
        _sum_contributions(union(active, *finished)), "node", **_TOTAL_AGGREGATES
    )
    return union(totals.join(non_cycle_nodes, "node"), cycle_totals)


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    return summarise(contributions, "node", "tag", **_SUM_AGGREGATES)


def _cycle_totals(contributions: DataFrame, jumps: DataFrame) -> DataFrame:
    """Compute totals for cycle nodes, given converged `jumps` whose targets all lie on cycles."""
    targets = jumps.select("target").distinct()
    cycle_nodes = project(jumps, target="node", loop="lowest").join(targets, "target")
    node_to_cycle = lookup_join(jumps, cycle_nodes, "target", "inner").select(
        "node", "loop"
    )
    cycle_contributions = extend(
        lookup_join(contributions, node_to_cycle, "node", "inner"), node="loop"
    )
    per_cycle = summarise(
        _sum_contributions(cycle_contributions).withColumnRenamed("node", "loop"),
        "loop",
        **_TOTAL_AGGREGATES,
    )
    return project(
        lookup_join(cycle_nodes, per_cycle, "loop"), *_TOTAL_AGGREGATES, node="target"
    )


def _node_contributions(nodes: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute each node's own contribution to the subtree totals.

    Tags unique to one node are simply counted. Shared tags are kept by name for deduplication.
    """
    shared_tags = summarise(tags, "tag", is_shared="count(*) > 1").filter("is_shared")
    flagged_tags = lookup_join(tags, shared_tags, "tag")
    node_counts = summarise(
        union(
            project(nodes, "node", tagged="0L", tags="0L"),
            project(
                flagged_tags, "node", tagged="1L", tags="bigint(is_shared IS NULL)"
            ),
        ),
        "node",
        tag="NULL",
        members="1L",
        tagged="max(tagged)",
        tags="sum(tags)",
    )
    shared_tag_rows = project(
        flagged_tags.filter("is_shared"),
        "node",
        "tag",
        **dict.fromkeys(_SUM_AGGREGATES, "0L"),
    )
    return union(node_counts, shared_tag_rows)


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Double each jump's length, tracking the smallest node visited to use as the cycle id."""
    next_jumps = project(
        jumps, target="node", further="target", lowest_further="lowest"
    )
    return project(
        lookup_join(jumps, next_jumps, "target", "inner"),
        "node",
        target="further",
        lowest="least(lowest, lowest_further)",
        lowered="lowest_further < lowest",
    )


def _checkpoint_jumps(jumps: DataFrame) -> tuple[DataFrame, int, int]:
    saved_df = save_step(jumps)
    num_targets, num_min_updates = saved_df.selectExpr(
        "count(DISTINCT target)", "count_if(lowered)"
    ).first()
    return saved_df, num_targets, num_min_updates
