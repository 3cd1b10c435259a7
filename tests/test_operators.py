"""Tests for the distributed operators, checked against brute-force implementations."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from fondsmith.operators.components import connected_components
from fondsmith.operators.execution import (
    checkpoint,
    delete_checkpoint,
    save_step,
    get_checkpoint_dir,
    run_concurrently,
)
from fondsmith.operators.forest import fold_ancestors, subtree_totals
from fondsmith.operators.frames import lookup_join, project, summarise
from fondsmith.operators.ordered import (
    min_following,
    with_row_number,
    with_running_aggregates,
    sum_following,
    sum_preceding,
)
from fondsmith.operators.similarity import candidate_pairs, within_two_edits
from tests.archives import index_by, collect_rows
from tests.brute_force import components_of, edit_distance


def test_lookup_join_never_matches_null_keys_even_when_salt_collides_with_real_key(
    spark,
):
    df = spark.createDataFrame(
        [("a", "x"), (None, "a"), ("b", "y")], "key string, id string"
    )
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    for spread_by in (None, "id"):
        actual = lookup_join(df, lookup_df, "key", spread_by=spread_by).collect()
        assert sorted((row.id, row.value) for row in actual) == [
            ("a", None),
            ("x", 1),
            ("y", None),
        ]


def test_lookup_join_splits_skewed_partition_between_two_aggregations(
    spark, set_conf, as_on_a_cluster
):
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    ids_df = spark.range(60_000, numPartitions=8)
    skewed_df = project(
        ids_df, key="string(if(id % 3 = 0, 0, id))", noise="md5(string(id))"
    )
    lookup_df = project(ids_df, key="string(id)", value="id").dropDuplicates(["key"])
    totals_df = summarise(
        lookup_join(skewed_df, lookup_df, "key"),
        "key",
        rows="count(value)",
        noise="max(noise)",
    )
    assert sum(row.rows for row in totals_df.collect()) == 60_000
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("slices", [1, 13])
def test_running_aggregates_handle_skewed_and_null_keys_across_partitions(
    spark, set_conf, as_on_a_cluster, slices
):
    set_conf("spark.sql.shuffle.partitions", str(slices))
    rng = random.Random(2)
    keys = ["hot"] * 30 + [None] * 15 + [f"k{n}" for n in range(40)]
    rows = [
        (rng.choice(keys), index, rng.choice([None, *range(50)]))
        for index in range(700)
    ]
    aggregated_df = with_running_aggregates(
        spark.createDataFrame(rows, "key string, place int, amount int"),
        ["key"],
        ["place"],
        position=sum_preceding(),
        rest=sum_following("amount"),
        least=min_following("amount"),
    )
    actual = index_by("place", collect_rows(aggregated_df))
    assert len(actual) == len(rows)
    for key, index, _ in rows:
        following = [
            amount
            for k, i, amount in rows
            if k == key and i > index and amount is not None
        ]
        assert actual[index]["position"] == sum(
            k == key and i < index for k, i, _ in rows
        )
        assert actual[index]["rest"] == sum(following)
        assert actual[index]["least"] == min(following, default=None)


def test_running_aggregates_distribute_single_key_across_partitions(
    spark, set_conf, as_on_a_cluster
):
    set_conf("spark.sql.shuffle.partitions", "8")
    df = project(spark.range(8000), "id", key="'only'")
    numbered_df = with_running_aggregates(df, ["key"], ["id"], position=sum_preceding())
    partition_ids_df = project(numbered_df, "*", task="spark_partition_id()")
    partition_counts = summarise(
        partition_ids_df, "task", rows="count_if(position = id)"
    ).collect()
    assert sum(partition.rows for partition in partition_counts) == 8000
    assert max(partition.rows for partition in partition_counts) < 2000


def test_row_numbers_are_consecutive_across_partitions(
    spark, set_conf, as_on_a_cluster
):
    set_conf("spark.sql.shuffle.partitions", "7")
    df = project(spark.range(900), "id", series="id % 3")
    numbered = with_row_number(df, "series", ["-id"], "place").collect()
    assert {row.id: row.place for row in numbered} == {
        n: 299 - n // 3 for n in range(900)
    }


def build_cyclic_parent_map() -> dict[str, str | None]:
    """Build a parent map with a deep chain, random subtrees, orphans, and cycles with and without tails."""
    rng = random.Random(3)
    parents = {"chain0": None, "lost0": "nowhere"}
    parents |= {f"chain{n}": f"chain{n - 1}" for n in range(1, 70)}
    parents |= {f"lost{n}": f"lost{n - 1}" for n in range(1, 6)}
    for length in (1, 2, 4, 7, 150):
        parents |= {
            f"loop{length}-{n}": f"loop{length}-{(n + 1) % length}"
            for n in range(length)
        }
    parents |= {f"a-tail{n}": f"a-tail{n - 1}" if n else "loop7-3" for n in range(20)}
    for n in range(150):
        parents[f"leaf{n}"] = rng.choice(sorted(parents))
    return parents


def get_ancestor_path(parents, node) -> list[str]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_fold_ancestors_builds_paths_and_detects_cycles_and_orphans(spark):
    parents = build_cyclic_parent_map()
    nodes_df = spark.createDataFrame(
        list(parents.items()), "node string, parent string"
    )
    paths_df = fold_ancestors(
        project(nodes_df, "*", way="array(node)"), way="concat(way, above.way)"
    )
    expected = {}
    for node in parents:
        path = get_ancestor_path(parents, node)
        next_parent = parents[path[-1]]
        status = (
            "rooted"
            if next_parent is None
            else "looped" if next_parent in path else "orphaned"
        )
        expected[node] = {
            "node": node,
            "ending": status,
            "way": None if next_parent else path,
        }
    assert index_by("node", collect_rows(paths_df)) == expected


def test_subtree_totals_count_each_member_and_tag_once(spark):
    parents = build_cyclic_parent_map()
    rng = random.Random(4)
    tags = sorted(
        {(rng.choice(sorted(parents)), f"tag{rng.randrange(120)}") for _ in range(200)}
    )
    totals_df = subtree_totals(
        spark.createDataFrame(list(parents.items()), "node string, parent string"),
        spark.createDataFrame(tags, "node string, tag string"),
    )
    ancestors = {node: set(get_ancestor_path(parents, node)) for node in parents}
    expected = {}
    for root in parents:
        members = {node for node in parents if root in ancestors[node]}
        subtree_tags = [(node, tag) for node, tag in tags if node in members]
        expected[root] = {
            "node": root,
            "members": len(members),
            "tagged": len({node for node, _ in subtree_tags}),
            "tags": len({tag for _, tag in subtree_tags}),
        }
    assert index_by("node", collect_rows(totals_df)) == expected


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(120), 120)
    edges = list(zip(path, path[1:], strict=False))
    edges += [(999, leaf) for leaf in range(200, 300)] + [(7, 7), (2000, 2000)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect()
    expected = [pair for pair in components_of(edges).items() if pair[0] != pair[1]]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_connected_components_converges_on_long_path_without_plan_explosion(spark):
    components_df = connected_components(
        project(spark.range(20_000), a="id", b="id + 1")
    )
    assert summarise(components_df, "component", nodes="count(*)").collect() == [
        (0, 20_000)
    ]


def test_within_two_edits_finds_all_pairs_for_short_and_long_strings(spark):
    rng = random.Random(6)
    alphabet = "abcé😀 "

    def apply_random_edits(text, num_edits):
        for _ in range(num_edits):
            pos = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:pos]
                + rng.choice(["", *alphabet[:2]])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    entries = {
        "".join(rng.choices(alphabet, k=n)) for n in [*range(14), *range(53, 61), 130]
    }
    entries |= {"aa", "aaaaaa", "aabbaa", "abababab", "a" * 56, "a" * 58}
    probes = {
        apply_random_edits(entry, num_edits)
        for entry in sorted(entries)
        for num_edits in [0, 1, 3, *[2] * 12]
    }
    matches_df = within_two_edits(
        spark.createDataFrame(
            [("x", text) for text in probes], "kind string, text string"
        ),
        spark.createDataFrame(
            [(kind, text) for text in entries for kind in "xxy"],
            "kind string, text string",
        ),
    )
    pairs = [(p, e) for p in probes for e in entries if abs(len(p) - len(e)) <= 2]
    scored_pairs = [
        ("x", probe, entry, edit_distance(probe, entry)) for probe, entry in pairs
    ]
    assert sorted(map(tuple, matches_df.collect())) == sorted(
        pair for pair in scored_pairs if pair[3] <= 2
    )


def test_candidate_pairs_avoids_skew_for_short_names_with_same_surname(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "16")
    names_df = spark.createDataFrame(
        [("x", f"林{chr(0x4E00 + n)}{chr(0x6000 + n)}") for n in range(1500)],
        ["kind", "text"],
    )
    pairs_df = project(candidate_pairs(names_df, names_df), task="spark_partition_id()")
    partition_counts = [
        row.pairs for row in summarise(pairs_df, "task", pairs="count(*)").collect()
    ]
    assert sum(partition_counts) >= 1500**2
    assert max(partition_counts) < sum(partition_counts) / 5


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - before
    assert checkpointed_df.count() == 5


def test_connected_components_retains_only_final_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/step-*"))
    assert (
        connected_components(project(spark.range(8), a="id", b="id + 1")).count() == 8
    )
    assert len(set(checkpoint_dir.glob("*/step-*")) - before) == 1


def test_delete_checkpoint_rejects_derived_dataframe(spark):
    with pytest.raises(KeyError):
        delete_checkpoint(save_step(spark.range(3)).select("id"))


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
