"""Validate jobs with no SQL equivalent against brute force, error bounds or held-out rows."""

import math
import statistics
from collections import Counter, defaultdict

import pytest

from fondsmith import models, reports
from fondsmith.models.record_type import suggest_with_saved_model
from fondsmith.models.storage_time import predict_storage_time
from fondsmith.reports.creators import combine_months
from fondsmith.sources.archive import Archive
from fondsmith.sql import complete
from tests.archives import (
    index_by,
    metadata,
    collect_rows,
    run_sql,
    read_stored_rows,
    transfer,
    write_archive,
)
from tests.brute_force import components_of, edit_distance


@pytest.fixture(params=["sample_archive", "messy_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def run_query(folder, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(folder, complete(sql)).to_pylist()]


def test_creator_networks_match_connected_components(spark, archive):
    creators_by_record = defaultdict(set)
    for record_key, creator in run_query(
        archive,
        """
        SELECT record_key, agent_type || ':' || name FROM source_mentions
        WHERE valid AND is_creator""",
    ):
        creators_by_record[record_key].add(creator)
    networks = components_of(creators_by_record.values())
    record_counts = Counter(
        creator for creators in creators_by_record.values() for creator in creators
    )
    network_sizes = Counter(networks.values())
    assert sorted(
        map(tuple, reports.creator_networks(spark, archive).collect())
    ) == sorted(
        (
            *creator.split(":", 1),
            record_counts[creator],
            network,
            network_sizes[network],
        )
        for creator, network in networks.items()
    )


def test_suggests_all_agents_within_edit_distance_two(spark, archive):
    pairs = run_query(
        archive,
        """
        SELECT DISTINCT m.agent_type, name, near.uri, near.title
        FROM source_mentions m
        ANTI JOIN catalog_agents same ON same.agent_type = m.agent_type AND same.title = name
        JOIN catalog_agents near
          ON near.agent_type = m.agent_type AND abs(length(near.title) - length(name)) <= 2
        WHERE valid""",
    )
    scored_pairs = [
        (*pair, edit_distance(pair[1].lower(), pair[3].lower())) for pair in pairs
    ]
    expected = sorted(pair for pair in scored_pairs if pair[4] <= 2)
    assert expected
    assert (
        sorted(map(tuple, reports.agent_match_suggestions(spark, archive).collect()))
        == expected
    )


def test_monthly_sketches_are_within_tolerance_and_mergeable(spark, archive, tmp_path):
    agents_by_period = defaultdict(list)
    for month, *agent in run_query(
        archive,
        """
        SELECT coalesce(strftime(make_timestamp(instant), '%Y-%m'), 'unknown'), agent_type, name
        FROM source_mentions JOIN distinct_transfers ON url = record_key
        LEFT JOIN readable_times ON text = created_time WHERE valid""",
    ):
        agents_by_period[month].append(tuple(agent))
        agents_by_period["all"].append(tuple(agent))

    def assert_within_tolerance(estimate, mentions):
        assert estimate["mentions"] == len(mentions)
        assert estimate["agents"] == pytest.approx(len(set(mentions)), rel=0.03, abs=1)

    estimates = index_by(
        "period",
        collect_rows(reports.approx_distinct_creators(spark, archive, tmp_path)),
    )
    assert estimates.keys() == agents_by_period.keys()
    for period, estimate in estimates.items():
        assert_within_tolerance(estimate, agents_by_period[period])
    monthly_df = spark.read.parquet(str(tmp_path / "monthly_creators.parquet"))
    merged = combine_months(
        monthly_df.filter("period IN ('2024-12', '2025-01')")
    ).first()
    assert_within_tolerance(
        merged, agents_by_period["2024-12"] + agents_by_period["2025-01"]
    )


def test_size_quantiles_are_within_rank_error_bounds(spark, archive):
    expected = run_query(
        archive,
        """
        SELECT origin, list(size_bytes ORDER BY size_bytes)
        FROM packages JOIN aips ON uuid = identifiers.archivematica_uuid
        WHERE error_code IS NULL AND resource_uri IS NOT NULL AND size_bytes IS NOT NULL
        GROUP BY origin""",
    )
    result = index_by(
        "origin", collect_rows(reports.approx_package_size_quantiles(spark, archive))
    )
    assert len(result) == len(expected)
    for origin, sizes in expected:
        assert (result[origin]["packages"], result[origin]["max_bytes"]) == (
            len(sizes),
            sizes[-1],
        )
        for percentile in (50, 90, 99):
            rank = percentile / 100 * len(sizes)
            tolerance = 0.001 * len(sizes)
            allowed = sizes[
                max(math.floor(rank - tolerance) - 1, 0) : math.ceil(rank + tolerance)
            ]
            assert result[origin][f"p{percentile}_bytes"] in allowed


def test_record_type_classifier_beats_majority_baseline_and_matches_saved_model(
    spark, large_sample_archive, tmp_path
):
    rows = index_by(
        "url",
        collect_rows(models.suggest_record_type(spark, large_sample_archive, tmp_path)),
    )
    held_out = [row for row in rows.values() if row["data_split"] == "test"]
    accuracy = statistics.mean(
        row["suggested"] == row["record_type"] for row in held_out
    )
    baseline = max(Counter(row["record_type"] for row in held_out).values()) / len(
        held_out
    )
    assert accuracy > baseline + 0.3
    assert read_stored_rows(tmp_path, "accuracy")[0]["accuracy"] == pytest.approx(
        accuracy
    )
    assert all(0 <= row["confidence"] <= 1 for row in rows.values())
    transfers_df = Archive(spark, large_sample_archive).transfers
    predictions = suggest_with_saved_model(
        transfers_df, str(tmp_path / "model.parquet")
    ).collect()
    expected = {url: row["suggested"] for url, row in rows.items()}
    assert {row.url: row.suggested for row in predictions} == expected


def test_suggests_only_training_labels(spark, tmp_path):
    def make_transfer(number, created_time, record_type):
        transfer_metadata = metadata(record_type=record_type)
        return transfer(
            number, 1, created_time=created_time, metadata=transfer_metadata
        )

    transfers = [
        make_transfer(1, "2025-01-01T00:59:59+01:00", "maps"),
        make_transfer(2, "2025-01-01T00:00:00Z", "letters"),
        make_transfer(3, "last year", "letters"),
        make_transfer(4, "2024-01-01T00:00:00Z", ""),
        transfer(5, 1, metadata=None),
    ]
    df = models.suggest_record_type(
        spark, write_archive(tmp_path, transfers=transfers * 2)
    )
    splits = ["train", "test", "test", "unlabelled", "unlabelled"]
    assert [row[2:] for row in sorted(df.collect())] == [
        (split, "maps", 1.0) for split in splits
    ]


def test_rare_token_in_large_vocabulary_determines_prediction(spark, tmp_path):
    def make_transfer(number, record_type, title, description=""):
        transfer_metadata = metadata(
            record_type=record_type,
            title=title,
            internal_sender_description=description,
        )
        return transfer(
            number, 1, created_time="2024-01-01T00:00:00Z", metadata=transfer_metadata
        )

    common_text = " ".join(f"w{number}" for number in range(70_000))
    transfers = [
        make_transfer(1, "letters", "zpost", common_text),
        make_transfer(2, "maps", "zatlas", common_text),
        make_transfer(3, None, "zpost"),
        make_transfer(4, None, "zatlas"),
    ]
    df = models.suggest_record_type(spark, write_archive(tmp_path, transfers=transfers))
    assert [row.suggested for row in sorted(df.collect())] == ["letters", "maps"] * 2


def test_storage_times_are_measured_from_the_last_start_before_the_first_success(
    spark, archive
):
    expected = run_query(
        archive,
        """
        WITH stored AS (
            SELECT package_id, min(sent_at) AS stored_at FROM status_messages
            WHERE service = 'storage' AND outcome = 'SUCCESS' GROUP BY ALL
        ), timed AS (
            SELECT package_id, (epoch_us(stored_at) - epoch_us(max(sent_at))) / 1e6 AS seconds,
                   if(stored_at < TIMESTAMPTZ '2025-01-01 00:00:00+00', 'train', 'test') AS split
            FROM stored JOIN status_messages USING (package_id)
            WHERE service = 'storage' AND outcome = 'STARTED' AND sent_at < stored_at
            GROUP BY package_id, stored_at
        )
        SELECT identifier, seconds, coalesce(split, 'unlabelled')
        FROM packages JOIN aips ON uuid = identifiers.archivematica_uuid
        LEFT JOIN timed ON package_id = identifier
        WHERE error_code IS NULL AND resource_uri IS NOT NULL AND size_bytes > 0""",
    )
    rows = models.estimate_storage_time(spark, archive).collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    has_training_data = any(row.data_split == "train" for row in rows)
    assert all((row.predicted_seconds is not None) == has_training_data for row in rows)


def test_storage_time_model_generalizes_to_later_packages_and_unseen_origins(
    spark, large_sample_archive, tmp_path
):
    rows = models.estimate_storage_time(spark, large_sample_archive, tmp_path).collect()
    error = statistics.median(
        abs(row.predicted_seconds / row.actual_seconds - 1)
        for row in rows
        if row.data_split == "test"
    )
    assert error < 0.25
    assert read_stored_rows(tmp_path, "error")[0][
        "median_relative_error"
    ] == pytest.approx(error, abs=0.001)
    edge_cases_df = spark.createDataFrame(
        [(None, 1), ("new", 2**62)], "origin string, size_bytes bigint"
    )
    model_df = spark.read.parquet(str(tmp_path / "model.parquet"))
    predictions = predict_storage_time(edge_cases_df, model_df).collect()
    assert [0 < row.predicted_seconds < math.inf for row in predictions] == [True, True]
