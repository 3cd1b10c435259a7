"""Output and idempotency tests for the agent, repair, validation and staging jobs."""

from fondsmith import Settings, jobs
from fondsmith.sql import complete
from tests.archives import index_by, collect_rows, run_sql, read_stored_rows


def test_resolved_agents_are_reused_on_next_run(spark, messy_archive, tmp_path):
    first_run = collect_rows(jobs.resolve_agents(spark, messy_archive, tmp_path))
    second_run = collect_rows(jobs.resolve_agents(spark, [tmp_path, messy_archive]))
    assert {row["found_by"] for row in first_run} == {"index", "recent", "created"}
    assert {row["uri"]: row["name"] for row in first_run} == {
        row["existing_uri"]: row["name"] for row in second_run
    }
    invalid = run_sql(
        messy_archive, complete("SELECT * FROM source_mentions WHERE NOT valid")
    )
    verdicts = [row["verdict"] for row in read_stored_rows(tmp_path, "mentions")]
    assert verdicts.count("quarantined") == invalid.num_rows > 0


def test_agent_links_are_written_as_one_ordered_array_per_record(
    spark, messy_archive, tmp_path
):
    links = collect_rows(jobs.linked_agent_lists(spark, messy_archive, tmp_path))
    stored_refs = {
        (row["record_key"], position): link["ref"]
        for row in index_by(
            "record_key", read_stored_rows(tmp_path, "linked_agents")
        ).values()
        for position, link in enumerate(row["linked_agents"])
    }
    assert stored_refs == {
        (row["record_key"], row["agent_position"]): row["ref"] for row in links
    }


def test_merge_removes_duplicate_agents_and_updates_only_their_refs(
    spark, messy_archive, tmp_path
):
    merges = jobs.merge_duplicate_agents(spark, messy_archive, tmp_path).collect()
    canonical_uris = {merge.uri: merge.keep_uri for merge in merges}
    agents = index_by("uri", read_stored_rows(messy_archive, "catalog_agents"))
    assert index_by("uri", read_stored_rows(tmp_path, "catalog_agents")) == {
        uri: agent for uri, agent in agents.items() if uri not in canonical_uris
    }
    expected = index_by("uri", read_stored_rows(messy_archive, "archival_objects"))
    for row in expected.values():
        for link in filter(None, row["linked_agents"] or []):
            link["ref"] = canonical_uris.get(link["ref"], link["ref"])
    assert index_by("uri", read_stored_rows(tmp_path, "archival_objects")) == expected
    assert jobs.merge_duplicate_agents(spark, tmp_path).isEmpty()


def test_repair_fills_only_missing_identifiers_and_is_idempotent(
    spark, messy_archive, tmp_path
):
    def read_intake_rows(folder):
        rows = read_stored_rows(folder, "accessions") + read_stored_rows(
            folder, "transfers"
        )
        return {row["url"]: row for row in rows}

    expected = read_intake_rows(messy_archive)
    for repair in jobs.repair_lost_writebacks(spark, messy_archive, tmp_path).collect():
        column = f"archivesspace_{'group_' if repair.kind == 'group' else ''}identifier"
        assert not expected[repair.source_url][column]
        expected[repair.source_url][column] = repair.recovered_uri
    assert read_intake_rows(tmp_path) == expected
    assert jobs.repair_lost_writebacks(spark, [tmp_path, messy_archive]).isEmpty()


def test_link_backfill_uses_configured_base_urls_and_is_idempotent(
    spark, messy_archive, tmp_path
):
    settings = Settings(
        manifest_url="https://new.example/m//", download_url="https://new.example/d"
    )
    first_dir = tmp_path / "1"
    second_dir = tmp_path / "2"
    versions = jobs.backfill_public_links(
        spark, messy_archive, first_dir, settings
    ).collect()
    jobs.backfill_public_links(spark, [first_dir, messy_archive], second_dir, settings)
    base_urls = {
        row.file_uri[:-22] for row in versions if row.file_uri and row.file_uri != "old"
    }
    assert base_urls == {"https://new.example/m/", "https://new.example/d/"}
    before, first_run, second_run = (
        index_by("uri", read_stored_rows(folder, "digital_objects"))
        for folder in (messy_archive, first_dir, second_dir)
    )
    assert {uri for uri in before if first_run[uri] != before[uri]} == {
        row.uri for row in versions
    }
    assert second_run == first_run


def test_each_distinct_record_is_written_unchanged_as_clean_or_quarantined(
    spark, messy_archive, tmp_path
):
    violations = jobs.validate_sources(spark, messy_archive, tmp_path).collect()
    invalid_keys = {row.record_key for row in violations}
    for table, key in (
        ("accessions", "url"),
        ("transfers", "url"),
        ("packages", "identifier"),
    ):
        assert index_by(key, read_stored_rows(tmp_path, f"checked_{table}")) == {
            row[key]: row
            | {"verdict": "quarantined" if row[key] in invalid_keys else "clean"}
            for row in read_stored_rows(messy_archive, table)
        }


def test_cleanup_splits_bucket_listing_into_removed_and_remaining(
    spark, messy_archive, tmp_path
):
    settings = Settings(staging_folders={"AURORA": "scans/av"})
    removals = jobs.staging_cleanup(spark, messy_archive, tmp_path, settings).collect()
    removed_keys = [row.object_key for row in removals if row.staged]
    assert {key.rpartition("/")[0] for key in removed_keys} == {"scans/av", ""}
    remaining_keys = [
        row["object_key"] for row in read_stored_rows(tmp_path, "staged_archives")
    ]
    all_keys = [
        row["object_key"] for row in read_stored_rows(messy_archive, "staged_archives")
    ]
    assert sorted(removed_keys + remaining_keys) == sorted(all_keys)


def test_only_leftover_archives_are_listed_for_removal(spark, messy_archive, tmp_path):
    result = jobs.stale_staged_archives(spark, messy_archive, tmp_path).collect()
    leftover_keys = {row.object_key for row in result if row.state == "leftover"}
    assert (
        leftover_keys
        and index_by("object_key", read_stored_rows(tmp_path, "removals")).keys()
        == leftover_keys
    )
