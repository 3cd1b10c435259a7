"""Streaming results are independent of micro-batch boundaries, restarts and replays.

The messy archive's rows are shuffled, so every file contains late-arriving rows and duplicates
of rows in other files.
"""

import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from fondsmith import Settings, streaming
from fondsmith.plans.ledger import SHARED_RECORDS
from fondsmith.sources.archive import COMMIT_MARKER, Archive
from fondsmith.sources.folders import Folder
from fondsmith.sources.output import open_run
from fondsmith.sql import complete
from fondsmith.streaming import tables as stream_tables
from fondsmith.streaming.arrivals import CataloguingService
from fondsmith.streaming.tables import StreamTable, read_latest_rows
from tests.archives import (
    accession,
    append_file,
    aip,
    assert_matches_sql,
    index_by,
    digital_uri,
    intake_package,
    collect_rows,
    run_sql,
    read_stored_rows,
    transfer,
    write_archive,
)
from tests.messy import generate_messy_tables

ONE_FILE_PER_BATCH = Settings(files_per_batch=1)
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


class StreamHarness:
    """Runs a streaming job on a messy archive, splitting each streamed table into three files."""

    def __init__(self, spark, tmp_path, monkeypatch):
        self.spark, self.monkeypatch = spark, monkeypatch
        self.input = tmp_path / "in"
        self.output = tmp_path / "out"
        self.tables = generate_messy_tables(seed=2)

    def run(self, job, streamed: list[str], crash_after: str | None = None):
        """Run the job on the first two files, then add the third and restart it.

        If `crash_after` names a table, the first run crashes once its second batch publishes it.
        """
        for name, rows in self.tables.items():
            for chunk in [rows[0::3], rows[1::3]] if name in streamed else [rows]:
                append_file(self.input, name, chunk)
        if crash_after:
            self._crash(job, f"{crash_after}/batch=1")
        else:
            job(self.spark, self.input, self.output, ONE_FILE_PER_BATCH)
        for name in streamed:
            append_file(self.input, name, self.tables[name][2::3])
        return job(self.spark, self.input, self.output, ONE_FILE_PER_BATCH)

    def written(self, table: str) -> list[dict]:
        return collect_rows(self.spark.read.parquet(str(self.output / table)))

    def sql(self, query: str) -> list[dict]:
        return run_sql(self.input, complete(query)).to_pylist()

    def _crash(self, job, crash_folder: str) -> None:
        original_move = Folder.move

        def publish_and_crash(folder, pending, name):
            original_move(folder, pending, name)
            if name == crash_folder:
                raise ConnectionError("made-up crash")

        with self.monkeypatch.context() as patch:
            patch.setattr(Folder, "move", publish_and_crash)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job(self.spark, self.input, self.output, ONE_FILE_PER_BATCH)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    return StreamHarness(spark, tmp_path, monkeypatch)


def status_message(
    message_id: int, outcome: str, minutes: float, package_id: str = "p"
) -> dict:
    sent_at = NOON + timedelta(minutes=minutes)
    payload = {"package_id": package_id, "service": "storage", "outcome": outcome}
    return payload | {
        "message_id": message_id,
        "sent_at": sent_at,
        "queued_at": sent_at,
    }


@pytest.mark.parametrize(
    ("job", "streamed", "crash_after"),
    [
        (streaming.package_status_stream, ["status_messages"], "package_status"),
        (streaming.daily_outcomes_stream, ["status_messages"], "daily_outcomes"),
        (streaming.stalled_runs_stream, ["status_messages"], "matches"),
        (
            streaming.arrival_start_delay_stream,
            ["status_messages", "package_arrivals"],
            "events",
        ),
    ],
)
def test_stream_matches_sql_after_crash_recovery(feed, job, streamed, crash_after):
    result_df = feed.run(job, streamed, crash_after)
    assert assert_matches_sql(job, result_df.toArrow(), feed.input) > 0


def test_each_status_is_delivered_exactly_once_across_restarts(feed):
    result_df = feed.run(streaming.status_dedup_stream, ["status_messages"])
    delivered = index_by("dedup_id", collect_rows(result_df))
    phases = {"STARTED": "start", "SUCCESS": "success", "FAILURE": "failure"}
    candidates = defaultdict(set)
    for message in feed.tables["status_messages"]:
        if message["outcome"] in phases:
            group_id = f"{message['service']}-{message['package_id']}"
            dedup_id = f"{group_id}-{phases[message['outcome']]}"
            candidates[dedup_id].add(
                (group_id, message["message_id"], message["sent_at"])
            )
    assert delivered.keys() == candidates.keys()
    for dedup_id, row in delivered.items():
        assert (row["group_id"], row["message_id"], row["sent_at"]) in candidates[
            dedup_id
        ]


def test_drops_duplicates_arriving_years_later(spark, tmp_path):
    minutes_per_year = 365 * 24 * 60
    batches = [
        [status_message(1, "STARTED", 0), status_message(1, "STARTED", 0)],
        [status_message(2, "FAILURE", 5 * minutes_per_year)],
        [
            status_message(1, "STARTED", 0),
            status_message(3, "STARTED", 10 * minutes_per_year),
        ],
    ]
    for messages in batches:
        append_file(tmp_path / "in", "status_messages", messages)
        delivered_df = streaming.status_dedup_stream(
            spark, tmp_path / "in", tmp_path / "out"
        )
    assert sorted(row.message_id for row in delivered_df.collect()) == [1, 2]


def test_alert_is_raised_after_deadline_and_retracted_by_late_terminal_status(
    spark, tmp_path
):
    def ingest_and_get_alerts(*messages):
        append_file(tmp_path / "in", "status_messages", list(messages))
        alerts_df = streaming.stalled_runs_stream(
            spark, tmp_path / "in", tmp_path / "out"
        )
        return [row.message_id for row in alerts_df.collect()]

    assert ingest_and_get_alerts() == []
    assert (
        ingest_and_get_alerts(
            status_message(1, "STARTED", 0), status_message(2, "SUCCESS", 60, "other")
        )
        == []
    )
    assert ingest_and_get_alerts(status_message(3, "PAUSED", 9000, "other")) == [1]
    assert ingest_and_get_alerts(
        status_message(4, "SUCCESS", 60.001), status_message(1, "STARTED", 0)
    ) == [1]
    assert ingest_and_get_alerts(status_message(5, "FAILURE", 60)) == []


def test_polling_stream_output_is_readable_during_ingestion(spark, tmp_path):
    def wait_for_outcome(outcome):
        for _ in range(600):
            if future.done():
                pytest.fail(f"The stream ended: {future.exception()}")
            if (
                tmp_path / "out" / "package_status" / "batch=0" / COMMIT_MARKER
            ).exists():
                key_cols = ["package_id", "service"]
                rows = read_latest_rows(
                    spark, tmp_path / "out", "package_status", key_cols
                ).collect()
                if [row.outcome for row in rows] == [outcome]:
                    return
            time.sleep(0.5)
        pytest.fail(f"{outcome} never showed")

    append_file(tmp_path / "in", "status_messages", [status_message(1, "STARTED", 0)])
    job_args = (spark, tmp_path / "in", tmp_path / "out", Settings(poll_seconds=1))
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(streaming.package_status_stream, *job_args)
        try:
            wait_for_outcome("STARTED")
            append_file(
                tmp_path / "in", "status_messages", [status_message(2, "SUCCESS", 1)]
            )
            wait_for_outcome("SUCCESS")
        finally:
            for query in spark.streams.active:
                query.stop()


def test_name_resolves_to_same_agent_across_batches(feed):
    result = collect_rows(
        feed.run(streaming.agent_catalog_stream, ["transfers"], "catalog_agents")
    )
    expected = feed.sql("""
        SELECT agent_type, name, existing_uri,
               count(DISTINCT record_key) AS transfers, 1 AS uris_used
        FROM source_mentions LEFT JOIN findable_agents USING (agent_type, name)
        WHERE valid AND source = 'transfer' GROUP BY ALL""")
    new_uris = {
        uri
        for uri, row in index_by("uri", result).items()
        if uri != row["existing_uri"]
    }
    actual = [{column: row[column] for column in expected[0]} for row in result]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert index_by("uri", feed.written("catalog_agents")).keys() == new_uris
    assert new_uris.isdisjoint(agent["uri"] for agent in feed.tables["catalog_agents"])
    assert feed.written("invalid_mentions")


def test_accession_numbers_have_no_gaps_or_duplicates_across_batches(feed):
    accessions = feed.tables["accessions"]
    feed.tables["accessions"] = accessions + accessions[:20]
    job = streaming.accession_numbering_stream
    result = index_by("url", collect_rows(feed.run(job, ["accessions"], "register")))
    expected = feed.sql("""
        SELECT DISTINCT url, accession_number FROM checked_accessions
        WHERE sound AND rights_sound AND coalesce(archivesspace_identifier, '') = ''""")
    assert {url: row["replaced_number"] for url, row in result.items()} == {
        row["url"]: row["accession_number"] for row in expected
    }
    register = sorted(
        feed.written("register"), key=itemgetter("batch", "sequence_number")
    )
    expected_numbers = [f"2025:{number}" for number in range(999, 999 + len(expected))]
    assert [row["accession_number"] for row in register] == expected_numbers
    assert len({row["batch"] for row in register}) == 3
    assert {row["start_after"] for row in result.values()} == {998}


def test_arrivals_update_catalog_incrementally_without_duplicates(
    spark, feed, tmp_path
):
    job = streaming.catalog_arrivals_stream
    result = index_by(
        "message_id",
        collect_rows(feed.run(job, ["package_arrivals"], "new_components")),
    )
    expected = index_by("identifier", feed.sql("SELECT * FROM catalogued_packages"))
    assert {message_id: row["outcome"] for message_id, row in result.items()} == {
        arrival["message_id"]: expected.get(arrival["package_id"], {}).get(
            "outcome", "FAILURE"
        )
        for arrival in feed.tables["package_arrivals"]
    }
    successes = [row for row in result.values() if row["outcome"] == "SUCCESS"]
    CataloguingService(spark, feed.input, feed.output).snapshot(tmp_path / "snapshot")
    snapshot = Archive(spark, tmp_path / "snapshot")
    accessions = index_by("url", collect_rows(snapshot.accessions))
    transfers = index_by("url", collect_rows(snapshot.transfers))
    packages = index_by("identifier", collect_rows(snapshot.packages))
    archival_objects = index_by("uri", collect_rows(snapshot.archival_objects))
    digital_objects = index_by("uri", collect_rows(snapshot.digital_objects))

    uris_by_object = defaultdict(list)
    uris_by_package = defaultdict(list)
    for row in index_by("digital_object_uri", successes).values():
        package = expected[row["package_id"]]
        assert (
            digital_objects[row["digital_object_uri"]]["digital_object_id"]
            == row["package_id"]
        )
        uris_by_object[row["component_uri"] or package["object_uri"]].append(
            row["digital_object_uri"]
        )
        uris_by_package[row["package_id"]].append(row["digital_object_uri"])
        if package["intake"]:
            accession = accessions[package["accession_url"]]
            transfer = transfers[package["transfer_url"]]
            assert row["accession_uri"] == accession["archivesspace_identifier"]
            assert row["group_uri"] == accession["archivesspace_group_identifier"]
            assert row["group_uri"] == transfer["archivesspace_parent_identifier"]
            assert row["component_uri"] == transfer["archivesspace_identifier"]

    input_objects = feed.tables["archival_objects"]
    initial_instance_counts = {
        row["uri"]: len(row["instances"] or []) for row in input_objects
    }
    for uri, row in archival_objects.items():
        added = (row["instances"] or [])[initial_instance_counts.get(uri, 0) :]
        assert sorted(
            instance["digital_object"]["ref"] for instance in added
        ) == sorted(uris_by_object[uri])
    for identifier, uris in uris_by_package.items():
        before = (
            expected[identifier]["identifiers"]["archivesspace_digital_objects"] or []
        )
        after = packages[identifier]["identifiers"]["archivesspace_digital_objects"]
        assert (after[: len(before)], sorted(after[len(before) :])) == (
            before,
            sorted(uris),
        )

    ledger = feed.written("ledger")
    for kind, source_key in SHARED_RECORDS.items():
        creation_rows = index_by(
            source_key, [row for row in ledger if row[f"creates_{kind}"]]
        )
        assert (
            len(index_by("uri", feed.written(f"new_{kind}s"))) == len(creation_rows) > 0
        )
    assert index_by("object_uri", [row for row in ledger if row["gave_rights"]])
    position_counts = Counter(
        (row["object_uri"], row["instance_position"])
        for row in ledger
        if not row["cause"]
    )
    assert set(position_counts.values()) == {1}
    sequence_numbers = sorted(
        int(row["id_1"]) for row in feed.written("new_accessions")
    )
    assert sequence_numbers == list(range(999, 999 + len(sequence_numbers)))
    new_agents = index_by("uri", feed.written("new_agents")).values()
    assert len({(row["agent_type"], row["title"]) for row in new_agents}) == len(
        new_agents
    )
    outbox = feed.written("outbox")
    assert len(outbox) == 2 * len(result)
    assert all(row["dedup_id"] and row["group_id"] for row in outbox)
    null_id_rows = index_by(
        "dedup_id", [row for row in outbox if row["package_id"] is None]
    ).values()
    assert null_id_rows and not any("for null" in row["body"] for row in null_id_rows)


def test_running_service_detects_new_packages_and_uses_injected_clock(spark, tmp_path):
    def register_package(number: int, **overrides) -> None:
        package_id = f"p{number}"
        append_file(input_dir, "packages", [intake_package(package_id, number, number)])
        append_file(input_dir, "transfers", [transfer(number, number)])
        append_file(input_dir, "accessions", [accession(number, **overrides)])
        append_file(input_dir, "aips", [aip(package_id)])

    def process_arrivals(*package_ids: str) -> None:
        arrivals = [
            {"message_id": next(message_ids), "package_id": package_id}
            for package_id in package_ids
        ]
        append_file(input_dir, "package_arrivals", arrivals)
        query.processAllAvailable()

    now, message_ids = datetime(2030, 12, 31, 23, 59, tzinfo=UTC), iter(range(99))
    unindexed_fields = {"agent_type": "person", "modified": now, "is_indexed": False}
    agents = [
        unindexed_fields | {"uri": f"/agents/people/{number}", "title": title}
        for number, title in enumerate(["Ada Lind", "Bo Ek"])
    ]
    input_dir = write_archive(tmp_path / "in", catalog_agents=agents)
    register_package(1)
    service = CataloguingService(
        spark, input_dir, None, Settings(poll_seconds=0), lambda: now
    )
    query = service.start()
    try:
        process_arrivals("p1", "p2", "p1")
        now += timedelta(seconds=361)
        register_package(2, creators=[{"name": "Bo Ek", "type": "person"}])
        process_arrivals("p2", "p1")
    finally:
        query.stop()

    outcomes = sorted(service.outcomes().collect())
    assert [
        (row.registered, row.outcome, row.accession_number) for row in outcomes
    ] == [
        (True, "SUCCESS", "2030:001"),
        (False, "FAILURE", None),
        (True, "SUCCESS", "2030:001"),
        (True, "SUCCESS", "2031:001"),
        (True, "SUCCESS", "2030:001"),
    ]
    service.snapshot(tmp_path)
    identifiers = index_by("identifier", read_stored_rows(tmp_path, "packages"))["p1"][
        "identifiers"
    ]
    assert identifiers["archivesspace_digital_objects"] == list(
        map(digital_uri, [1, 2, 3])
    )
    title_counts = Counter(
        row["title"] for row in read_stored_rows(tmp_path, "catalog_agents")
    )
    assert title_counts == {"Ada Lind": 1, "Bo Ek": 2, "Harbour Board": 1}


def test_compaction_limits_directories_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_tables, "MERGE_EVERY", 3)
    _, output = open_run("job", spark, tmp_path / "in", tmp_path / "out")
    table = StreamTable(output, "latest", "key int, value int", key=["key"])
    assert table.read().isEmpty()
    for batch_id in range(11):
        table.write(
            batch_id, spark.sql(f"SELECT {batch_id % 7} AS key, {batch_id} AS value")
        )
    assert sorted(row.value for row in table.read().collect()) == list(range(4, 11))
    assert sorted(row.value for row in table.read(before=9).collect()) == list(
        range(2, 9)
    )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3
