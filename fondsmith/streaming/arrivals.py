"""Run the full cataloging pipeline as a stream over the request queue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fondsmith.operators.execution import run_concurrently
from fondsmith.operators.frames import (
    lookup_join,
    hint_hash_build_side,
    project,
    split_by_bloom_filter,
    union,
)
from fondsmith.plans import ledger as ledgers
from fondsmith.plans.agents import make_batch_resolver, filter_created_agents
from fondsmith.plans.judging import (
    OUTCOME,
    SUCCEEDED,
    judge_packages,
    filter_archive_to_packages,
)
from fondsmith.plans.ledger import ALL_IDENTIFIERS, ALL_RECORDS
from fondsmith.plans.run import UPDATED_TABLES, BatchRun, get_affected_keys
from fondsmith.plans.sequences import get_used_identifiers
from fondsmith.plans.writebacks import insert
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import APPENDED_TABLES, Archive, InputDir
from fondsmith.sources.output import Output, OutputDir, open_run
from fondsmith.sources.schemas import KEYS, TABLES
from fondsmith.streaming.queries import (
    Clock,
    batch_settings,
    deduplicate_stream,
    start_stream,
    await_termination,
)
from fondsmith.streaming.tables import (
    SequenceTracker,
    StreamTable,
    batch_output,
    count_written_batches,
)

# The subset of ledger columns needed to report outcomes.
_LEDGER_SCHEMA = """
    request_id bigint, identifier string, from_intake boolean, failed_stage string,
    accession_url string, accession_number string, creates_accession boolean,
    accession_uri string, group_uri string, component_uri string, digital_object_uri string"""

_IDENTIFIERS = (*ALL_IDENTIFIERS, "object_reference", "agent")
_REGISTRY_AND_INTAKE = ("packages", "transfers", "accessions")


def catalog_arrivals_stream(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Catalog packages as requests arrive, updating the catalog with each micro-batch.

    Runs a `CataloguingService` until its input is exhausted, or indefinitely when polling.
    Returns each message's outcome and, on success, its URIs.
    """
    service = CataloguingService(spark, input_dir, output_dir, settings)
    await_termination(service.start())
    uri_columns = (f"{record_type}_uri" for record_type in ALL_RECORDS)
    return service.outcomes().select(
        "message_id", "package_id", "outcome", *uri_columns
    )


class CataloguingService:
    """Processes the requested package for every distinct message in `package_arrivals`.

    Each batch refreshes the input file listing to pick up rows registered since startup. Its
    timestamp determines the year of accession numbers and which agents count as recent.
    It writes the same tables as `catalog_packages`, but only inserted or updated rows.
    Packages are validated against the original input values, so outcomes do not depend on
    message order, batch boundaries or restarts.

    Args:
        clock: Returns the batch timestamp; see `batch_settings`.
        reserved: A single `identifier` column of URIs that are taken but not yet in any input.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: InputDir,
        output_dir: OutputDir = None,
        settings: Settings = DEFAULTS,
        clock: Clock | None = None,
        reserved: DataFrame | None = None,
    ):
        archive, output = open_run(
            "catalog_arrivals_stream",
            spark,
            input_dir,
            output_dir,
            settings,
            dated=False,
        )
        self._input_now = partial(Archive, spark, input_dir)
        self._output = output
        self._settings = settings
        self._clock = clock
        used_ids_df = get_used_identifiers(archive, _IDENTIFIERS)
        unavailable_ids_df = (
            used_ids_df if reserved is None else union(used_ids_df, reserved)
        )
        self._sequences = SequenceTracker(output, unavailable_ids_df, settings)
        self._requests = StreamTable(
            output, "requests", "identifier string, request_id bigint"
        )
        self._ledger = StreamTable(output, "ledger", _LEDGER_SCHEMA)
        self._made = StreamTable(
            output, "records_made", "source string, kind string, uri string"
        )
        self._attached = StreamTable(
            output,
            "objects_attached",
            "object_uri string, instances bigint, has_rights boolean",
        )
        self._additions = {
            name: StreamTable(output, f"{name}_added", TABLES[name])
            for name in APPENDED_TABLES
        }

    def start(self) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint, without blocking."""
        requests_df = project(
            self._input_now().stream(
                "package_arrivals", self._settings.files_per_batch
            ),
            identifier="package_id",
            request_id="message_id",
        )
        writer = deduplicate_stream(requests_df, ["request_id"]).writeStream
        return start_stream(
            writer.foreachBatch(self._run_batch), self._output, self._settings
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome of each message processed so far.

        The URIs are null unless processing succeeded. `accession_number` and `accession_year` are
        the values that the service assigned to the message's accession. They are reported if
        processing reached that accession, even when a later stage failed.
        """
        ledger_df = self._ledger.read()
        numbers_df = ledger_df.filter("creates_accession").select(
            "accession_url", "accession_number"
        )
        return project(
            lookup_join(
                ledger_df.drop("accession_number"),
                numbers_df,
                "accession_url",
                "left",
                "request_id",
            ),
            message_id="request_id",
            package_id="identifier",
            registered="from_intake IS NOT NULL",
            outcome=OUTCOME,
            **{
                f"{record_type}_uri": f"if({SUCCEEDED}, {record_type}_uri, NULL)"
                for record_type in ALL_RECORDS
            },
            accession_year="int(substring_index(accession_number, ':', 1))",
            accession_number="accession_number",
        )

    def snapshot(self, snapshot_dir: OutputDir) -> None:
        """Write the full tables as of the last completed batch. The service can keep running."""
        spark = self._output.spark
        service_dir = self._output.folder.path
        _, snapshot = open_run("snapshot", spark, service_dir, snapshot_dir)
        batch_count = snapshot.note(
            "batches", count_written_batches(self._output, "outbox")
        )
        archive, tables = self._input_now(), {}
        for name in UPDATED_TABLES:
            updates_df = self._changes(archive, name).read(batch_count)
            candidates_df, unaffected_df = archive.parted(name, updates_df)
            tables[name] = union(
                unaffected_df, _upsert_rows(candidates_df, updates_df, name)
            )
        for name, additions in self._additions.items():
            tables[name] = insert(archive.whole_rows(name), additions.read(batch_count))
        snapshot.write_all(tables)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        settings = batch_settings(self._output, batch_id, self._settings, self._clock)
        archive = self._input_now()
        output = batch_output(self._output, batch_id)
        requests_df = self._requests.receive(batch_df, batch_id)
        batch_archive, last_numbers_df = run_concurrently(
            output.spark,
            partial(
                _snapshot_referenced_rows, requests_df, archive, output.work, settings
            ),
            partial(self._last_numbers, archive, output.work, batch_id),
        )

        def build_ledger() -> DataFrame:
            validated_df = judge_packages(batch_archive, settings, requests_df)
            if batch_id:
                prior_state = self._made.read(batch_id), self._attached.read(batch_id)
                validated_df = output.work.write("judged", validated_df)
                validated_df = ledgers.apply_earlier_requests(
                    validated_df, *prior_state
                )
            return ledgers.complete_ledger(validated_df, last_numbers_df, settings)

        ledger_df = self._ledger.write(batch_id, build_ledger)
        prior_updates = {
            name: self._changed(batch_archive, name, ledger_df, batch_id)
            for name in UPDATED_TABLES
        }
        run = BatchRun(batch_archive, output, settings, ledger_df, prior_updates)
        catalog_df = union(
            archive.catalog_agents, self._additions["catalog_agents"].read(batch_id)
        )
        run_concurrently(
            output.spark,
            partial(
                run.complete, make_batch_resolver(catalog_df, last_numbers_df, settings)
            ),
            partial(self._made.write, batch_id, ledgers.get_created_records(ledger_df)),
            partial(
                self._attached.write,
                batch_id,
                ledgers.get_object_attachments(ledger_df),
            ),
        )

        new_agent_ids_df = project(
            filter_created_agents(run.written["agents"]), identifier="uri"
        )
        self._sequences.advance(
            batch_id, union(ledgers.get_issued_identifiers(ledger_df), new_agent_ids_df)
        )
        change_tables = (self._changes(batch_archive, name) for name in UPDATED_TABLES)
        for table in (*change_tables, *self._additions.values()):
            table.merge_if_due(batch_id)

    def _last_numbers(self, archive: Archive, work: Output, batch_id: int) -> DataFrame:
        """Return each sequence's last number, accounting for URIs in newly registered rows."""
        used_ids_df = get_used_identifiers(archive, _IDENTIFIERS, _REGISTRY_AND_INTAKE)
        return work.write(
            "sequences",
            self._sequences.past(self._sequences.before(batch_id), used_ids_df),
        )

    def _changes(self, archive: Archive, table: str) -> StreamTable:
        return StreamTable(
            self._output, table, archive.whole_rows(table).schema, [KEYS[table]]
        )

    def _changed(
        self, archive: Archive, table: str, ledger_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the latest row versions from earlier batches for the keys this batch affects."""
        key = KEYS[table]
        keys_df = get_affected_keys(table, ledger_df)

        def filter_affected_rows(versions_df: DataFrame) -> DataFrame:
            # Spark would push a semi join below the Bloom filter and shuffle every row version.
            return split_by_bloom_filter(versions_df, key, keys_df)[0].join(
                hint_hash_build_side(keys_df.distinct()), key
            )

        return self._changes(archive, table).read(batch_id, only=filter_affected_rows)


def _snapshot_referenced_rows(
    requests: DataFrame, archive: Archive, work: Output, settings: Settings
) -> Archive:
    """Return the subset of the input that these requests reference, without duplicates.

    Each table's subset is materialized, so replays see the same rows and Spark knows its size.
    It then filters the next table at scan time, so the archive is not shuffled at any batch size.
    """

    def fetch_rows(table: str, keys_df: DataFrame) -> DataFrame:
        return work.write(table, partial(archive.rows_named, table, keys_df))

    return filter_archive_to_packages(
        fetch_rows("packages", requests), archive, settings, fetch_rows
    )


def _upsert_rows(target_df: DataFrame, updates_df: DataFrame, table: str) -> DataFrame:
    key = KEYS[table]
    return union(
        lookup_join(target_df, updates_df.select(key), key, "anti"), updates_df
    )
