"""Write the output tables of a cataloguing run, publishing them in this order:

1. `ledger`, `mentions` and `agents` persist every outcome, URI and sequence number.
2. The `new_*` tables hold the created records as complete catalogue documents.
3. Write-backs are merged into the archive tables, and appended rows go to the `*_added` tables.
4. `outbox`, `failures` and `removals` notify downstream systems, so they come last.

Each table is derived from the input and earlier tables, and completed tables are never
rewritten. An interrupted run can therefore be restarted without losing or duplicating data.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from fondsmith.operators.execution import run_concurrently
from fondsmith.operators.frames import (
    extend,
    hint_hash_build_side,
    project,
    split_by_bloom_filter,
    union,
)
from fondsmith.plans import agents, messages, records, writebacks
from fondsmith.plans.judging import SUCCEEDED
from fondsmith.settings import Settings
from fondsmith.sources.archive import APPENDED_TABLES, Archive
from fondsmith.sources.output import TableBuilder, Output, write_table
from fondsmith.sources.schemas import KEYS, TABLES, parsed

DESCRIPTION_TABLES = ("new_agents", "new_accessions", "new_groups", "new_components")
RECORD_TABLES = (*DESCRIPTION_TABLES, "new_digital_objects")
ADDED_ROW_TABLES = tuple(f"{table}_added" for table in APPENDED_TABLES)
NOTIFICATION_TABLES = ("outbox", "failures", "removals")
_LEDGER_ONLY_TABLES = ("packages", "transfers", "accessions", "failures", "removals")

# For each updated table: the filter for requests that read or modify a row, and the ledger's key column.
UPDATED_TABLES = {
    "packages": (SUCCEEDED, "identifier"),
    "transfers": (f"creates_group OR creates_component OR {SUCCEEDED}", "transfer_url"),
    "accessions": ("creates_accession OR creates_group", "accession_url"),
    "archival_objects": (SUCCEEDED, "object_uri"),
}


def get_affected_keys(table: str, ledger: DataFrame) -> DataFrame:
    """Return the keys of the rows in `table` that a run reads or modifies, including duplicates."""
    condition, key = UPDATED_TABLES[table]
    return project(ledger.filter(condition), **{KEYS[table]: key})


class Run:
    """Writes a ledger, then writes the tables derived from it on demand."""

    def __init__(
        self,
        archive: Archive,
        output: Output,
        settings: Settings,
        ledger: DataFrame | TableBuilder,
    ):
        self.archive = archive
        self.output = output
        self.settings = settings
        self.ledger = output.write("ledger", ledger)
        self.written: dict[str, DataFrame] = {}

    def resolve_agents(self, resolver: agents.Resolver | None = None) -> None:
        """Look up or assign URIs for the new records' agents, using the agent table by default."""
        resolver = resolver or agents.make_archive_resolver(self.archive, self.settings)
        mentions = self.output.write(
            "mentions",
            lambda: agents.extract_new_record_mentions(self.archive, self.ledger),
        )
        agent_names = mentions.select(agents.AGENT_KEY).distinct()
        resolved_agents = self.output.write("agents", lambda: resolver(agent_names))
        linked_agents = agents.collect_linked_agents(
            agents.link_mentions(mentions, resolved_agents)
        )
        self.written |= {
            "agents": resolved_agents,
            "lists": self.output.work.write("agent_lists", linked_agents),
        }

    def write(self, *tables: str) -> None:
        """Write one step's tables concurrently. Their dependencies must already be written."""
        self.written |= self.output.write_all(
            {name: partial(self.derive, name) for name in tables}
        )

    def make_records(self, resolver: agents.Resolver | None = None) -> None:
        self.resolve_agents(resolver)
        self.write(*RECORD_TABLES)

    def complete(self, resolver: agents.Resolver | None = None) -> None:
        """Write all tables. Those that need no new records are staged early but published in order."""
        staging_tasks = (partial(self._stage, table) for table in _LEDGER_ONLY_TABLES)
        run_concurrently(
            self.output.spark, partial(self.make_records, resolver), *staging_tasks
        )
        self.finish()

    def finish(self) -> None:
        """Write the updated and added-row tables, followed by the notification tables."""
        self.write(*UPDATED_TABLES, *ADDED_ROW_TABLES)
        self.write(*NOTIFICATION_TABLES)

    def derive(self, table: str) -> DataFrame:
        """Build the DataFrame for the given output table."""
        archive = self.archive
        ledger = self.ledger
        settings = self.settings
        match table:
            case "new_agents":
                return records.new_agents(self.written["agents"])
            case "new_accessions":
                return records.new_accessions(
                    archive, ledger, self.written["lists"], settings
                )
            case "new_groups":
                return records.new_groups(
                    archive, ledger, self.written["lists"], settings
                )
            case "new_components":
                return records.new_components(
                    archive, ledger, self.written["lists"], settings
                )
            case "new_digital_objects":
                return records.new_digital_objects(ledger, settings)
            case "outbox":
                return messages.build_run_messages(
                    ledger, self.written["packages"], settings
                )
            case "failures":
                return messages.build_failures(ledger)
            case "removals":
                return messages.build_removals(ledger, settings)
        return self._updated(table) if table in UPDATED_TABLES else self._added(table)

    def _stage(self, table: str) -> None:
        self.output.stage(table, lambda path: write_table(self.derive(table), path))

    def _updated(self, table: str) -> DataFrame:
        """Return the full updated table. Unaffected rows bypass the merge and are not shuffled."""
        affected, unaffected = self.archive.parted(
            table, get_affected_keys(table, self.ledger)
        )
        return union(
            self._merged(table, self._with_new_rows(table, affected)), unaffected
        )

    def _with_new_rows(self, table: str, df: DataFrame) -> DataFrame:
        if table == "archival_objects":
            for record_table in sorted(
                self.written.keys() & {"new_groups", "new_components"}
            ):
                new_rows = writebacks.build_archival_object_rows(
                    self.written[record_table], self.settings
                )
                df = writebacks.insert(df, new_rows)
        return df

    def _merged(self, table: str, df: DataFrame) -> DataFrame:
        ledger, settings = self.ledger, self.settings
        match table:
            case "packages":
                return writebacks.merge_packages(df, ledger)
            case "transfers":
                return writebacks.merge_transfers(df, ledger, settings)
            case "accessions":
                return writebacks.merge_accessions(df, ledger, settings)
        return writebacks.merge_archival_objects(df, ledger, self.archive.packages)

    def _added(self, table: str) -> DataFrame:
        settings, written = self.settings, self.written
        match table:
            case "digital_objects_added":
                new_rows = writebacks.build_digital_object_rows(
                    written["new_digital_objects"], settings
                )
            case "catalog_agents_added":
                new_rows = agents.build_agent_rows(written["agents"], settings)
            case "catalog_accessions_added":
                new_rows = writebacks.build_accession_rows(
                    written["new_accessions"], settings
                )
            case _:
                raise ValueError(f"A run does not write {table}")
        return new_rows.to(parsed(TABLES[table.removesuffix("_added")]))


class BatchRun(Run):
    """A run that writes only the affected rows. Keys in its archive must be unique.

    Args:
        changed: For each updated table, the latest versions of the affected rows written by
            earlier batches. These override the corresponding archive rows.
    """

    def __init__(
        self,
        archive: Archive,
        output: Output,
        settings: Settings,
        ledger: DataFrame,
        changed: Mapping[str, DataFrame],
    ):
        super().__init__(archive, output, settings, ledger)
        self._changed = changed

    def _updated(self, table: str) -> DataFrame:
        """Merge only the affected rows. Filtering and merging use the same key to share one shuffle."""
        key = KEYS[table]
        affected_keys = get_affected_keys(table, self.ledger)
        changed_rows = self._changed[table]
        archive_rows, _ = split_by_bloom_filter(
            self.archive.whole_rows(table), key, affected_keys
        )
        newer_rows = self._with_new_rows(table, changed_rows)
        all_versions = union(
            extend(archive_rows, _newer="false"), extend(newer_rows, _newer="true")
        )
        unchanged_keys = extend(
            affected_keys.distinct().join(changed_rows, key, "anti"), _unchanged="true"
        )
        latest_rows = all_versions.join(
            hint_hash_build_side(unchanged_keys), key, "left"
        ).filter("_newer OR _unchanged")
        return self._merged(table, latest_rows.drop("_newer", "_unchanged"))
