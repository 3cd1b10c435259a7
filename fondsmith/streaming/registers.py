"""Streaming jobs that create agents and assign accession numbers exactly once."""

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.faults import IS_READY_TO_CATALOG
from fondsmith.functions.identifiers import accession_number
from fondsmith.functions.values import quoted
from fondsmith.operators.execution import run_concurrently
from fondsmith.operators.frames import extend, lookup_join, project, summarise, union
from fondsmith.plans import agents
from fondsmith.plans.agents import AGENT_KEY, VALID_MENTION
from fondsmith.plans.sequences import (
    get_used_identifiers,
    assign_next_numbers,
    record_prefixes,
)
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import InputDir
from fondsmith.sources.output import OutputDir, open_run
from fondsmith.sources.schemas import TABLES
from fondsmith.streaming.queries import batch_settings, run_stream
from fondsmith.streaming.tables import SequenceTracker, StreamTable, batch_output

_MENTIONS_SCHEMA = "source string, record_key string, agent_position int, agent_type string, name string"
_LINKS_SCHEMA = f"{_MENTIONS_SCHEMA}, role string, relator string, ref string"
_REGISTER_SCHEMA = "url string, sequence_number bigint, accession_number string, replaced_number string"


def agent_catalog_stream(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find or create agents for incoming transfers, reusing agents from earlier batches.

    Each batch writes to `catalog_agents`, `agent_links` and `invalid_mentions`. Returns the
    resolved agent for each name, with usage counts aggregated from the links.
    """
    archive, output = open_run(
        "agent_catalog_stream", spark, input_dir, output_dir, settings, dated=False
    )
    sequences = SequenceTracker(
        output, get_used_identifiers(archive, ["agent"]), settings
    )
    mention_key = ["record_key", "agent_position"]
    mentions_table = StreamTable(output, "mentions", _MENTIONS_SCHEMA)
    invalid_table = StreamTable(
        output, "invalid_mentions", _MENTIONS_SCHEMA, mention_key
    )
    links_table = StreamTable(output, "agent_links", _LINKS_SCHEMA, mention_key)
    new_agents_table = StreamTable(output, "catalog_agents", TABLES["catalog_agents"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_settings = batch_settings(output, batch_id, settings)
        mentions_df = mentions_table.receive(
            agents.extract_transfer_mentions(batch_df), batch_id
        )
        valid_df = mentions_df.filter(VALID_MENTION)
        catalog_df = union(archive.catalog_agents, new_agents_table.read(batch_id))
        resolver = agents.make_batch_resolver(
            catalog_df, sequences.before(batch_id), current_settings
        )
        names_df = valid_df.select(AGENT_KEY).distinct()
        resolved_df = batch_output(output, batch_id).write(
            "agents", lambda: resolver(names_df)
        )
        new_agents_df = agents.build_agent_rows(resolved_df, current_settings)
        new_links_df = agents.link_mentions(valid_df, resolved_df).drop("existing_ref")
        run_concurrently(
            spark,
            lambda: new_agents_table.write(batch_id, new_agents_df),
            lambda: links_table.write(batch_id, new_links_df),
            lambda: invalid_table.write(
                batch_id, mentions_df.filter(f"NOT {VALID_MENTION}")
            ),
            lambda: sequences.advance(
                batch_id, project(new_agents_df, identifier="uri")
            ),
        )

    transfers_df = project(
        archive.stream("transfers", settings.files_per_batch),
        "url",
        metadata="struct(metadata.record_creators, metadata.source_organization)",
    )
    run_stream(transfers_df.writeStream.foreachBatch(process_batch), output, settings)
    usage_df = summarise(
        links_table.read(),
        *AGENT_KEY,
        uri="min(ref)",
        transfers="count(DISTINCT record_key)",
        uris_used="count(DISTINCT ref)",
    )
    return usage_df.join(
        project(new_agents_table.read(), "uri", is_new="true"), "uri", "left"
    ).selectExpr(
        *AGENT_KEY,
        "if(is_new, NULL, uri) AS existing_uri",
        "uri",
        "transfers",
        "uris_used",
    )


def accession_numbering_stream(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign sequential numbers to incoming accessions, without gaps or duplicates.

    Each batch appends numbers for its own year to the `register` table; a redelivered accession
    keeps its number. Returns the register, with the input catalog's last number for that year
    as `start_after`.
    """
    archive, output = open_run(
        "accession_numbering_stream",
        spark,
        input_dir,
        output_dir,
        settings,
        dated=False,
    )
    accessions_df = archive.stream("accessions", settings.files_per_batch).filter(
        IS_READY_TO_CATALOG
    )
    pending_df = project(accessions_df, "url", replaced_number="accession_number")
    sequences = SequenceTracker(
        output, get_used_identifiers(archive, ["accession_number"]), settings
    )
    received_table = StreamTable(output, "received", pending_df.schema)
    register_table = StreamTable(output, "register", _REGISTER_SCHEMA)

    def assign_numbers(received_df: DataFrame, batch_id: int) -> DataFrame:
        current_settings = batch_settings(output, batch_id, settings)
        prefix = quoted(record_prefixes(current_settings)["accession_number"])
        already_numbered_df = register_table.read(batch_id).join(
            received_df, "url", "semi"
        )
        unnumbered_df = extend(
            received_df.join(already_numbered_df, "url", "anti"), prefix=prefix
        )
        return project(
            assign_next_numbers(
                unnumbered_df, sequences.before(batch_id), order=["url"]
            ),
            "url",
            sequence_number="number",
            accession_number=accession_number(str(current_settings.year), "number"),
            replaced_number="replaced_number",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        received_df = received_table.receive(batch_df.dropDuplicates(["url"]), batch_id)
        assigned_df = register_table.write(
            batch_id, lambda: assign_numbers(received_df, batch_id)
        )
        sequences.advance(batch_id, project(assigned_df, identifier="accession_number"))

    run_stream(pending_df.writeStream.foreachBatch(process_batch), output, settings)
    register_df = extend(
        register_table.read(), prefix="substring_index(accession_number, ':', 1) || ':'"
    )
    with_offsets_df = lookup_join(register_df, sequences.before(0), "prefix")
    return extend(with_offsets_df, start_after="coalesce(last_number, 0)").drop(
        "prefix", "last_number"
    )
