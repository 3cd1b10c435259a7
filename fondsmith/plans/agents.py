"""Resolve the names mentioned in source records to catalogue agents."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from fondsmith.functions.names import (
    ACCESSION_MENTIONS,
    TRANSFER_MENTIONS,
    is_valid_creator,
)
from fondsmith.functions.times import timestamp_literal
from fondsmith.functions.values import map_value
from fondsmith.operators.execution import checkpoint
from fondsmith.operators.frames import (
    extend,
    lookup_join,
    hint_hash_build_side,
    project,
    split_by_bloom_filter,
    summarise,
    union,
)
from fondsmith.plans.sequences import (
    AGENT_PREFIXES,
    get_used_identifiers,
    get_last_numbers,
    assign_next_numbers,
)
from fondsmith.settings import Settings
from fondsmith.sources.archive import Archive

AGENT_KEY = ["agent_type", "name"]
VALID_MENTION = is_valid_creator(*AGENT_KEY)

# Takes distinct names and returns the same columns as `resolve_names`.
Resolver = Callable[[DataFrame], DataFrame]


def extract_accession_mentions(accessions: DataFrame) -> DataFrame:
    """Extract agent mentions from accessions, including invalid mentions.

    Returns:
        One row per mention, with `source`, `record_key`, `agent_position`, `agent_type` and `name`.
    """
    return _explode_mentions(
        project(accessions, "url", mentions=ACCESSION_MENTIONS), "accession"
    )


def extract_transfer_mentions(
    transfers: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Extract agent mentions from deduplicated transfers, optionally limited to URLs in `only`.

    The output schema matches `extract_accession_mentions`.
    """
    mention_arrays = project(transfers, "url", mentions=TRANSFER_MENTIONS)
    deduplicated = (
        mention_arrays.distinct()
        if only is None
        else mention_arrays.dropDuplicates(["url"]).join(only, "url")
    )
    return _explode_mentions(deduplicated, "transfer")


def extract_all_mentions(archive: Archive) -> DataFrame:
    return union(
        extract_accession_mentions(archive.accessions),
        extract_transfer_mentions(archive.transfers),
    )


def get_distinct_agent_names(archive: Archive) -> DataFrame:
    """Return the distinct valid (`agent_type`, `name`) pairs.

    Mentions are not counted, so the source rows do not need to be deduplicated first.
    """
    mentions = union(
        archive.accessions.selectExpr(f"inline({ACCESSION_MENTIONS})"),
        archive.transfers.selectExpr(f"inline({TRANSFER_MENTIONS})"),
    )
    return (
        project(mentions, agent_type="type", name="name")
        .filter(VALID_MENTION)
        .distinct()
    )


def extract_new_record_mentions(archive: Archive, ledger: DataFrame) -> DataFrame:
    """Extract mentions from the accessions and transfers for which a run creates records."""
    accession_urls = project(
        ledger.filter("creates_accession OR creates_group"), url="accession_url"
    )
    transfer_urls = project(ledger.filter("creates_component"), url="transfer_url")
    candidate_accessions, _ = split_by_bloom_filter(
        archive.accessions, "url", accession_urls
    )
    candidate_transfers, _ = split_by_bloom_filter(
        archive.transfers, "url", transfer_urls
    )
    return union(
        extract_accession_mentions(
            candidate_accessions.join(
                hint_hash_build_side(accession_urls.distinct()), "url"
            )
        ),
        extract_transfer_mentions(
            candidate_transfers, only=hint_hash_build_side(transfer_urls)
        ),
    )


def resolve_names(
    names: DataFrame, catalogue: DataFrame, settings: Settings, last_numbers: DataFrame
) -> DataFrame:
    """Match each distinct (`agent_type`, `name`) to an existing agent, or allocate a new URI.

    Indexed agents take precedence, followed by agents modified too recently to appear in the
    index. Ties are broken by the smallest URI.

    Args:
        last_numbers: The last number used in each sequence.

    Returns:
        The columns of `names`, plus `found_by` (`index`, `recent` or `created`), `existing_uri`
        and `uri`.
    """
    index_cutoff = settings.as_of - timedelta(seconds=settings.index_delay_seconds)
    eligible_agents = catalogue.filter(
        f"is_indexed OR modified >= {timestamp_literal(index_cutoff)}"
    )
    best_matches = summarise(
        eligible_agents.withColumnRenamed("title", "name"),
        *AGENT_KEY,
        found_by="if(bool_or(is_indexed), 'index', 'recent')",
        existing_uri="coalesce(min(if(is_indexed, uri, NULL)), min(uri))",
    )
    joined = checkpoint(
        names.join(best_matches, AGENT_KEY, "left").fillna("created", "found_by")
    )
    unmatched = extend(
        filter_created_agents(joined), prefix=map_value("agent_type", AGENT_PREFIXES)
    )
    return union(
        extend(joined.filter("existing_uri IS NOT NULL"), uri="existing_uri"),
        project(
            assign_next_numbers(unmatched, last_numbers, ["name"]),
            *joined.columns,
            uri="prefix || number",
        ),
    )


def make_archive_resolver(archive: Archive, settings: Settings) -> Resolver:
    """Create a resolver that matches any number of names against the archive's agent table."""
    last_numbers = get_last_numbers(get_used_identifiers(archive, ["agent"]), settings)
    return lambda names: resolve_names(
        names, archive.catalog_agents, settings, last_numbers
    )


def make_batch_resolver(
    catalogue: DataFrame, last_numbers: DataFrame, settings: Settings
) -> Resolver:
    """Create a resolver for small batches of names.

    The names filter the agent table during the scan, so the full table is never shuffled.
    """

    def resolve(names: DataFrame) -> DataFrame:
        titles = project(names, "agent_type", title="name")
        candidates = lookup_join(catalogue, titles, ["agent_type", "title"], "semi")
        return resolve_names(names, candidates, settings, last_numbers)

    return resolve


def filter_created_agents(resolved: DataFrame) -> DataFrame:
    return resolved.filter("found_by = 'created'")


def build_agent_rows(resolved: DataFrame, settings: Settings) -> DataFrame:
    """Build agent table rows for newly created agents.

    Each row uses the mentioned name as its title and is marked as indexed so later runs find it.
    """
    return project(
        filter_created_agents(resolved),
        "uri",
        "agent_type",
        title="name",
        modified=timestamp_literal(settings.as_of),
        is_indexed="true",
    )


def link_mentions(mentions: DataFrame, resolved: DataFrame) -> DataFrame:
    """Join mentions to resolved agents, adding `role`, `relator`, `existing_ref` and `ref`."""
    return project(
        lookup_join(
            mentions, resolved.select(*AGENT_KEY, "existing_uri", "uri"), AGENT_KEY
        ),
        *mentions.columns,
        role="'creator'",
        relator="string(NULL)",
        existing_ref="existing_uri",
        ref="uri",
    )


def collect_linked_agents(links: DataFrame) -> DataFrame:
    """Collect links into one ordered `linked_agents` array per record.

    The array size is bounded by the record's original mention list.
    """
    entries = "collect_list(struct(agent_position, struct(role, relator, ref) AS link))"
    return summarise(
        links, "source", "record_key", linked_agents=f"sort_array({entries}).link"
    )


def _explode_mentions(mention_arrays: DataFrame, source: str) -> DataFrame:
    return project(
        mention_arrays.selectExpr(
            "url", "posexplode(mentions) AS (agent_position, mention)"
        ),
        source=f"'{source}'",
        record_key="url",
        agent_position="agent_position",
        agent_type="mention.type",
        name="mention.name",
    )
