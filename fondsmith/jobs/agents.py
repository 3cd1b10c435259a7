"""Jobs that maintain the agent table by resolving, creating, linking and merging agents."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.functions.faults import ACCESSION_CHECKS, TRANSFER_CHECKS, passes_checks
from fondsmith.functions.names import name_match_key
from fondsmith.operators.execution import checkpoint
from fondsmith.operators.frames import lookup_join, project, summarise, union
from fondsmith.plans import agents
from fondsmith.plans.agents import AGENT_KEY, VALID_MENTION
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import Archive, InputDir
from fondsmith.sources.output import OutputDir, open_run


def resolve_agents(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find or create an agent for every mentioned name, accounting for search index lag.

    Writes new agents as additions to the agent table, so a rerun that reads them creates no
    duplicates. Also writes all mentions, with invalid ones in the `verdict=quarantined` partition.
    Returns each name's agent and how it was resolved.
    """
    archive, output = open_run("resolve_agents", spark, input_dir, output_dir, settings)
    verdict_expr = f"if({VALID_MENTION}, 'clean', 'quarantined')"
    classified = project(
        agents.extract_all_mentions(archive), "*", verdict=verdict_expr
    )
    mentions = output.write("mentions", classified, partition_by=["verdict"])
    names = summarise(
        mentions.filter("verdict = 'clean'"), *AGENT_KEY, mentions="count(*)"
    )
    resolve = partial(agents.make_archive_resolver(archive, settings), names)
    resolved = output.write("agents", resolve)
    output.write("catalog_agents_added", agents.build_agent_rows(resolved, settings))
    return resolved


def linked_agent_lists(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the ordered list of linked agents for each valid accession and transfer.

    Creators come first and the organization last; duplicates are preserved. Writes one list per
    record and returns one row per entry.
    """
    archive, output = open_run(
        "linked_agent_lists", spark, input_dir, output_dir, settings
    )
    mentions = output.write(
        "mentions",
        union(
            agents.extract_accession_mentions(
                archive.accessions.filter(passes_checks(ACCESSION_CHECKS))
            ),
            agents.extract_transfer_mentions(
                archive.transfers.filter(passes_checks(TRANSFER_CHECKS))
            ),
        ),
    )
    names = mentions.select(AGENT_KEY).distinct()
    resolve = partial(agents.make_archive_resolver(archive, settings), names)
    links = agents.link_mentions(mentions, output.write("agents", resolve))
    output.write("linked_agents", agents.collect_linked_agents(links))
    return links


def merge_duplicate_agents(
    spark: SparkSession, input_dir: InputDir, output_dir: OutputDir = None
) -> DataFrame:
    """Deduplicate agents by type and normalized title, and remap references to the duplicates.

    Matching ignores word order, case, punctuation and Unicode form, but is accent-sensitive. The
    agent with the most links survives. Writes the deduplicated agents and the updated archival
    objects, and returns each duplicate with its surviving agent.
    """
    archive, output = open_run("merge_duplicate_agents", spark, input_dir, output_dir)
    merges = output.write("agent_merges", partial(_find_merges, archive))
    deduplicated_agents = archive.whole_rows("catalog_agents").join(
        merges, "uri", "anti"
    )
    updated_objects = _remap_agent_refs(archive.whole_rows("archival_objects"), merges)
    output.write_all(
        {"catalog_agents": deduplicated_agents, "archival_objects": updated_objects}
    )
    return merges


def _find_merges(archive: Archive) -> DataFrame:
    agent_refs = project(archive.archival_objects, uri="explode(linked_agents.ref)")
    link_counts = summarise(agent_refs, "uri", links="count(*)")
    keyed_agents = project(
        archive.catalog_agents,
        "uri",
        "agent_type",
        "title",
        words=name_match_key("title"),
    )
    candidates = checkpoint(
        keyed_agents.filter("words <> ''").join(link_counts, "uri", "left").fillna(0)
    )
    survivors = summarise(
        candidates,
        "agent_type",
        "words",
        variants="count(*)",
        keeper="min(struct(-links, uri, title))",
    ).filter("variants > 1")
    return project(
        lookup_join(candidates, survivors, ["agent_type", "words"], "inner").filter(
            "uri <> keeper.uri"
        ),
        "uri",
        "agent_type",
        "title",
        "links",
        keep_uri="keeper.uri",
        keep_title="keeper.title",
    )


def _remap_agent_refs(archival_objects: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace references to merged agents with the surviving agent's URI.

    Only the refs go through the lookup join; each wide row is joined once, to its own ref map.
    """
    refs = project(
        archival_objects, "uri", ref="explode(array_distinct(linked_agents.ref))"
    )
    ref_maps = summarise(
        lookup_join(refs, project(merges, "keep_uri", ref="uri"), "ref", "inner"),
        "uri",
        _moves="map_from_entries(collect_list(struct(ref, keep_uri)))",
    )

    def remap_link(link: Column) -> Column:
        ref = link["ref"]
        return link.withField("ref", F.coalesce(F.try_element_at("_moves", ref), ref))

    return (
        archival_objects.join(ref_maps, "uri", "left")
        .withColumn("linked_agents", F.transform("linked_agents", remap_link))
        .drop("_moves")
    )
