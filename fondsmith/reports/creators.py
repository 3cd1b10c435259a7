"""Authority control reports: creator frequency, co-occurrence networks and fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.functions.names import TRANSFER_MENTIONS, is_valid_creator
from fondsmith.functions.times import parse_epoch_micros, utc_date
from fondsmith.operators.components import connected_components
from fondsmith.operators.execution import checkpoint
from fondsmith.operators.frames import extend, lookup_join, project, summarise, union
from fondsmith.operators.similarity import within_two_edits
from fondsmith.plans.agents import (
    AGENT_KEY,
    VALID_MENTION,
    extract_all_mentions,
    get_distinct_agent_names,
)
from fondsmith.sources.archive import Archive, InputDir
from fondsmith.sources.output import OutputDir, open_run

# 2**14 HyperLogLog registers keep the standard error of a distinct count below one percent.
_SKETCH_PRECISION = 14


def frequent_creators(
    spark: SparkSession, input_dir: InputDir, one_in: int = 500
) -> DataFrame:
    """Find agents that account for at least `1 / one_in` of all mentions. Counts are exact."""
    mentions = extract_all_mentions(Archive(spark, input_dir)).filter(VALID_MENTION)
    counts = checkpoint(summarise(mentions, *AGENT_KEY, mentions="count(*)"))
    with_total = counts.withColumn(
        "total_mentions", counts.select(F.sum("mentions")).scalar()
    )
    return with_total.filter(f"mentions * {one_in} >= total_mentions")


def approx_distinct_creators(
    spark: SparkSession, input_dir: InputDir, output_dir: OutputDir = None
) -> DataFrame:
    """Estimate the number of distinct agents mentioned in transfers, per month and overall.

    Writes one HLL sketch per month to `monthly_creators`; `combine_months` merges any subset.
    """
    archive, output = open_run("approx_distinct_creators", spark, input_dir, output_dir)
    created_date = utc_date(f"timestamp_micros({parse_epoch_micros('created_time')})")
    transfers = project(
        archive.transfers,
        "url",
        period=f"coalesce(substring_index(string({created_date}), '-', 2), 'unknown')",
        mentions=TRANSFER_MENTIONS,
    ).distinct()
    sketches = summarise(
        transfers.selectExpr("period", "inline(mentions)").filter(
            is_valid_creator("type", "name")
        ),
        "period",
        mentions="count(*)",
        sketch=f"hll_sketch_agg(concat(type, ':', name), {_SKETCH_PRECISION})",
    )
    monthly_sketches = output.write("monthly_creators", sketches)
    return union(
        project(
            monthly_sketches, "period", "mentions", agents="hll_sketch_estimate(sketch)"
        ),
        extend(combine_months(monthly_sketches), period="'all'"),
    )


def combine_months(monthly_sketches: DataFrame) -> DataFrame:
    """Aggregate `monthly_creators` rows into total `mentions` and estimated distinct `agents`."""
    return summarise(
        monthly_sketches,
        mentions="coalesce(sum(mentions), 0)",
        agents="coalesce(hll_sketch_estimate(hll_union_agg(sketch)), 0)",
    )


def creator_networks(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Group creators into networks: the connected components of their co-occurrence graph.

    Each network is identified by its smallest `type:name` label.
    """
    archive = Archive(spark, input_dir)

    def extract_creator_labels(df: DataFrame, column: str) -> DataFrame:
        valid_creators = f"filter({column}, creator -> {is_valid_creator('creator.type', 'creator.name')})"
        labels = f"transform({valid_creators}, creator -> concat(creator.type, ':', creator.name))"
        return project(df, "url", creators=f"sort_array(array_distinct({labels}))")

    records = union(
        extract_creator_labels(archive.accessions, "creators"),
        extract_creator_labels(
            archive.transfers, "metadata.record_creators"
        ).distinct(),
    )
    # Link each creator to the record's smallest label to connect them without generating all pairs.
    with_min_creator = project(records, "creators", b="get(creators, 0)")
    record_edges = project(with_min_creator, "b", a="explode(creators)")
    edges = checkpoint(summarise(record_edges, "a", "b", records="count(*)"))
    nodes = summarise(
        edges.withColumnRenamed("a", "node"), "node", records="sum(records)"
    )
    components = connected_components(edges)
    members = extend(
        nodes.join(components, "node", "left"), component="coalesce(component, node)"
    )
    return project(
        lookup_join(
            members, summarise(components, "component", others="count(*)"), "component"
        ),
        agent_type="substring_index(node, ':', 1)",
        name="substring(node, instr(node, ':') + 1)",
        records="records",
        network="component",
        network_size="coalesce(others, 0) + 1",
    )


def agent_match_suggestions(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Suggest fuzzy matches for names that have no exact match among the catalogue's agents.

    Finds every agent of the same type whose title is within an edit distance of two, ignoring case.
    """
    archive = Archive(spark, input_dir)
    agents = project(
        archive.catalog_agents, "uri", "title", kind="agent_type", text="lower(title)"
    )
    known_names = project(archive.catalog_agents, "agent_type", name="title").distinct()
    unmatched_names = get_distinct_agent_names(archive).join(
        known_names, AGENT_KEY, "anti"
    )
    probes = checkpoint(
        project(unmatched_names, "name", kind="agent_type", text="lower(name)")
    )
    similar_pairs = within_two_edits(probes, agents)
    candidates = lookup_join(
        similar_pairs,
        probes.withColumnRenamed("text", "probe"),
        ["kind", "probe"],
        "inner",
    )
    matches = lookup_join(
        agents.withColumnRenamed("text", "entry"),
        candidates,
        ["kind", "entry"],
        "inner",
    )
    return matches.selectExpr("kind AS agent_type", "name", "uri", "title", "distance")
