"""Build a run's new catalogue records by joining its ledger back to the source rows.

This is the only step that shuffles wide source rows, and only those needed to create a record.
"""

from pyspark.sql import DataFrame

from fondsmith.operators.frames import (
    hint_hash_build_side,
    project,
    split_by_bloom_filter,
)
from fondsmith.plans import mappings
from fondsmith.plans.agents import filter_created_agents
from fondsmith.plans.judging import passed_stage
from fondsmith.settings import Settings
from fondsmith.sources.archive import Archive


def new_agents(resolved: DataFrame) -> DataFrame:
    return mappings.map_agents(filter_created_agents(resolved))


def new_accessions(
    archive: Archive, ledger: DataFrame, linked_agents: DataFrame, settings: Settings
) -> DataFrame:
    creating_packages = project(
        ledger.filter("creates_accession"),
        url="accession_url",
        uri="accession_uri",
        new_number="accession_number",
    )
    sources = split_by_bloom_filter(archive.accessions, "url", creating_packages)[
        0
    ].join(hint_hash_build_side(creating_packages), "url")
    return mappings.map_accessions(
        _with_agents(sources, linked_agents, "accession"), settings
    )


def new_groups(
    archive: Archive, ledger: DataFrame, linked_agents: DataFrame, settings: Settings
) -> DataFrame:
    creating_packages = project(
        ledger.filter("creates_group"), "accession_url", "transfer_url", uri="group_uri"
    )
    sources = get_group_sources(archive, creating_packages)
    return mappings.map_groups(
        _with_agents(sources, linked_agents, "accession"), settings
    )


def new_components(
    archive: Archive, ledger: DataFrame, linked_agents: DataFrame, settings: Settings
) -> DataFrame:
    creating_packages = project(
        ledger.filter("creates_component"),
        "transfer_url",
        "transfer_link",
        "aip_uuid",
        "resource",
        "group_uri",
        uri="component_uri",
    )
    sources = get_component_sources(archive, creating_packages)
    return mappings.map_components(
        _with_agents(sources, linked_agents, "transfer"), settings
    )


def new_digital_objects(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Build a digital object per request that passes the stage, even if its package has one."""
    return mappings.map_digital_objects(
        ledger.filter(passed_stage("digital_object")), settings
    )


def get_group_sources(archive: Archive, creating_packages: DataFrame) -> DataFrame:
    """Return each creating package's accession, with its rights replaced by the transfer's."""
    rights = project(archive.transfers, "rights_statements", transfer_url="url")
    candidate_rights, _ = split_by_bloom_filter(
        rights, "transfer_url", creating_packages
    )
    packages_with_rights = candidate_rights.dropDuplicates(["transfer_url"]).join(
        hint_hash_build_side(creating_packages), "transfer_url"
    )
    candidate_accessions, _ = split_by_bloom_filter(
        archive.accessions, "url", project(creating_packages, url="accession_url")
    )
    return candidate_accessions.drop("rights_statements").join(
        packages_with_rights.withColumnRenamed("accession_url", "url"), "url"
    )


def get_component_sources(archive: Archive, creating_packages: DataFrame) -> DataFrame:
    """Join each creating package to its deduplicated transfer."""
    creating_packages = creating_packages.withColumnRenamed("transfer_url", "url")
    transfers = archive.transfers.select("url", "metadata", "rights_statements")
    candidate_transfers, _ = split_by_bloom_filter(transfers, "url", creating_packages)
    return candidate_transfers.dropDuplicates(["url"]).join(
        hint_hash_build_side(creating_packages), "url"
    )


def _with_agents(
    sources: DataFrame, linked_agents: DataFrame, source_type: str
) -> DataFrame:
    agents_by_url = project(
        linked_agents.filter(f"source = '{source_type}'"),
        "linked_agents",
        url="record_key",
    )
    return sources.join(hint_hash_build_side(agents_by_url), "url")
