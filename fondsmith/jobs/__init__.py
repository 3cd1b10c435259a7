"""Batch jobs that apply or preview changes to the archive."""

from fondsmith.jobs.agents import (
    linked_agent_lists,
    merge_duplicate_agents,
    resolve_agents,
)
from fondsmith.jobs.cataloguing import (
    attach_digitized_packages,
    catalog_json_export,
    catalog_packages,
    describe_transfers,
    resume_interrupted_run,
    retry_failed_packages,
)
from fondsmith.jobs.drafts import (
    accession_records,
    digital_object_records,
    file_components,
    group_components,
)
from fondsmith.jobs.loading import load_package_json, validate_sources
from fondsmith.jobs.numbering import accession_numbering, allocate_component_uris
from fondsmith.jobs.pruning import prune_surplus_digital_objects
from fondsmith.jobs.repairs import backfill_public_links, repair_lost_writebacks
from fondsmith.jobs.scheduled import catalog_scheduled_runs
from fondsmith.jobs.staging import staging_cleanup, stale_staged_archives
from fondsmith.jobs.writebacks import (
    accession_writeback,
    archival_object_upsert,
    registry_writeback,
    status_notifications,
    transfer_writeback,
)

__all__ = [
    "accession_numbering",
    "accession_records",
    "accession_writeback",
    "allocate_component_uris",
    "archival_object_upsert",
    "attach_digitized_packages",
    "backfill_public_links",
    "catalog_json_export",
    "catalog_packages",
    "catalog_scheduled_runs",
    "describe_transfers",
    "digital_object_records",
    "file_components",
    "group_components",
    "linked_agent_lists",
    "load_package_json",
    "merge_duplicate_agents",
    "prune_surplus_digital_objects",
    "registry_writeback",
    "repair_lost_writebacks",
    "resolve_agents",
    "resume_interrupted_run",
    "retry_failed_packages",
    "staging_cleanup",
    "stale_staged_archives",
    "status_notifications",
    "transfer_writeback",
    "validate_sources",
]
