"""Reports on the archive. None of them modify the archive tables."""

from fondsmith.reports.creators import (
    agent_match_suggestions,
    approx_distinct_creators,
    creator_networks,
    frequent_creators,
)
from fondsmith.reports.description import (
    agent_name_records,
    creation_dates,
    descriptive_notes,
    rights_act_records,
    rights_statement_records,
)
from fondsmith.reports.hierarchy import (
    component_ancestry,
    inherited_rights,
    subtree_digital_coverage,
)
from fondsmith.reports.intake import (
    accession_membership_mismatches,
    accession_reconciliation,
    approx_package_size_quantiles,
    blocking_records,
    intake_volume_rollup,
    package_work_plan,
)
from fondsmith.reports.integrity import (
    accession_number_audit,
    component_drift,
    dangling_references,
    storage_reconciliation,
    surplus_digital_objects,
    vocabulary_violations,
)
from fondsmith.reports.operations import (
    failure_reason_summary,
    run_attempts,
    transfer_step_durations,
)
from fondsmith.reports.rights import (
    embargo_expiry_calendar,
    published_despite_restriction,
    rights_divergence,
    rights_in_force,
)

__all__ = [
    "accession_membership_mismatches",
    "accession_number_audit",
    "accession_reconciliation",
    "agent_match_suggestions",
    "agent_name_records",
    "approx_distinct_creators",
    "approx_package_size_quantiles",
    "blocking_records",
    "component_ancestry",
    "component_drift",
    "creation_dates",
    "creator_networks",
    "dangling_references",
    "descriptive_notes",
    "embargo_expiry_calendar",
    "failure_reason_summary",
    "frequent_creators",
    "inherited_rights",
    "intake_volume_rollup",
    "package_work_plan",
    "published_despite_restriction",
    "rights_act_records",
    "rights_divergence",
    "rights_in_force",
    "rights_statement_records",
    "run_attempts",
    "storage_reconciliation",
    "subtree_digital_coverage",
    "surplus_digital_objects",
    "transfer_step_durations",
    "vocabulary_violations",
]
