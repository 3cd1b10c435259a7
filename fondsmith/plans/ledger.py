"""Build the ledger: one row per request, with its outcome and every URI it creates or reuses.

Packages are ordered by creation time. The first package to pass a stage whose record is missing
creates that record and later packages reuse it, as if they had been processed sequentially.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from fondsmith.functions.identifiers import accession_number
from fondsmith.functions.values import array_expr, is_in, quoted, struct_expr, map_value
from fondsmith.operators.execution import checkpoint, run_concurrently
from fondsmith.operators.frames import extend, lookup_join, project, summarise, union
from fondsmith.operators.ordered import with_running_aggregates, sum_preceding
from fondsmith.plans.judging import (
    PROCESSING_ORDER_HASH,
    SUCCEEDED,
    judge_packages,
    passed_stage,
    route_packages,
)
from fondsmith.plans.sequences import (
    get_used_identifiers,
    get_last_numbers,
    assign_next_numbers,
    record_prefixes,
)
from fondsmith.settings import Settings
from fondsmith.sources.archive import Archive

# Maps each kind of record shared between packages to the key column of its intake source row.
SHARED_RECORDS = {
    "accession": "accession_url",
    "group": "accession_url",
    "component": "transfer_url",
}
ALL_RECORDS = (*SHARED_RECORDS, "digital_object")

# Identifiers allocated by a run: a URI for each record, plus a number for each accession.
_SHARED_IDENTIFIERS = (*SHARED_RECORDS, "accession_number")
ALL_IDENTIFIERS = (*_SHARED_IDENTIFIERS, "digital_object")

_CAN_SUPPLY_RIGHTS = "(offers_rights AND NOT object_has_rights)"


def catalogue_ledger(
    archive: Archive, settings: Settings, requests: DataFrame | None = None
) -> DataFrame:
    """Build the ledger for a full run against the current state of the archive."""
    last = get_last_numbers(get_used_identifiers(archive, ALL_IDENTIFIERS), settings)
    return complete_ledger(judge_packages(archive, settings, requests), last, settings)


def description_ledger(
    archive: Archive,
    settings: Settings,
    judge: Callable[[Archive, Settings], DataFrame] = route_packages,
) -> DataFrame:
    """Build a ledger for intake packages, stopping before the `digital_object` stage.

    The URIs and numbers match those that a full run would allocate.
    """
    judged = _with_row_ids(judge(archive, settings).filter("from_intake"))
    last = get_last_numbers(
        get_used_identifiers(archive, _SHARED_IDENTIFIERS), settings
    )
    allocations = _allocate_by_row_id(judged, last, settings, _SHARED_IDENTIFIERS)
    return _with_shared_records(judged, allocations).drop("row_id")


def complete_ledger(
    judged: DataFrame, last: DataFrame, settings: Settings
) -> DataFrame:
    """Assign URIs to validated packages, continuing each sequence from its number in `last`.

    Adds `<kind>_uri` for each stage passed, `creates_<kind>` for the shared records and the new
    `accession_number`. Successful requests also get `instance_position` and `gave_rights`.
    """
    judged = _with_row_ids(judged)
    allocations, preceding_counts = run_concurrently(
        judged.sparkSession,
        lambda: _allocate_by_row_id(judged, last, settings, ALL_IDENTIFIERS),
        lambda: _count_preceding_attachments(judged),
    )
    digital_objects = project(
        allocations.filter("kind = 'digital_object'"),
        "row_id",
        digital_object_uri="issued",
    )
    ledger = (
        _with_shared_records(judged, allocations)
        .join(digital_objects, "row_id", "left")
        .join(preceding_counts, "row_id", "left")
    )
    return extend(
        ledger,
        object_uri="if(from_intake, component_uri, object_uri)",
        instance_position=f"if({SUCCEEDED}, instances_held + coalesce(ahead, 0), NULL)",
        gave_rights=f"{SUCCEEDED} AND {_CAN_SUPPLY_RIGHTS} AND coalesce(givers_ahead, 0) = 0",
    ).drop("turn", "row_id", "instances_held", "offers_rights", "ahead", "givers_ahead")


def is_creation_candidate(kind: str) -> str:
    """Return a SQL predicate for packages that would create the shared record if run first."""
    return f"(from_intake AND given_{kind} IS NULL AND {passed_stage(kind)})"


def select_creating_packages(judged: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Select `columns` from the package that creates each missing record of the given kind."""
    source_key = SHARED_RECORDS[kind]
    first_candidate = f"min_by(struct({', '.join(columns)}), turn)"
    return summarise(
        judged.filter(is_creation_candidate(kind)), source_key, maker=first_candidate
    ).select(source_key, "maker.*")


def allocate_identifiers(
    judged: DataFrame, last: DataFrame, settings: Settings, kinds: Collection[str]
) -> DataFrame:
    """Allocate new identifiers for all sequences in a single pass.

    Returns:
        One row per identifier, with its `kind`, its `source`, the creating package's `turn` and
        the `issued` value.
    """
    record_kinds = {
        kind: kind.removesuffix("_number")
        for kind in kinds
        if kind in _SHARED_IDENTIFIERS
    }
    source_exprs = {
        kind: f"if({is_creation_candidate(record_kind)}, {SHARED_RECORDS[record_kind]}, NULL)"
        for kind, record_kind in record_kinds.items()
    }
    entries = array_expr(
        *(
            struct_expr(kind=quoted(kind), source=url)
            for kind, url in source_exprs.items()
        )
    )
    candidates = judged.selectExpr("turn", f"inline({entries})").filter(
        "source IS NOT NULL"
    )
    to_allocate = summarise(candidates, "kind", "source", turn="min(turn)")
    if "digital_object" in kinds:
        creating_packages = judged.filter(passed_stage("digital_object"))
        to_allocate = union(
            to_allocate,
            project(creating_packages, "turn", kind="'digital_object'", source="NULL"),
        )
    prefixed = project(
        to_allocate, "*", prefix=map_value("kind", record_prefixes(settings))
    )
    return project(
        assign_next_numbers(prefixed, last, order=["turn", "kind = 'component'"]),
        "kind",
        "source",
        "turn",
        issued=f"""if(
            kind = 'accession_number',
            {accession_number(str(settings.year), "number")},
            concat(prefix, number))""",
    )


def get_issued_identifiers(ledger: DataFrame) -> DataFrame:
    """Return the URIs and accession numbers allocated in a ledger as one `identifier` column."""
    shared_uris = (f"if(creates_{kind}, {kind}_uri, NULL)" for kind in SHARED_RECORDS)
    identifiers = array_expr(*shared_uris, "accession_number", "digital_object_uri")
    return project(ledger, identifier=f"explode({identifiers})")


def get_created_records(ledger: DataFrame) -> DataFrame:
    """Return the intake `source`, `kind` and `uri` of each shared record created in a ledger."""
    record_structs = (
        struct_expr(
            source=source_key,
            kind=quoted(kind),
            uri=f"if(creates_{kind}, {kind}_uri, NULL)",
        )
        for kind, source_key in SHARED_RECORDS.items()
    )
    return ledger.selectExpr(f"inline({array_expr(*record_structs)})").filter(
        "uri IS NOT NULL"
    )


def get_object_attachments(ledger: DataFrame) -> DataFrame:
    """Return the updated instance count and rights flag per `object_uri` with new attachments."""
    return summarise(
        ledger.filter(SUCCEEDED),
        "object_uri",
        instances="max(instance_position) + 1",
        has_rights="bool_or(object_has_rights OR gave_rights)",
    )


def apply_earlier_requests(
    judged: DataFrame, created_records: DataFrame, attachments: DataFrame
) -> DataFrame:
    """Update validated packages with the records and attachments from earlier requests.

    Validation results are unchanged. Records, instances and rights added by earlier requests are
    treated as existing, so none is added twice. Both tables are filtered during the scan.

    Args:
        created_records: Output of `get_created_records` for the earlier requests.
        attachments: Output of `get_object_attachments` for the earlier requests.
    """
    source_urls = project(
        judged, source="explode(array(accession_url, transfer_url))"
    ).distinct()
    created_records = checkpoint(
        lookup_join(created_records, source_urls, "source", "semi")
    )
    updated = judged
    for kind, source_key in SHARED_RECORDS.items():
        created_uris = project(
            created_records.filter(f"kind = '{kind}'"),
            **{source_key: "source"},
            made="uri",
        )
        updated = extend(
            lookup_join(
                updated, created_uris, source_key, spread_by=PROCESSING_ORDER_HASH
            ),
            **{f"given_{kind}": f"coalesce(given_{kind}, made)"},
        ).drop("made")
    object_uris = union(
        judged.select("object_uri"), project(created_records, object_uri="uri")
    ).distinct()
    object_state = summarise(
        lookup_join(attachments, object_uris, "object_uri", "semi"),
        "object_uri",
        held_since="max(instances)",
        rights_since="bool_or(has_rights)",
    )
    updated = extend(updated, object_uri="if(from_intake, given_component, object_uri)")
    return extend(
        lookup_join(
            updated, object_state, "object_uri", spread_by=PROCESSING_ORDER_HASH
        ),
        instances_held="coalesce(held_since, instances_held)",
        object_has_rights="object_has_rights OR coalesce(rights_since, false)",
    ).select(judged.columns)


def _with_row_ids(judged: DataFrame) -> DataFrame:
    """Add a stable surrogate key, `row_id`, which is much more compact than `turn`.

    Allocations are computed separately by `row_id`, so each full row is shuffled only once.
    """
    return checkpoint(extend(judged, row_id="monotonically_increasing_id()"))


def _allocate_by_row_id(
    judged: DataFrame, last: DataFrame, settings: Settings, kinds: Collection[str]
) -> DataFrame:
    """Run `allocate_identifiers`, returning the creating package's `row_id` instead of `turn`."""
    allocations = allocate_identifiers(
        extend(judged, turn="struct(turn.*, row_id)"), last, settings, kinds
    )
    return checkpoint(allocations.select("kind", "source", "turn.row_id", "issued"))


def _with_shared_records(judged: DataFrame, allocations: DataFrame) -> DataFrame:
    """Add each package's shared record identifiers and flag the records that it creates."""

    def join_allocations(df: DataFrame, source_key: str, *kinds: str) -> DataFrame:
        kind_allocations = allocations.filter(is_in("kind", kinds)).withColumnRenamed(
            "source", source_key
        )
        aggregates = {
            f"new_{kind}": f"max(struct(issued, row_id)) FILTER (WHERE kind = '{kind}')"
            for kind in kinds
        }
        per_source = summarise(kind_allocations, source_key, **aggregates)
        return lookup_join(df, per_source, source_key, spread_by="row_id").drop(
            source_key
        )

    links = judged.select("row_id", "accession_url", "transfer_url").dropna(
        subset="transfer_url"
    )
    links = join_allocations(links, "transfer_url", "component")
    links = join_allocations(
        links, "accession_url", "accession", "accession_number", "group"
    )
    ledger = judged.join(links, "row_id", "left")
    columns = {"accession_number": "new_accession_number.issued"}
    for kind in SHARED_RECORDS:
        uri = f"coalesce(given_{kind}, new_{kind}.issued)"
        columns[f"{kind}_uri"] = f"if({passed_stage(kind)}, {uri}, NULL)"
        columns[f"creates_{kind}"] = f"new_{kind}.row_id <=> row_id"
    return project(ledger, *judged.columns, **columns)


def _count_preceding_attachments(judged: DataFrame) -> DataFrame:
    """Count preceding successful requests on the same object, and those that can supply rights.

    Most objects have only one package. These have no preceding rows and are excluded.
    """
    attachments = project(
        judged.filter(SUCCEEDED),
        "turn",
        "row_id",
        target="coalesce(object_uri, 'for ' || transfer_url)",
        could_give=_CAN_SUPPLY_RIGHTS,
    )
    multi_package_targets = summarise(
        attachments, "target", packages="count(*)"
    ).filter("packages > 1")
    return with_running_aggregates(
        lookup_join(attachments, multi_package_targets, "target", "semi"),
        ["target"],
        ["turn"],
        ahead=sum_preceding(),
        givers_ahead=sum_preceding("int(could_give)"),
    ).drop("turn", "target", "could_give")
