"""Merge a run's ledger into the archive tables.

Every merge preserves unknown columns and struct fields and is idempotent: applying the same
ledger again changes nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondsmith.functions.description import digital_instance_struct
from fondsmith.functions.rights import to_catalogue_rights
from fondsmith.functions.values import size_or_zero, is_blank, array_or_empty, quoted
from fondsmith.operators.frames import (
    extend,
    hint_hash_build_side,
    project,
    split_by_bloom_filter,
    summarise,
    union,
)
from fondsmith.plans.judging import SUCCEEDED
from fondsmith.settings import Settings

_HAS_NEW_RECORD = f"{is_blank('archivesspace_identifier')} AND _update.uri IS NOT NULL"

# Maps each registry identifier field set on an intake package to its source column in the ledger.
_INTAKE_IDENTIFIERS = {
    "aurora_accession": "accession_url",
    "archivesspace_resource": "resource",
    "archivesspace_accession": "accession_uri",
    "archivesspace_group": "group_uri",
    "archivesspace_archival_object": "component_uri",
}

# Digital objects are numbered in processing order, so sorting by number restores the list order.
# Lists can be arbitrarily long, so collect only the numbers and rebuild the URIs after aggregating.
_NEW_OBJECT_AGGREGATES = {
    "prefix": "max(trim(TRAILING '0123456789' FROM digital_object_uri))",
    "numbers": "sort_array(collect_list(bigint(substring_index(digital_object_uri, '/', -1))))",
}


def merge_accessions(
    accessions: DataFrame, ledger: DataFrame, settings: Settings
) -> DataFrame:
    """Set each accession's new URI, number and group, and mark it started if its record is new."""
    creating_requests = ledger.filter("creates_accession OR creates_group")
    updates = summarise(
        creating_requests.withColumnRenamed("accession_url", "url"),
        "url",
        uri="max(accession_uri) FILTER (WHERE creates_accession)",
        number="max(accession_number)",
        group="max(group_uri) FILTER (WHERE creates_group)",
    )
    return extend(
        _nullify_open_end_dates(
            _join_updates(accessions, updates, "url"), _HAS_NEW_RECORD
        ),
        archivesspace_identifier=fill_blank("archivesspace_identifier", "_update.uri"),
        archivesspace_group_identifier=fill_blank(
            "archivesspace_group_identifier", "_update.group"
        ),
        accession_number=f"if({_HAS_NEW_RECORD}, _update.number, accession_number)",
        process_status=f"if({_HAS_NEW_RECORD}, {settings.started_status}, process_status)",
    ).drop("_update")


def merge_transfers(
    transfers: DataFrame, ledger: DataFrame, settings: Settings
) -> DataFrame:
    """Set new component URIs on transfers, and mark those with successful packages as complete.

    `open` end dates are set to null if the transfer's rights were copied to a new record: either
    its component, or the group if the package that created the group succeeded.
    """
    intake_requests = ledger.filter(
        f"from_intake AND (creates_component OR {SUCCEEDED})"
    )
    updates = summarise(
        intake_requests.withColumnRenamed("transfer_url", "url"),
        "url",
        uri="max(component_uri) FILTER (WHERE creates_component)",
        parent=f"max(group_uri) FILTER (WHERE {SUCCEEDED})",
        made_group=f"bool_or(creates_group AND {SUCCEEDED})",
    )
    rights_copied = f"{_HAS_NEW_RECORD} OR _update.made_group"
    return extend(
        _nullify_open_end_dates(
            _join_updates(transfers, updates, "url"), rights_copied
        ),
        archivesspace_identifier=fill_blank("archivesspace_identifier", "_update.uri"),
        archivesspace_parent_identifier="coalesce(_update.parent, archivesspace_parent_identifier)",
        process_status=f"if(_update.parent IS NULL, process_status, {settings.complete_status})",
    ).drop("_update")


def merge_packages(packages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Set catalogue identifiers on successful packages and append their digital objects."""
    updates = summarise(
        ledger.filter(SUCCEEDED),
        "identifier",
        from_intake="bool_or(from_intake)",
        **{name: f"max({column})" for name, column in _INTAKE_IDENTIFIERS.items()},
        **_NEW_OBJECT_AGGREGATES,
    )
    joined = _join_updates(packages, _with_uris(updates), "identifier")
    return joined.withColumn("identifiers", _merge_identifiers()).drop("_update")


def merge_archival_objects(
    objects: DataFrame, ledger: DataFrame, packages: DataFrame
) -> DataFrame:
    """Append successful packages' instances, and fill empty rights from the first package with rights."""
    attached = ledger.filter(SUCCEEDED).withColumnRenamed("object_uri", "uri")
    instances = project(
        _with_uris(summarise(attached, "uri", **_NEW_OBJECT_AGGREGATES)),
        "uri",
        instances=f"transform(digital_objects, new -> {digital_instance_struct('new')})",
    )
    rights_sources = ledger.filter("gave_rights").select("identifier", "object_uri")
    candidate_packages, _ = split_by_bloom_filter(
        packages, "identifier", rights_sources
    )
    rights = project(
        candidate_packages.join(hint_hash_build_side(rights_sources), "identifier"),
        uri="object_uri",
        rights_statements=to_catalogue_rights("rights_statements"),
    )
    target_schema = objects.select("uri", "instances", "rights_statements").schema
    updates = instances.join(rights, "uri", "left").to(target_schema)
    first_new_ref = "get(_update.instances, 0).digital_object.ref"
    attached = f"exists(instances, held -> held.digital_object.ref <=> {first_new_ref})"
    return extend(
        _join_updates(objects, updates, "uri"),
        instances=f"""if(
            _update.instances IS NULL OR {attached},
            instances,
            concat(instances, _update.instances))""",
        rights_statements=f"""if(
            {size_or_zero("rights_statements")} = 0,
            coalesce(_update.rights_statements, rights_statements),
            rights_statements)""",
    ).drop("_update")


def build_archival_object_rows(records: DataFrame, settings: Settings) -> DataFrame:
    """Add the columns that the catalogue populates on insert to new groups or components."""
    return extend(
        records,
        display_string="title",
        create_time=quoted(settings.moment),
        suppressed="false",
        lock_version="0L",
    )


def build_accession_rows(records: DataFrame, settings: Settings) -> DataFrame:
    identifier = "concat(id_0, '-', id_1)"
    return extend(records, identifier=identifier, create_time=quoted(settings.moment))


def build_digital_object_rows(records: DataFrame, settings: Settings) -> DataFrame:
    return extend(records, create_time=quoted(settings.moment))


def insert(target: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append `new_rows` to `target`, dropping or null-filling columns to match its schema."""
    return union(target, new_rows.to(target.schema))


def fill_blank(column: str, value: str) -> str:
    """Return a SQL expression that replaces a blank `column` with `value`, unless `value` is null."""
    return f"if({is_blank(column)}, coalesce({value}, {column}), {column})"


def _with_uris(updates: DataFrame) -> DataFrame:
    uris = "transform(numbers, number -> prefix || number)"
    return extend(updates, digital_objects=uris).drop(*_NEW_OBJECT_AGGREGATES)


def _join_updates(target: DataFrame, updates: DataFrame, join_key: str) -> DataFrame:
    """Left join `updates` as a nullable `_update` struct. Both sides must be unique on the join key."""
    update_structs = project(
        updates, join_key, _update=f"struct(* EXCEPT ({join_key}))"
    )
    return target.join(hint_hash_build_side(update_structs), join_key, "left")


def _merge_identifiers() -> Column:
    existing_uris = array_or_empty("identifiers.archivesspace_digital_objects")
    field_exprs = {
        name: f"if(_update.from_intake, _update.{name}, identifiers.{name})"
        for name in _INTAKE_IDENTIFIERS
    }
    field_exprs["archivesspace_digital_objects"] = (
        f"concat({existing_uris}, array_except(_update.digital_objects, {existing_uris}))"
    )
    original = updated = F.col("identifiers")
    for name, expr in field_exprs.items():
        updated = updated.withField(name, F.expr(expr))
    return F.when(F.isnull("_update"), original).otherwise(updated)


def _nullify_open_end_dates(df: DataFrame, condition: str) -> DataFrame:
    """Replace `open` end dates with null in rows matching `condition`, as in catalogue records."""

    def normalise_act(act: Column) -> Column:
        end_date = act["end_date"]
        return act.withField("end_date", F.when(end_date != "open", end_date))

    def normalise_statement(statement: Column) -> Column:
        end_date = statement["end_date"]
        normalised = statement.withField(
            "end_date", F.when(F.lower(end_date) != "open", end_date)
        )
        return normalised.withField(
            "rights_granted", F.transform(statement["rights_granted"], normalise_act)
        )

    rights = F.col("rights_statements")
    normalised_rights = F.when(
        F.expr(condition), F.transform(rights, normalise_statement)
    ).otherwise(rights)
    return df.withColumn("rights_statements", normalised_rights)
