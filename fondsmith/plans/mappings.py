"""Map source rows to nested catalogue records. All mappings are projections with no shuffle.

Each mapping expects valid rows that include the values assigned by the run, such as `uri`.
Unpopulated fields are null, and unpopulated arrays are empty. Columns listed in `keep` are passed
through alongside the record's fields.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fondsmith.functions import description as parts
from fondsmith.functions.names import AGENT_MODELS, name_struct
from fondsmith.functions.rights import to_catalogue_rights
from fondsmith.functions.values import array_expr, quoted, map_value
from fondsmith.operators.frames import project
from fondsmith.plans.judging import IS_PUBLIC
from fondsmith.settings import Settings
from fondsmith.sources import schemas
from fondsmith.sources.archive import INTAKE_SOURCE, STORAGE_SOURCE


def map_accessions(
    rows: DataFrame, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Map accessions with `uri`, `linked_agents` and `new_number` to accession records."""
    return _project_to_schema(
        rows,
        schemas.ACCESSION_RECORD,
        keep,
        **_accession_description_fields(settings),
        notes=array_expr(),
        id_0="substring_index(new_number, ':', 1)",
        id_1="substring_index(new_number, ':', -1)",
        accession_date="accession_date",
        acquisition_type="acquisition_type",
        content_description="description",
        access_restrictions_note="access_restrictions",
        use_restrictions_note="use_restrictions",
        related_resources=array_expr(parts.ref_struct("resource")),
    )


def map_groups(
    rows: DataFrame, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Map accessions with `uri`, `linked_agents` and a transfer's rights to grouping components."""
    return _project_to_schema(
        rows,
        schemas.COMPONENT_RECORD,
        keep,
        **_accession_description_fields(settings),
        notes=parts.GROUP_NOTES,
        level="'recordgrp'",
        language="language",
        resource=parts.ref_struct("resource"),
    )


def map_components(
    rows: DataFrame, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Map transfers to file components.

    The input must include `uri`, `linked_agents`, `group_uri` and `resource`, plus the `aip_uuid`
    and `transfer_link` of the package that creates the component.
    """
    return _project_to_schema(
        rows,
        schemas.COMPONENT_RECORD,
        keep,
        **_common_description_fields(settings),
        title="metadata.title",
        external_ids=array_expr(
            parts.external_id("aip_uuid", STORAGE_SOURCE),
            parts.external_id("transfer_link", INTAKE_SOURCE),
        ),
        dates=parts.TRANSFER_DATES,
        extents=parts.build_extents(*parts.split_payload("metadata.payload_oxum")),
        lang_materials=parts.language_materials("metadata.language"),
        notes=parts.COMPONENT_NOTES,
        level="'file'",
        language=parts.main_language("metadata.language"),
        resource=parts.ref_struct("resource"),
        parent=f"if(group_uri IS NULL, NULL, {parts.ref_struct('group_uri')})",
    )


def map_digital_objects(rows: DataFrame, settings: Settings) -> DataFrame:
    """Map validated packages with `digital_object_uri` to digital object records.

    Only digitized packages are published and linked to the public viewer.
    """
    aip_versions = array_expr(parts.file_version_struct("aip_uri", "aip"))
    public_versions = parts.build_public_versions(
        "object_uri", settings.manifest_url, settings.download_url
    )
    return _project_to_schema(
        rows,
        schemas.DIGITAL_OBJECT_RECORD,
        uri="digital_object_uri",
        jsonmodel_type="'digital_object'",
        digital_object_id="identifier",
        title="object_title",
        publish=IS_PUBLIC,
        repository=parts.ref_struct(quoted(settings.repository)),
        file_versions=f"if({IS_PUBLIC}, concat({aip_versions}, {public_versions}), {aip_versions})",
    )


def map_agents(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map names (`agent_type`, `name`, `uri`) to agent records."""
    return _project_to_schema(
        rows,
        schemas.AGENT_RECORD,
        keep,
        uri="uri",
        names=array_expr(name_struct("agent_type", "name")),
        agent_type=map_value("agent_type", AGENT_MODELS),
        title="name",
    )


def _common_description_fields(settings: Settings) -> dict[str, str]:
    """Return the field expressions shared by accession records, groups and components."""
    return {
        "uri": "uri",
        "publish": "false",
        "repository": parts.ref_struct(quoted(settings.repository)),
        "linked_agents": "linked_agents",
        "rights_statements": to_catalogue_rights("rights_statements"),
        "instances": array_expr(),
    }


def _accession_description_fields(settings: Settings) -> dict[str, str]:
    """Return the field expressions shared by an accession record and its group."""
    return _common_description_fields(settings) | {
        "title": "title",
        "external_ids": array_expr(parts.external_id("url", INTAKE_SOURCE)),
        "dates": parts.ACCESSION_DATES,
        "extents": parts.build_extents("extent_size", "extent_files"),
        "lang_materials": parts.language_materials(array_expr("language")),
    }


def _project_to_schema(
    rows: DataFrame, schema: str, keep: Sequence[str] = (), /, **fields: str
) -> DataFrame:
    passthrough_fields = [rows.schema[name] for name in keep]
    return project(rows, *keep, **fields).to(
        StructType([*schemas.parsed(schema), *passthrough_fields])
    )
