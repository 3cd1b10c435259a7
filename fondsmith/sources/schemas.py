"""Schemas for the archive's tables and for new catalog records.

Source dates and times are strings because they may contain offsets, `open` or invalid values.
"""

from functools import cache

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

REF = "struct<ref string>"
CREATORS = "array<struct<name string, type string>>"
EXTERNAL_IDS = "array<struct<external_id string, source string>>"
DATES = "array<struct<expression string, begin string, end string, date_type string, label string>>"
LINKED_AGENTS = "array<struct<role string, relator string, ref string>>"
FILE_VERSIONS = "array<struct<file_uri string, use_statement string>>"

INSTANCES = f"""array<struct<
    instance_type string, jsonmodel_type string, is_representative boolean,
    sub_container struct<type_2 string, indicator_2 string, top_container {REF}>,
    digital_object {REF}>>"""

SOURCE_RIGHTS = """array<struct<
    rights_basis string, determination_date string, jurisdiction string,
    start_date string, end_date string, basis_note string, copyright_status string,
    terms string, statute_citation string, other_basis string,
    rights_granted array<struct<
        act string, start_date string, end_date string,
        granted_note string, grant_restriction string>>>>"""


def _catalogue_rights_schema(notes_schema: str) -> str:
    return f"""array<struct<
        rights_type string, determination_date string, jurisdiction string,
        start_date string, end_date string, status string, license_terms string,
        statute_citation string, other_rights_basis string, notes {notes_schema},
        acts array<struct<
            act_type string, restriction string, start_date string, end_date string,
            notes {notes_schema}>>>>"""


_STORED_RIGHTS_NOTES = (
    "array<struct<jsonmodel_type string, type string, content array<string>>>"
)

TABLES = {
    "packages": f"""
        identifier string, origin string, title string, organization string,
        created_time string, modified_time string, rights_statements {SOURCE_RIGHTS},
        identifiers struct<
            aurora_package string, archivematica_uuid string, aurora_accession string,
            archivesspace_accession string, archivesspace_resource string,
            archivesspace_group string, archivesspace_archival_object string,
            archivesspace_digital_objects array<string>>""",
    "transfers": f"""
        url string, identifier string, origin string, accession string, organization string,
        bag_it_name string, file_size string, file_type string, appraisal_note string,
        archivesspace_identifier string, archivesspace_parent_identifier string,
        created_time string, modified_time string, process_status int,
        metadata struct<
            title string, source_organization string, internal_sender_description string,
            date_start string, date_end string, payload_oxum string, record_type string,
            bag_count string, bagging_date string, language array<string>,
            record_creators {CREATORS}>,
        rights_statements {SOURCE_RIGHTS},
        events array<struct<
            type string, summary string, end_time string, result struct<name string>>>""",
    "accessions": f"""
        url string, title string, organization string, language string, resource string,
        accession_number string, accession_date string, start_date string, end_date string,
        description string, access_restrictions string, use_restrictions string,
        acquisition_type string, appraisal_note string, archivesspace_identifier string,
        archivesspace_group_identifier string, created string, last_modified string,
        process_status int, extent_size bigint, extent_files bigint, creators {CREATORS},
        rights_statements {SOURCE_RIGHTS},
        transfers array<struct<url string, identifier string>>""",
    "aips": """
        uuid string, resource_uri string, package_type string, size_bytes bigint, error_code int""",
    "archival_objects": f"""
        uri string, title string, display_string string, level string, create_time string,
        publish boolean, suppressed boolean, lock_version bigint, resource {REF}, parent {REF},
        external_ids {EXTERNAL_IDS}, dates {DATES},
        extents array<struct<number string, extent_type string, portion string>>,
        linked_agents {LINKED_AGENTS},
        notes array<struct<
            jsonmodel_type string, type string,
            subnotes array<struct<jsonmodel_type string, content string>>>>,
        rights_statements {_catalogue_rights_schema(_STORED_RIGHTS_NOTES)}, instances {INSTANCES}""",
    "digital_objects": f"""
        uri string, digital_object_id string, title string, create_time string, publish boolean,
        file_versions {FILE_VERSIONS}""",
    "catalog_agents": """
        uri string, agent_type string, title string, modified timestamp, is_indexed boolean""",
    "catalog_accessions": f"""
        uri string, identifier string, title string, create_time string,
        external_ids {EXTERNAL_IDS}""",
    "package_arrivals": """
        message_id bigint, package_id string, body string,
        sent_at timestamp, queued_at timestamp""",
    "status_messages": """
        message_id bigint, package_id string, service string, outcome string, message string,
        sent_at timestamp, queued_at timestamp""",
    "component_descriptions": f"""
        uri string, title string, dates {DATES},
        extents array<struct<number string, extent_type string, portion string>>""",
    "staged_archives": "object_key string, size_bytes bigint, last_modified timestamp",
    "vocabularies": "vocabulary string, term string, label string",
}

# Lookup key column for each table.
KEYS = {
    "packages": "identifier",
    "transfers": "url",
    "accessions": "url",
    "aips": "uuid",
    "archival_objects": "uri",
    "digital_objects": "uri",
    "catalog_agents": "uri",
    "catalog_accessions": "uri",
    "package_arrivals": "message_id",
    "status_messages": "message_id",
}

_NOTES = """array<struct<
    jsonmodel_type string, type string, label string, publish boolean,
    content array<string>, items string,
    subnotes array<struct<
        jsonmodel_type string, publish boolean, content string, items string>>>>"""

_DESCRIPTION = f"""
    uri string, jsonmodel_type string, title string, publish boolean, repository {REF},
    external_ids {EXTERNAL_IDS}, dates {DATES},
    extents array<struct<
        number string, extent_type string, portion string, container_summary string>>,
    lang_materials array<struct<language_and_script struct<language string>>>,
    linked_agents {LINKED_AGENTS}, notes {_NOTES}, rights_statements {_catalogue_rights_schema(_NOTES)},
    instances {INSTANCES}"""

ACCESSION_RECORD = f"""{_DESCRIPTION},
    id_0 string, id_1 string, accession_date string, acquisition_type string,
    content_description string, access_restrictions_note string, use_restrictions_note string,
    general_note string, related_resources array<{REF}>"""

COMPONENT_RECORD = (
    f"{_DESCRIPTION}, level string, language string, resource {REF}, parent {REF}"
)

DIGITAL_OBJECT_RECORD = f"""
    uri string, jsonmodel_type string, digital_object_id string, title string, publish boolean,
    repository {REF}, file_versions {FILE_VERSIONS}"""

AGENT_RECORD = """
    uri string, agent_type string, title string,
    names array<struct<
        primary_name string, rest_of_name string, family_name string, name_order string,
        rules string, source string, sort_name_auto_generate boolean>>"""


@cache
def parsed(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def widen_schema(declared: DataType, stored: DataType) -> DataType:
    """Recursively extend the declared type with fields that exist only in the stored type."""
    if isinstance(declared, ArrayType) and isinstance(stored, ArrayType):
        return ArrayType(widen_schema(declared.elementType, stored.elementType))
    if not (isinstance(declared, StructType) and isinstance(stored, StructType)):
        return declared
    types = {field.name: field.dataType for field in declared}
    for field in stored:
        types[field.name] = widen_schema(
            types.get(field.name, field.dataType), field.dataType
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )
