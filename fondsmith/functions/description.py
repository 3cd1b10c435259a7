"""Descriptive metadata for catalogue records: dates, extents, languages, notes and links."""

from fondsmith.functions.identifiers import public_id, join_url
from fondsmith.functions.times import format_long_date, parse_epoch_micros, local_date
from fondsmith.functions.values import array_expr, matches, array_or_empty, struct_expr


def ref_struct(uri: str) -> str:
    return struct_expr(ref=uri)


def external_id(value: str, source: str) -> str:
    return struct_expr(external_id=value, source=f"'{source}'")


def creation_date_struct(start_date: str, end_date: str, is_range: str) -> str:
    """Build a one-element array holding an inclusive range if `is_range`, else a single date."""
    range_end = f"if({is_range}, {end_date}, NULL)"
    date_struct = struct_expr(
        expression=f"concat_ws(' - ', {format_long_date(start_date)}, {format_long_date('range_end')})",
        begin=start_date,
        end="range_end",
        date_type="if(range_end IS NULL, 'single', 'inclusive')",
        label="'creation'",
    )
    return f"transform(array({range_end}), range_end -> {date_struct})"


# Accession timestamps are compared as instants but displayed as dates in their original offset.
ACCESSION_DATES = creation_date_struct(
    local_date("start_date"),
    local_date("end_date"),
    is_range=f"{parse_epoch_micros('end_date')} > {parse_epoch_micros('start_date')}",
)
TRANSFER_DATES = creation_date_struct(
    "metadata.date_start",
    "metadata.date_end",
    is_range="metadata.date_end > metadata.date_start",
)


def build_extents(size_bytes: str, file_count: str) -> str:
    return array_expr(
        struct_expr(
            number=f"string({size_bytes})", extent_type="'bytes'", portion="'whole'"
        ),
        struct_expr(
            number=f"string({file_count})", extent_type="'files'", portion="'whole'"
        ),
    )


def split_payload(payload: str) -> tuple[str, str]:
    """Split a `bytes.files` payload into two strings without checking that they are numeric."""
    return f"substring_index({payload}, '.', 1)", f"substring_index({payload}, '.', -1)"


def parse_payload_numbers(payload: str) -> tuple[str, str]:
    """Parse a `bytes.files` payload into two bigints; both are null unless both are safe to sum."""
    is_valid = matches(payload, "[0-9]{1,15}[.][0-9]{1,15}")
    size_bytes, file_count = split_payload(payload)
    return (
        f"if({is_valid}, bigint({size_bytes}), NULL)",
        f"if({is_valid}, bigint({file_count}), NULL)",
    )


def language_materials(languages: str) -> str:
    return f"transform({languages}, code -> {struct_expr(language_and_script=struct_expr(language='code'))})"


def main_language(languages: str) -> str:
    """Return the only language code, or the ISO 639-2 code `mul` if there are several."""
    return f"if(array_size({languages}) > 1, 'mul', get({languages}, 0))"


def build_text_notes(**texts_by_type: str) -> str:
    """Build one unpublished note per non-blank text, using its keyword as the note type."""
    entries = array_expr(
        *(
            struct_expr(type=f"'{note_type}'", text=text)
            for note_type, text in texts_by_type.items()
        )
    )
    subnote = struct_expr(
        jsonmodel_type="'note_text'", publish="false", content="entry.text"
    )
    note = struct_expr(
        jsonmodel_type="'note_multipart'",
        type="entry.type",
        publish="false",
        subnotes=array_expr(subnote),
    )
    return f"transform(filter({entries}, entry -> entry.text <> ''), entry -> {note})"


GROUP_NOTES = build_text_notes(
    accessrestrict="access_restrictions",
    userestrict="use_restrictions",
    scopecontent="description",
    general_note="appraisal_note",
)
COMPONENT_NOTES = build_text_notes(scopecontent="metadata.internal_sender_description")


def digital_instance_struct(uri: str) -> str:
    """Build the instance struct that links an archival object to a digital object."""
    return struct_expr(
        instance_type="'digital_object'",
        jsonmodel_type="'instance'",
        digital_object=ref_struct(uri),
    )


def file_version_struct(uri: str, use_statement: str) -> str:
    return struct_expr(file_uri=uri, use_statement=f"'{use_statement}'")


def build_public_versions(object_uri: str, manifest_url: str, download_url: str) -> str:
    """Build the IIIF manifest and download file versions for an archival object."""
    versions = array_expr(
        file_version_struct(join_url(manifest_url, "public_id"), "iiif-manifest"),
        file_version_struct(join_url(download_url, "public_id"), "download"),
    )
    return (
        f"flatten(transform(array({public_id(object_uri)}), public_id -> {versions}))"
    )


def remove_public_versions(versions: str) -> str:
    is_public = (
        "coalesce(version.use_statement IN ('iiif-manifest', 'download'), false)"
    )
    return f"filter({array_or_empty(versions)}, version -> NOT {is_public})"
