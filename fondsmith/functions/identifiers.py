"""Expressions for intake links, accession numbers, public ids and staging keys."""

import uuid
from collections.abc import Mapping

from fondsmith.functions.values import null_if_blank, quoted, struct_expr, map_value

ARCHIVE_SUFFIX = ".tar.gz"

# Base-57 alphabet for public ids: alphanumerics excluding the ambiguous 0, 1, I, O and l.
PUBLIC_ID_ALPHABET = "23456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

# Catalogue accession identifier: `<year>-<serial>` with an optional `-<suffix>`.
_ACCESSION_IDENTIFIER_PATTERN = r"^([0-9]{4})-([0-9]{1,18})(?:-|\z)"


def join_url(base_url: str, path: str) -> str:
    """Append `path` to `base_url`, normalizing the base URL's trailing slashes."""
    return f"concat({quoted(base_url.rstrip('/') + '/')}, {path})"


def link_target(link: str, intake_url: str) -> str:
    """Normalize a link to the URL of its intake row, or null if it has too few path segments.

    Only the last two path segments are used, so legacy hosts, query strings and trailing
    slashes are ignored.
    """
    path = f"trim(TRAILING '/' FROM substring_index({link}, '?', 1))"
    segments = f"substring_index({path}, '/', -2)"
    return f"if(contains({path}, '/'), concat({join_url(intake_url, segments)}, '/'), NULL)"


def accession_year(identifier: str) -> str:
    """Extract the year from a catalogue identifier, or null if it is malformed."""
    return null_if_blank(
        f"regexp_extract({identifier}, {quoted(_ACCESSION_IDENTIFIER_PATTERN)}, 1)"
    )


def parse_accession_serial(identifier: str) -> str:
    """Extract the per-year serial from a catalogue identifier, or null if it is malformed."""
    return f"try_cast(regexp_extract({identifier}, {quoted(_ACCESSION_IDENTIFIER_PATTERN)}, 2) AS BIGINT)"


def accession_number(year: str, serial: str) -> str:
    """Format as `YYYY:NNN`, zero-padding the serial to three digits without truncating it."""
    return f"format_string('%s:%03d', {year}, {serial})"


def staging_key(identifier: str, origin: str, folders: Mapping[str, str]) -> str:
    """Build the staging object key for a package's archive; unknown origins use the bucket root."""
    folder = map_value(f"upper(replace({origin}, ' ', '_'))", folders)
    return f"concat_ws('/', {null_if_blank(folder)}, concat({identifier}, '{ARCHIVE_SUFFIX}'))"


def package_id_from_key(object_key: str) -> str:
    """Extract the package id from a staged archive's object key, or null for other files."""
    filename = f"substring_index({object_key}, '/', -1)"
    stem = f"substring({filename}, 1, length({filename}) - {len(ARCHIVE_SUFFIX)})"
    return f"if(endswith({object_key}, '{ARCHIVE_SUFFIX}'), {stem}, NULL)"


def public_id(uri: str) -> str:
    """Encode the UUIDv5 of `uri` in the DNS namespace as 22 base-57 digits.

    No Spark numeric type holds 128 bits, so the UUID is accumulated 16 bits at a time into
    three bigint limbs of eight base-57 digits each.
    """
    base = len(PUBLIC_ID_ALPHABET)
    limb_base = f"{base**8}L"
    low = "(number.low * 65536 + word)"
    middle = f"(number.middle * 65536 + {low} DIV {limb_base})"
    high = f"(number.high * 65536 + {middle} DIV {limb_base})"
    shifted = struct_expr(
        high=high, middle=f"{middle} % {limb_base}", low=f"{low} % {limb_base}"
    )
    digits = [
        f"substring('{PUBLIC_ID_ALPHABET}', int(number.{limb} DIV {base**position}L % {base}) + 1, 1)"
        for limb, num_digits in (("high", 6), ("middle", 8), ("low", 8))
        for position in reversed(range(num_digits))
    ]
    return f"""
        aggregate(
            {_uuid_words(uri)},
            {struct_expr(high="0L", middle="0L", low="0L")},
            (number, word) -> {shifted},
            number -> concat({", ".join(digits)}))"""


def _uuid_words(name: str) -> str:
    """Return the eight 16-bit words of a UUIDv5, with version and variant bits set (RFC 9562)."""
    digest = f"sha1(concat(X'{uuid.NAMESPACE_DNS.hex}', binary({name})))"
    bits = "bigint(conv(hex_word, 16, 10))"
    return f"""
        transform(
            regexp_extract_all(substring({digest}, 1, 32), '....', 0),
            (hex_word, place) -> CASE place
                WHEN 3 THEN ({bits} & {0x0FFF}) | {0x5000}
                WHEN 4 THEN ({bits} & {0x3FFF}) | {0x8000}
                ELSE {bits} END)"""
