"""Unit tests for the row-level SQL expressions."""

import uuid
from datetime import UTC, date, datetime, timedelta

from fondsmith.functions import identifiers, times
from fondsmith.functions.description import (
    ACCESSION_DATES,
    main_language,
    parse_payload_numbers,
)
from fondsmith.functions.names import name_struct, name_match_key
from fondsmith.functions.rights import open_end_count, are_rights_valid
from fondsmith.functions.values import quoted
from fondsmith.sources.schemas import SOURCE_RIGHTS
from tests.archives import act, object_uri, rights_statement, transfer_url


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate a SQL expression for each input value, exposed as column `x`."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return df.selectExpr(expression).toArrow().column(0).to_pylist()


def assert_evaluates_to(spark, expression, cases: dict):
    assert dict(zip(cases, evaluate(spark, expression, cases), strict=True)) == cases


def test_quoted_literals_round_trip_through_sql_parser(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "two\nlines",
        "%_\\%",
        "'); --",
        "😀",
    ]
    assert list(spark.range(1).selectExpr(*map(quoted, texts)).first()) == texts


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = ["2023-02-29", "2024-2-29", "2024-02-29\n", "2024-02-29T00", "0000-01-01"]
    invalid += ["", None]
    cases = {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
    assert_evaluates_to(spark, times.parse_date("x"), cases | dict.fromkeys(invalid))


def test_timestamp_parsing_is_independent_of_session_time_zone(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Kathmandu")
    valid = [
        "2024-03-10T02:30:00Z",
        "2024-03-10 02:30:00.5-05:00",
        "1900-01-01T00:00:00.000001+05:45",
        "2024-03-10T02:30:00-00:30",
        "2024-03-10T02:30:00+23:59",
    ]
    invalid = [
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:60Z",
        "2024-03-10T02:30:00.1234567Z",
        "2024-04-31T02:30:00+01:00",
        "2024-03-10t02:30:00z",
        "soon",
    ]
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    microsecond = timedelta(microseconds=1)
    cases = {
        text: (datetime.fromisoformat(text) - epoch) // microsecond for text in valid
    }
    assert_evaluates_to(
        spark, times.parse_epoch_micros("x"), cases | dict.fromkeys(invalid)
    )


def test_accession_dates_compare_instants_but_display_local_dates(spark):
    ranges = [
        ("2000-05-03T23:00:00-04:00", "2002-06-21T00:00:00-04:00"),
        ("2000-05-14T01:00:00+02:00", "2000-05-13T23:30:00Z"),
        ("2000-05-13T23:00:00-01:00", "2000-05-14T00:00:00Z"),
        ("2002-06-21T00:00:00Z", "2000-05-13T00:00:00Z"),
    ]
    df = spark.createDataFrame(ranges, "start_date string, end_date string")
    dates_df = df.selectExpr(f"inline({ACCESSION_DATES})").select(
        "expression", "end", "date_type"
    )
    assert [tuple(row) for row in dates_df.collect()] == [
        ("2000 May  3 - 2002 June 21", "2002-06-21", "inclusive"),
        ("2000 May 14 - 2000 May 13", "2000-05-13", "inclusive"),
        ("2000 May 13", None, "single"),
        ("2002 June 21", None, "single"),
    ]


def test_links_resolve_by_last_two_path_segments(spark):
    url_variants = [
        "https://intake.example/api/transfers/7/",
        "http://old.example:8000/v1/transfers/7//",
        "https://intake.example/api/transfers/7?next=/a/b/",
        "transfers/7",
    ]
    cases = dict.fromkeys(url_variants, transfer_url(7)) | dict.fromkeys(
        ["7", "/", "", "?a/b", None]
    )
    assert_evaluates_to(
        spark, identifiers.link_target("x", "https://intake.example/api//"), cases
    )


def test_public_ids_are_version_5_uuids_in_base_57(spark):
    def encode_public_id(uri):
        number = uuid.uuid5(uuid.NAMESPACE_DNS, uri).int
        digits = (number // 57**place % 57 for place in reversed(range(22)))
        return "".join(identifiers.PUBLIC_ID_ALPHABET[digit] for digit in digits)

    cases = {
        uri: encode_public_id(uri) for uri in ["", "é😀", *map(object_uri, range(300))]
    }
    assert any(text.startswith("2") for text in cases.values())
    cases[object_uri(12345)] = "C24WFRMrV9mSi9NcfXRo3x"
    assert_evaluates_to(spark, identifiers.public_id("x"), cases | {None: None})


def test_accession_numbers_are_zero_padded_without_truncation(spark):
    numbers = evaluate(
        spark, identifiers.accession_number("2025", "x"), [1, 999, 1000], "bigint"
    )
    assert numbers == ["2025:001", "2025:999", "2025:1000"]


def test_parses_serial_only_from_well_formed_accession_identifiers(spark):
    malformed = [
        "2025-7b",
        "2025:007",
        "25-007",
        "2025-",
        "2025-7\n",
        "2025-" + "1" * 19,
        None,
    ]
    cases = {"2025-007": 7, "2025-1000-A": 1000, "2025-3-": 3} | dict.fromkeys(
        malformed
    )
    assert_evaluates_to(spark, identifiers.parse_accession_serial("x"), cases)


def test_staging_keys_are_prefixed_with_origin_folder(spark):
    key_expr = identifiers.staging_key(
        "'p'", "x", {"AV_SCANS": "scans/av", "LOOSE": ""}
    )
    assert_evaluates_to(
        spark, key_expr, {"av Scans": "scans/av/p.tar.gz", "av scans ": "p.tar.gz"}
    )
    assert_evaluates_to(spark, key_expr, {"loose": "p.tar.gz"})
    assert_evaluates_to(
        spark, identifiers.staging_key("'p'", "x", {}), {"any": "p.tar.gz"}
    )


def test_personal_names_split_at_the_last_comma_or_space(spark):
    name_expr = name_struct("'person'", "x")
    cases = {
        "Ada Maria Lind": ["Lind", "Ada Maria"],
        "Lind, Ada Maria": ["Lind", "Ada Maria"],
        "Lind, Ada, 1901-1980": ["Lind, Ada", "1901-1980"],
        "Lind,Ada": ["Lind,Ada", ""],
        "Åke 😀": ["😀", "Åke"],
        "Ada ": ["", "Ada"],
        "": ["", ""],
    }
    assert_evaluates_to(
        spark, f"array({name_expr}.primary_name, {name_expr}.rest_of_name)", cases
    )


def test_name_match_key_ignores_order_case_and_unicode_form_but_not_accents(spark):
    variants = ["René Oak", "OAK,  René."]
    cases = dict.fromkeys(variants, "oak rené") | {"Rene Oak": "oak rene", "--": ""}
    assert_evaluates_to(spark, name_match_key("x"), cases)


def test_single_validation_error_invalidates_rights(spark):
    valid = [
        None,
        [],
        [rights_statement(end_date="OPEN", rights_granted=[act(end_date="open")])],
    ]
    invalid = [
        [None],
        [rights_statement(), rights_statement(rights_basis=None)],
        [rights_statement(rights_granted=None)],
        [rights_statement(start_date="open")],
        [rights_statement(determination_date="")],
        [rights_statement(rights_granted=[act(end_date="OPEN")])],
        [rights_statement(rights_granted=[act(grant_restriction=None)])],
    ]
    results = evaluate(spark, are_rights_valid("x"), valid + invalid, SOURCE_RIGHTS)
    assert results == [True] * len(valid) + [False] * len(invalid)
    assert evaluate(spark, open_end_count("x"), valid, SOURCE_RIGHTS) == [0, 0, 2]


def test_multiple_languages_map_to_mul(spark):
    languages = [["eng"], ["eng", "eng"], [None]]
    assert evaluate(spark, main_language("x"), languages, "array<string>") == [
        "eng",
        "mul",
        None,
    ]


def test_payload_size_requires_two_numeric_parts_within_length_limit(spark):
    size_expr, _ = parse_payload_numbers("x")
    assert_evaluates_to(
        spark,
        size_expr,
        {"0012.3": 12} | dict.fromkeys(["12.x", "12", "1.2.3", "1" * 16 + ".1"]),
    )
