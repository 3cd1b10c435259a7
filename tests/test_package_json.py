"""Tests for loading package JSON. The bodies are synthetic, and many are intentionally malformed."""

import json

from pyspark.sql.types import ArrayType, StructType

from fondsmith.jobs import load_package_json
from fondsmith.sources.schemas import TABLES, parsed
from tests.archives import index_by, collect_rows, read_stored_rows, write_archive

CORRUPT_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    '[{"identifier": "a"}]',
    '{"identifier": "a"',
    '{"identifier": "a"} x',
    '{"identifier": "a"}]',
    '{"identifier": "a"},',
    '{"identifier": "a"},{"identifier": "b"}',
    '{"identifier": "a"}\n{"identifier": "b"}',
    '{"identifier": "a",}',
    "{'identifier': 'a'}",
    '{"identifier": "a", "size": NaN}',
    '{"identifier": "a", "title": 01}',
    '{"identifier": "a", "note": "bad \\x escape"}',
    '{"identifier": "a", "note": "raw\ttab"}',
    '{"identifier": "a", "identifiers": "x", "note": tru}',
]
SCHEMA_MISMATCH_BODIES = [
    '{"identifiers": "x"}',
    '{"identifier": "a", "identifiers": ""}',
    '{"identifier": "a", "identifiers": []}',
    '{"identifier": "a", "identifiers": {"archivesspace_digital_objects": "x"}}',
    '{"identifier": "a", "rights_statements": {}}',
    '{"identifier": "a", "rights_statements": ""}',
    '{"identifier": "a", "rights_statements": [{}, 1]}',
    '{"identifier": "a", "rights_statements": [[]]}',
    '{"identifier": "a", "rights_statements": [{"rights_granted": {"act": "x"}}]}',
    '{"identifier": "a", "rights_statements": [{"rights_granted": [false]}], "title": "t"}',
]
MISSING_IDENTIFIER_BODIES = [
    "{}",
    '{"identifier": ""}',
    '{"identifier": null}',
    '{"Identifier": "a"}',
]
VALID_BODIES = {
    ' \n{"title":"\\u00e9\\/\\ud83d\\ude00","identifier":"a"}\t': {
        "title": "é/😀",
        "rights_count": 0,
    },
    '{"identifier": 12, "title": 1.10, "origin": true}': {
        "identifier": "12",
        "title": "1.10",
        "origin": "true",
    },
    '{"identifier": "a", "title": "\\"title\\": 1.50"}': {"title": '"title": 1.50'},
    '{"identifier": "a", "title": {"en": ["x", 1]}}': {"title": '{"en": ["x", 1]}'},
    '{"identifier": "a", "title": {"title":5}}': {"title": '{"title":5}'},
    '{"identifier": "a", "title": [1.10], "rights_statements": [{"terms": 1}, null]}': {
        "title": "[1.10]",
        "rights_count": 2,
    },
    '{"identifier": "a", "\\u0074itle": 1.10}': {"title": "1.10"},
    '{"\\u0069dentifier": 1e3}': {"identifier": "1e3"},
    '{"identifier": "a", "origin": -0, "title": "[1.10]"}': {
        "origin": "-0",
        "title": "[1.10]",
    },
    '{"identifier": "a", "identifiers": {"archivematica_uuid": 1E999}}': {
        "archivematica_uuid": "1E999"
    },
    '{"identifier": "a", "identifiers": null, "extra": {"identifiers": 1}}': {
        "origin": None
    },
    '{"identifier": "a", "identifiers": {"archivematica_uuid": "u"}}': {
        "archivematica_uuid": "u"
    },
    '{"identifier": "a", "rights_statements": [null, {"rights_granted": [{}, null]}, {}]}': {
        "rights_count": 3,
        "act_count": 2,
    },
}


def test_load_assigns_status_and_stores_parsed_package_or_raw_body(spark, tmp_path):
    bodies_by_status = {
        "corrupt": CORRUPT_BODIES,
        "misshapen": SCHEMA_MISMATCH_BODIES,
        "unidentified": MISSING_IDENTIFIER_BODIES,
        "ok": VALID_BODIES,
    }
    statuses = {
        body: status for status, bodies in bodies_by_status.items() for body in bodies
    }
    arrivals = [
        {"message_id": message_id, "body": body}
        for message_id, body in enumerate(statuses)
    ]
    write_archive(tmp_path / "in", package_arrivals=arrivals * 2)

    result = index_by(
        "message_id",
        collect_rows(load_package_json(spark, tmp_path / "in", tmp_path / "out")),
    )

    loaded = {body: result[message_id] for message_id, body in enumerate(statuses)}
    assert {body: row["status"] for body, row in loaded.items()} == statuses
    for body, fields in VALID_BODIES.items():
        assert {name: loaded[body][name] for name in fields} == fields
    written = index_by(
        "message_id", read_stored_rows(tmp_path / "out", "package_bodies")
    )
    for message_id, body in enumerate(statuses):
        if body in VALID_BODIES:
            assert written[message_id]["package"]["identifier"]
        else:
            assert (written[message_id]["body"], written[message_id]["package"]) == (
                body,
                None,
            )
            assert list(loaded[body].values())[2:] == [None] * 6


def matches_type(value, data_type) -> bool:
    if value is not None and isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(
            matches_type(item, data_type.elementType) for item in value
        )
    if value is not None and isinstance(data_type, StructType):
        return isinstance(value, dict) and all(
            matches_type(value.get(field.name), field.dataType) for field in data_type
        )
    return True


def reference_parse(body) -> tuple:
    try:
        package = json.loads(body)
    except (TypeError, ValueError):
        package = None
    if not isinstance(package, dict):
        return ("corrupt", *[None] * 6)
    if not matches_type(package, parsed(TABLES["packages"])):
        return ("misshapen", *[None] * 6)
    if not package.get("identifier"):
        return ("unidentified", *[None] * 6)
    rights = package.get("rights_statements") or []
    return (
        "ok",
        *map(package.get, ("identifier", "origin", "title")),
        (package.get("identifiers") or {}).get("archivematica_uuid"),
        len(rights),
        sum(len((statement or {}).get("rights_granted") or []) for statement in rights),
    )


def test_loaded_sample_arrivals_match_reference_parser(spark, sample_archive):
    arrivals = read_stored_rows(sample_archive, "package_arrivals")
    expected = {(row["message_id"], *reference_parse(row["body"])) for row in arrivals}
    loaded = load_package_json(spark, sample_archive).collect()
    assert sorted(map(tuple, loaded)) == sorted(expected)
