"""End-to-end tests of the cataloguing job's outcomes and output tables on a small archive."""

import json
from datetime import UTC, datetime

import pytest

from fondsmith import Settings, jobs
from fondsmith.plans import writebacks
from fondsmith.plans.run import (
    ADDED_ROW_TABLES,
    NOTIFICATION_TABLES,
    RECORD_TABLES,
    UPDATED_TABLES,
)
from fondsmith.reports import dangling_references
from fondsmith.settings import DEFAULTS
from fondsmith.sources.archive import Archive
from fondsmith.sources.folders import Folder
from fondsmith.sources.schemas import KEYS, TABLES
from tests.archives import (
    accession,
    accession_url,
    append_file,
    aip,
    archival_object,
    index_by,
    digital_uri,
    intake_package,
    object_uri,
    record_uri,
    collect_rows,
    scan_package,
    rights_statement,
    read_stored_rows,
    transfer,
    transfer_url,
    write_archive,
)
from tests.harbour import harbour_tables

ADA = "/agents/people/1"
OAKS = "/agents/families/1"
BOARD = "/agents/corporate_entities/5"


@pytest.fixture(scope="module")
def given(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("harbour"), **harbour_tables())


@pytest.fixture(scope="module")
def written(spark, given, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("run")
    jobs.catalog_packages(spark, given, output_dir)
    return output_dir


def note(model_type, note_type, **overrides):
    defaults = {
        "label": None,
        "publish": False,
        "content": None,
        "items": None,
        "subnotes": [],
    }
    return {"jsonmodel_type": model_type, "type": note_type} | defaults | overrides


def text_note(note_type, text):
    subnote = {
        "jsonmodel_type": "note_text",
        "publish": False,
        "content": text,
        "items": None,
    }
    return note("note_multipart", note_type, subnotes=[subnote])


def expected_description(
    uri, title, dates, size_bytes, file_count, languages, agent_uris
):
    begin, end, expression = dates
    return {
        "uri": uri,
        "jsonmodel_type": None,
        "title": title,
        "publish": False,
        "repository": {"ref": "/repositories/2"},
        "dates": [
            {"expression": expression, "begin": begin, "end": end}
            | {"date_type": "inclusive", "label": "creation"}
        ],
        "extents": [
            {
                "number": number,
                "extent_type": unit,
                "portion": "whole",
                "container_summary": None,
            }
            for number, unit in ((size_bytes, "bytes"), (file_count, "files"))
        ],
        "lang_materials": [
            {"language_and_script": {"language": code}} for code in languages
        ],
        "linked_agents": [
            {"role": "creator", "relator": None, "ref": ref} for ref in agent_uris
        ],
        "instances": [],
    }


def expected_accession_description(uri):
    dates = ("1950-05-03", "1961-11-21", "1950 May  3 - 1961 November 21")
    base = expected_description(
        uri, "Harbour board papers 1", dates, "2048", "3", ["eng"], [ADA, BOARD]
    )
    return base | {
        "external_ids": [{"external_id": accession_url(1), "source": "aurora"}]
    }


def mapped_statement(rights_type, basis_note=None, **overrides):
    null_fields = (
        "determination_date",
        "jurisdiction",
        "end_date",
        "status",
        "license_terms",
    )
    return dict.fromkeys([*null_fields, "statute_citation", "other_rights_basis"]) | {
        "rights_type": rights_type,
        "start_date": "2001-02-03",
        "notes": [note("note_rights_statement", "type_note", content=[basis_note])],
        "acts": [],
        **overrides,
    }


def mapped_donor_rights():
    common_fields = {
        "restriction": "allow",
        "start_date": "2001-02-03",
        "end_date": None,
    }
    act_note = note(
        "note_rights_statement_act", "additional_information", content=["Ask first"]
    )
    acts = [
        {"act_type": "publish", "notes": [act_note]} | common_fields,
        {"act_type": "replicate", "notes": []} | common_fields,
    ]
    return mapped_statement(
        "other",
        "Agreed by letter",
        other_rights_basis="donor",
        jurisdiction="SE",
        acts=acts,
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def refs(archival_object):
    return [
        (inst["digital_object"] or {}).get("ref")
        for inst in archival_object["instances"]
    ]


def test_failures_report_stage_cause_and_row_key(written):
    failures = {
        row["identifier"]: (row["failed_stage"], row["cause"], row["faulty_key"])
        for row in read_stored_rows(written, "failures")
    }
    payload_error = "Transfer has faults: title missing, payload_oxum malformed"
    assert failures == {
        "lost": ("read", "Transfer not found", transfer_url(404)),
        "bad-accession": (
            "accession",
            "Accession has faults: end_date unreadable",
            accession_url(3),
        ),
        "bad-rights": ("group", "Transfer has unsound rights", transfer_url(1)),
        "bad-payload": ("component", payload_error, transfer_url(3)),
        "unstored": ("digital_object", "Storage reports error 0", "aip-unstored"),
        "bad-scan": ("link", "Package has unsound rights", "bad-scan"),
    }


def test_accession_record_is_created_even_if_package_fails_later(written):
    assert read_stored_rows(written, "new_accessions") == [
        expected_accession_description(record_uri(8))
        | {
            "id_0": "2025",
            "id_1": "1000",
            "accession_date": "2024-03-01T09:00:00+01:00",
            "acquisition_type": "deposit",
            "content_description": "Minutes and tide tables",
            "access_restrictions_note": "Reading room only",
            "use_restrictions_note": "",
            "general_note": None,
            "related_resources": [{"ref": "/repositories/2/resources/1"}],
            "notes": [],
            "rights_statements": [mapped_statement("copyright")],
        }
    ]


def test_group_inherits_rights_from_first_eligible_package(written):
    assert read_stored_rows(written, "new_groups") == [
        expected_accession_description(object_uri(11))
        | {
            "level": "recordgrp",
            "language": "eng",
            "resource": {"ref": "/repositories/2/resources/1"},
            "parent": None,
            "notes": [
                text_note("accessrestrict", "Reading room only"),
                text_note("scopecontent", "Minutes and tide tables"),
            ],
            "rights_statements": [mapped_donor_rights()],
        }
    ]


def test_packages_sharing_a_duplicated_transfer_create_one_component(written):
    dates = ("1950-05-04", "1951-01-15", "1950 May  4 - 1951 January 15")
    agents = [OAKS, ADA, OAKS, BOARD]
    assert read_stored_rows(written, "new_components") == [
        expected_description(
            object_uri(12), "Tide tables", dates, "1024", "2", ["eng", "swe"], agents
        )
        | {
            "level": "file",
            "language": "mul",
            "resource": {"ref": "/repositories/2/resources/1"},
            "parent": {"ref": object_uri(11)},
            "external_ids": [
                {"external_id": "aip-donor", "source": "archivematica"},
                {"external_id": f"{transfer_url(2)}?format=json", "source": "aurora"},
            ],
            "notes": [text_note("scopecontent", "Loose sheets")],
            "rights_statements": [mapped_donor_rights()],
        }
    ]


def test_creates_only_missing_agents_without_duplicates(spark, given, written):
    agents = index_by("uri", read_stored_rows(written, "new_agents"))
    assert {uri: agent["agent_type"] for uri, agent in agents.items()} == {
        ADA: "agent_person",
        OAKS: "agent_family",
    }
    assert agents[ADA]["names"] == [
        {"primary_name": "Lind", "rest_of_name": "Ada", "family_name": None}
        | {"name_order": "inverted"}
        | {"rules": "dacs", "source": "local", "sort_name_auto_generate": True}
    ]
    assert len(read_stored_rows(written, "catalog_agents_added")) == 2
    archive = Archive(spark, [written, given])
    titles = {row.uri: row.title for row in archive.catalog_agents.collect()}
    assert titles == {ADA: "Ada Lind", OAKS: "Oak family", BOARD: "Harbour Board"}


def test_only_digitization_is_published_and_linked_to_the_viewer(written):
    created = index_by(
        "digital_object_id", read_stored_rows(written, "new_digital_objects")
    )
    expected_order = [
        "donor",
        "twin",
        "known",
        "plain-scan",
        "bad-scan",
        "giver",
        "too-late",
    ]
    assert {name: row["uri"] for name, row in created.items()} == {
        name: digital_uri(number) for number, name in enumerate(expected_order, 21)
    }
    assert (created["donor"]["title"], created["known"]["title"]) == (
        "Tide tables",
        "Folder 9",
    )
    assert not created["giver"]["publish"]
    assert created["giver"]["file_versions"] == [
        {"file_uri": "/aips/giver", "use_statement": "aip"}
    ]
    assert created["plain-scan"]["publish"]
    uses = [
        version["use_statement"] for version in created["plain-scan"]["file_versions"]
    ]
    assert uses == ["aip", "iiif-manifest", "download"]


def test_appends_instances_in_order_and_uses_first_available_rights(written):
    objects = index_by("uri", read_stored_rows(written, "archival_objects"))
    target = objects[object_uri(10)]
    assert refs(target) == [None, digital_uri(24), digital_uri(26), digital_uri(27)]
    assert target["instances"][0]["sub_container"]["indicator_2"] == "4"
    assert target["instances"][1]["instance_type"] == "digital_object"
    assert target["instances"][1]["jsonmodel_type"] == "instance"
    assert [rights["other_rights_basis"] for rights in target["rights_statements"]] == [
        "donor"
    ]
    assert target["lock_version"] == 3
    assert objects[object_uri(9)]["rights_statements"] == []
    assert refs(objects[object_uri(11)]) == []
    assert refs(objects[object_uri(12)]) == [digital_uri(21), digital_uri(22)]


def test_accession_writeback_sets_identifiers_and_preserves_unrelated_fields(
    given, written
):
    expected = index_by("url", read_stored_rows(given, "accessions"))
    expected[accession_url(1)] |= {
        "archivesspace_identifier": record_uri(8),
        "archivesspace_group_identifier": object_uri(11),
        "accession_number": "2025:1000",
        "process_status": 30,
    }
    expected[accession_url(1)]["rights_statements"][0]["end_date"] = None
    assert index_by("url", read_stored_rows(written, "accessions")) == expected


def test_completes_transfers_and_clears_open_end_dates_only_for_new_components(
    given, written
):
    expected = {row["url"]: row for row in read_stored_rows(given, "transfers")}
    newly_described = expected[transfer_url(2)]
    already_described = expected[transfer_url(4)]
    newly_described |= {
        "archivesspace_parent_identifier": object_uri(11),
        "process_status": 90,
    }
    newly_described["archivesspace_identifier"] = object_uri(12)
    newly_described["rights_statements"][0]["end_date"] = None
    newly_described["rights_statements"][0]["rights_granted"][0]["end_date"] = None
    already_described |= {
        "archivesspace_parent_identifier": object_uri(8),
        "process_status": 90,
    }
    assert index_by("url", read_stored_rows(written, "transfers")) == expected


def test_writes_back_identifiers_only_for_successful_packages(given, written):
    before, after = (
        index_by("identifier", read_stored_rows(folder, "packages"))
        for folder in (given, written)
    )
    assert after["twin"]["identifiers"] == before["twin"]["identifiers"] | {
        "aurora_accession": accession_url(1),
        "archivesspace_resource": "/repositories/2/resources/1",
        "archivesspace_accession": record_uri(8),
        "archivesspace_group": object_uri(11),
        "archivesspace_archival_object": object_uri(12),
        "archivesspace_digital_objects": [digital_uri(22)],
    }
    for failure in read_stored_rows(written, "failures"):
        assert after[failure["identifier"]] == before[failure["identifier"]]


def test_every_package_gets_two_notifications_and_a_removal_record(written):
    packages = index_by("identifier", read_stored_rows(written, "packages"))
    messages = index_by("dedup_id", read_stored_rows(written, "outbox"))
    assert len(messages) == 2 * len(packages)
    start = messages["cataloguing-twin-start"]
    success = messages["cataloguing-twin-success"]
    assert (start["outcome"], start["group_id"]) == ("STARTED", "cataloguing-twin")
    assert start["message"] == "Transformation of package data started."
    assert start["body"] == "Transformation for twin started."
    assert success["message"] == "Data from package transformed and saved."
    assert json.loads(success["body"]) == packages["twin"]
    failure = messages["cataloguing-lost-failure"]
    assert failure["message"] == "Transfer not found"
    assert json.loads(failure["body"])["failed_stage"] == "read"
    removals = index_by("identifier", read_stored_rows(written, "removals"))
    assert removals.keys() == packages.keys()
    assert removals["giver"]["object_key"] == "scans/av/giver.tar.gz"


def test_run_adds_no_dangling_references(spark, given, written):
    dangling = dangling_references(spark, [written, given]).collect()
    assert [row.record_key for row in dangling] == ["lost"]


def test_ledger_merge_is_idempotent(spark, written):
    archive = Archive(spark, written)
    ledger_df = spark.read.parquet(str(written / "ledger.parquet"))
    merged_again = {
        "accessions": writebacks.merge_accessions(
            archive.accessions, ledger_df, DEFAULTS
        ),
        "transfers": writebacks.merge_transfers(archive.transfers, ledger_df, DEFAULTS),
        "packages": writebacks.merge_packages(archive.packages, ledger_df),
        "archival_objects": writebacks.merge_archival_objects(
            archive.archival_objects, ledger_df, archive.packages
        ),
    }
    for table, df in merged_again.items():
        assert sort_rows(collect_rows(df)) == sort_rows(
            read_stored_rows(written, table)
        )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.accession_writeback, ["accessions"]),
        (jobs.transfer_writeback, ["transfers"]),
        (jobs.archival_object_upsert, ["archival_objects"]),
        (jobs.status_notifications, ["packages", "outbox"]),
        (
            jobs.describe_transfers,
            ["new_agents", "new_accessions", "new_groups", "new_components"],
        ),
    ],
)
def test_partial_job_output_matches_full_run(
    spark, given, written, tmp_path, job, tables
):
    job(spark, given, tmp_path)
    job(spark, given, tmp_path)
    for table in tables:
        assert sort_rows(read_stored_rows(tmp_path, table)) == sort_rows(
            read_stored_rows(written, table)
        )


def test_json_export_contains_complete_new_records(spark, given, written, tmp_path):
    exported = jobs.catalog_json_export(spark, given, tmp_path).collect()
    for table in RECORD_TABLES:
        table_rows = [row for row in exported if f"new_{row.record_type}" == table]
        documents = {row.uri: json.loads(row.document) for row in table_rows}
        assert documents == index_by("uri", read_stored_rows(written, table))
    assert len(list((tmp_path / "json").iterdir())) == len(RECORD_TABLES)


def test_run_resumed_after_crash_in_each_step_matches_uninterrupted_run(
    spark, given, written, tmp_path, monkeypatch
):
    tables_to_fail = {"agents", "new_groups", "packages", "outbox"}
    original_move = Folder.move

    def fail_once_per_table(folder, pending, name):
        table = name.removesuffix(".parquet")
        if table in tables_to_fail:
            tables_to_fail.remove(table)
            raise ConnectionError(table)
        original_move(folder, pending, name)

    monkeypatch.setattr(Folder, "move", fail_once_per_table)
    while tables_to_fail:
        with pytest.raises(ConnectionError):
            jobs.catalog_packages(spark, given, tmp_path)
        assert not (tmp_path / "outbox.parquet").exists()
    jobs.resume_interrupted_run(spark, given, tmp_path)
    for table in (
        *RECORD_TABLES,
        *UPDATED_TABLES,
        *ADDED_ROW_TABLES,
        *NOTIFICATION_TABLES,
    ):
        assert sort_rows(read_stored_rows(tmp_path, table)) == sort_rows(
            read_stored_rows(written, table)
        )

    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    jobs.catalog_packages(spark, given, tmp_path)
    assert {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")} == mtimes


def test_rerun_of_selected_packages_adds_only_digital_objects(
    spark, given, written, tmp_path
):
    settings = Settings(as_of=datetime(2026, 1, 5, tzinfo=UTC))
    package_ids = ["donor", "nobody", "donor"]
    result_df = jobs.catalog_packages(
        spark, [written, given], tmp_path, settings, package_ids
    )
    uris = (record_uri(8), object_uri(11), object_uri(12), digital_uri(28))
    assert sorted(map(tuple, result_df.collect())) == [
        ("donor", "SUCCESS", None, *uris),
        ("nobody", "FAILURE", "read", None, None, None, None),
    ]
    assert [len(read_stored_rows(tmp_path, table)) for table in RECORD_TABLES] == [
        0,
        0,
        0,
        0,
        1,
    ]
    assert [row["identifier"] for row in read_stored_rows(tmp_path, "removals")] == [
        "donor"
    ]
    expected = index_by("identifier", read_stored_rows(written, "packages"))
    expected["donor"]["identifiers"]["archivesspace_digital_objects"].append(
        digital_uri(28)
    )
    assert index_by("identifier", read_stored_rows(tmp_path, "packages")) == expected


def test_upsert_keeps_large_instance_arrays_complete_and_ordered(spark, tmp_path):
    package_ids = [f"scan-{number:06}" for number in range(110_000)]
    input_dir = write_archive(
        tmp_path / "in",
        packages=[
            scan_package(name, 1, 10, "legacy digital")
            for name in reversed(package_ids)
        ],
        aips=list(map(aip, package_ids)),
        archival_objects=[archival_object(10, instances=[{"instance_type": "text"}])],
    )
    [row] = jobs.archival_object_upsert(spark, input_dir, tmp_path / "out").collect()
    assert tuple(row) == (
        object_uri(10),
        len(package_ids),
        package_ids[-1],
        None,
        len(package_ids) + 1,
        0,
    )
    [target] = read_stored_rows(tmp_path / "out", "archival_objects")
    assert refs(target) == [None, *map(digital_uri, range(1, len(package_ids) + 1))]


def test_second_run_appends_to_existing_arrays(spark, given, tmp_path):
    first_dir = tmp_path / "1"
    second_dir = tmp_path / "2"
    jobs.attach_digitized_packages(spark, given, first_dir)
    rows = jobs.attach_digitized_packages(
        spark, [first_dir, given], second_dir
    ).collect()
    assert sorted(row.instance_position for row in rows if not row.failed_stage) == [
        4,
        5,
        6,
        7,
    ]
    target = index_by("uri", read_stored_rows(second_dir, "archival_objects"))[
        object_uri(10)
    ]
    assert refs(target) == [None, digital_uri(21), *map(digital_uri, range(23, 29))]
    assert len(target["rights_statements"]) == 1
    package = index_by("identifier", read_stored_rows(second_dir, "packages"))["giver"]
    digital_object_uris = package["identifiers"]["archivesspace_digital_objects"]
    assert digital_object_uris == [digital_uri(23), digital_uri(27)]


def test_preserves_undeclared_columns_and_fields_and_applies_settings(spark, tmp_path):
    tables = harbour_tables()
    tables["accessions"][0]["rights_statements"][0]["witness"] = "kept"
    tables["packages"][1]["identifiers"]["barcode"] = "kept"
    tables["archival_objects"][2]["instances"] = [{"shelf": "kept"}]
    for name, rows in tables.items():
        schema = (
            f"{TABLES[name]}, remark string".replace(
                "terms string", "terms string, witness string"
            )
            .replace("aurora_package string", "barcode string, aurora_package string")
            .replace("instance_type string", "instance_type string, shelf string")
        )
        append_file(
            tmp_path / "in", name, [row | {"remark": "kept"} for row in rows], schema
        )
    settings = Settings(repository_id=7, accession_year=2024, started_status=31)

    jobs.catalog_packages(spark, tmp_path / "in", tmp_path / "out", settings)

    accession_row = index_by("url", read_stored_rows(tmp_path / "out", "accessions"))[
        accession_url(1)
    ]
    package_row = index_by(
        "identifier", read_stored_rows(tmp_path / "out", "packages")
    )["donor"]
    object_row = index_by(
        "uri", read_stored_rows(tmp_path / "out", "archival_objects")
    )[object_uri(10)]
    assert (
        accession_row["remark"]
        == package_row["remark"]
        == object_row["remark"]
        == "kept"
    )
    assert accession_row["rights_statements"][0]["witness"] == "kept"
    assert package_row["identifiers"]["barcode"] == "kept"
    assert [inst["shelf"] for inst in object_row["instances"]] == [
        "kept",
        None,
        None,
        None,
    ]
    assert accession_row["archivesspace_identifier"] == "/repositories/7/accessions/1"
    assert (accession_row["accession_number"], accession_row["process_status"]) == (
        "2024:1501",
        31,
    )


def test_schema_merge_preserves_columns_and_fields_from_later_files(spark, tmp_path):
    for name, rows in harbour_tables().items():
        append_file(tmp_path / "in", name, rows[:1])
        extra_fields = {
            "remark": "kept",
            "rights_statements": [rights_statement(witness="kept")],
        }
        schema = f"{TABLES[name]}, remark string".replace(
            "statute_c", "witness string, statute_c"
        )
        append_file(
            tmp_path / "in", name, [row | extra_fields for row in rows[1:]], schema
        )

    jobs.catalog_packages(spark, tmp_path / "in", tmp_path / "out")

    for table in UPDATED_TABLES:
        rows_by_key = index_by(KEYS[table], read_stored_rows(tmp_path / "out", table))
        first_row, *later_rows = (
            rows_by_key[row[KEYS[table]]] for row in harbour_tables()[table]
        )
        assert first_row["remark"] is None
        extra_values = {
            (row["remark"], row["rights_statements"][0]["witness"])
            for row in later_rows
        }
        assert extra_values == {("kept", "kept")}


def test_new_uris_do_not_collide_with_referenced_uris(spark, tmp_path):
    tables = harbour_tables()
    tables["accessions"][1]["archivesspace_identifier"] = record_uri(8)
    tables["archival_objects"][0]["linked_agents"] = [{"ref": ADA}]
    tables["packages"][4]["identifiers"]["archivesspace_digital_objects"] = [
        digital_uri(21)
    ]
    input_dir = write_archive(tmp_path / "in", **tables)

    jobs.describe_transfers(spark, input_dir, tmp_path)
    attached = index_by(
        "identifier", collect_rows(jobs.attach_digitized_packages(spark, input_dir))
    )

    assert [row["uri"] for row in read_stored_rows(tmp_path, "new_accessions")] == [
        record_uri(9)
    ]
    assert {row["uri"] for row in read_stored_rows(tmp_path, "new_agents")} == {
        "/agents/people/2",
        OAKS,
    }
    assert attached["plain-scan"]["digital_object_uri"] == digital_uri(22)


def test_group_creation_clears_open_end_dates_of_already_described_transfer(
    spark, tmp_path
):
    overrides = {"rights_statements": [rights_statement(end_date="open")]}
    overrides["archivesspace_identifier"] = object_uri(9)
    input_dir = write_archive(
        tmp_path,
        packages=[intake_package(f"p{number}", number, number) for number in (1, 2, 3)],
        transfers=[
            transfer(number, 1 + number // 3, **overrides) for number in (1, 2, 3)
        ],
        accessions=[accession(1), accession(2)],
        aips=[aip("p1"), aip("p2")],
        archival_objects=[archival_object(9)],
    )
    rows = sorted(jobs.transfer_writeback(spark, input_dir).collect())
    assert [(row.completed, row.open_ends) for row in rows] == [
        (True, 0),
        (True, 1),
        (False, 1),
    ]
