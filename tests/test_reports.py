"""Tests for reports against hand-computed results, covering date boundaries, ties, nulls and duplicates."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest

from fondsmith import jobs, reports
from fondsmith.sql import complete
from tests.archives import (
    accession,
    accession_url,
    act,
    append_file,
    aip,
    archival_object,
    digital_uri,
    intake_package,
    metadata,
    object_uri,
    record_uri,
    collect_rows,
    run_sql,
    scan_package,
    rights_statement,
    read_stored_rows,
    transfer,
    transfer_url,
    write_archive,
)
from tests.harbour import harbour_tables

YESTERDAY = "2025-06-30"
TODAY = "2025-07-01"
TOMORROW = "2025-07-02"
INVALID_RIGHTS = [
    rights_statement(
        start_date="soon", rights_granted=[act(grant_restriction="disallow")]
    )
]


@pytest.fixture
def check(spark, tmp_path):
    def run_and_compare(job, expected: list[tuple], **tables):
        rows = collect_rows(job(spark, write_archive(tmp_path, **tables)))
        assert Counter(tuple(row.values()) for row in rows) == Counter(expected)

    return run_and_compare


def timestamp_at(seconds: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def message(
    message_id, package_id, outcome, seconds, text=None, service="cataloguing"
) -> dict:
    base_fields = {"package_id": package_id, "service": service, "outcome": outcome}
    return base_fields | {
        "message_id": message_id,
        "message": text,
        "sent_at": timestamp_at(seconds),
    }


def rights_with_acts(*acts: dict) -> list[dict]:
    return [rights_statement(rights_granted=list(acts))]


def disallow_act(end_date: str | None, **overrides) -> dict:
    return act(grant_restriction="disallow", end_date=end_date, **overrides)


def transfer_with_metadata(
    transfer_id: int, accession_id: int = 1, status: int | None = 70, **overrides
) -> dict:
    return transfer(
        transfer_id, accession_id, process_status=status, metadata=metadata(**overrides)
    )


def test_retries_only_packages_whose_latest_status_is_not_success(check):
    messages = [
        *[message(1, "known", "FAILURE", 0)] * 2,
        message(2, "known", "STARTED", 5),
        message(4, "twin", "SUCCESS", 9),
        message(3, "twin", "FAILURE", 9),
        message(6, "lost", "FAILURE", 9),
        message(5, "lost", "SUCCESS", 9),
        message(7, "giver", "FAILURE", 1),
        message(8, "giver", "SUCCESS", 2, service="storage"),
        message(9, "unregistered", "FAILURE", 1),
    ]
    expected = [
        ("known", "STARTED", 1, "SUCCESS", 3, digital_uri(21)),
        ("giver", "FAILURE", 1, "SUCCESS", None, digital_uri(22)),
        ("lost", "FAILURE", 1, "FAILURE", None, None),
    ]
    check(
        jobs.retry_failed_packages,
        expected,
        status_messages=messages,
        **harbour_tables(),
    )


def test_terms_require_exact_match_in_their_own_vocabulary(check):
    creators = [
        {"type": creator_type}
        for creator_type in ("person", "Person", "Person", None, "", "file")
    ]
    expected = [
        ("transfer", transfer_url(1), "creator_type", "Person", 2),
        ("transfer", transfer_url(1), "creator_type", "", 1),
        ("transfer", transfer_url(1), "creator_type", "file", 1),
        ("archival_object", object_uri(2), "level", "file ", 1),
        ("archival_object", object_uri(2), "container_type", "crate", 1),
    ]
    instances = [None, {"sub_container": {"type_2": "crate"}}]
    check(
        reports.vocabulary_violations,
        expected,
        accessions=[accession(1)],
        transfers=[transfer_with_metadata(1, record_creators=creators)] * 2,
        archival_objects=[
            archival_object(1, level="file"),
            archival_object(2, level="file ", instances=instances),
        ],
        vocabularies=[
            {"vocabulary": "creator_type", "term": "person"},
            {"vocabulary": "level", "term": "file"},
        ],
    )


def test_accession_number_audit_compares_numerically(check):
    identifiers = ["2024-7", "2024-007-b", "2024-999", "2024-1000", "2025-0"]
    identifiers += [None, "2026:001", "26-1", "2026-1x", "2026-" + "1" * 19]
    rows = [
        {"uri": record_uri(n), "identifier": identifier}
        for n, identifier in enumerate(identifiers)
    ]
    expected = [
        ("2024", 4, 7, 1000, 991, 1, "2024:1001"),
        ("2025", 1, 0, 0, 0, 0, "2025:001"),
    ]
    check(reports.accession_number_audit, expected, catalog_accessions=rows)


def test_canonical_digital_object_is_oldest_referenced_object(check):
    create_times = {1: "2020-01-01T00:00:00Z", 2: "never", 9: "2024-01-01T00:00:00Z"}
    create_times[10] = "2024-01-01T02:00:00+02:00"
    digital_objects = [
        {
            "uri": digital_uri(number),
            "digital_object_id": "p",
            "create_time": create_time,
        }
        for number, create_time in create_times.items()
    ]
    archival_objects = [
        archival_object(
            key,
            instances=[
                {"digital_object": {"ref": digital_uri(n)}} for n in referenced_ids
            ],
        )
        for key, referenced_ids in enumerate([(2, 2, 9, 10), (2,)])
    ]
    expected = [
        (digital_uri(1), "p", "unattached", 0, digital_uri(10)),
        (digital_uri(2), "p", "duplicate", 2, digital_uri(10)),
        (digital_uri(9), "p", "duplicate", 1, digital_uri(10)),
        ("alone", "q", "unattached", 0, None),
    ]
    digital_objects.append({"uri": "alone", "digital_object_id": "q"})
    check(
        reports.surplus_digital_objects,
        expected,
        digital_objects=digital_objects,
        archival_objects=archival_objects,
    )


def test_storage_is_reconciled_by_exact_uuid(check):
    uuids = {
        "a": "aip-a",
        "twin": "aip-a",
        "zero": "aip-zero",
        "blank": "",
        "upper": "AIP-LOST",
    }
    packages = [
        {"identifier": package_id, "identifiers": {"archivematica_uuid": uuid}}
        for package_id, uuid in uuids.items()
    ]
    expected = [
        ("a", "aip-a", "stored", 5, None),
        ("twin", "aip-a", "stored", 5, None),
        ("zero", "aip-zero", "error", None, 0),
        ("blank", "", "no_uuid", None, None),
        ("bare", None, "no_uuid", None, None),
        ("upper", "AIP-LOST", "missing", None, None),
        (None, "aip-lost", "unregistered", None, None),
    ]
    aips = [aip("a", size_bytes=5), aip("zero", error_code=0), aip("lost")]
    packages.append({"identifier": "bare"})
    check(reports.storage_reconciliation, expected, packages=packages, aips=aips)


def test_transfers_are_compared_with_raw_accession_dates(check):
    transfers = [
        *[
            transfer_with_metadata(
                1, status=90, date_start="1950-05-03", date_end="1961-11-21"
            )
        ]
        * 2,
        transfer_with_metadata(2, payload_oxum="1024.1", date_start="1950-05-02"),
        transfer_with_metadata(
            3, payload_oxum="1.2.3", date_start="1900", date_end="1961-11-22"
        ),
        transfer_with_metadata(4, 2, date_start="1900-01-01"),
    ]
    accessions = [
        accession(1),
        accession(2, end_date="1961", extent_size=None),
        accession(3),
    ]
    expected = [
        (accession_url(1), 3, 1, 1, 2048, 3, True, 2),
        (accession_url(2), 1, 0, 0, 1024, 2, None, None),
        (accession_url(3), 0, 0, 0, 0, 0, False, 0),
    ]
    check(
        reports.accession_reconciliation,
        expected,
        accessions=accessions,
        transfers=transfers,
    )


def test_membership_comparison_ignores_url_format(check):
    links = [
        "http://old/transfers/1?x=/",
        *[transfer_url(2)] * 2,
        "transfers/3",
        "9",
        None,
    ]
    accessions = [
        accession(1, transfers=[{"url": link} for link in links]),
        accession(2),
    ]
    expected = [
        (accession_url(1), transfer_url(2), "not_claimed", accession_url(2)),
        (accession_url(2), transfer_url(2), "not_listed", accession_url(2)),
        (accession_url(1), transfer_url(3), "not_claimed", None),
    ]
    check(
        reports.accession_membership_mismatches,
        expected,
        accessions=accessions,
        transfers=[transfer(1, 1), transfer(2, 2), transfer(3, 404), transfer(4, 404)]
        * 2,
    )


def test_rights_in_force_treats_start_and_end_dates_as_inclusive(check):
    transfer_rights = rights_with_acts(
        disallow_act(TODAY),
        disallow_act("2030-01-01", start_date=TOMORROW),
        act(start_date=TODAY),
        disallow_act(YESTERDAY, act="use"),
        act(act="use", start_date=None, end_date="open"),
    )
    package_rights = rights_with_acts(
        disallow_act("2030-01-01"),
        disallow_act("open"),
        *[act(act="use", grant_restriction="Allow")] * 2,
    )
    packages = [
        intake_package("in", 1, 1, rights_statements=package_rights),
        intake_package("lost", 1, 404, rights_statements=package_rights),
        scan_package("scan", 1, 1, rights_statements=package_rights),
        scan_package("unsound", 1, 1, rights_statements=INVALID_RIGHTS),
    ]
    expected = [
        ("in", "publish", 2, "disallow", True, date(2025, 7, 1)),
        ("in", "use", 1, "allow", False, None),
        ("scan", "publish", 2, "disallow", False, None),
        ("scan", "use", 2, "conditional", False, None),
    ]
    transfers = [transfer(1, 1, rights_statements=transfer_rights)] * 2
    check(reports.rights_in_force, expected, packages=packages, transfers=transfers)


def test_transfer_is_released_when_its_last_embargo_expires(check):
    rights = [
        rights_with_acts(disallow_act(TODAY)),
        rights_with_acts(
            disallow_act("2026-01-01"), disallow_act("2028-05-05", act="disseminate")
        ),
        rights_with_acts(disallow_act("2028-02-02", start_date="2027-01-01")),
        rights_with_acts(disallow_act("2026-01-01"), disallow_act("open")),
        rights_with_acts(disallow_act(YESTERDAY), disallow_act(None, act="use"), act()),
        INVALID_RIGHTS,
    ]
    transfers = [
        transfer(n, 1, rights_statements=statements)
        for n, statements in enumerate(rights)
    ] * 2
    transfers.append(
        transfer(
            9,
            1,
            metadata=None,
            rights_statements=rights_with_acts(disallow_act(TOMORROW)),
        )
    )
    expected = [
        ("Harbour Board", 2025, 1, date(2025, 7, 1), 1),
        ("Harbour Board", 2028, 2, date(2028, 2, 2), 3),
        ("Harbour Board", None, 1, None, None),
        (None, 2025, 1, date(2025, 7, 2), 1),
    ]
    check(reports.embargo_expiry_calendar, expected, transfers=transfers)


def test_restrictions_are_counted_once_per_record_for_published_objects_only(check):
    restrictions = rights_with_acts(
        disallow_act(TODAY),
        disallow_act("open"),
        disallow_act("OPEN"),
        disallow_act(YESTERDAY),
        disallow_act(None, start_date="x"),
    )
    restricted_object = archival_object(
        1,
        rights_statements=[
            {"acts": [{"act_type": "publish", "restriction": "disallow"}]}
        ],
        instances=[
            {"digital_object": {"ref": uri}} for uri in ("shown", "shown", "hidden")
        ],
    )
    check(
        reports.published_despite_restriction,
        [("shown", "package", "p", 2), ("shown", "archival_object", object_uri(1), 1)],
        packages=[intake_package("p", 1, 1, rights_statements=restrictions)],
        archival_objects=[restricted_object],
        digital_objects=[
            {"uri": "shown", "digital_object_id": "p", "publish": True},
            {"uri": "hidden", "digital_object_id": "p"},
        ],
    )


def test_rights_divergence_ignores_order_case_and_notes(check):
    accession_rights = rights_with_acts(act(), disallow_act(None))
    equivalent_statement = rights_statement(
        rights_basis="COPYRIGHT",
        end_date="Open",
        basis_note="By letter",
        rights_granted=[disallow_act("open"), act(granted_note="Ask"), act()],
    )
    rights = {
        1: [equivalent_statement, equivalent_statement],
        2: None,
        10: [],
        3: rights_with_acts(act()),
        4: INVALID_RIGHTS,
    }
    transfers = [
        transfer(n, 1, rights_statements=statements) for n, statements in rights.items()
    ] * 2
    check(
        reports.rights_divergence,
        [
            (accession_url(1), 4, 3, 3, transfer_url(10)),
            (accession_url(2), 1, 1, 0, None),
        ],
        transfers=[*transfers, transfer(5, 2, rights_statements=[]), transfer(6, 3)],
        accessions=[
            accession(1, rights_statements=accession_rights),
            accession(2),
            accession(3, rights_statements=INVALID_RIGHTS),
        ],
    )


def test_rollup_grain_distinguishes_null_groups_from_subtotals(check):
    transfers = [
        *[transfer_with_metadata(1, status=90, record_type="maps", payload_oxum="50.1")]
        * 2,
        transfer_with_metadata(2, record_type="", payload_oxum="25.2"),
        transfer_with_metadata(3, status=None, payload_oxum="-5.2"),
        transfer_with_metadata(4, source_organization="", payload_oxum="25.4"),
    ]
    expected = [
        ("type", "Harbour Board", "maps", 1, 1, 50, 1, 0.5),
        ("type", "Harbour Board", None, 2, 0, 25, 2, 0.25),
        ("type", None, None, 1, 0, 25, 4, 0.25),
        ("organization", "Harbour Board", None, 3, 1, 75, 3, 0.75),
        ("organization", None, None, 1, 0, 25, 4, 0.25),
        ("total", None, None, 4, 1, 100, 7, 1.0),
    ]
    check(reports.intake_volume_rollup, expected, transfers=transfers)


def test_attempt_outcome_is_determined_by_next_message_only(check):
    messages = [
        message(1, "p", "STARTED", 0),
        message(2, "p", "STARTED", 0),
        message(4, "p", "FAILURE", 1.9999),
        message(3, "p", "SUCCESS", 3),
        message(5, "p", "STARTED", 4),
        message(6, "p", "SUCCESS", 5, service="storage"),
    ]
    expected = [
        (1, "p", "cataloguing", 1, timestamp_at(0), "abandoned", None, None),
        (
            2,
            "p",
            "cataloguing",
            2,
            timestamp_at(0),
            "FAILURE",
            timestamp_at(1.9999),
            1999,
        ),
        (5, "p", "cataloguing", 3, timestamp_at(4), "open", None, None),
    ]
    check(reports.run_attempts, expected, status_messages=messages[::-1] * 2)


def test_failure_summary_masks_ids_and_numbers_and_ranks_ties_equally(check):
    messages = [
        *[message(1, "p1", "FAILURE", 1, "p1 gave 503\ntrace")] * 2,
        message(2, "p1", "FAILURE", 2, "p1 gave 7"),
        message(3, "p1", "SUCCESS", 2),
        message(4, "p2", "FAILURE", 3, "p2 gave 404"),
        message(5, "p2", "SUCCESS", 4),
        message(6, "p2", "FAILURE", 5),
        message(7, "p3", "FAILURE", 6, "p1 gave 1"),
    ]
    expected = [
        ("cataloguing", "<id> gave #", 3, 2, 1, timestamp_at(1), timestamp_at(3), 1),
        ("cataloguing", "", 1, 1, 0, timestamp_at(5), timestamp_at(5), 2),
        ("cataloguing", "p# gave #", 1, 1, 0, timestamp_at(6), timestamp_at(6), 2),
    ]
    check(reports.failure_reason_summary, expected, status_messages=messages)


def test_step_durations_use_timestamp_order_and_exact_median(check):
    def make_event(
        step: str | None, seconds: float, event_type: str = "Accept"
    ) -> dict:
        return {
            "summary": step,
            "type": event_type,
            "end_time": timestamp_at(seconds).isoformat(),
        }

    histories = [
        [
            make_event("check", 1),
            {"summary": "lost", "end_time": "noon"},
            make_event("scan", 0),
        ],
        [make_event("scan", 0), make_event("check", 2.5, "Reject")],
        [make_event("check", 3.5), make_event("scan", 0, "Reject")],
        [make_event(None, 13), make_event("check", 13), make_event("scan", 0)],
        None,
    ]
    transfers = [transfer(n, 1, events=events) for n, events in enumerate(histories)]
    expected = [
        ("scan", "check", 4, 1, 5.0, 3.0, 13.0),
        ("check", None, 1, 0, 0.0, 0.0, 0.0),
    ]
    check(
        reports.transfer_step_durations, expected, transfers=[*transfers, transfers[0]]
    )


def test_frequent_creators_includes_creator_at_frequency_threshold(check):
    names = ["Ada"] * 996 + ["Bo"] * 2 + ["bo", None]
    creators = [{"name": name, "type": "person"} for name in names]
    transfers = [
        transfer_with_metadata(
            1, record_creators=[*creators, {"name": "Bo", "type": "cat"}]
        )
    ] * 2
    expected = [("person", "Ada", 996, 1000), ("person", "Bo", 2, 1000)]
    check(reports.frequent_creators, expected, transfers=transfers)


def test_blocking_records_counts_all_packages_depending_on_missing_row(check):
    packages = [intake_package(f"p{n}", 9 - n, min(n, 5)) for n in range(1, 8)]
    packages += [
        intake_package("unlinked", 1, 1, identifiers=None),
        intake_package("stray", 1, 6),
    ]
    expected = [
        ("accessions", accession_url(404), "read", "Accession not found", 4, "p4"),
        ("transfers", transfer_url(5), "read", "Transfer not found", 3, "p7"),
        (
            "transfers",
            transfer_url(6),
            "read",
            "Transfer names no accession",
            1,
            "stray",
        ),
        ("packages", "unlinked", "read", "Package names no transfer", 1, "unlinked"),
    ]
    transfers = [
        *(transfer(n, 404) for n in range(1, 5)),
        transfer(6, 1, accession=None),
    ]
    check(reports.blocking_records, expected, packages=packages, transfers=transfers)


def test_blocking_records_matches_sql_implementation(spark, messy_archive):
    expected = run_sql(messy_archive, complete("SELECT * FROM blamed_rows")).to_pylist()
    actual = collect_rows(reports.blocking_records(spark, messy_archive).drop("cause"))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_new_components_have_no_drift_and_each_edit_is_reported_once(
    spark, sample_archive, tmp_path
):
    jobs.catalog_packages(spark, sample_archive, tmp_path / "run")
    new_components = read_stored_rows(tmp_path / "run", "new_components")
    uris = {component["uri"] for component in new_components}
    baseline_drift = reports.component_drift(
        spark, tmp_path / "run", "archival_objects"
    ).collect()
    assert len(uris) > 100 and uris.isdisjoint(row.uri for row in baseline_drift)

    with_new_title, without_file_count, with_extra_date = new_components[:3]
    expected = {
        (with_new_title["uri"], "title", with_new_title["title"], "Renamed"),
        (
            without_file_count["uri"],
            "extent_files",
            without_file_count["extents"][1]["number"],
            None,
        ),
    }
    with_new_title["title"] = "Renamed"
    del without_file_count["extents"][1]
    with_extra_date["dates"].insert(0, {"label": "digitized", "begin": "2020"})
    append_file(tmp_path, "component_descriptions", new_components)
    drift_rows = reports.component_drift(spark, [tmp_path, tmp_path / "run"]).collect()
    assert sorted(row[1:] for row in drift_rows) == sorted(expected)
