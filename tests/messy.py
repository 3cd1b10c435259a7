"""Generate a small random archive with frequent data quality issues of every kind.

All data is synthetic, and the malformed values are intentional.
"""

import random
from datetime import UTC, datetime, timedelta

from tests.archives import (
    accession_url,
    digital_uri,
    object_uri,
    record_uri,
    transfer_url,
)

_NOW = datetime(2025, 7, 1, tzinfo=UTC)
_VALID_DATES = [
    "0987-03-04",
    "1950-05-03",
    "2000-02-29",
    "2025-06-30",
    "2025-07-01",
    "2025-07-02",
]
_VALID_DATES += ["2031-12-31", "2040-01-09"]
_INVALID_DATES = [
    "",
    "2023-02-29",
    "2020-1-5",
    "2020-01-05\n",
    " 2020-01-05",
    "2020",
    "0000-01-01",
]
_INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "2024-01-01",
    "2024-01-01T10:00:00",
    "2024-01-01T24:00:00Z",
]
_INVALID_TIMESTAMPS += [
    "2024-02-30T10:00:00Z",
    "2024-01-01T10:00:00.1234567Z",
    "2024-01-01T10:00:00+0100",
]
_TEXTS = ["", " ", "Minutes", 'Tides, "high"\nand low', "Zoë's \\ letters 😀"]
_NAMES = [
    "Ada Lind",
    "Lind, Ada",
    "ada  lind",
    "Lind, Ada, 1901-1980",
    "Ada Lint",
    "",
    " ",
    "Åke",
]
_NAMES += [
    "René Oak",
    "René Oak",
    "Rene Oak",
    "Oak, ",
    "Harbour Board",
    "a:b",
    "--",
    "😀 Ltd",
]
_NAMES += ["～ Ltd", "Ada Lind"]
_AGENT_PATHS = {
    "person": "people",
    "organization": "corporate_entities",
    "family": "families",
}
_ORIGINS = ["aurora"] * 6 + ["digitization"] * 3 + ["av digitization", "legacy digital"]

_PACKAGES = 400
_TRANSFERS = 160
_ACCESSIONS = 50
_OBJECTS = 90
_DIGITAL_OBJECTS = 70


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    tables = _MessyDataGenerator(seed).tables()
    return tables | {"component_descriptions": tables["archival_objects"]}


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        vocabularies = {
            "creator_type": list(_AGENT_PATHS),
            "level": ["file"],
            "relator": ["aut", "Aut"],
        }
        return {
            "packages": [self.package(n) for n in range(_PACKAGES)],
            "transfers": self.with_copies(
                [self.transfer(n) for n in range(_TRANSFERS)]
            ),
            "accessions": [self.accession(n) for n in range(_ACCESSIONS)],
            "aips": [self.aip(n) for n in range(10, _PACKAGES + 10)],
            "archival_objects": [self.archival_object(n) for n in range(_OBJECTS)],
            "digital_objects": [
                self.digital_object(n) for n in range(_DIGITAL_OBJECTS)
            ],
            "catalog_agents": [self.agent(n) for n in range(60)],
            "catalog_accessions": [self.accession_record(n) for n in range(40)],
            "package_arrivals": self.with_copies([self.arrival(n) for n in range(500)]),
            "status_messages": self.with_copies([self.message(n) for n in range(1500)]),
            "staged_archives": self.staged_archives(),
            "vocabularies": [
                {"vocabulary": name, "term": term, "label": term}
                for name, terms in vocabularies.items()
                for term in terms
            ],
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, value, *dirty_values, rate=0.04):
        """Return null or one of `dirty_values` with probability `rate`, otherwise `value`."""
        return self.pick(None, *dirty_values) if self.random.random() < rate else value

    def some(self, factory, most=3, rate=0.03):
        items = [
            self.mostly(factory(), rate=rate / 2)
            for _ in range(self.random.randint(0, most))
        ]
        return self.mostly(items, rate=rate)

    def one_in(self, row_count: int) -> int:
        """Return a random row index, occasionally out of range to create a dangling reference."""
        return self.random.randrange(row_count + 3)

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def text(self, rate=0.01):
        return self.mostly(self.pick(*_TEXTS), rate=rate)

    def day(self):
        return self.mostly(self.pick(*_VALID_DATES), *_INVALID_DATES, rate=0.02)

    def time(self):
        date_part = self.pick("2024-12-31", "2025-01-01")
        time_part = self.pick("00:00:00", "01:00:00", "23:00:00")
        fraction = self.pick("", "", ".5", ".000001")
        offset = self.pick("Z", "+01:00", "-01:00", "+05:30")
        return self.mostly(
            f"{date_part}{self.pick('T', ' ')}{time_part}{fraction}{offset}",
            *_INVALID_TIMESTAMPS,
        )

    def moment(self):
        half_hours = self.random.randrange(120)
        micros = self.pick(0, 0, 0, 1, 1999)
        return _NOW - timedelta(minutes=30 * half_hours, microseconds=micros)

    def link(self, url):
        path = url.removeprefix("https://intake.example/api/")
        url_variant = self.pick(
            url, url[:-1], f"{url}/?to=/a/b/", f"http://old:80/v1/{path}", path
        )
        return self.mostly(url_variant, "", "/", "pending", "?transfers/1", url.upper())

    def blank_or(self, uri):
        return self.pick(None, "", uri, uri)

    def creators(self):
        def make_creator():
            agent_type = self.mostly(self.pick(*_AGENT_PATHS), "Person", "", rate=0.02)
            return {
                "name": self.mostly(self.pick(*_NAMES), rate=0.01),
                "type": agent_type,
            }

        return self.some(make_creator)

    def act(self, act_field, restriction_field):
        return {
            act_field: self.mostly(
                self.pick("publish", "publish", "disseminate", "Publish"), rate=0.01
            ),
            restriction_field: self.mostly(
                self.pick("allow", "disallow", "disallow", ""), rate=0.01
            ),
            "start_date": self.pick(None, self.day()),
            "end_date": self.mostly(
                self.pick(None, "open", self.day(), self.day()), "OPEN", rate=0.02
            ),
        }

    def rights(self):
        def make_act():
            return self.act("act", "grant_restriction") | {
                "granted_note": self.text(0.3)
            }

        def make_statement():
            note_fields = (
                "basis_note",
                "copyright_status",
                "terms",
                "statute_citation",
            )
            return {name: self.text(0.3) for name in note_fields} | {
                "rights_basis": self.mostly(
                    self.pick("Copyright", "copyright", "OTHER", ""), rate=0.01
                ),
                "other_basis": self.pick(None, "", "Donor"),
                "jurisdiction": self.pick(None, "", "us"),
                "determination_date": self.pick(None, self.day()),
                "start_date": self.pick(None, None, self.day()),
                "end_date": self.pick(None, "open", "Open", self.day()),
                "rights_granted": self.some(make_act, most=2, rate=0.02),
            }

        return self.some(make_statement, most=2)

    def package(self, number):
        identifiers = {
            "aurora_package": self.link(transfer_url(self.one_in(_TRANSFERS))),
            "archivematica_uuid": self.mostly(f"aip-{number}", "", "AIP-11", "aip-11"),
            "archivesspace_resource": self.pick(None, "/repositories/2/resources/99"),
            "archivesspace_group": self.pick(None, ""),
            "archivesspace_archival_object": self.mostly(
                object_uri(self.one_in(_OBJECTS)), ""
            ),
            "archivesspace_digital_objects": self.some(
                lambda: digital_uri(self.one_in(_DIGITAL_OBJECTS)), most=2, rate=0.3
            ),
        }
        return {
            "identifier": f"p{number}",
            "origin": self.mostly(
                self.pick(*_ORIGINS), "", "Aurora", "AV Digitization", "aurora "
            ),
            "created_time": self.time(),
            "rights_statements": self.rights(),
            "identifiers": self.mostly(identifiers, rate=0.02),
        }

    def transfer(self, number):
        def make_event():
            summary = self.pick("Received", "Checked", "Appraised", None)
            event_type = self.pick("Accept", "Reject", None)
            return {"type": event_type, "summary": summary, "end_time": self.time()}

        metadata = {
            "title": self.text(),
            "source_organization": self.mostly(self.pick(*_NAMES[:7]), rate=0.02),
            "internal_sender_description": self.text(),
            "date_start": self.day(),
            "date_end": self.day(),
            "payload_oxum": self.mostly(
                self.pick("10.1", "10.1", "007.02", "a.b", ".", "1234567890123456.1"),
                "1",
                "1.2.3",
            ),
            "record_type": self.pick(None, "", "letters", "maps"),
            "language": self.mostly(
                self.pick(["eng"], ["eng", "eng"], [None], ["fra", None]), []
            ),
            "record_creators": self.creators(),
        }
        return {
            "url": transfer_url(number),
            "accession": self.link(
                accession_url(self.pick(0, *[self.one_in(_ACCESSIONS)] * 3))
            ),
            "archivesspace_identifier": self.blank_or(
                object_uri(self.one_in(_OBJECTS))
            ),
            "archivesspace_parent_identifier": self.blank_or(object_uri(1)),
            "created_time": self.time(),
            "process_status": self.pick(None, 70, 90),
            "metadata": self.mostly(metadata, rate=0.02),
            "rights_statements": self.rights(),
            "events": self.some(make_event, most=5),
        }

    def accession(self, number):
        text_fields = (
            "title",
            "language",
            "accession_date",
            "description",
            "acquisition_type",
        )
        text_fields += ("access_restrictions", "use_restrictions")
        return {name: self.text() for name in text_fields} | {
            "url": accession_url(number),
            "organization": self.mostly(self.pick(*_NAMES), rate=0.02),
            "resource": self.mostly("/repositories/2/resources/1"),
            "accession_number": self.pick(None, "", "2021:068"),
            "start_date": self.time(),
            "end_date": self.time(),
            "appraisal_note": self.text(0.3),
            "archivesspace_identifier": self.blank_or(record_uri(self.one_in(40))),
            "archivesspace_group_identifier": self.blank_or(
                object_uri(self.one_in(_OBJECTS))
            ),
            "process_status": self.pick(None, 10),
            "extent_size": self.mostly(self.pick(0, 10, 20), rate=0.02),
            "extent_files": self.mostly(self.pick(0, 1, 2), rate=0.02),
            "creators": self.creators(),
            "rights_statements": self.rights(),
            "transfers": self.some(
                lambda: {"url": self.link(transfer_url(self.one_in(_TRANSFERS)))},
                most=40,
            ),
        }

    def aip(self, number):
        return {
            "uuid": f"aip-{number}",
            "resource_uri": self.mostly(f"/aips/{number}", ""),
            "size_bytes": self.mostly(self.random.randrange(10**12), 0),
            "error_code": self.mostly(None, 0, 404),
        }

    def external_ids(self):
        def make_external_id():
            url = self.pick(
                transfer_url(self.one_in(30)), accession_url(self.one_in(15))
            )
            return {
                "external_id": self.link(url),
                "source": self.pick("aurora", "aurora", "other"),
            }

        return self.some(make_external_id)

    def archival_object(self, number):
        def make_instance():
            object_ref = {
                "ref": self.mostly(digital_uri(self.one_in(_DIGITAL_OBJECTS)), "")
            }
            return self.pick(
                {"digital_object": object_ref}, {"sub_container": {"type_2": "Box"}}
            )

        def make_statement():
            acts = self.some(lambda: self.act("act_type", "restriction"))
            return {
                "rights_type": self.pick(None, "", "other", "Other", "license"),
                "acts": acts,
            }

        def make_agent_link():
            relator = self.pick(None, "aut", "AUT", "")
            return {"ref": f"/agents/people/{self.one_in(60)}", "relator": relator}

        parent_uri = object_uri(
            self.pick(*[number - 1] * 6, number + 1, self.one_in(_OBJECTS))
        )
        return {
            "uri": object_uri(number),
            "title": self.text(),
            "display_string": self.text(0.05),
            "level": self.pick("file", "recordgrp", "File", None),
            "create_time": self.time(),
            "publish": self.mostly(True, False, rate=0.2),
            "parent": self.mostly(
                {"ref": parent_uri},
                {},
                {"ref": ""},
                {"ref": object_uri(number)},
                rate=0.15,
            ),
            "external_ids": self.external_ids(),
            "dates": self.some(
                lambda: {"label": self.pick("creation", "other"), "begin": self.day()}
            ),
            "extents": self.some(
                lambda: {"extent_type": self.pick("bytes", "files"), "number": "10"}
            ),
            "linked_agents": self.some(make_agent_link),
            "rights_statements": self.pick([], [], self.some(make_statement, rate=0.1)),
            "instances": self.some(make_instance, most=4, rate=0.05),
        }

    def digital_object(self, number):
        use_statements = (None, "aip", "download", "iiif-manifest", "Download")
        return {
            "uri": digital_uri(number),
            "digital_object_id": f"p{self.one_in(40)}",
            "create_time": self.time(),
            "publish": self.pick(True, True, False, None),
            "file_versions": self.some(
                lambda: {"file_uri": "old", "use_statement": self.pick(*use_statements)}
            ),
        }

    def agent(self, number):
        agent_type = self.pick("person", *_AGENT_PATHS)
        return {
            "uri": f"/agents/{_AGENT_PATHS[agent_type]}/{number}",
            "agent_type": agent_type,
            "title": self.pick(*_NAMES),
            "modified": _NOW - timedelta(seconds=self.pick(0, 360, 360.000001, 9000)),
            "is_indexed": self.pick(True, False),
        }

    def accession_record(self, number):
        identifiers = (
            "2025-998",
            "2025-0998-A",
            "2025-7",
            "2025-007",
            "2024-1200",
            "2025-5000b",
        )
        identifiers += (
            "2025:6000",
            "2025-" + "9" * 19,
            "2025-12-",
            "1999-0",
            "GIFT-1",
            None,
        )
        return {
            "uri": record_uri(number),
            "identifier": self.pick(*identifiers),
            "create_time": self.time(),
            "external_ids": self.external_ids(),
        }

    def arrival(self, number):
        package_id = self.mostly(
            f"p{self.pick(self.one_in(40), self.one_in(_PACKAGES))}", ""
        )
        timestamps = {"sent_at": self.moment(), "queued_at": _NOW}
        return {"message_id": number, "package_id": package_id} | timestamps

    def message(self, number):
        package_id = self.pick("p12", "", *[f"p{self.one_in(120)}"] * 4)
        sent_at = self.moment()
        texts = (
            None,
            "",
            f"No {package_id} after {number} s",
            f"Stopped\nin step {number}",
        )
        return {
            "message_id": number,
            "package_id": package_id,
            "service": self.pick("cataloguing", "cataloguing", "storage"),
            "outcome": self.pick(
                *["STARTED", "STARTED", "SUCCESS", "FAILURE"] * 5, "PAUSED"
            ),
            "message": self.pick(*texts),
            "sent_at": sent_at,
            "queued_at": sent_at
            + timedelta(seconds=self.pick(1, 3600, 3600.000001, 250_000)),
        }

    def staged_archives(self):
        prefixes = ("intake/", "intake/", "scans/", "scans/av/", "")
        keys = [f"{self.pick(*prefixes)}p{number}.tar.gz" for number in range(150)]
        keys += [
            "intake/.tar.gz",
            "intake/p1.TAR.GZ",
            "notes.txt",
            "scans/nobody.tar.gz",
        ]
        return [
            {
                "object_key": key,
                "size_bytes": self.pick(0, 77),
                "last_modified": self.moment(),
            }
            for key in keys
        ]
