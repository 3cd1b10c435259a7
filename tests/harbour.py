"""A small synthetic archive in which each package covers a different test scenario."""

from datetime import UTC, datetime

from tests.archives import (
    accession,
    act,
    aip,
    archival_object,
    digital_uri,
    intake_package,
    metadata,
    object_uri,
    record_uri,
    scan_package,
    rights_statement,
    transfer,
)

BOX = {
    "instance_type": "text",
    "sub_container": {"type_2": "folder", "indicator_2": "4"},
}

DONOR_RIGHTS = rights_statement(
    rights_basis="Other",
    other_basis="Donor",
    jurisdiction="se",
    end_date="OPEN",
    basis_note="Agreed by letter",
    rights_granted=[
        act(end_date="open", granted_note="Ask first"),
        act(act="replicate"),
    ],
)


def harbour_tables() -> dict[str, list[dict]]:
    packages = [
        intake_package("bad-rights", 1, of_transfer=1),
        intake_package("donor", 2, of_transfer=2),
        intake_package("bad-payload", 3, of_transfer=3),
        intake_package("twin", 4, of_transfer=2),
        intake_package("known", 5, of_transfer=4),
        intake_package("lost", 6, of_transfer=404),
        intake_package("bad-accession", 7, of_transfer=5),
        scan_package("plain-scan", 8, of_object=10),
        scan_package(
            "bad-scan",
            9,
            of_object=10,
            rights_statements=[rights_statement(start_date="soon")],
        ),
        scan_package(
            "giver", 10, 10, "av digitization", rights_statements=[DONOR_RIGHTS]
        ),
        scan_package(
            "too-late", 11, of_object=10, rights_statements=[rights_statement()] * 2
        ),
        scan_package("unstored", 12, of_object=10),
    ]
    creators = [
        {"name": "Oak family", "type": "family"},
        {"name": "Ada Lind", "type": "person"},
        {"name": "Oak family", "type": "family"},
    ]
    donor_transfer = transfer(
        2,
        of_accession=1,
        metadata=metadata(language=["eng", "swe"], record_creators=creators),
        rights_statements=[DONOR_RIGHTS],
        events=[{"summary": "Received"}],
    )
    harbour_board_agent = {
        "uri": "/agents/corporate_entities/5",
        "agent_type": "organization",
        "title": "Harbour Board",
        "modified": datetime(2020, 1, 1, tzinfo=UTC),
        "is_indexed": True,
    }
    return {
        "packages": packages,
        "aips": [aip(row["identifier"]) for row in packages[:-1]]
        + [aip("unstored", error_code=0)],
        "transfers": [
            transfer(
                1,
                of_accession=1,
                rights_statements=[rights_statement(rights_granted=None)],
            ),
            donor_transfer,
            donor_transfer,
            transfer(
                3, of_accession=1, metadata=metadata(payload_oxum="12", title=None)
            ),
            transfer(
                4,
                of_accession=2,
                archivesspace_identifier=object_uri(9),
                rights_statements=[DONOR_RIGHTS],
            ),
            transfer(5, of_accession=3),
        ],
        "accessions": [
            accession(
                1,
                archivesspace_identifier="",
                rights_statements=[rights_statement(end_date="open")],
            ),
            accession(
                2,
                title=None,
                archivesspace_identifier=record_uri(7),
                archivesspace_group_identifier=object_uri(8),
            ),
            accession(3, end_date="1961"),
        ],
        "archival_objects": [
            archival_object(8),
            archival_object(9),
            archival_object(10, instances=[BOX], lock_version=3),
        ],
        "digital_objects": [{"uri": digital_uri(20), "digital_object_id": "elsewhere"}],
        "catalog_agents": [harbour_board_agent],
        "catalog_accessions": [
            {"uri": record_uri(7), "identifier": "2025-999"},
            {"uri": record_uri(6), "identifier": "2024-1500"},
        ],
    }
