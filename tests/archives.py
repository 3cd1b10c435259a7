"""Factories for valid rows, and helpers for writing and reading small test archives.

All names, titles and addresses are fictional.
"""

import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from fondsmith.sources.schemas import TABLES, parsed
from fondsmith.sql import get_job_sql


def transfer_url(number) -> str:
    return f"https://intake.example/api/transfers/{number}/"


def accession_url(number) -> str:
    return f"https://intake.example/api/accessions/{number}/"


def object_uri(number) -> str:
    return f"/repositories/2/archival_objects/{number}"


def digital_uri(number) -> str:
    return f"/repositories/2/digital_objects/{number}"


def record_uri(number) -> str:
    return f"/repositories/2/accessions/{number}"


def act(**changes) -> dict:
    return {
        "act": "publish",
        "grant_restriction": "allow",
        "start_date": "2001-02-03",
    } | changes


def rights_statement(**changes) -> dict:
    return {
        "rights_basis": "Copyright",
        "start_date": "2001-02-03",
        "rights_granted": [],
    } | changes


def accession(number, **changes) -> dict:
    return {
        "url": accession_url(number),
        "title": f"Harbour board papers {number}",
        "organization": "Harbour Board",
        "language": "eng",
        "resource": "/repositories/2/resources/1",
        "accession_number": "pending",
        "accession_date": "2024-03-01T09:00:00+01:00",
        "start_date": "1950-05-03T23:30:00-04:00",
        "end_date": "1961-11-21T00:00:00-05:00",
        "description": "Minutes and tide tables",
        "access_restrictions": "Reading room only",
        "use_restrictions": "",
        "acquisition_type": "deposit",
        "process_status": 10,
        "extent_size": 2048,
        "extent_files": 3,
        "creators": [{"name": "Ada Lind", "type": "person"}],
    } | changes


def metadata(**changes) -> dict:
    return {
        "title": "Tide tables",
        "source_organization": "Harbour Board",
        "internal_sender_description": "Loose sheets",
        "date_start": "1950-05-04",
        "date_end": "1951-01-15",
        "payload_oxum": "1024.2",
        "language": ["eng"],
        "record_creators": [],
    } | changes


def transfer(number, of_accession, **changes) -> dict:
    return {
        "url": transfer_url(number),
        "accession": accession_url(of_accession),
        "process_status": 70,
        "metadata": metadata(),
    } | changes


def package(identifier: str, day: int, origin: str, links: dict, **changes) -> dict:
    return {
        "identifier": identifier,
        "origin": origin,
        "created_time": f"2024-04-{day:02}T12:00:00Z",
        "identifiers": {"archivematica_uuid": f"aip-{identifier}"} | links,
    } | changes


def intake_package(identifier: str, day: int, of_transfer, **changes) -> dict:
    url = f"{transfer_url(of_transfer)}?format=json"
    return package(identifier, day, "aurora", {"aurora_package": url}, **changes)


def scan_package(
    identifier: str, day: int, of_object, origin="digitization", **changes
) -> dict:
    links = {"archivesspace_archival_object": object_uri(of_object)}
    return package(identifier, day, origin, links, **changes)


def aip(identifier: str, **changes) -> dict:
    return {
        "uuid": f"aip-{identifier}",
        "resource_uri": f"/aips/{identifier}",
    } | changes


def archival_object(number, **changes) -> dict:
    return {
        "uri": object_uri(number),
        "display_string": f"Folder {number}",
        "instances": [],
        "rights_statements": [],
    } | changes


def write_archive(archive_dir: Path, **tables: list[dict]) -> Path:
    """Write an archive with the given rows. Unspecified tables are written empty."""
    for name in TABLES:
        append_file(archive_dir, name, tables.get(name, []))
    return archive_dir


def append_file(
    archive_dir: Path, table: str, rows: list[dict], schema: str | None = None
) -> None:
    """Append rows as a new Parquet file, timestamped so a stream reads it after earlier files."""
    table_dir = archive_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / "_unfinished"
    arrow_schema = to_arrow_schema(parsed(schema or TABLES[table]))
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), temp_path)
    os.utime(temp_path, (1_700_000_000 + file_index,) * 2)
    temp_path.rename(table_dir / f"part-{file_index:03}.parquet")


def read_stored_rows(archive_dir: Path, table: str) -> list[dict]:
    return pq.read_table(archive_dir / f"{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by(key: str, rows: list[dict]) -> dict:
    """Index rows by the `key` column, asserting that its values are unique."""
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_sql(archive_dir: Path, query: str) -> pa.Table:
    """Run a DuckDB query against an archive's tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = archive_dir / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(job, actual: pa.Table, archive_dir: Path) -> int:
    """Assert that a job's result matches its reference SQL, and return the row count."""
    expected = run_sql(archive_dir, get_job_sql(job))
    assert actual.column_names == expected.column_names
    assert _multiset(actual) == _multiset(expected)
    return actual.num_rows


def _multiset(table: pa.Table) -> Counter:
    def round_if_float(value):
        return float(f"{value:.12g}") if isinstance(value, float) else value

    return Counter(
        tuple(map(round_if_float, row.values())) for row in table.to_pylist()
    )
