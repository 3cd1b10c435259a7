"""Tests that partially written output is never exposed, overwritten or deleted."""

import pytest

from fondsmith import Settings
from fondsmith.sources.archive import Archive
from fondsmith.sources.folders import Folder
from fondsmith.sources.output import open_run
from tests.archives import append_file, aip


@pytest.fixture
def output(spark, tmp_path):
    return open_run("job", spark, tmp_path / "in", tmp_path / "out")[1]


def test_committed_table_is_not_recomputed_or_overwritten(spark, output):
    output.write("numbers", spark.range(3))
    assert output.write("numbers", spark.range(9)).count() == 3
    assert output.write("numbers", lambda: pytest.fail("built again")).count() == 3


def test_failed_write_leaves_no_table(spark, output, tmp_path):
    def write_then_fail(path):
        spark.range(3).write.parquet(path)
        raise ConnectionError

    with pytest.raises(ConnectionError):
        output.save("numbers", write_then_fail)
    assert not (tmp_path / "out" / "numbers.parquet").exists()
    with pytest.raises(FileNotFoundError):
        output.read("numbers")
    assert output.write("numbers", spark.range(9)).count() == 9


def test_table_requires_commit_marker_and_retry_completes_partial_move(
    spark, output, tmp_path, monkeypatch
):
    original_move = Folder.move

    def move_two_files_then_fail(folder, source, target):
        if target != "aips.parquet":
            return original_move(folder, source, target)
        for file in sorted(folder.files_in(source))[:2]:
            original_move(folder, f"{source}/{file}", f"{target}/{file}")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move", move_two_files_then_fail)
        output.write(
            "aips", spark.range(9, numPartitions=3).selectExpr("string(id) AS uuid")
        )
    assert (tmp_path / "out" / "aips.parquet" / "_SUCCESS").exists()
    assert not output.has("aips")
    with pytest.raises(FileNotFoundError, match="not whole"):
        Archive(spark, tmp_path / "out").table("aips")
    assert output.write("aips", lambda: pytest.fail("built again")).count() == 9


def test_write_rejects_unmanaged_directory_and_leaves_it_unchanged(
    spark, output, tmp_path
):
    append_file(tmp_path / "out", "aips", [aip("p")])
    with pytest.raises(FileExistsError):
        output.write("aips", spark.range(3))
    assert Archive(spark, tmp_path / "out").aips.count() == 1


def test_resume_requires_same_job_and_compatible_settings(spark, output, tmp_path):
    paths = (tmp_path / "in", tmp_path / "out")
    open_run("job", spark, *paths, Settings(files_per_batch=1))
    with pytest.raises(ValueError, match="another accession_year"):
        open_run("job", spark, *paths, Settings(accession_year=2030))
    with pytest.raises(ValueError, match="another job"):
        open_run("other job", spark, *paths)
    with pytest.raises(ValueError, match="own input"):
        open_run("job", spark, tmp_path / "in", tmp_path / "in")


def test_each_table_is_read_from_first_directory_containing_it(spark, tmp_path):
    append_file(tmp_path / "new", "aips", [aip("new")])
    append_file(tmp_path / "old", "aips", [aip("old")])
    append_file(tmp_path / "old", "packages", [{"identifier": "old"}])
    archive = Archive(spark, [tmp_path / "new", tmp_path / "old"])
    assert archive.aips.first().uuid == "aip-new"
    assert archive.packages.first().identifier == "old"


def test_appended_rows_are_included_only_if_newer_than_latest_snapshot(spark, tmp_path):
    suffixes = ["_added", "", "_added", ""]
    for age, suffix in enumerate(suffixes):
        append_file(
            tmp_path / str(age),
            f"digital_objects{suffix}",
            [{"uri": str(age)}],
            "uri string",
        )
    archive = Archive(spark, [tmp_path / str(age) for age in range(len(suffixes))])
    assert sorted(row.uri for row in archive.digital_objects.collect()) == ["0", "1"]
