import json

import pytest

from fondsmith import Settings
from fondsmith.cli import JOBS, main
from tests.archives import index_by, read_stored_rows, write_archive
from tests.harbour import harbour_tables


def test_runs_job_with_settings_file(spark, tmp_path):
    write_archive(tmp_path / "in", **harbour_tables())
    settings = {"staging_folders": {"AURORA": "inbox"}}
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    paths = dict(
        input="in", output="out", settings="settings.json", result="result.parquet"
    )
    options = (f"--{option}={tmp_path / name}" for option, name in paths.items())
    main(["staging_cleanup", "--as-of=2026-02-01T08:00:00+01:00", *options])
    assert (
        index_by("identifier", read_stored_rows(tmp_path, "result"))["twin"][
            "object_key"
        ]
        == "inbox/twin.tar.gz"
    )
    assert read_stored_rows(tmp_path / "out", "removals")


def test_accession_numbers_use_as_of_year(spark, tmp_path):
    write_archive(tmp_path, **harbour_tables())
    result_option = f"--result={tmp_path / 'result.parquet'}"
    main(
        [
            "accession_numbering",
            f"--input={tmp_path}",
            "--as-of=2031-01-01",
            result_option,
        ]
    )
    assert [
        row["accession_number"] for row in read_stored_rows(tmp_path, "result")
    ] == ["2031:001"]


@pytest.mark.parametrize(
    ("job", "option"),
    [
        ("catalog_packages", "--as-of"),
        ("catalog_pending_packages", "--run-date"),
        ("catalog_scheduled_runs", "--run-dates"),
    ],
)
def test_date_option_is_required(capsys, job, option):
    with pytest.raises(SystemExit):
        main([job, "--input=in", "--output=out"])
    assert f"required: {option}" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_rejects_unknown_setting(tmp_path, capsys):
    (tmp_path / "settings.json").write_text('{"repository": 3}')
    with pytest.raises(SystemExit):
        main(
            [
                "package_work_plan",
                "--input=in",
                f"--settings={tmp_path / 'settings.json'}",
            ]
        )
    assert "repository" in capsys.readouterr().err


def test_rejects_timestamp_without_utc_offset():
    with pytest.raises(ValueError, match="offset"):
        Settings.from_json('{"as_of": "2026-02-01T08:00:00"}')
