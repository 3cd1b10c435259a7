"""Test every job against its reference SQL and on empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fondsmith.cli import JOBS
from fondsmith.sql import get_job_sql
from tests.archives import assert_matches_sql

EMPTY_INPUT_TOTALS = {
    "intake_volume_rollup": [("total", None, None, 0, 0, 0, 0, None)],
    "approx_distinct_creators": [("all", 0, 0)],
}


@pytest.fixture(scope="module")
def folders(sample_archive, messy_archive, empty_archive):
    return {"sample": sample_archive, "messy": messy_archive, "empty": empty_archive}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected tests' jobs, run concurrently as small jobs are mostly idle.

    The Spark sessions differ in configuration options that must not affect the results.
    """
    sessions = {archive: spark.newSession() for archive in folders}
    sessions["messy"].conf.set("spark.sql.session.timeZone", "America/St_Johns")
    sessions["sample"].conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )

    def run_job(name, archive):
        return JOBS[name](sessions[archive], folders[archive]).toArrow()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [test.callspec.params for test in selected_tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["archive"]): pool.submit(run_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_job_sql(job)]
)
@pytest.mark.parametrize("archive", ["sample", "messy"])
def test_result_matches_reference_sql(results, folders, name, archive):
    assert (
        assert_matches_sql(
            JOBS[name], results[name, archive].result(), folders[archive]
        )
        > 0
    )


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("archive", ["empty"])
def test_empty_input_returns_no_rows_or_zero_totals(results, name, archive):
    rows = [tuple(row.values()) for row in results[name, archive].result().to_pylist()]
    assert rows == EMPTY_INPUT_TOTALS.get(name, [])
