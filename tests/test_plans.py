"""Tests that performance-critical query plans minimise I/O and avoid Python UDFs and cross joins."""

import re

import pytest

from fondsmith import reports
from fondsmith.jobs.cataloguing import begin_run
from fondsmith.operators.frames import extend
from fondsmith.plans.judging import FAILURE_COLUMNS, judge_packages
from fondsmith.plans.ledger import catalogue_ledger
from fondsmith.plans.messages import get_latest_statuses, build_run_messages
from fondsmith.plans.run import UPDATED_TABLES, BatchRun
from fondsmith.plans.sequences import get_used_identifiers, get_last_numbers
from fondsmith.settings import DEFAULTS
from fondsmith.sources.archive import Archive
from fondsmith.sources.output import open_run
from tests.archives import accession, accession_url, index_by, transfer, write_archive

UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|EvalPython"
)


@pytest.fixture
def plan_of(capsys, set_conf, as_on_a_cluster):
    set_conf("spark.sql.maxMetadataStringLength", "5000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_validation_uses_four_joins_and_prunes_unused_columns(
    spark, sample_archive, plan_of
):
    plan = plan_of(judge_packages(Archive(spark, sample_archive), DEFAULTS))
    assert plan.count("SortMergeJoin") == 4
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)
    columns_read = " ".join(re.findall(r"ReadSchema: .*", plan))
    assert not re.search(
        "events|subnotes|linked_agents|appraisal_note|bag_it_name", columns_read
    )


def test_validation_prunes_nested_fields_when_counting_array_elements(
    spark, sample_archive, plan_of
):
    plan = plan_of(judge_packages(Archive(spark, sample_archive), DEFAULTS))
    assert not re.search(r"ReadSchema: .*(sub_container|act_type)", plan)


def test_identifiers_are_parsed_once(spark, sample_archive, plan_of):
    used_ids_df = get_used_identifiers(Archive(spark, sample_archive), ["group"])
    assert not re.search(
        "Filter .*uri#|regexp_extract", plan_of(get_last_numbers(used_ids_df, DEFAULTS))
    )


def test_sequence_advances_only_for_known_prefix_with_ascii_digits(spark):
    # Synthetic identifiers, most of them malformed.
    suffixes = [
        "007",
        "3",
        "",
        "+9",
        "-9",
        " 9",
        "9\n",
        "9.0",
        "9/9",
        "9:9",
        "٩",
        "9" * 19,
    ]
    prefixes = [
        "/agents/people/",
        "2024:",
        "20245:",
        " /agents/families/",
        "/agents/software/",
    ]
    identifiers = [
        None,
        "/agents/families/x",
        *(prefix + suffix for prefix in prefixes for suffix in suffixes),
    ]
    df = spark.createDataFrame(
        [(identifier,) for identifier in identifiers], "identifier string"
    )
    assert dict(get_last_numbers(df, DEFAULTS).collect()) == {
        "/agents/people/": 7,
        "2024:": 7,
    }


def test_dry_run_skips_data_quality_checks(spark, sample_archive, plan_of):
    plan = plan_of(reports.package_work_plan(spark, sample_archive))
    assert not re.search("rights_statements|metadata:|description", plan)


def test_ledger_steps_avoid_single_partition_execution(
    spark, sample_archive, plan_of, monkeypatch
):
    dataframe_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_class.checkpoint
    monkeypatch.setattr(
        dataframe_class,
        "checkpoint",
        lambda df, eager: checkpointed_dfs.append(df) or original_checkpoint(df, eager),
    )
    ledger_df = catalogue_ledger(Archive(spark, sample_archive), DEFAULTS)
    assert checkpointed_dfs
    for plan in map(plan_of, [*checkpointed_dfs, ledger_df]):
        assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)


def count_shuffled_wide_rows(plan, field: str = "rights_") -> int:
    """Count rows written by an executed plan's shuffles whose schema contains the substring `field`."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_wide_rows(plan.executedPlan(), field)
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_wide_rows(plan.plan(), field)
    children = plan.children()
    upstream_count = sum(
        count_shuffled_wide_rows(children.apply(n), field)
        for n in range(children.size())
    )
    if plan.nodeName() == "Exchange" and field in plan.schema().json():
        return upstream_count + plan.metrics().apply("shuffleRecordsWritten").value()
    return upstream_count


def collect_with_shuffle_count(df, field: str) -> tuple[list[dict], int]:
    """Return the collected rows and the number of shuffled rows whose schema contains `field`."""
    rows = df.toArrow().to_pylist()
    return rows, count_shuffled_wide_rows(
        df._jdf.queryExecution().executedPlan(), field
    )


def test_ledger_shuffles_each_validated_package_once(
    spark, sample_archive, as_on_a_cluster
):
    archive = Archive(spark, sample_archive)
    ledger_rows, shuffled_count = collect_with_shuffle_count(
        catalogue_ledger(archive, DEFAULTS), "object_title"
    )
    assert shuffled_count == len(ledger_rows) == archive.packages.count()


@pytest.mark.parametrize("codec", [None, "gzip"])
def test_compression_defaults_to_zstd_unless_codec_is_configured(
    spark, tmp_path, set_conf, codec
):
    if codec:
        set_conf("spark.sql.parquet.compression.codec", codec)
    _, output = open_run("test", spark, tmp_path, None)
    [file] = output.write("numbers", spark.range(3, numPartitions=1)).inputFiles()
    assert file.endswith(".gz.parquet" if codec else ".zstd.parquet")


def test_single_package_run_does_not_shuffle_unaffected_wide_rows(
    spark, sample_archive, as_on_a_cluster
):
    archive, output = open_run("test", spark, sample_archive, None)
    is_new_package = "failed_stage IS NULL AND from_intake AND coalesce(given_group, given_component) IS NULL"
    package_id = (
        judge_packages(archive, DEFAULTS).filter(is_new_package).first().identifier
    )
    request_df = spark.createDataFrame([(package_id, 0)], ["identifier", "request_id"])
    run = begin_run(archive, output, DEFAULTS, request_df)
    run.make_records()
    duplicate_count = (
        archive.transfers.count() - archive.distinct_rows("transfers").count()
    )
    for table in (*UPDATED_TABLES, "new_groups", "new_components"):
        df = run.derive(table)
        df.toArrow()
        shuffled_count = count_shuffled_wide_rows(
            df._jdf.queryExecution().executedPlan()
        )
        assert 0 < shuffled_count <= 3 + duplicate_count * (table == "transfers"), table


def test_run_messages_shuffle_only_referenced_packages(
    spark, sample_archive, as_on_a_cluster
):
    packages_df = Archive(spark, sample_archive).packages
    request_df = spark.createDataFrame(
        [(packages_df.first()[0], 0)], ["identifier", "request_id"]
    )
    ledger_df = extend(request_df, **dict.fromkeys(FAILURE_COLUMNS, "string(NULL)"))
    messages, shuffled_count = collect_with_shuffle_count(
        build_run_messages(ledger_df, packages_df, DEFAULTS), "rights_"
    )
    assert (len(messages), shuffled_count) == (2, 1)


def test_batch_lookup_shuffles_only_duplicate_rows(spark, tmp_path, as_on_a_cluster):
    transfers = [transfer(number, 1) for number in range(50)]
    archive = Archive(
        spark, write_archive(tmp_path, transfers=[*transfers, transfers[7]])
    )
    urls = [row["url"] for row in transfers[:40]]
    keys_df = spark.createDataFrame(
        [(url,) for url in [*urls, urls[0], None]], "url string"
    )
    rows, shuffled_count = collect_with_shuffle_count(
        archive.rows_named("transfers", keys_df), "rights_"
    )
    assert shuffled_count <= 2
    assert index_by("url", rows).keys() == set(urls)


def test_batch_merges_latest_row_version_in_one_shuffle(
    spark, tmp_path, as_on_a_cluster
):
    input_dir = write_archive(
        tmp_path / "given", accessions=list(map(accession, range(9)))
    )
    previous_batch_dir = write_archive(
        tmp_path / "earlier", accessions=[accession(1, process_status=30)]
    )
    archive, output = open_run("test", spark, input_dir, None)
    ledger_df = spark.createDataFrame(
        [
            (accession_url(number), False, None, None, True, "group")
            for number in range(3)
        ],
        """accession_url string, creates_accession boolean, accession_uri string,
        accession_number string, creates_group boolean, group_uri string""",
    )
    changed_tables = {"accessions": Archive(spark, previous_batch_dir).accessions}
    run = BatchRun(archive, output, DEFAULTS, ledger_df, changed_tables)
    merged, shuffled_count = collect_with_shuffle_count(
        run.derive("accessions"), "rights_"
    )
    assert shuffled_count == 4
    assert sorted(
        (row["url"], row["process_status"], row["archivesspace_group_identifier"])
        for row in merged
    ) == [
        (accession_url(number), status, "group")
        for number, status in enumerate([10, 30, 10])
    ]


def test_message_filters_are_pushed_down_to_scan(spark, sample_archive, plan_of):
    plan = plan_of(
        get_latest_statuses(Archive(spark, sample_archive).status_messages, "storage")
    )
    assert "EqualTo(service,storage)" in plan
    assert "message:" not in plan
