"""Task retry tests: every Python task fails once after producing partial output and is retried."""

import random

import numpy as np
import pytest
from pyspark import TaskContext

from fondsmith import llm
from tests.llm.corpora import create_documents_df, generate_text


@pytest.fixture
def docs(spark, as_on_a_cluster, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    rng = random.Random(11)
    texts = [generate_text(rng, rng.randrange(80, 160)) for _ in range(120)]
    texts += [texts[0]] * 40 + [f"{texts[n % 5]} tail{n}" for n in range(40)]
    return create_documents_df(spark, enumerate(texts))


@pytest.fixture
def assert_survives(spark, monkeypatch, tmp_path_factory):
    """Assert that a job returns the same rows when the first attempt of each task fails."""
    failure_marker_dir = tmp_path_factory.mktemp("losses")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            task_context = TaskContext.get()
            for batch in func(batches):
                yield batch
                if task_context.attemptNumber() == 0:
                    (failure_marker_dir / str(task_context.taskAttemptId())).touch()
                    raise OSError("The executor is lost")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    def assert_same_rows_after_retry(job):
        expected = sorted(job().collect())
        monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
        assert sorted(job().collect()) == expected
        assert expected and any(failure_marker_dir.iterdir())

    return assert_same_rows_after_retry


def test_exact_dedup_is_retry_safe(docs, assert_survives):
    assert_survives(lambda: llm.mark_copies(docs, counters=8))


def test_near_dedup_is_retry_safe(docs, assert_survives):
    assert_survives(lambda: llm.cluster_near_copies(docs))


def test_packing_is_retry_safe(docs, vocabulary, assert_survives):
    assert_survives(lambda: llm.pack_documents(docs, vocabulary, open_windows=4))


def test_token_file_round_trip_is_retry_safe(
    spark, docs, vocabulary, assert_survives, tmp_path_factory
):
    def round_trip():
        path = str(tmp_path_factory.mktemp("tokens"))
        llm.write_token_files(docs, vocabulary, path, shard_tokens=1000)
        return llm.read_token_files(spark, path)

    assert_survives(round_trip)


def test_embedding_clustering_is_retry_safe(spark, as_on_a_cluster, assert_survives):
    rng = np.random.default_rng(12)
    vectors = np.repeat(rng.normal(size=(50, 16)), 2, axis=0)
    vectors += rng.normal(scale=0.02, size=vectors.shape)
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), ["vec_id", "embedding"]
    )
    assert_survives(lambda: llm.cluster_embeddings(df, window=8))
