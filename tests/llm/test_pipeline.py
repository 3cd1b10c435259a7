import random
from collections import Counter

import pytest

import corpus_pipeline
from fondsmith.operators.execution import save_step
from tests.archives import read_stored_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
CLEAN_DOC_IDS = range(120)
LOW_QUALITY_DOC_IDS = range(200, 260)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Return corpus rows that trigger every filtering stage, and the labels directory."""
    rng = random.Random(15)
    labels_dir = tmp_path_factory.mktemp("corpus")
    languages = ["aa", "bb"]
    rows = [
        (n, generate_text(rng, 150, languages[n % 2]), languages[n % 2])
        for n in CLEAN_DOC_IDS
    ]
    rows += [
        (n, generate_text(rng, 80).upper().replace(" ", "!!! "), "aa")
        for n in LOW_QUALITY_DOC_IDS
    ]
    rows += [
        (300, "404 - 500", "aa"),
        (301, rows[0][1], "aa"),
        (302, f"{rows[1][1]} zé", "bb"),
    ]
    labels = [
        (n, int(n in CLEAN_DOC_IDS)) for n in (*CLEAN_DOC_IDS, *LOW_QUALITY_DOC_IDS)
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(labels_dir / "labels.parquet")
    )
    return rows, str(labels_dir)


def test_each_stage_drops_exactly_the_expected_documents(spark, corpus):
    rows, labels_dir = corpus
    docs, dropped_by_stage = create_documents_df(spark, rows, ", lang string"), {}
    for name, stage in STAGES.items():
        input_ids = {row.doc_id for row in docs.collect()}
        docs = save_step(stage(spark, docs, labels_dir))
        dropped_by_stage[name] = input_ids - {row.doc_id for row in docs.collect()}
    assert dropped_by_stage == {
        "language_id": {300},
        "quality": set(LOW_QUALITY_DOC_IDS),
        "exact_dedup": {301},
        "near_dedup": {302},
        "packing": set(),
    }


@pytest.mark.parametrize(
    ("name", "null_texts", "repeats"),
    [
        ("language_id", 0, 2),
        ("quality", 2, 2),
        ("exact_dedup", 0, 1),
        ("near_dedup", 2, 1),
    ],
)
def test_filtering_stage_handles_edge_case_rows(
    spark, corpus, name, null_texts, repeats
):
    rows, labels_dir = corpus
    input_rows = [*rows, rows[7], *((*row, None) for row in edge_case_rows())]
    docs = with_conflicting_columns(
        create_documents_df(spark, input_rows, ", lang string")
    )
    output_rows = assert_columns_preserved(STAGES[name](spark, docs, labels_dir), docs)
    counts = Counter(row.doc_id for row in output_rows)
    assert counts.keys() >= set(CLEAN_DOC_IDS)
    assert (sum(row.text is None for row in output_rows), counts[7]) == (
        null_texts,
        repeats,
    )


def test_packing_includes_all_edge_case_rows(spark, corpus, ids_of):
    pieces = STAGES["packing"](
        spark,
        with_conflicting_columns(create_documents_df(spark, edge_case_rows())),
        corpus[1],
    )
    packed_bytes = sum(len(piece.ids) for piece in pieces.collect())
    assert packed_bytes == 4 * sum(len(ids_of(text)) for _, text in edge_case_rows())


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, corpus, name):
    assert (
        STAGES[name](
            spark, create_documents_df(spark, [], ", lang string"), corpus[1]
        ).collect()
        == []
    )


def test_pipeline_filters_by_quality_deduplicates_and_is_resumable(
    spark, sample_archive, tmp_path, monkeypatch
):
    corpus_pipeline.run(spark, sample_archive, tmp_path)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, pytest.fail) for name in STAGES]
    )
    pieces = corpus_pipeline.run(spark, sample_archive, tmp_path).collect()
    packed_doc_ids = {piece.doc_id for piece in pieces}
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_stored_rows(sample_archive, "documents")
    }
    assert len({"".join(texts[doc_id].split()) for doc_id in packed_doc_ids}) == len(
        packed_doc_ids
    )
    labels = read_stored_rows(sample_archive, "labels")
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in packed_doc_ids) for row in labels
    )
    assert confusion_matrix[1, True] > 5 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
