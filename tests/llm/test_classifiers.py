"""Tests for the quality and toxicity classifiers, using synthetic low-quality text and insults."""

import random
import zlib
from collections import Counter
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fondsmith.llm import (
    fit_quality,
    fit_toxicity,
    queries,
    score_quality,
    score_toxicity,
)
from fondsmith.llm.toxicity_features import FEATURE_NAMES, dense_features
from fondsmith.llm.training import fit_calibrator, labelled_sample
from tests.archives import read_stored_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["grobwit", "snodhead", "fuzzbrain"]
CLASSIFIERS = {
    "quality": (fit_quality, score_quality),
    "toxic": (fit_toxicity, score_toxicity),
}


def generate_example(rng: random.Random, kind: str, label: int) -> str:
    words = generate_text(rng, rng.randrange(30, 120)).split()
    if kind == "toxic" and label:
        words += rng.choices(INSULTS, k=3)
        rng.shuffle(words)
    return (
        "!!! ".join(words).upper()
        if kind == "quality" and not label
        else " ".join(words)
    )


def create_labels_df(spark, label_col: str, rows: list[tuple]):
    return spark.createDataFrame(rows, f"doc_id long, {label_col} int")


@pytest.fixture(scope="module", params=CLASSIFIERS)
def trained(request, spark):
    kind, rng = request.param, random.Random(12)
    labels = [(n, int(n % 3 == 0)) for n in range(240)]
    rows = [
        (n, generate_example(rng, kind, label)) for n, label in labels
    ] + edge_case_rows()
    labels += [
        labels[0],
        (None, 1),
        (9000, 0),
        (9001, 0),
        (9002, None),
        (9003, 7),
        (404_404, 1),
    ]
    fit, score = CLASSIFIERS[kind]
    model = fit(
        with_conflicting_columns(create_documents_df(spark, rows)),
        with_conflicting_columns(create_labels_df(spark, kind, labels)),
    )
    return kind, lambda docs_df: score(docs_df, model)


def test_classifies_unseen_texts(spark, trained):
    kind, score = trained
    rng = random.Random(13)
    rows = score(
        create_documents_df(
            spark, ((n, generate_example(rng, kind, n % 2)) for n in range(60))
        )
    ).collect()
    assert all(abs(row.score - row.doc_id % 2) < 0.3 for row in rows)


def test_edge_case_scores_depend_only_on_text(spark, trained):
    docs_df = with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    rows = assert_columns_preserved(trained[1](docs_df), docs_df, "score")
    assert len(rows) == len(edge_case_rows())
    assert all(0 <= row.score <= 1 for row in rows)
    scores = {(row.text or "", row.score) for row in rows}
    assert len(scores) == len(dict(scores))
    assert trained[1](create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("kind", CLASSIFIERS)
@pytest.mark.parametrize(
    ("label", "lowest", "highest"), [(None, 0.5, 0.5), (1, 0.8, 1)]
)
def test_falls_back_to_prior_when_a_class_is_missing(
    spark, kind, label, lowest, highest
):
    fit, score = CLASSIFIERS[kind]
    docs_df = create_documents_df(spark, ((n, f"text {n}") for n in range(10)))
    model = fit(docs_df, create_labels_df(spark, kind, [(n, label) for n in range(10)]))
    [prior] = {row.score for row in score(docs_df, model).collect()}
    assert lowest <= prior <= highest


def test_sample_is_bounded_weighted_and_independent_of_partitioning(spark):
    docs_df = spark.range(3000).selectExpr(
        "id", "string(id) AS text", "int(id < 20) AS rare"
    )

    def collect_sample(df):
        return sorted(
            labelled_sample(df, None, "id", "text", F.col("rare"), 100).collect()
        )

    rows = collect_sample(docs_df)
    assert rows == collect_sample(docs_df.repartition(3))
    assert Counter((row.label, row.weight) for row in rows) == {
        (0, 2980 / 50): 50,
        (1, 1): 20,
    }


def test_calibrator_predicts_weighted_positive_rate(spark):
    rows = [(0.2, 0, 3.0), (0.2, 1, 1.0), (0.6, 1, 1.0), (0.7, 0, 1.0)]
    calibrator = fit_calibrator(
        spark.createDataFrame(rows, ["features", "label", "weight"]), 0, 1
    )
    probabilities = [
        calibrator.predict(value) for value in (-5.0, 0.2, 0.65, 0.85, 5.0)
    ]
    assert probabilities == pytest.approx([0, 0.25, 0.5, 0.75, 1])


def compute_feature_dicts(*texts: str) -> list[dict]:
    rows = dense_features({"grobwit": 5.0, "snod*": 2.0}, pa.array(texts)).to_pylist()
    return [dict(zip(FEATURE_NAMES, row, strict=True)) for row in rows]


def test_extracts_features_from_toxic_text():
    [features] = compute_feature_dicts("YOU utter grobwit!! Snodheads, all")
    assert features == pytest.approx(
        {"words": 5, "worst_weight": 5, "second_worst_weight": 2}
        | {"mild_hits": 2, "strong_hits": 1, "severe_hits": 1}
        | {"mild_density": 0.4, "strong_density": 0.2, "severe_density": 0.2}
        | {
            "second_person_rate": 0.2,
            "second_person_proximity": 5 / 2,
            "capitals_rate": 0.2,
        }
        | {"punctuation_rate": 0.6, "exclamation_rate": 0.4}
        | {"obfuscation_rate": 0, "obfuscated_hit_rate": 0}
    )


def test_detects_obfuscated_insults():
    for features in compute_feature_dicts(
        "gr0bw1t", "g.r.o.b.w.i.t", "groooobwit", "grobw!t", "$nodhead"
    ):
        assert (
            features["mild_hits"]
            == features["obfuscation_rate"]
            == features["obfuscated_hit_rate"]
            == 1
        )


def test_features_do_not_leak_across_texts():
    _, insult, empty, _ = compute_feature_dicts("you", "grobwit", "", "you")
    assert insult["second_person_proximity"] == 0
    assert set(empty.values()) == {0}


@pytest.mark.parametrize(
    ("query", "kind", "folds", "fold", "threshold"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.3),
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
    ],
)
def test_held_out_labels_are_predicted_and_scores_are_calibrated(
    spark, large_sample_archive, query, kind, folds, fold, threshold
):
    labels = {
        row["doc_id"]: row[kind]
        for row in read_stored_rows(large_sample_archive, "labels")
    }
    rows = query(spark, large_sample_archive).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    test_set = [
        (row, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    for class_label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row, label in test_set
                if label == class_label
            )
            > 0.85
        )
    assert abs(mean(row.score - label for row, label in test_set)) < 0.02
    assert mean((row.score - label) ** 2 for row, label in test_set) < 0.02
