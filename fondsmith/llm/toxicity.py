"""Toxicity classifier using gradient-boosted trees over dense features, with isotonic calibration.

The features use a lexicon learned from the labels, so it covers the languages of the corpus.
Training texts are featurized with out-of-fold lexicons to prevent target leakage, which would
make the trees rely too heavily on the lexicon.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fondsmith.llm.frames import unique_column_name, sanitize_text
from fondsmith.llm.toxicity_features import (
    SEVERITY_THRESHOLDS,
    dense_features,
    lexicon_terms,
)
from fondsmith.llm.training import to_binary_label, fit_calibrator, labelled_sample
from fondsmith.llm.workers import make_text_udf
from fondsmith.operators.execution import save_step
from fondsmith.operators.frames import summarise

_NUM_FOLDS = 8
_CALIBRATION_FOLDS = 2
_MIN_DOC_FREQUENCY = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model returned by `fit_toxicity`.

    Attributes:
        lexicon: Words and stems mapped to their log odds ratio of occurring in a toxic text.
        prior: The toxic class rate, used as the score for every text when `trees` is None.
    """

    lexicon: Mapping[str, float] = field(repr=False)
    prior: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_training_rows: int = 10_000,
    lexicon_size: int = 5_000,
    trees: int = 15,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on documents that `labels` marks as toxic (1) or clean (0).

    Three quarters of the sample are used to train the trees, and the rest for calibration. Null
    ids and labels are ignored, and rows are deduplicated. If the training split lacks either
    class, every text is scored with the smoothed toxic class rate, or 0.5 if the sample is empty.

    Args:
        max_training_rows: Maximum size of the training sample.
        lexicon_size: Maximum number of lexicon terms. The highest-weighted terms are kept.
    """
    label = to_binary_label(label_col)
    sample_df = labelled_sample(
        docs, labels, id_col, text_col, label, max_training_rows
    )
    sample_df = sample_df.withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS))
    )
    weight_totals = summarise(
        sample_df, "label", "fold", weight="sum(weight)"
    ).collect()
    toxic_weight = sum(row.weight for row in weight_totals if row.label)
    prior = (toxic_weight + 1) / (sum(row.weight for row in weight_totals) + 2)
    if {row.label for row in weight_totals if row.fold >= _CALIBRATION_FOLDS} != {0, 1}:
        return ToxicityModel({}, prior)

    lexicons = _build_lexicons(sample_df, lexicon_size)
    features_df = _featurize_sample(sample_df, lexicons)
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.3, seed=0
    )
    gbt_model = classifier.fit(features_df.filter(F.col("fold") >= _CALIBRATION_FOLDS))
    calibration_df = _predict_raw_probability(
        features_df.filter(F.col("fold") < _CALIBRATION_FOLDS), gbt_model, "features"
    )
    return ToxicityModel(
        lexicons[_NUM_FOLDS], prior, gbt_model, fit_calibrator(calibration_df, 0, 1)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add the probability that each full text is toxic, without a shuffle.

    Null and empty texts are scored like any text with no toxicity signals. Identical texts get
    identical scores. All rows and other columns are preserved; an existing `output_col` is
    overwritten.
    """
    if model.trees is None:
        return docs.withColumn(output_col, F.lit(model.prior))
    raw_col, calibrated_col = (
        unique_column_name(docs, f"{output_col}_{suffix}")
        for suffix in ("vote", "calibrated")
    )
    featurize = partial(dense_features, model.lexicon)
    features = make_text_udf(docs.sparkSession, featurize, "array<double>")(
        sanitize_text(text_col)
    )
    predictions_df = _predict_raw_probability(
        docs.withColumn(raw_col, array_to_vector(features)), model.trees, raw_col
    )
    scored_df = (
        model.calibration.copy()
        .setFeaturesCol(raw_col)
        .setPredictionCol(calibrated_col)
        .transform(predictions_df)
    )
    return scored_df.withColumn(output_col, F.col(calibrated_col)).drop(
        raw_col, calibrated_col
    )


def _predict_raw_probability(
    df: DataFrame, gbt_model: GBTClassificationModel, features_col: str
) -> DataFrame:
    """Replace `features_col` with the model's uncalibrated probability."""
    probability_col = unique_column_name(df, "raw")
    predictor = (
        gbt_model.copy().setFeaturesCol(features_col).setProbabilityCol(probability_col)
    )
    predictions_df = (
        predictor.setRawPredictionCol("").setPredictionCol("").transform(df)
    )
    return predictions_df.withColumn(
        features_col, vector_to_array(probability_col)[1]
    ).drop(probability_col)


def _build_lexicons(sample_df: DataFrame, lexicon_size: int) -> list[dict[str, float]]:
    """Build each fold's out-of-fold lexicon, then a full-sample one, from deduplicated texts."""
    texts_df = sample_df.select("text", "label", "fold").distinct()
    terms = make_text_udf(sample_df.sparkSession, lexicon_terms, "array<string>")(
        "text"
    )

    def count_out_of_fold(label: int) -> str:
        counts = (
            f"count_if(label = {label} AND fold <> {fold})"
            for fold in range(_NUM_FOLDS + 1)
        )
        return f"array({', '.join(counts)})"

    totals = summarise(
        texts_df, toxic=count_out_of_fold(1), clean=count_out_of_fold(0)
    ).first()
    terms_df = texts_df.select(
        "label", "fold", F.explode(F.array_distinct(terms)).alias("term")
    )
    doc_freq_df = summarise(
        terms_df, "term", toxic=count_out_of_fold(1), clean=count_out_of_fold(0)
    )
    per_fold_df = doc_freq_df.select(
        "term", "clean", F.posexplode("toxic").alias("fold", "toxic")
    )
    fold = F.col("fold")
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")[fold]
    toxic_total = F.lit(totals.toxic)[fold] + 1
    clean_total = F.lit(totals.clean)[fold] + 1
    # Add one pseudocount per term, split by class proportion, to shrink rare terms to even odds.
    smoothing = 1 / (toxic_total + clean_total)
    weight = F.log(
        (toxic_count / toxic_total + smoothing)
        / (clean_count / clean_total + smoothing)
    )
    weighted_df = per_fold_df.filter(toxic_count >= _MIN_DOC_FREQUENCY).select(
        "fold", "term", weight.alias("weight")
    )
    rank = F.row_number().over(
        Window.partitionBy("fold").orderBy(F.desc("weight"), "term")
    )
    ranked_df = weighted_df.filter(
        F.col("weight") >= SEVERITY_THRESHOLDS["mild"]
    ).withColumn("place", rank)
    lexicons = [{} for _ in range(_NUM_FOLDS + 1)]
    for row in ranked_df.filter(F.col("place") <= lexicon_size).collect():
        lexicons[row.fold][row.term] = row.weight
    return lexicons


def _featurize_sample(
    sample_df: DataFrame, lexicons: list[dict[str, float]]
) -> DataFrame:
    """Compute a small `features` vector for each text, returning rows in a deterministic order."""

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch["fold"].to_numpy()
            for fold in set(folds):
                fold_batch = batch.filter(pa.array(folds == fold))
                features = dense_features(lexicons[fold], fold_batch["text"])
                yield fold_batch.drop_columns("text").append_column(
                    "features", features
                )

    features_df = sample_df.select(
        "text", "label", "draw", "weight", "fold"
    ).mapInArrow(
        featurize_partition,
        "label int, draw double, weight double, fold long, features array<double>",
    )
    sorted_df = save_step(
        features_df.repartition(1).sortWithinPartitions("draw", "label")
    )
    return sorted_df.withColumn("features", array_to_vector("features"))
