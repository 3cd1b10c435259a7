"""Shared classifier training utilities: fold assignment, stratified sampling and calibration."""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fondsmith.llm.frames import sanitize_text
from fondsmith.operators.execution import save_step
from fondsmith.operators.frames import lookup_join, project, summarise

MAX_LABELS = 256


def is_held_out(folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the id string maps to `fold`. Null ids are always held out."""
    checksum = F.crc32(F.col(id_col).cast("string").cast("binary"))
    return F.coalesce(checksum % folds == fold, F.lit(True))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame | None,
    id_col: str,
    text_col: str,
    label: Column,
    max_rows: int,
) -> DataFrame:
    """Materialize a sample of at most `max_rows` full texts, with an equal quota per label.

    Rows are sampled by a hash of their id, so the sample does not depend on the partitioning and
    only sampled texts are shuffled. Ids are deduplicated per label. Null ids and labels are dropped.

    Args:
        labels: The DataFrame to read `label` from, keyed by id. Defaults to `docs` if None.

    Returns:
        `text`, `label`, a pseudo-random `draw`, and `weight` (the number of source rows that
        each sampled row represents).
    """
    labelled_ids = (
        (docs if labels is None else labels)
        .select(id_col, label)
        .toDF("id", "label")
        .dropna()
    )
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    if labels is not None:
        labelled_ids = lookup_join(
            labelled_ids, texts.select("id").distinct(), "id", "left_semi"
        )
    label_totals = save_step(summarise(labelled_ids, "label", total="count(*)"))
    label_count = label_totals.count()
    if label_count > min(MAX_LABELS, max_rows):
        raise ValueError(f"{label_count} different labels are too many to learn")
    quota = max_rows // max(label_count, 1)
    # Downsample to about twice the quota first, so window partitions stay small under label skew.
    candidates = (
        labelled_ids.join(F.broadcast(label_totals), "label")
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64("id"), 11) / 2.0**53)
        .filter(F.col("draw") * F.col("total") < 2 * quota + 20)
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw", "id"))
    sampled_ids = candidates.withColumn("place", row_number).filter(
        F.col("place") <= quota
    )
    return save_step(
        summarise(
            texts.join(F.broadcast(sampled_ids), "id"),
            "label",
            "draw",
            text="max(text)",
            weight=f"greatest(1, max(total) / {quota})",
        )
    )


def to_binary_label(label_col: str) -> Column:
    """Cast the column to a 0/1 label. Any other value becomes null."""
    value = F.col(label_col).try_cast("double")
    return F.when(value.isin(0.0, 1.0), value.cast("int"))


def fit_calibrator(
    sample: DataFrame, min_score: float, max_score: float
) -> IsotonicRegressionModel:
    """Fit an isotonic regression from the score in `features` to the probability of `label` 1.

    A synthetic negative at `min_score` and a synthetic positive at `max_score` anchor the curve,
    even when the sample is very small.
    """
    endpoints = project(
        sample.sparkSession.range(2, numPartitions=1),
        features=f"if(id = 0, {min_score}D, {max_score}D)",
        label="id",
        weight="1D",
    )
    return IsotonicRegression(weightCol="weight").fit(
        sample.select(endpoints.columns).unionByName(endpoints)
    )
