"""A compression-based text quality classifier.

A text compresses better with a Zstandard dictionary trained on similar texts. The classifier
measures the bytes saved by dictionaries trained on good texts relative to those trained on bad
ones, normalises by text length, and calibrates the result to a probability with isotonic
regression. The full text is compressed in short chunks, because matches within a long text would
otherwise outweigh the effect of the dictionary.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fondsmith.llm.batches import to_byte_buffer
from fondsmith.llm.frames import sanitize_text
from fondsmith.llm.training import to_binary_label, fit_calibrator, labelled_sample
from fondsmith.llm.workers import prepare_workers, make_text_udf
from fondsmith.operators.execution import save_step
from fondsmith.operators.frames import summarise

_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 3
_CHUNK_BYTES = 1024
_TEXT_PER_DICTIONARY_BYTE = 100
# Short texts give noisy estimates, so smooth each with a prior of this many bytes of typical text.
_PRIOR_BYTES = 30


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier, as returned by `fit_quality`.

    Attributes:
        dictionaries: The (bad, good) dictionary pair for each fold, trained on the other folds.
        typical_saving: The median saving per byte across the training texts.
        savings, chances: The breakpoints of the calibration curve from saving to probability.
    """

    dictionaries: Mapping[int, tuple[bytes, bytes]] = field(repr=False)
    typical_saving: float
    savings: tuple[float, ...]
    chances: tuple[float, ...]

    def scores(self, texts: pa.Array) -> pa.Array:
        mean_bytes_saved = _bytes_saved(self.dictionaries, texts).sum(axis=1) / max(
            len(self.dictionaries), 1
        )
        saving_per_byte = _smoothed_saving_per_byte(
            mean_bytes_saved, np.diff(to_byte_buffer(texts)[1]), self.typical_saving
        )
        return pa.array(np.interp(saving_per_byte, self.savings, self.chances))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_training_rows: int = 10_000,
    dictionary_bytes: int = 64_000,
) -> QualityModel:
    """Fit a quality classifier on documents that `labels` marks as good (1) or bad (0).

    The texts are split into folds, and a pair of dictionaries is trained with each fold held out.
    The calibration curve is fitted on the out-of-fold savings.

    Null ids and labels are ignored, and duplicate rows count once. With too few texts of either
    label, every score is the fraction of good texts; with no training data, it is 0.5.

    Args:
        max_training_rows: The maximum number of rows in the training sample.
        dictionary_bytes: The size of each dictionary, trained on up to 100 times as much text.
    """
    spark = docs.sparkSession
    label = to_binary_label(label_col)
    sample_df = labelled_sample(
        docs, labels, id_col, text_col, label, max_training_rows
    )
    sample_df = sample_df.withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS))
    )
    dictionaries = _build_dictionaries(sample_df, dictionary_bytes)

    def compute_fold_savings(texts: pa.Array) -> pa.Array:
        rows = (
            zip(dictionaries, row, strict=True)
            for row in _bytes_saved(dictionaries, texts)
        )
        return pa.array(map(list, rows), pa.map_(pa.int64(), pa.float64()))

    fold_savings = make_text_udf(spark, compute_fold_savings, "map<long, double>")(
        "text"
    )
    out_of_fold_saving = F.coalesce(F.try_element_at(fold_savings, "fold"), F.lit(0.0))
    savings_df = save_step(
        sample_df.select(
            "label",
            "weight",
            out_of_fold_saving.alias("saved"),
            F.octet_length("text").alias("size"),
        )
    )
    median_expr = (
        "coalesce(percentile(saved / greatest(size, 1), 0.5, ceil(weight)), 0)"
    )
    median_saving = summarise(savings_df, median=median_expr).first().median
    saving_per_byte = _smoothed_saving_per_byte(
        F.col("saved"), F.col("size"), median_saving
    )
    calibrator = fit_calibrator(
        savings_df.withColumn("features", saving_per_byte), -1, 1
    )
    return QualityModel(
        dictionaries,
        median_saving,
        tuple(calibrator.boundaries),
        tuple(calibrator.predictions),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add a column with the probability that each full text is good. Requires no shuffle.

    Null or empty texts fall back to the score of a typical text. Identical texts get identical
    scores. All rows and other columns are preserved; an existing `output_col` is overwritten.
    """
    score_udf = make_text_udf(docs.sparkSession, model.scores, "double")
    return docs.withColumn(output_col, score_udf(sanitize_text(text_col)))


def _build_dictionaries(
    sample_df: DataFrame, dictionary_bytes: int
) -> dict[int, tuple[bytes, bytes]]:
    prepare_workers(sample_df.sparkSession)
    max_training_bytes = dictionary_bytes * _TEXT_PER_DICTIONARY_BYTE
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("fold", "label").orderBy("draw")
    )
    other_folds = F.explode(
        F.expr(f"array_remove(sequence(0L, {_NUM_FOLDS - 1}L), fold)")
    )
    eligible_df = sample_df.filter(
        F.octet_length("text").between(1, max_training_bytes)
    ).withColumn("fold", other_folds)
    training_df = eligible_df.withColumn("drawn", cumulative_bytes).filter(
        F.col("drawn") <= max_training_bytes
    )

    def train_group_dictionary(group: pa.Table) -> pa.Table:
        content = _train_dictionary(
            group.sort_by("draw")["text"].cast(pa.binary()).to_pylist(),
            dictionary_bytes,
        )
        return group.select(["fold", "label"])[:1].append_column(
            "content", pa.array([content])
        )

    dictionaries_df = training_df.groupBy("fold", "label").applyInArrow(
        train_group_dictionary, "fold long, label int, content binary"
    )
    dictionaries = {
        (row.fold, row.label): bytes(row.content) for row in dictionaries_df.collect()
    }
    return {
        fold: (dictionaries[fold, 0], dictionaries[fold, 1])
        for fold in range(_NUM_FOLDS)
        if {(fold, 0), (fold, 1)} <= dictionaries.keys()
    }


def _iter_chunks(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    )


def _train_dictionary(texts: list[bytes], dictionary_bytes: int) -> bytes:
    """Train on deduplicated lines, so that shared boilerplate is not learned as a class signal."""
    unique_lines = b"\n".join(
        dict.fromkeys(line for text in texts for line in text.splitlines())
    )
    try:
        return zstandard.train_dictionary(
            dictionary_bytes,
            list(_iter_chunks(unique_lines)),
            k=256,
            d=8,
            split_point=1.0,
            level=_COMPRESSION_LEVEL,
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to a raw content dictionary.
        return unique_lines[:dictionary_bytes]


def _bytes_saved(
    dictionaries: Mapping[int, tuple[bytes, bytes]], texts: pa.Array
) -> np.ndarray:
    """Return the bytes saved by the good dictionary over the bad one, per text and fold."""
    compressed_sizes = partial(
        _compressed_sizes, texts.cast(pa.large_binary()).to_pylist()
    )
    savings = [
        compressed_sizes(bad) - compressed_sizes(good)
        for bad, good in dictionaries.values()
    ]
    return np.reshape(savings, (len(dictionaries), len(texts))).T


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    sizes = (
        sum(len(compressor.compress(chunk)) for chunk in _iter_chunks(text))
        for text in texts
    )
    return np.fromiter(sizes, float)


def _smoothed_saving_per_byte[Numbers](
    bytes_saved: Numbers, text_sizes: Numbers, prior_saving: float
) -> Numbers:
    return (bytes_saved + prior_saving * _PRIOR_BYTES) / (text_sizes + _PRIOR_BYTES)
