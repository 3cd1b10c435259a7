"""Suggest a transfer's record type from its title and description using naive Bayes.

The model is a sparse table with one row per co-occurring word and record type. Training is an
aggregation and inference is a join, so the vocabulary size is not limited.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.times import parse_epoch_micros, timestamp_literal
from fondsmith.functions.values import null_if_blank, quoted
from fondsmith.operators.frames import extend, lookup_join, project, summarise
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import InputDir
from fondsmith.sources.output import OutputDir, open_run

_log = logging.getLogger(__name__)

# Weights are stored as fixed-point integers so that their sum does not depend on row order.
_FIXED_POINT_UNIT = 1e-9


def suggest_record_type(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a classifier on labelled transfers and suggest a record type for every transfer.

    Trains on transfers created before `settings.train_before`. Writes the `model`, which
    `suggest_with_saved_model` applies to new transfers, and its `accuracy` on the remaining
    labelled transfers. Returns one suggestion per transfer, null if there was no training data.
    """
    archive, output = open_run(
        "suggest_record_type", spark, input_dir, output_dir, settings
    )
    cutoff = f"unix_micros({timestamp_literal(settings.train_before)})"
    label = null_if_blank("metadata.record_type")
    labelled = _extract_texts(
        archive.transfers,
        record_type=label,
        data_split=f"""
            CASE WHEN {label} IS NULL THEN 'unlabelled'
                 WHEN {parse_epoch_micros("created_time")} < {cutoff} THEN 'train'
                 ELSE 'test' END""",
    )
    examples = output.work.write("examples", labelled)
    model = output.write("model", _train(examples.filter("data_split = 'train'")))
    scored = examples.drop("text").join(_suggest(model, examples), "url", "left")
    suggestions = output.write(
        "suggestions",
        scored.select("url", "record_type", "data_split", "suggested", "confidence"),
    )
    accuracy = output.write("accuracy", _evaluate_accuracy(suggestions))
    _log.info("Record type suggestions: %s", accuracy.first().asDict())
    return suggestions


def suggest_with_saved_model(transfers: DataFrame, model_path: str) -> DataFrame:
    """Return `url`, `suggested` and `confidence` for each distinct transfer using a saved model."""
    return _suggest(
        transfers.sparkSession.read.parquet(model_path), _extract_texts(transfers)
    )


def _extract_texts(transfers: DataFrame, **columns: str) -> DataFrame:
    text_expr = "concat_ws(' ', metadata.title, metadata.internal_sender_description)"
    return project(transfers, "url", text=text_expr, **columns).distinct()


def _explode_distinct_words(texts: DataFrame, key_col: str) -> DataFrame:
    """Return one row per distinct word in each text, so that long descriptions do not dominate.

    An empty-string token is added to every text so that blank texts can still be scored.
    """
    word_pattern = quoted(r"[\p{L}\p{M}\p{N}]+")
    words_expr = f"regexp_extract_all(lower(text), {word_pattern}, 0)"
    return project(
        texts, key_col, word=f"explode(array_union(array(''), {words_expr}))"
    )


def _train(train_df: DataFrame) -> DataFrame:
    """Train complement naive Bayes (Rennie et al., 2003), which handles class imbalance.

    The rarer a word is in all other types, the higher it scores for a type. Omitting terms common
    to all types, each known word contributes `per_word`, plus `weight` if it occurs with the type.
    """
    counts = summarise(
        _explode_distinct_words(train_df, "record_type"),
        "word",
        "record_type",
        uses="count(*)",
    )
    word_totals = summarise(
        counts, "word", word_uses="sum(uses)", first_type="min(record_type)"
    )
    type_totals = summarise(counts, "record_type", type_uses="sum(uses)").withColumn(
        "smoothed_uses", word_totals.selectExpr("sum(word_uses + 1)").scalar()
    )
    return project(
        lookup_join(
            lookup_join(counts, word_totals, "word"), type_totals, "record_type"
        ),
        "word",
        "record_type",
        weight=f"bigint(ln((word_uses + 1) / (word_uses - uses + 1)) / {_FIXED_POINT_UNIT})",
        per_word="ln(smoothed_uses - type_uses)",
        counts_word="record_type = first_type",
    )


def _suggest(model: DataFrame, texts: DataFrame) -> DataFrame:
    score_terms = summarise(
        lookup_join(_explode_distinct_words(texts, "url"), model, "word", "inner"),
        "url",
        "record_type",
        "per_word",
        weight=f"sum(weight) * {_FIXED_POINT_UNIT}",
        words="count_if(counts_word)",
    )
    # Each window partition has at most one row per record type.
    scores = extend(
        score_terms, score="weight + per_word * sum(words) OVER (PARTITION BY url)"
    )
    odds = extend(scores, odds="exp(score - max(score) OVER (PARTITION BY url))")
    return summarise(
        odds,
        "url",
        suggested="min(struct(-score, record_type)).record_type",
        confidence="1 / double(sum(CAST(odds AS DECIMAL(13, 12))))",
    )


def _evaluate_accuracy(suggestions: DataFrame) -> DataFrame:
    """Compute the test accuracy and the majority-class baseline."""
    per_type = summarise(
        suggestions.filter("data_split = 'test'"),
        "record_type",
        examples="count(*)",
        hits="count_if(suggested = record_type)",
    )
    return summarise(
        per_type,
        test_rows="coalesce(sum(examples), 0)",
        accuracy="sum(hits) / sum(examples)",
        commonest_share="max(examples) / sum(examples)",
    )
