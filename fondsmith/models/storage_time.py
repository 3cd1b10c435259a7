"""Estimate a package's storage time as a power law of its size, fitted per origin."""

import logging

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.times import MICROS_PER_SECOND, timestamp_literal
from fondsmith.functions.values import struct_expr
from fondsmith.operators.execution import checkpoint
from fondsmith.operators.frames import extend, lookup_join, project, summarise, union
from fondsmith.plans.judging import USABLE_AIP
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import Archive, InputDir
from fondsmith.sources.output import OutputDir, open_run

_log = logging.getLogger(__name__)

# Shrinkage strength: the number of pseudo-observations from the pooled data added to each origin.
_POOLED_ROWS = 3

# The moments needed for a least-squares regression of log time (y) on log size (x).
_MOMENTS = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}


def estimate_storage_time(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on the storage service's status messages and predict each package's storage time.

    Trains on packages stored before `settings.train_before`. Writes the `model`, a small table
    for `predict_storage_time`, and its `error` on the packages stored since. Returns each stored
    package's actual and predicted seconds.
    """
    archive, output = open_run(
        "estimate_storage_time", spark, input_dir, output_dir, settings
    )
    examples = checkpoint(_build_examples(archive, settings))
    model = output.write("model", _fit(examples.filter("data_split = 'train'")))
    scored = predict_storage_time(examples, model)
    estimates = output.write("estimates", scored.drop("origin", "size_bytes"))
    relative_error = "abs(predicted_seconds - actual_seconds) / actual_seconds"
    error_metrics = summarise(
        estimates.filter("data_split = 'test'"),
        test_rows="count(*)",
        median_relative_error=f"percentile_approx({relative_error}, 0.5)",
    )
    report = output.write("error", error_metrics)
    _log.info("Storage time estimates: %s", report.first().asDict())
    return estimates


def predict_storage_time(packages: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_seconds` to rows with an `origin` and a positive `size_bytes`."""
    pooled_curve = model.filter("origin IS NULL").select("curve").scalar()
    with_curves = lookup_join(packages, model, "origin").withColumn(
        "general_curve", pooled_curve
    )
    return project(
        extend(with_curves, curve="coalesce(curve, general_curve)"),
        *packages.columns,
        predicted_seconds="curve.seconds * pow(size_bytes / curve.size_bytes, curve.exponent)",
    )


def _fit(train_df: DataFrame) -> DataFrame:
    """Fit one `curve` per `origin`, plus a pooled curve stored under a null origin.

    A curve is a least-squares regression of log time on log size, stored as centroid and slope.
    Origins with fewer rows are shrunk more strongly towards the pooled curve. The slope is
    clamped to [0, 2] so that outliers cannot cause unbounded predictions.
    """
    log_df = project(train_df, "origin", x="ln(size_bytes)", y="ln(actual_seconds)")
    means = struct_expr(**{name: f"avg({term})" for name, term in _MOMENTS.items()})
    pooled = summarise(log_df, origin="NULL", examples="count(*)", own=means)
    per_origin = summarise(
        log_df.filter("origin IS NOT NULL"), "origin", examples="count(*)", own=means
    )
    shrunk_moments = extend(
        union(per_origin, pooled).withColumn("pooled", pooled.select("own").scalar()),
        **{name: f"""
                (examples * own.{name} + {_POOLED_ROWS} * pooled.{name})
                / (examples + {_POOLED_ROWS})""" for name in _MOMENTS},
    )
    curve = struct_expr(
        size_bytes="exp(x)",
        seconds="exp(y)",
        exponent="least(greatest((xy - x * y) / (xx - x * x + 1e-6), 0), 2)",
        training_rows="examples",
    )
    return project(shrunk_moments, "origin", curve=curve)


def _build_examples(archive: Archive, settings: Settings) -> DataFrame:
    packages = extend(archive.packages, uuid="identifiers.archivematica_uuid")
    usable_aips = archive.aips.filter(f"{USABLE_AIP} AND size_bytes > 0")
    stored_packages = lookup_join(packages, usable_aips, "uuid", "inner")
    return project(
        stored_packages.join(
            _compute_durations(archive.status_messages), "identifier", "left"
        ),
        "identifier",
        "origin",
        "size_bytes",
        "actual_seconds",
        data_split=f"""
            CASE WHEN stored_at IS NULL THEN 'unlabelled'
                 WHEN stored_at < {timestamp_literal(settings.train_before)} THEN 'train'
                 ELSE 'test' END""",
    )


def _compute_durations(messages: DataFrame) -> DataFrame:
    """Compute the time between each package's first success and the latest preceding start."""
    events = messages.filter("service = 'storage'").withColumnRenamed(
        "package_id", "identifier"
    )
    successes = summarise(
        events.filter("outcome = 'SUCCESS'"), "identifier", stored_at="min(sent_at)"
    )
    starts = lookup_join(
        events.filter("outcome = 'STARTED'"), successes, "identifier", "inner"
    )
    return summarise(
        starts.filter("sent_at < stored_at"),
        "identifier",
        stored_at="min(stored_at)",
        actual_seconds=f"min(unix_micros(stored_at) - unix_micros(sent_at)) / {MICROS_PER_SECOND}",
    )
