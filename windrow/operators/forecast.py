"""Forecast a measure's next value from its trailing mean, with one linear model per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.messages import feature_name
from windrow.operators.blocks import time_block_window, with_window_columns
from windrow.operators.queue import QueueFold
from windrow.operators.scan import scan
from windrow.operators.skew import salted_join
from windrow.operators.totals import mean_aggregates, aggregate_by
from windrow.operators.trailing import step_key
from windrow.schemas import TRAILING_SECONDS
from windrow.storage import stage

# Fitting requires at least MIN_EXAMPLES examples whose trailing means span more than MIN_SPAN.
MIN_EXAMPLES = 10
MIN_SPAN = 0.01

# Coefficients and errors below this magnitude are floating-point noise and are reported as 0.
_NOISE_TOLERANCE = 1e-6


def build_forecast_examples(
    readings: DataFrame,
    keys: Sequence[str],
    measure: str,
    seconds: int = TRAILING_SECONDS,
) -> DataFrame:
    """Pair a key's trailing mean at each timestamp (``x``) with its mean at the next one (``y``).

    Timestamps with no successor within ``seconds`` are dropped. ``count`` is the number of
    readings at the timestamp.
    """
    steps = aggregate_by(readings, step_key(keys), mean_aggregates([measure]))
    total = F.col(f"sum_{measure}")
    count = F.col("window_count")
    event_seconds = F.unix_seconds("event_time")
    time_window = time_block_window(keys)
    trailing_window = time_window.rangeBetween(-seconds, 0)
    columns = {
        "x": F.sum(total).over(trailing_window) / F.sum(count).over(trailing_window),
        "y": F.lead(total / count).over(time_window),
        "_wait": F.lead(event_seconds).over(time_window) - event_seconds,
    }
    examples = with_window_columns(steps, columns, before=seconds, after=seconds)
    valid_examples = examples.filter(F.col("_wait") <= seconds)
    return valid_examples.select(*keys, "event_time", "x", "y", count.alias("count"))


def build_queue_examples(
    readings: DataFrame,
    keys: Sequence[str],
    measure: str,
    seconds: int = TRAILING_SECONDS,
) -> DataFrame:
    """Like :func:`build_forecast_examples`, but per reading, with its queue's mean as ``x``.

    This matches the feature that a live job serves. ``readings`` should be staged.
    """
    targets = stage(build_forecast_examples(readings, keys, measure, seconds).drop("x"))
    serving_features = scan(readings, keys, QueueFold([measure], seconds))
    examples = salted_join(serving_features, targets, step_key(keys), "arrival_seq")
    return examples.select(
        *keys, "arrival_seq", F.col(feature_name(measure)).alias("x"), "y"
    )


def predict(model: Column, x: Column) -> Column:
    """Evaluate a linear model, given as a struct of ``intercept`` and ``slope``, at ``x``."""
    return model["intercept"] + model["slope"] * x


def fit_linear_models(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``example_count``, least-squares coefficients and ``rmse``.

    RMSE is computed in a second pass over ``examples``: deriving it from the regression sums
    would lose all precision for close fits. The models are staged for that join so that Spark
    can broadcast them if there are few; otherwise salting spreads out skewed groups.
    """
    model = F.struct(
        *keys,
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    is_valid_fit = (F.count("*") >= MIN_EXAMPLES) & (F.max("x") - F.min("x") > MIN_SPAN)
    models = examples.groupBy(*keys).agg(
        model.alias("line"), is_valid_fit.alias("is_sound"), F.count("*").alias("count")
    )
    examples = examples.drop("count")
    residual = F.col("y") - predict(F.col("line"), F.col("x"))
    metrics = (
        salted_join(
            examples,
            stage(models.filter("is_sound")),
            keys,
            F.struct(*examples.columns),
        )
        .groupBy("line")
        .agg(
            F.count("*").alias("example_count"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
        .select("line.*", "example_count", "rmse")
    )
    output_columns = (
        F.when(F.abs(name) < _NOISE_TOLERANCE, 0.0).otherwise(F.col(name)).alias(name)
        for name in ("slope", "intercept", "rmse")
    )
    return metrics.select(*keys, "example_count", *output_columns)
