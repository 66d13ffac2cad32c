"""Fault detection based on each sensor's recent measures."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.strict_json import as_number, get_member, with_json_object
from windrow.operators.decoding import filter_valid_table_rows
from windrow.operators.totals import Aggregate, aggregate_by
from windrow.operators.trailing import step_key, with_trailing_aggregates
from windrow.schemas import MEASURES, SENSOR_KEYS

# Faults appear as volatility over the last minute and as drift from the ten-minute baseline.
_HORIZONS = {"_recent": 60, "_usual": 600}

# Default score for every example when there is no model.
NEUTRAL_SCORE = 0.5

_SIGNALS = (*MEASURES, "vibration")

# Threshold of the symmetric log transform: linear far below this magnitude, logarithmic far above.
# The transform is strictly monotonic and keeps the square of any transformed double finite.
_KNEE = 1e6


def _totals(signal: str) -> list[Aggregate]:
    scaled = F.signum(signal) * _KNEE * F.log1p(F.abs(signal) / _KNEE)
    return [
        Aggregate(f"count_{signal}", scaled.isNotNull().cast("bigint")),
        Aggregate(f"sum_{signal}", scaled),
        Aggregate(f"squares_{signal}", scaled * scaled),
    ]


def _mean(signal: str, suffix: str = "", of: str = "sum") -> Column:
    return F.try_divide(f"{of}_{signal}{suffix}", f"count_{signal}{suffix}")


def _build_features() -> list[Column]:
    """Build the model features. Only vibration uses absolute levels, since sites differ."""
    features = [_mean("vibration"), _mean("vibration", "_recent")]
    features += [level.isNull().cast("double") for level in features]
    for signal in _SIGNALS:
        recent_mean = _mean(signal, "_recent")
        baseline_mean = _mean(signal, "_usual")
        recent_stddev = F.sqrt(
            F.abs(_mean(signal, "_recent", of="squares") - recent_mean * recent_mean)
        )
        features += [
            _mean(signal) - baseline_mean,
            recent_mean - baseline_mean,
            recent_stddev,
        ]
    # asinh leaves small values almost unchanged and compresses spikes from probe glitches.
    return [F.asinh(F.zeroifnull(feature)) for feature in features]


def build_fault_examples(rows: DataFrame) -> DataFrame:
    """Turn SQL source rows into one example per sensor and second: ``label`` and ``features``.

    To avoid leakage, the features use neither labels nor data timestamped after the example.
    """
    readings = filter_valid_table_rows(rows, optional=["vibration"])
    raw_label = as_number(get_member("_labels", "fault"))
    label = Aggregate(
        "label", F.when(raw_label.isin(0.0, 1.0), raw_label).cast("int"), F.max
    )
    aggregates = [aggregate for signal in _SIGNALS for aggregate in _totals(signal)]
    labelled = with_json_object(readings, "labels_json", "_labels")
    steps = aggregate_by(labelled, step_key(SENSOR_KEYS), [label, *aggregates])
    steps = with_trailing_aggregates(steps, SENSOR_KEYS, aggregates, _HORIZONS)
    return steps.select(
        *SENSOR_KEYS,
        "event_time",
        "label",
        F.array(*_build_features()).alias("features"),
    )


def _with_vectors(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.col("features")))


def train_detector(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a model to the labelled examples, or return None if either class is missing."""
    labelled = examples.filter(F.col("label").isNotNull())
    if tuple(labelled.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        return None
    return LogisticRegression(regParam=0.01, tol=1e-4).fit(_with_vectors(labelled))


def with_fault_scores(
    examples: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Replace ``features`` with ``score``, the predicted probability of a fault."""
    passthrough_columns = [name for name in examples.columns if name != "features"]
    if model is None:
        return examples.select(
            *passthrough_columns, F.lit(NEUTRAL_SCORE).alias("score")
        )
    scored = model.transform(_with_vectors(examples))
    return scored.select(
        *passthrough_columns, vector_to_array(F.col("probability"))[1].alias("score")
    )
