"""Training utilities shared by both classifiers: bounded sampling and probability calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.llm.arrays import rows_to_lists
from windrow.llm.frames import map_texts, sanitize_text
from windrow.llm.minhash import SHINGLE_WORDS, OnePermutationHasher, hash_shingles
from windrow.storage import Stage

# Calibration uses each example's score under a model fitted to the other folds.
NUM_FOLDS = 5

# MinHash signature size, and how many values a near-duplicate must share with earlier examples.
_COPY_BINS, _SHARED_BINS_OF_A_COPY = 16, 5

_L2_PENALTY = 0.05
_NEWTON_STEPS = 50


def _find_near_duplicates(sample: DataFrame) -> DataFrame:
    """Return the IDs of examples that are near-duplicates of earlier ones with the same label."""
    hasher = OnePermutationHasher(_COPY_BINS)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return rows_to_lists(hasher.signatures(*hash_shingles(texts, SHINGLE_WORDS)))

    hashed = sample.withColumn(
        "signature", map_texts("text", compute_signatures, "array<bigint>")
    )
    values = hashed.select(
        "example", "label", "draw", F.explode_outer("signature").alias("value")
    )
    window = Window.partitionBy("value", "label").orderBy("draw", "example")
    seen_before = values.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") > 1
    )
    counts = seen_before.groupBy("example").count()
    return counts.filter(F.col("count") >= _SHARED_BINS_OF_A_COPY).select("example")


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int, stage: Stage
) -> DataFrame:
    """Return ``text``, ``label`` and ``fold`` for at most ``max_per_class`` documents per label.

    ``labels`` has ``doc_id`` and ``label``; rows with a null ID, or a label other than 0 and 1, are
    ignored. Exact and near-duplicates are removed so that a frequently repeated document cannot
    bias the word statistics of its class or leak across folds.
    """
    labels = labels.select("doc_id", F.col("label").cast("int")).dropna()
    negatives, positives = (
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    sample = stage(
        docs.select("doc_id", "text")
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(sanitize_text(F.min("text")).alias("text"))
        .withColumns(
            {"example": F.monotonically_increasing_id(), "draw": F.xxhash64("text")}
        )
    )
    deduped = sample.join(
        F.broadcast(stage(_find_near_duplicates(sample))), "example", "left_anti"
    )
    return deduped.select(
        "text", "label", F.pmod("draw", F.lit(NUM_FOLDS)).cast("int").alias("fold")
    )


def estimate_positive_rate(labels: DataFrame, prior_rate: float) -> float:
    """Return the smoothed fraction of positive labels, or ``prior_rate`` if there are no labels."""
    negatives, positives = labels.agg(
        *(F.count_if(F.col("label").cast("int") == label) for label in (0, 1))
    ).first()
    return (positives + prior_rate) / (negatives + positives + 1)


def fit_logistic(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return weighted logistic regression coefficients, with a weak L2 penalty toward ``prior``."""
    coefs = prior.astype(float)
    ridge = _L2_PENALTY * np.eye(len(prior))
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        gradient = design.T @ (weights * (labels - probs)) - ridge @ (coefs - prior)
        hessian = (design.T * weights * probs * (1 - probs)) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        coefs += step / max(1, np.abs(step).max() / 2)
    return coefs


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps a few text features to the probability of label 1."""

    intercept: float
    slopes: tuple[float, ...]

    @classmethod
    def constant(cls, positive_rate: float, num_features: int) -> "Calibration":
        return cls(
            float(np.log(positive_rate / (1 - positive_rate))), (0.0,) * num_features
        )

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, positive_rate: float
    ) -> "Calibration":
        """Fit to one row per example, reweighting the classes to match ``positive_rate``.

        Features should be roughly unit scale, since large slopes are penalised. If either class
        is missing, the model predicts ``positive_rate`` for every text.
        """
        counts = np.bincount(labels, minlength=2)
        if not counts.all():
            return cls.constant(positive_rate, features.shape[1])
        order = np.lexsort([labels, *features.T])
        features, labels = features[order], labels[order]
        weights = (np.array([1 - positive_rate, positive_rate]) * len(labels) / counts)[
            labels
        ]
        design = np.column_stack([np.ones(len(labels)), features])
        coefs = fit_logistic(design, labels, weights, np.zeros(design.shape[1]))
        return cls(float(coefs[0]), tuple(coefs[1:].tolist()))

    def probability(self, *features: Column) -> Column:
        terms = (
            slope * value for slope, value in zip(self.slopes, features, strict=True)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
