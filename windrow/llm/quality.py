"""Text quality scoring based on compressed size under two dictionaries.

One Zstandard dictionary is trained on good texts and one on bad texts. The bytes saved by the good
dictionary relative to the bad one, per byte of text, are calibrated into a probability. Texts are
compressed in short blocks, because on longer inputs the compressor finds matches in the text
itself rather than in its dictionary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.arrays import lengths_to_parent_indices
from windrow.llm.frames import map_texts, share, sanitize_text
from windrow.llm.training import (
    NUM_FOLDS,
    Calibration,
    sample_labelled_examples,
    estimate_positive_rate,
)
from windrow.storage import staging

_BLOCK_BYTES = 512
_COMPRESSION_LEVEL = 3
# Dictionary training parameters: segment size (k) and the match size used to score segments (d).
_SEGMENT_BYTES, _MATCH_BYTES = 200, 8
# Cap each block's saving at this fraction of its compressed size. Otherwise a line of boilerplate
# that happens to be in one dictionary would outweigh the rest of the text.
_MAX_SAVING_RATIO = 0.15
# Smoothing strength: at this text length, the observed saving and the prior have equal weight.
_PRIOR_BYTES = 256


def _blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]


def _build_dictionary(blocks: list[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw blocks if the sample is too small."""
    if sum(map(len, blocks)) <= 2 * max_bytes:
        return b"".join(blocks)[:max_bytes]
    return zstandard.train_dictionary(
        max_bytes,
        blocks,
        k=_SEGMENT_BYTES,
        d=_MATCH_BYTES,
        level=_COMPRESSION_LEVEL,
        split_point=1.0,
    ).as_bytes()


@dataclass(frozen=True)
class CompressionDictionaries:
    bad: bytes
    good: bytes

    def savings(self, texts: pa.Array) -> pa.Array:
        """Return the bytes saved per text by the good dictionary relative to the bad one."""
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in (self.bad, self.good)
        )
        blocks_by_text = [
            _blocks(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        bad_sizes, good_sizes = (
            np.array(
                [len(compress(block)) for blocks in blocks_by_text for block in blocks]
            )
            for compress in (compress_bad, compress_good)
        )
        limit = _MAX_SAVING_RATIO * np.minimum(bad_sizes, good_sizes)
        text_indices = lengths_to_parent_indices(
            np.fromiter(map(len, blocks_by_text), np.int64)
        )
        saved_bytes = np.bincount(
            text_indices, (bad_sizes - good_sizes).clip(-limit, limit), len(texts)
        )
        return pa.array(saved_bytes, pa.float64())


@dataclass(frozen=True)
class QualityModel:
    dictionaries: CompressionDictionaries
    calibration: Calibration


def _compute_saving_stats(
    saved_bytes: Column | np.ndarray, size: Column | np.ndarray
) -> tuple:
    """Return the smoothed saving percentage and the weight of the prior for this text size."""
    return 100 * saved_bytes / (size + _PRIOR_BYTES), _PRIOR_BYTES / (
        size + _PRIOR_BYTES
    )


def _sample_blocks(
    examples: DataFrame, label: int, sample_bytes: int
) -> list[tuple[int, bytes]]:
    """Sample (fold, block) pairs for one label, weighted so that long texts do not dominate."""

    def split_into_blocks(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(map(_blocks, raw_texts), pa.list_(pa.binary()))

    sort_key = F.pmod(F.xxhash64("block", "fold"), F.lit(2**32)) * F.sqrt("in_text")
    sample = (
        examples.filter(F.col("label") == label)
        .select(
            "fold",
            map_texts("text", split_into_blocks, "array<binary>").alias("blocks"),
        )
        .select(
            "fold",
            F.size("blocks").alias("in_text"),
            F.explode_outer("blocks").alias("block"),
        )
        .dropna()
        .orderBy(sort_key, "block", "fold")
        .limit(sample_bytes // _BLOCK_BYTES)
        .toArrow()
    )
    return list(zip(sample["fold"].to_pylist(), sample["block"].to_pylist()))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 10_000,
    sample_bytes: int = 8 * 2**20,
    dictionary_bytes: int = 110 * 2**10,
) -> QualityModel:
    """Fit a quality model on ``docs`` (doc_id, text) and ``labels`` (doc_id, label; 1 is good).

    ``max_per_class`` limits the sample of labelled documents, and ``sample_bytes`` limits how much
    of it is used to train each dictionary. Unless both classes are present, every text is scored
    with the smoothed positive rate.
    """
    with staging(docs.sparkSession) as stage:
        examples = sample_labelled_examples(docs, labels, max_per_class, stage)
        samples = [_sample_blocks(examples, label, sample_bytes) for label in (0, 1)]

        def train_dictionaries(held_out_fold: int | None) -> CompressionDictionaries:
            train_sets = (
                [block for fold, block in sample if fold != held_out_fold]
                for sample in samples
            )
            return CompressionDictionaries(
                *(_build_dictionary(blocks, dictionary_bytes) for blocks in train_sets)
            )

        final_dictionaries = train_dictionaries(None)
        fold_dictionaries = share(
            docs.sparkSession, [train_dictionaries(fold) for fold in range(NUM_FOLDS)]
        )

        def compute_out_of_fold_savings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for fold, dictionaries in enumerate(fold_dictionaries.value):
                    rows = batch.filter(pc.equal(batch["fold"], fold))
                    size = pc.binary_length(rows["text"]).cast(pa.int64())
                    columns = [rows["label"], dictionaries.savings(rows["text"]), size]
                    yield pa.record_batch(columns, ["label", "saved", "size"])

        savings = examples.mapInArrow(
            compute_out_of_fold_savings, "label int, saved double, size bigint"
        ).toArrow()
    label, saved_bytes, size = (column.to_numpy() for column in savings.columns)
    features = np.column_stack(_compute_saving_stats(saved_bytes, size))
    return QualityModel(
        final_dictionaries,
        Calibration.fit(features, label, estimate_positive_rate(labels, 0.5)),
    )


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``saved_bytes`` and ``quality`` (0 to 1), computed on the full text without a shuffle.

    Null and empty texts save zero bytes and score like the shortest training examples. Identical
    texts get identical scores. Existing columns with these two names are replaced, and empty input
    produces empty output.
    """
    shared_dictionaries = share(docs.sparkSession, model.dictionaries)
    saved_bytes = map_texts(
        text, lambda texts: shared_dictionaries.value.savings(texts), "double"
    )
    features = _compute_saving_stats(
        F.col("saved_bytes"), F.octet_length(sanitize_text(text)).cast("bigint")
    )
    docs_with_savings = docs.withColumn("saved_bytes", saved_bytes)
    return docs_with_savings.withColumn(
        "quality", model.calibration.probability(*features)
    )
