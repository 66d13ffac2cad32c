"""Compact b-bit MinHash fingerprints for estimating the similarity of two documents.

A fingerprint is the lowest few bits of each value of a densified one-permutation MinHash signature,
packed into longs. The estimator corrects for chance collisions between the truncated values
(Li and König, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.arrays import rows_to_lists
from windrow.llm.frames import map_texts
from windrow.llm.minhash import SHINGLE_WORDS, OnePermutationHasher, hash_shingles


@dataclass(frozen=True)
class FingerprintScheme:
    """Fingerprint parameters. The default uses 128 bytes with an estimation error of about 0.03."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be a power of two up to 32, and the bins must fill longs"
            )

    def pack(self, signatures: np.ndarray) -> np.ndarray:
        """Pack the low-order bits of each value, with the first bin in a long's highest bits."""
        low_bits = signatures & np.uint64(2**self.bits - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)[::-1]
        return np.bitwise_or.reduce(
            low_bits.reshape(len(low_bits), -1, len(shifts)) << shifts, axis=2
        )

    def of(self, text_col: Column | str) -> Column:
        """Return the fingerprint of the full text, as an array of longs.

        ASCII case and whitespace are normalized. Nulls and texts without words share one
        fingerprint; a text shorter than a shingle matches only its duplicates.
        """
        hasher = OnePermutationHasher(self.bins)

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            signatures = hasher.signatures(*hash_shingles(texts, self.shingle_words))
            return rows_to_lists(self.pack(signatures))

        return map_texts(text_col, compute_fingerprints, "array<bigint>")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints.

        Returns null if either fingerprint is null.
        """
        low_bit_mask = int(
            np.uint64((2**64 - 1) // (2**self.bits - 1)).astype(np.int64)
        )

        def count_mismatches(left_long: Column, right_long: Column) -> Column:
            diff = left_long.bitwiseXOR(right_long)
            shift = self.bits
            while shift := shift // 2:
                diff = diff.bitwiseOR(F.shiftrightunsigned(diff, shift))
            return F.bit_count(diff.bitwiseAND(F.lit(low_bit_mask).cast("bigint")))

        mismatches = F.reduce(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda a, b: a + b
        )
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    return F.lower(
        F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")
    )


def with_fingerprints(
    docs_df: DataFrame,
    scheme: FingerprintScheme = FingerprintScheme(),
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, without a shuffle.

    Texts are not truncated, and identical texts get identical fingerprints. Null is treated as
    empty, and an empty input produces an empty result.
    """
    return docs_df.withColumn("fingerprint", scheme.of(text_col))
