"""Shingle sets and their one-permutation MinHash signatures.

Each shingle is hashed once; the hash selects a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang, 2012). An empty bin copies the first filled bin in its own random probe sequence, which
is the same for all texts. This is optimal densification (Shrivastava, 2017): two signatures match
in each bin with probability equal to the Jaccard similarity of their sets, even for small sets.
"""

import numpy as np
import pyarrow as pa

from windrow.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    list_sums,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from windrow.llm.words import WHITESPACE_TRANSLATION, Words

SHINGLE_WORDS = 5

# After this many vectorised probes, only texts with few filled bins remain, and a direct search
# per text is cheaper.
_JOINT_PROBES = 24


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes of all ``width``-word shingles and the shingle count per text.

    A text shorter than ``width`` words yields one shingle, and a text without words yields none.
    """
    words = Words(texts, WHITESPACE_TRANSLATION)
    offsets = lengths_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    window_hashes = combine_hashes(
        padded[shift : shift + offsets[-1]] for shift in range(width)
    )
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return window_hashes[concat_ranges(offsets[:-1], counts)], counts


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`hash_shingles`, but with each text's hashes sorted and deduplicated."""
    hashes, counts = hash_shingles(texts, width)
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], list_sums(is_first, offsets)


class OnePermutationHasher:
    """Computes densified one-permutation MinHash signatures with a given number of bins."""

    def __init__(self, num_bins: int):
        self.bins = num_bins
        random_keys = mix64(
            np.arange(1, num_bins * num_bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).reshape(num_bins, num_bins)
        index_dtype = np.min_scalar_type(num_bins - 1)
        # One column per bin: its probe sequence (attempt -> donor) and the inverse (donor -> attempt).
        self._donor_at = random_keys.argsort(axis=0).astype(index_dtype)
        self._attempt_of = self._donor_at.argsort(axis=0).astype(index_dtype)

    def signatures(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one signature of ``self.bins`` values per text. All empty sets share a signature.

        Each value is mixed with its bin index so that copies of a donor have uncorrelated bits.
        """
        min_hashes = np.full(
            (len(counts), self.bins), np.iinfo(np.uint64).max, np.uint64
        )
        bin_indices = (hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)
        np.minimum.at(
            min_hashes.ravel(),
            lengths_to_parent_indices(counts) * self.bins + bin_indices.view(np.int64),
            hashes,
        )
        self._densify(min_hashes)
        return mix64(
            min_hashes + GOLDEN_RATIO_64 * np.arange(self.bins, dtype=np.uint64)
        )

    def _densify(self, min_hashes: np.ndarray) -> None:
        filled = min_hashes != np.iinfo(np.uint64).max
        rows, bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        for donors in self._donor_at[:_JOINT_PROBES]:
            donor = donors[bins]
            found = filled[rows, donor]
            min_hashes[rows[found], bins[found]] = min_hashes[rows[found], donor[found]]
            rows, bins = rows[~found], bins[~found]
        for row in np.unique(rows):
            donors = np.flatnonzero(filled[row])
            empty = ~filled[row]
            min_hashes[row, empty] = min_hashes[
                row, donors[self._attempt_of[donors].argmin(axis=0)[empty]]
            ]
