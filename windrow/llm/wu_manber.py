"""Multi-pattern matching over word sequences using the Wu-Manber algorithm (1994).

Each word is one symbol. A cursor reads only the last block of words in its window, and a shift
table gives the distance it can skip. When the shift is zero, the block's hash selects candidate
patterns to verify. Many cursors advance together, each over its own segment, so every step is
vectorised and most words are never hashed.
"""

import numpy as np
import pyarrow as pa

from windrow.llm.arrays import combine_hashes, lengths_to_offsets, concat_ranges
from windrow.llm.frames import iter_slice_bounds
from windrow.llm.words import PUNCTUATION_TRANSLATION, Words

_BLOCK_WORDS = 3
_SLOTS_PER_BLOCK = 16
_SEGMENT_WORDS = 64
_COMPARISON_BATCH_SIZE = 2**18
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


class EqualLengthPatterns:
    """Shift and hash tables for equal-length patterns, each a word range in the source texts."""

    def __init__(self, source: Words, starts: np.ndarray, length: int):
        self.length, self._source = length, source
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        self._last_block = length - self._block

        is_block_start = np.zeros(len(source), bool)
        for offset in range(self._last_block + 1):
            is_block_start[starts + offset] = True
        hashes = np.zeros(len(source), np.uint64)
        hashes[is_block_start] = self._block_hashes(
            source, np.flatnonzero(is_block_start)
        )
        num_slots = 2 ** (_SLOTS_PER_BLOCK * int(is_block_start.sum())).bit_length()
        self._shifts = np.full(
            num_slots, self._last_block + 1, np.min_scalar_type(length)
        )
        for offset in range(self._last_block + 1):
            self._shifts[self._slot(hashes[starts + offset])] = (
                self._last_block - offset
            )

        # Sort so equal patterns are adjacent, then deduplicate, keeping all their source texts.
        keys = self._bucket_keys(hashes[starts + self._last_block], hashes[starts])
        pattern_hashes = combine_hashes(
            hashes[starts + offset] for offset in range(self._last_block + 1)
        )
        order = np.lexsort([pattern_hashes, keys])
        keys, starts = keys[order], starts[order]
        is_first = np.append(True, keys[1:] != keys[:-1])
        collisions = np.flatnonzero(~is_first)
        is_first[collisions] = ~self._equal(
            source, starts[collisions], starts[collisions - 1]
        )
        self._keys = keys[is_first]
        self._starts = starts[is_first].astype(np.int32)
        pair_keys = np.unique(
            (np.cumsum(is_first) - 1) * len(source.counts) + source.text_of(starts)
        )
        pattern_ids, text_ids = np.divmod(pair_keys, len(source.counts))
        self._texts = text_ids.astype(np.int32)
        self._text_offsets = lengths_to_offsets(np.bincount(pattern_ids))

    def _block_hashes(self, words: Words, starts: np.ndarray) -> np.ndarray:
        word_indices = np.arange(self._block)[:, None] + starts
        return combine_hashes(
            words.hashes(word_indices.ravel()).reshape(word_indices.shape)
        )

    def _slot(self, block_hashes: np.ndarray) -> np.ndarray:
        return block_hashes.view(np.int64) & len(self._shifts) - 1

    @staticmethod
    def _bucket_keys(
        suffix_hashes: np.ndarray, prefix_hashes: np.ndarray
    ) -> np.ndarray:
        """Combine the suffix hash (selects a bucket) with the prefix hash (filters within it)."""
        return suffix_hashes & _HIGH_32_BITS_MASK | prefix_hashes & ~_HIGH_32_BITS_MASK

    def _equal(
        self, words: Words, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(starts), bool)
        for i in range(self.length):
            is_equal[is_equal] = words.equal(
                starts[is_equal] + i, self._source, pattern_starts[is_equal] + i
            )
        return is_equal

    def _unskippable(self, words: Words) -> np.ndarray:
        """Return the starts of windows that lie within one text and end in a zero-shift block."""
        num_windows = len(words) - self.length + 1
        cursors = np.arange(0, num_windows, _SEGMENT_WORDS)
        limits = np.minimum(cursors + _SEGMENT_WORDS, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slot(self._block_hashes(words, cursors + self._last_block))
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        starts = np.concatenate(candidates)
        return starts[starts + self.length <= words.offsets[words.text_of(starts) + 1]]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern ID of every match, including overlapping ones."""
        starts = self._unskippable(words)
        suffix_hashes = self._block_hashes(words, starts + self._last_block)
        keys = self._bucket_keys(suffix_hashes, self._block_hashes(words, starts))
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - bucket_starts
        matches = [np.zeros((2, 0), np.int64)]
        for batch in iter_slice_bounds(
            counts, _COMPARISON_BATCH_SIZE, _COMPARISON_BATCH_SIZE
        ):
            candidate_starts = np.repeat(starts[batch], counts[batch])
            pattern_ids = concat_ranges(bucket_starts[batch], counts[batch])
            is_match = self._equal(words, candidate_starts, self._starts[pattern_ids])
            matches.append(
                np.stack([candidate_starts[is_match], pattern_ids[is_match]])
            )
        return tuple(np.concatenate(matches, axis=1))

    def sources_of(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the source texts that contain the given patterns."""
        starts = self._text_offsets[pattern_ids]
        return self._texts[
            concat_ranges(starts, self._text_offsets[pattern_ids + 1] - starts)
        ]


class WindowSearch:
    """Matches every ``width``-word n-gram of the given items. Shorter items are matched whole.

    Each pattern length has its own tables, so one short item does not reduce every shift.
    """

    def __init__(self, items: pa.Array, width: int):
        words = Words(items, PUNCTUATION_TRANSLATION)
        lengths = np.minimum(words.counts, width)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_ids = np.flatnonzero(lengths == length)
            starts = concat_ranges(
                words.offsets[item_ids], words.counts[item_ids] - length + 1
            )
            self._tables.append(EqualLengthPatterns(words, starts, length))

    def search(self, words: Words) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Return the matched word indices and a map from each matching text to its item indices."""
        is_matched = np.zeros(len(words), bool)
        items_by_text = {}
        for table in self._tables:
            starts, pattern_ids = table.occurrences(words)
            for offset in range(table.length):
                is_matched[starts + offset] = True
            order = starts.argsort()
            text_ids, bounds = np.unique(
                words.text_of(starts[order]), return_index=True
            )
            for text_id, matches in zip(
                text_ids.tolist(), np.split(pattern_ids[order], bounds[1:])
            ):
                item_ids = table.sources_of(np.unique(matches))
                items_by_text[text_id] = np.union1d(
                    items_by_text.get(text_id, item_ids[:0]), item_ids
                )
        return np.flatnonzero(is_matched), items_by_text
