"""Word-level token cache that avoids re-encoding the repeated words making up most of a text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from windrow.llm.arrays import get_string_buffers, list_sums, mix64, concat_ranges


def _hashes(words: pa.Array) -> np.ndarray:
    data, offsets = get_string_buffers(words)
    return list_sums(
        mix64((256 * concat_ranges(1, np.diff(offsets)) + data).view(np.uint64)),
        offsets,
    )


class WordTokenCache:
    """Cache of token ids by word, limited to ``capacity`` bytes. Caching does not affect results.

    Lookups search a sorted hash index, then compare the words to rule out hash collisions.
    """

    def __init__(self, capacity: int = 48 * 2**20):
        self._capacity = capacity
        # Row 0 is a sentinel (the empty word, with hash 0), so every lookup returns a valid row.
        self._words = pa.array([b""], pa.large_binary())
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._hashes = np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    def _find(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.ListArray]
    ) -> np.ndarray:
        """Return the cache row indices of distinct words, encoding and inserting any misses."""
        hashes = _hashes(words)
        order = hashes.argsort()
        words, hashes = words.take(order), hashes[order]
        insert_positions = np.searchsorted(self._hashes, hashes, "right")
        rows = self._rows[insert_positions - 1]
        misses = np.flatnonzero(pc.not_equal(self._words.take(rows), words))
        if len(misses):
            rows[misses] = len(self._words) + np.arange(len(misses))
            self._ids, self._words, self._hashes, self._rows = (
                pa.concat_arrays([self._ids, encode_fn(words.take(misses))]),
                pa.concat_arrays([self._words, words.take(misses)]),
                np.insert(self._hashes, insert_positions[misses], hashes[misses]),
                np.insert(self._rows, insert_positions[misses], rows[misses]),
            )
        rows_in_input_order = np.empty_like(rows)
        rows_in_input_order[order] = rows
        return rows_in_input_order

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be inserted early."""
        half = (len(self._words) + 1) // 2
        keep_mask = self._rows < half
        self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]
        self._words, self._ids = self._words[:half], self._ids[:half]

    def encode(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.ListArray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words and the offsets of the word boundaries."""
        dict_array = words.cast(pa.large_binary()).dictionary_encode()
        rows = self._find(dict_array.dictionary, encode_fn)
        token_ids = self._ids.take(rows).take(dict_array.indices)
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._forget_newer_half()
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()
