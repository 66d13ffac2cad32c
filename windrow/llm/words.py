"""Vectorised tokenisation of text batches, with words stored as UTF-8 byte offsets."""

import string

import numpy as np
import pyarrow as pa

from windrow.llm.arrays import (
    GOLDEN_RATIO_64,
    get_string_buffers,
    list_sums,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Return a byte translation table that lower-cases A-Z and maps the separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase
    return bytes.maketrans(
        from_chars.encode(), to_chars.ljust(len(from_chars)).encode()
    )


# Two tokenisation modes. Both treat all non-ASCII characters as word characters.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


class Words:
    """The lower-cased words of a batch of texts, indexed consecutively across the batch.

    ``offsets`` holds the index of each text's first word, and ``counts`` holds its word count.
    """

    def __init__(self, texts: pa.Array, translation: bytes):
        data, bounds = get_string_buffers(texts)
        # A leading space separates the texts; trailing padding keeps 8-byte loads in bounds.
        self._bytes = (
            np.insert(data, bounds[:-1], _SPACE).tobytes().translate(translation)
            + b" " * 8
        )
        self._text_starts = bounds + np.arange(1, len(bounds) + 1)
        in_word = np.frombuffer(self._bytes, np.uint8) != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = edges[::2] + 1
        self._lengths = edges[1::2] - edges[::2]
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each position as one integer."""
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=1)
        return uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def _limbs(self, starts: np.ndarray, lengths: np.ndarray):
        """Return each span's 64-bit limbs, their byte offsets in the span, and the list offsets."""
        counts = (lengths + 7) // 8
        span = lengths_to_parent_indices(counts)
        offset = 8 * concat_ranges(0, counts)
        return (
            self._load(starts[span] + offset, lengths[span] - offset),
            offset,
            lengths_to_offsets(counts),
        )

    def hashes(self, word_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word (all words by default)."""
        starts = self._starts[word_indices]
        lengths = self._lengths[word_indices]
        hashes = mix64(self._load(starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        limbs, byte_offsets, offsets = self._limbs(
            starts[long_words] + 8, lengths[long_words] - 8
        )
        hashes[long_words] += list_sums(
            mix64(mix64(limbs) + GOLDEN_RATIO_64 * byte_offsets.view(np.uint64)),
            offsets,
        )
        return mix64(hashes)

    def stem_hashes(self, stem_bytes: int) -> np.ndarray:
        """Return a hash of the first ``stem_bytes`` bytes (at most eight) of every word."""
        return mix64(self._load(self._starts, np.minimum(self._lengths, stem_bytes)))

    def equal(
        self, word_indices: np.ndarray, other: "Words", other_indices: np.ndarray
    ) -> np.ndarray:
        """Compare the selected words pairwise with those of ``other``, byte for byte."""
        is_equal = self._lengths[word_indices] == other._lengths[other_indices]
        lengths = self._lengths[word_indices[is_equal]]
        limbs, _, offsets = self._limbs(self._starts[word_indices[is_equal]], lengths)
        other_limbs, _, _ = other._limbs(
            other._starts[other_indices[is_equal]], lengths
        )
        is_equal[is_equal] = list_sums(limbs != other_limbs, offsets) == 0
        return is_equal

    def character_spans(
        self, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to code point ranges within their texts. Ends are exclusive."""
        if not len(word_starts):
            return word_starts, word_ends
        continuations = np.flatnonzero(
            np.frombuffer(self._bytes, np.uint8) & 0xC0 == 0x80
        )
        text_start, start, end = (
            position - np.searchsorted(continuations, position)
            for position in (
                self._text_starts[self.text_of(word_starts)],
                self._starts[word_starts],
                self._starts[word_ends - 1] + self._lengths[word_ends - 1],
            )
        )
        return start - text_start, end - text_start
