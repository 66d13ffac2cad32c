"""SentencePiece tokenisation as a best-path (Viterbi) search over a lattice.

Each edge is an occurrence of a piece, weighted by the piece's score. Byte-pair encoding (BPE) is
defined by merge order rather than a sum of scores, but a sequence of pieces is the BPE output if
and only if every adjacent pair, encoded in isolation, is unchanged. All other pairs therefore score
negative infinity, and the max-plus path gives the same ids as the ``sentencepiece`` library.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from windrow.llm.arrays import (
    GOLDEN_RATIO_64,
    get_string_buffers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_lists,
)
from windrow.llm.frames import iter_slice_bounds, iter_text_slices
from windrow.llm.max_plus import product
from windrow.llm.memo import WordTokenCache

_SPACE_MARK = "▁"
_NORMALIZATION_PROBE = " ﬁne  Ａ\u0301\t½\n "
# Symbol shared by all out-of-vocabulary (OOV) characters, which occur in no piece.
_UNKNOWN_SYMBOL = 0
# Cache sizes per Python worker.
_VERDICT_BITS = 20
_CACHE_BYTES = 16 * 2**20

# In a run of spaces or dashes, over a hundred pieces span each boundary and fifteen end at each
# position. These limits keep the lattices for such text within about 100 MB.
_CHUNK_SYMBOLS = 256
_TRANSFER_BATCH_BYTES = 2**11
_RUN_BATCH_BYTES = 2**18


class Transfer(NamedTuple):
    """A text segment's transfer matrix: the best score from each entry state to each exit state."""

    scores: np.ndarray
    # Number of characters by which each exit state extends past the segment.
    overhangs: np.ndarray


class _Paths(NamedTuple):
    """The best path's score and last piece at each position in a batch of sequences."""

    scores: np.ndarray
    last: np.ndarray
    # Offset of each sequence's position 0, just before its first symbol.
    origins: np.ndarray


class PieceLattice:
    """Encoder and decoder for a BPE model with byte fallback and no normalisation."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if self._unknown in self._byte_ids:
            raise ValueError("the model must have byte fallback")
        if processor.normalize(
            _NORMALIZATION_PROBE
        ) != f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARK):
            raise ValueError(
                "the model must add a leading space and normalise nothing else"
            )

        is_special = np.any(
            [predicate(ids) for predicate in (processor.is_control, processor.is_byte)],
            axis=0,
        )
        is_special[self._unknown] = True
        pieces = (
            piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        )
        self._texts = ["" if skip else piece for piece, skip in zip(pieces, is_special)]
        self._scores = np.array(processor.get_score(ids))
        self._lengths = np.maximum([len(text) for text in self._texts], 1)
        self.longest = int(self._lengths.max())

        symbols = {
            char: n for n, char in enumerate(sorted(set("".join(self._texts))), 1)
        }
        self._symbol_count = len(symbols) + 1
        self._symbol_of = np.zeros(0x110000, np.min_scalar_type(self._symbol_count))
        self._symbol_of[list(map(ord, symbols))] = list(symbols.values())
        self._symbol_of[ord(_SPACE_MARK)] = symbols[" "]
        # Use an OOV character as the separator so that no merge can cross it.
        self.separator = next(
            char for char in map(chr, range(1, 128)) if char not in symbols
        )
        self._index_pieces([[symbols[char] for char in text] for text in self._texts])

        surfaces = [text.encode() for text in self._texts]
        surfaces[self._unknown] = processor.decode([self._unknown]).encode()
        for byte, piece in enumerate(self._byte_ids):
            surfaces[piece] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._memo = WordTokenCache(_CACHE_BYTES)
        self._verdicts = None

    def _index_pieces(self, piece_symbols: list[list[int]]) -> None:
        """Build a trie of reversed pieces and a table of the symbol pairs adjacent in any piece."""
        transitions, node_to_piece = {}, {}
        adjacency = np.zeros((self._symbol_count, self._symbol_count), bool)
        for piece, symbols in enumerate(piece_symbols):
            node = 0
            for symbol in reversed(symbols):
                node = transitions.setdefault(
                    node * self._symbol_count + symbol, len(transitions) + 1
                )
            node_to_piece[node] = piece
        pairs = {
            pair for symbols in piece_symbols for pair in zip(symbols, symbols[1:])
        }
        adjacency[tuple(zip(*pairs))] = True
        self._steps, self._adjoining = pd.Index(list(transitions)), adjacency.ravel()
        self._piece_at = np.array(
            [-1, *(node_to_piece.get(node, -1) for node in transitions.values())]
        )

    def _symbols(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        return self._symbol_of.take(code_points), code_points

    def _sure_cuts(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: positions no piece can span, including both ends."""
        pairs = symbols[:-1].astype(np.int64) * self._symbol_count + symbols[1:]
        split_mask = np.ones(len(symbols) + 1, bool)
        split_mask[1:-1] = ~self._adjoining.take(pairs)
        return split_mask

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-symbol index and id of every piece match. The first symbol must be OOV."""
        oov_positions = np.flatnonzero(symbols == _UNKNOWN_SYMBOL)
        matches = [(oov_positions, np.full(len(oov_positions), self._unknown))]
        ends = np.flatnonzero(symbols != _UNKNOWN_SYMBOL)
        nodes = np.zeros(len(ends), np.int64)
        for depth in range(self.longest):
            nodes = (
                self._steps.get_indexer(
                    nodes * self._symbol_count + symbols[ends - depth]
                )
                + 1
            )
            ends, nodes = ends[nodes > 0], nodes[nodes > 0]
            pieces = self._piece_at[nodes]
            matches.append((ends[pieces >= 0], pieces[pieces >= 0]))
        return tuple(map(np.concatenate, zip(*matches)))

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the piece pairs that BPE leaves unchanged. Results are cached by hash."""
        if self._verdicts is None:
            self._verdicts = np.full(2**_VERDICT_BITS, -1)
        pair_keys = left * len(self._texts) + right
        slots = (
            pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _VERDICT_BITS)
        ).view(np.int64)
        cache_entries = self._verdicts[slots]
        misses = np.flatnonzero(cache_entries >> 1 != pair_keys)
        if len(misses):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            new_pairs = np.column_stack(np.divmod(new_keys, len(self._texts))).tolist()
            texts = [
                self.separator + self._texts[left_id] + self._texts[right_id]
                for left_id, right_id in new_pairs
            ]
            is_valid = [
                encoded[2:] == [piece for piece in pair if piece != self._unknown]
                for pair, encoded in zip(
                    new_pairs, self._library.encode(texts, num_threads=1)
                )
            ]
            self._verdicts[slots[misses]] = cache_entries[misses] = (
                2 * new_keys + is_valid
            )[inverse]
        return (cache_entries & 1).astype(bool)

    def _forward(
        self, symbols: np.ndarray, lengths: np.ndarray, entry_pieces: np.ndarray
    ) -> _Paths:
        """Run the max-plus forward pass on a batch of sequences, each after its own entry piece."""
        padded = np.insert(symbols, lengths_to_offsets(lengths)[:-1], _UNKNOWN_SYMBOL)
        origins = lengths_to_offsets(lengths + 1)[:-1]
        scores = np.full(len(padded), -np.inf)
        last_pieces = np.full(len(padded), self._unknown)
        scores[origins], last_pieces[origins] = 0, entry_pieces

        ends, pieces = self._edges(padded)
        positions = concat_ranges(0, lengths + 1).astype(
            np.min_scalar_type(lengths.max())
        )[ends]
        order = positions.argsort(kind="stable")
        ends = ends[order]
        pieces = pieces[order]
        bounds = np.cumsum(np.bincount(positions)).tolist()
        starts = ends - self._lengths[pieces]
        weights = self._scores[pieces]
        for step in map(slice, bounds, bounds[1:]):
            is_valid = self._may_follow(last_pieces[starts[step]], pieces[step])
            valid_edges = step.start + np.flatnonzero(is_valid)
            end = ends[valid_edges]
            path_scores = scores[starts[valid_edges]] + weights[valid_edges]
            np.maximum.at(scores, end, path_scores)
            is_best = path_scores == scores[end]
            last_pieces[end[is_best]] = pieces[valid_edges[is_best]]
        return _Paths(scores, last_pieces, origins)

    def _encode_runs(self, runs: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            map(self._trace, iter_text_slices(runs, _RUN_BATCH_BYTES, len(runs)))
        )

    def _trace(self, runs: pa.Array) -> pa.ListArray:
        """Find the best path through each run of symbols and backtrack to recover its piece ids."""
        data, offsets = get_string_buffers(runs)
        lengths = np.diff(offsets) // self._symbol_of.itemsize
        paths = self._forward(data.view(self._symbol_of.dtype), lengths, self._unknown)
        on_path = np.zeros(len(paths.last), bool)
        positions = paths.origins + lengths
        origins = paths.origins
        if np.isinf(paths.scores[positions]).any():
            raise ValueError("the model does not encode by byte-pair merges alone")
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[paths.last[positions]]
            positions, origins = (
                positions[positions > origins],
                origins[positions > origins],
            )
        counts = np.add.reduceat(on_path, paths.origins, dtype=np.int64)
        return to_lists(paths.last[on_path].astype(np.int32), counts)

    def encode(self, chunks: pa.Array) -> pa.ListArray:
        """Encode text chunks that start and end on piece boundaries. No leading space is added."""
        texts = chunks.to_pylist()
        symbols, code_points = self._symbols("".join(texts))
        bounds = lengths_to_offsets(list(map(len, texts)))
        splits = self._sure_cuts(symbols)
        splits[bounds] = True
        splits = np.flatnonzero(splits)
        buffers = [None, pa.py_buffer(splits * symbols.itemsize), pa.py_buffer(symbols)]
        runs = pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)
        ids, offsets = self._memo.encode(runs, self._encode_runs)
        offsets = offsets[np.searchsorted(splits, bounds)]

        # Byte fallback: replace each OOV character's unknown id with the ids of its UTF-8 bytes.
        oov_positions = np.flatnonzero(ids == self._unknown)
        oov_bytes = (
            code_points[symbols == _UNKNOWN_SYMBOL]
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        oov_bytes = np.frombuffer(oov_bytes, np.uint8)
        is_lead_byte = oov_bytes & 0xC0 != 0x80
        ids = ids.copy()
        ids[oov_positions] = self._byte_ids[oov_bytes[is_lead_byte]]
        continuation_positions = oov_positions[
            np.cumsum(is_lead_byte)[~is_lead_byte] - 1
        ]
        ids = np.insert(
            ids, continuation_positions + 1, self._byte_ids[oov_bytes[~is_lead_byte]]
        )
        return to_lists(
            ids, np.diff(offsets + np.searchsorted(continuation_positions, offsets))
        )

    def _without_interior(self, window: str) -> np.ndarray:
        """Collapse the span between a chunk's first and last safe split points to one OOV symbol.

        Every path crosses both points, so that span only adds a constant to the transfer matrix.
        """
        symbols, _ = self._symbols(window)
        split_mask = self._sure_cuts(symbols)[
            self.longest : len(symbols) - self.longest
        ]
        splits = self.longest + np.flatnonzero(split_mask)
        start, end = (
            (splits[0], splits[-1]) if len(splits) else (len(symbols), len(symbols))
        )
        placeholder = np.full(int(start < end), _UNKNOWN_SYMBOL, symbols.dtype)
        return np.concatenate([symbols[:start], placeholder, symbols[end:]])

    def _short_transfers(self, segments: list[bytes]) -> Iterator[Transfer]:
        """Yield each segment's transfer matrix by running a forward pass from every entry state."""
        padded_segments = [
            np.append(_UNKNOWN_SYMBOL, np.frombuffer(s, self._symbol_of.dtype))
            for s in segments
        ]
        symbols = np.concatenate(padded_segments)
        bounds = lengths_to_offsets(list(map(len, padded_segments)))
        ends, pieces = self._edges(symbols)
        order = np.lexsort([pieces, ends])
        ends, pieces = ends[order], pieces[order]

        def find_covering_edges(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            first = np.searchsorted(ends, positions)
            counts = np.searchsorted(ends, positions + self.longest) - first
            edges = concat_ranges(first, counts)
            segment_indices = lengths_to_parent_indices(counts)
            covers_position = (
                ends[edges] - self._lengths[pieces[edges]] < positions[segment_indices]
            )
            return edges[covers_position], segment_indices[covers_position]

        last_positions = bounds[1:] - self.longest - 1
        entries, entry_segments = find_covering_edges(bounds[:-1] + self.longest)
        exits, exit_segments = find_covering_edges(last_positions)
        lengths = bounds[1:][entry_segments] - ends[entries] - 1
        paths = self._forward(
            symbols[concat_ranges(ends[entries] + 1, lengths)], lengths, pieces[entries]
        )

        for segment_idx, last_position in enumerate(last_positions):
            sequence_indices = np.flatnonzero(entry_segments == segment_idx)
            segment_exits = exits[exit_segments == segment_idx]
            distance = ends[segment_exits] - ends[entries[sequence_indices], None]
            exit_positions = paths.origins[sequence_indices, None] + np.maximum(
                distance, 0
            )
            is_reachable = (distance >= 0) & (
                paths.last[exit_positions] == pieces[segment_exits]
            )
            scores = np.where(is_reachable, paths.scores[exit_positions], -np.inf)
            yield Transfer(scores, ends[segment_exits] - last_position)

    def _stretches(self, window: str) -> list[bytes]:
        """Collapse a window's interior and split the result into segments with their own context."""
        symbols = self._without_interior(window)
        context_length = 2 * self.longest
        starts = range(0, len(symbols) - context_length, _CHUNK_SYMBOLS)
        return [
            symbols[start : start + _CHUNK_SYMBOLS + context_length].tobytes()
            for start in starts
        ]

    def transfers(self, windows: list[str]) -> Iterator[Transfer]:
        """Yield each chunk's transfer matrix, given ``longest`` characters of context on each side.

        The states at a boundary are the pieces that could cover the preceding character, ordered
        identically on both sides. A chunk's matrix is the max-plus product of its segments' matrices.
        """
        window_segments = [self._stretches(window) for window in windows]
        for window_batch in iter_slice_bounds(list(map(len, window_segments)), 128):
            unique_segments, cache = (
                list(
                    {
                        segment
                        for segments in window_segments[window_batch]
                        for segment in segments
                    }
                ),
                {},
            )
            for segment_batch in iter_slice_bounds(
                list(map(len, unique_segments)), _TRANSFER_BATCH_BYTES
            ):
                cache.update(
                    zip(
                        unique_segments[segment_batch],
                        self._short_transfers(unique_segments[segment_batch]),
                    )
                )
            for segments in window_segments[window_batch]:
                scores = reduce(
                    product, (cache[segment].scores for segment in segments)
                )
                yield Transfer(scores, cache[segments[-1]].overhangs)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, stripping the model's leading space."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._texts)), flat_ids, self._unknown
        )
        data, offsets = get_string_buffers(self._surfaces.take(valid_ids))
        bounds = offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        decoded = (data[start:end].tobytes() for start, end in zip(bounds, bounds[1:]))
        return pa.array([text.removeprefix(b" ") for text in decoded], pa.binary())
