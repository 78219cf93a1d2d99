"""An array-based SentencePiece vocabulary with vectorised lattice sampling over batches of texts.

A segmentation is sampled with probability proportional to the product of its pieces' probabilities, raised
to ``alpha`` (Kudo, "Subword Regularization", ACL 2018). Forward filtering sums over all paths into every
position; backward sampling then draws the pieces from last to first.

The lattice splits into independent *spans* at positions that no piece crosses. All spans are processed in
lockstep, and the forward pass runs once per distinct word. Each occurrence is sampled independently.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from noticemill.llm.arrays import (
    to_binary_array,
    byte_view,
    mix64,
    concat_ranges,
    slice_by_size,
)

_WORD_BYTES_PER_BATCH = 5 << 18
_COUNTER_STEP = 0x9E3779B97F4A7C15
_NO_PIECE = -1


class PieceLattice:
    """Samples segmentations from a vocabulary of pieces.

    Args:
        pieces: Maps each piece id to its text and log-probability. Every character used must also be a piece.
        byte_ids: The ids of the 256 byte-fallback pieces, which encode out-of-vocabulary characters.
    """

    def __init__(self, pieces: Mapping[int, tuple[str, float]], byte_ids: list[int]):
        ids = {text: piece for piece, (text, _) in pieces.items()}
        self._byte_ids = np.array(byte_ids, np.int32)
        self._splits_at_spaces = not any(" " in text.lstrip(" ") for text in ids)
        # Reserve two internal ids: one for unknown characters and one for padding edges, which are never sampled.
        self._unknown = max(*pieces, *byte_ids) + 1
        pad_id = max(*pieces, *byte_ids) + 2
        self._lengths = np.ones(pad_id + 1, np.int64)
        self._log_probs = np.zeros(pad_id + 1)
        self._lengths[list(pieces)] = [len(text) for text, _ in pieces.values()]
        self._log_probs[list(pieces)] = [log_prob for _, log_prob in pieces.values()]
        self._log_probs[pad_id] = -np.inf

        # The longest piece ending at a position determines all incoming edges: they are its suffixes.
        suffixes = {
            piece: [ids[text[n:]] for n in range(len(text)) if text[n:] in ids]
            for text, piece in ids.items()
        }
        suffixes[self._unknown] = [self._unknown]
        self._edges = np.full(
            (max(map(len, suffixes.values())), pad_id), pad_id, np.int32
        )
        for piece, suffix_ids in suffixes.items():
            self._edges[: len(suffix_ids), piece] = suffix_ids
        self._edge_counts = (self._edges != pad_id).sum(axis=0)
        self._trie = _ReverseTrie(ids, self._unknown)

    def sample(
        self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray, alpha: float
    ) -> pa.ListArray:
        """Sample piece ids for UTF-8 texts. A draw depends only on its text's seed and its position in that text."""
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._splits_at_spaces:
            is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[offsets] = True
        bounds = np.flatnonzero(is_word_start)
        rng_bases = (
            mix64(seeds.view(np.uint64)) - offsets[:-1].view(np.uint64) * _COUNTER_STEP
        )
        rng_bases = np.repeat(rng_bases, np.diff(np.searchsorted(bounds, offsets)))

        # Each sampled piece is stored at the first byte of its last character.
        sampled_ids = np.full(len(data), _NO_PIECE, np.int32)
        for batch in slice_by_size(np.diff(bounds), _WORD_BYTES_PER_BATCH):
            self._sample_words(
                data,
                bounds[batch.start : batch.stop + 1],
                rng_bases[batch],
                alpha,
                sampled_ids,
            )
        unknown = np.flatnonzero(sampled_ids == self._unknown)
        fallback_positions = concat_ranges(
            unknown, 1 + np.searchsorted([0xC0, 0xE0, 0xF0], data[unknown], "right")
        )
        sampled_ids[fallback_positions] = self._byte_ids[data[fallback_positions]]
        positions = np.flatnonzero(sampled_ids != _NO_PIECE)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets), sampled_ids[positions]
        )

    def _sample_words(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        rng_bases: np.ndarray,
        alpha: float,
        sampled_ids: np.ndarray,
    ) -> None:
        words = to_binary_array(data, bounds).dictionary_encode()
        word_ids, (word_bytes, word_offsets) = words.indices.to_numpy(), byte_view(
            words.dictionary
        )
        char_to_byte = np.flatnonzero(word_bytes & 0xC0 != 0x80)
        char_bounds = np.searchsorted(char_to_byte, word_offsets)
        code_points = np.frombuffer(
            word_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        longest = self._trie.longest_pieces(code_points, char_bounds[:-1])

        boundaries = np.arange(len(longest) + 1)
        piece_starts = np.append(boundaries[1:] - self._lengths[longest], len(longest))
        is_cut = np.minimum.accumulate(piece_starts[::-1])[::-1] == boundaries
        cuts = np.flatnonzero(is_cut)
        thresholds = self._filter_forward(longest, cuts, is_cut, alpha)

        first_cut = np.searchsorted(cuts, char_bounds)
        num_spans = np.diff(first_cut)[word_ids]
        positions = cuts[concat_ranges(first_cut[word_ids] + 1, num_spans)] - 1
        shift = np.repeat(bounds[:-1] - word_offsets[word_ids], num_spans)
        rng_bases = np.repeat(rng_bases, num_spans)
        while len(positions):
            offsets = char_to_byte.take(positions) + shift
            draws = (
                mix64(rng_bases + offsets.view(np.uint64) * _COUNTER_STEP) >> 40
            ).astype(np.float32) / (1 << 24)
            pieces = self._edges[
                _count_passed_thresholds(thresholds, positions, draws),
                longest.take(positions),
            ]
            sampled_ids[offsets] = pieces
            positions -= self._lengths.take(pieces)
            active = np.flatnonzero(~is_cut.take(positions + 1))
            positions = positions.take(active)
            shift = shift.take(active)
            rng_bases = rng_bases.take(active)

    def _filter_forward(
        self, longest: np.ndarray, cuts: np.ndarray, is_cut: np.ndarray, alpha: float
    ) -> np.ndarray:
        """Return cumulative probabilities by edge and character, given that a piece ends at that character."""
        span_lengths = np.diff(cuts)
        starts_longest_first = cuts[np.argsort(-span_lengths, kind="stable")]
        active_counts = len(span_lengths) - np.bincount(span_lengths).cumsum()[:-1]
        weights = alpha * self._log_probs
        log_mass = np.zeros(len(is_cut))
        thresholds = np.ones(
            (self._edge_counts[longest].max(), len(longest)), np.float32
        )
        for step, count in enumerate(active_counts):
            positions = starts_longest_first[:count] + step
            pieces = longest.take(positions)
            edges = self._edges[: self._edge_counts.take(pieces).max()].take(
                pieces, axis=1
            )
            log_terms = log_mass.take(
                positions + 1 - self._lengths.take(edges)
            ) + weights.take(edges)
            max_term = log_terms.max(axis=0)
            masses = np.exp(log_terms - max_term).cumsum(axis=0)
            thresholds[: len(edges) - 1, positions] = masses[:-1] / masses[-1]
            log_mass[positions + 1] = np.where(
                is_cut.take(positions + 1), 0, max_term + np.log(masses[-1])
            )
        return thresholds


def _count_passed_thresholds(
    thresholds: np.ndarray, positions: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    counts = np.zeros(len(positions), np.int64)
    active = np.flatnonzero(thresholds[0].take(positions) <= draws)
    for row in thresholds[1:]:
        counts[active] += 1
        active = active[row.take(positions.take(active)) <= draws.take(active)]
    return counts


class _ReverseTrie:
    """A double-array trie of the reversed pieces. A node's child is stored at ``base + symbol``."""

    def __init__(self, ids: Mapping[str, int], unknown_id: int):
        alphabet = {
            text: symbol
            for symbol, text in enumerate((text for text in ids if len(text) == 1), 1)
        }
        self._unknown = unknown_id
        self._symbols = np.zeros(max(map(ord, alphabet)) + 2, np.int32)
        self._symbols[list(map(ord, alphabet))] = list(alphabet.values())

        children = defaultdict(dict)
        for suffix in (text[n:] for text in ids for n in range(len(text))):
            children[suffix[1:]][alphabet[suffix[0]]] = suffix
        # Each node holds its slot, its parent's slot, its children's base, and the longest piece on its path.
        nodes = []
        stack = [("", 0, -1, unknown_id)]
        next_free = 1
        while stack:
            suffix, slot, parent, piece = stack.pop()
            base = next_free - min(children[suffix], default=1)
            next_free = base + max(children[suffix], default=0) + 1
            nodes.append((slot, parent, base, piece))
            stack += [
                (child, base + symbol, slot, ids.get(child, piece))
                for symbol, child in children[suffix].items()
            ]
        slots, *columns = np.array(nodes).T
        self._parent, self._base, self._piece = table = np.full(
            (3, next_free + 1), -1, np.int32
        )
        table[:, slots] = columns

    def longest_pieces(
        self, code_points: np.ndarray, word_starts: np.ndarray
    ) -> np.ndarray:
        """Return the longest piece that ends at each character without crossing a word boundary."""
        symbols = self._symbols.take(code_points, mode="clip")
        prev_symbols = np.roll(symbols, 1)
        prev_symbols[word_starts] = 0
        longest = np.full(len(symbols), self._unknown, np.int64)
        ends = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int32)
        depth = 0
        while len(ends):
            slots = self._base.take(nodes) + symbols
            matched = np.flatnonzero(self._parent.take(slots, mode="clip") == nodes)
            ends = ends.take(matched)
            nodes = slots.take(matched)
            longest[ends] = self._piece.take(nodes)
            symbols = prev_symbols.take(ends - depth)
            depth += 1
        return longest
