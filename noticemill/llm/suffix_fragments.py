"""The shuffle format for suffixes, and the task-local radix sort applied to each bucket.

Only the first ``window`` bytes of a suffix are compared. Its leading radix digit is its *signature*: the
minimum hash of the short n-grams in that window. Equal windows have equal signatures, and adjacent
suffixes usually do too, so each run of them is shuffled as one text *fragment*. Fragments total less than
four times the corpus size, versus ``window`` times for individual suffixes. (Signatures are the minimisers
of Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004.)
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from noticemill.llm.arrays import (
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)

# Column indices of Fragments.places.
DOC_ID, VERSION, START, SUFFIXES, SIGNATURE = range(5)
NUM_LOCATION_COLUMNS = 5

MAX_SUFFIXES = 36
NGRAM_BIN_BITS = 20

_CHUNK_BYTES = 1 << 17
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Fragments:
    """A batch of suffix runs, one per row. ``places`` holds their locations and ``texts`` their zero-padded bytes."""

    places: np.ndarray
    texts: np.ndarray

    @property
    def window(self) -> int:
        """The number of bytes stored for each suffix."""
        return self.texts.shape[1] - MAX_SUFFIXES + 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each fragment in bytes."""
        return self.places[:, SUFFIXES] + self.window - 1

    def take(self, indices: np.ndarray) -> Fragments:
        """Return the fragments at the given row indices."""
        return Fragments(
            self.places.take(indices, axis=0), self.texts.take(indices, axis=0)
        )

    def unpadded(self) -> np.ndarray:
        """Return the concatenated texts without padding."""
        return self.texts[_prefix_masks(self.sizes, self.texts.shape[1])]

    def first_copies(self) -> np.ndarray:
        """Return each fragment's canonical row index: a row with identical text and the minimum document id."""
        keys = np.column_stack([self.texts, self.places[:, SUFFIXES].astype(np.uint8)])
        binary_keys = pa.Array.from_buffers(
            pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
        )
        text_ids = binary_keys.dictionary_encode().indices.to_numpy()
        doc_ids = self.places[:, DOC_ID]
        min_doc_ids = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, text_ids, doc_ids)
        candidate_rows = np.flatnonzero(doc_ids == min_doc_ids[text_ids])
        canonical_row_by_text = np.empty(len(keys), np.int64)
        canonical_row_by_text[text_ids[candidate_rows]] = candidate_rows
        return canonical_row_by_text[text_ids]

    def pack(self, compressor: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
        """Serialize and compress ``places`` and ``texts``. Locations are stored as byte planes, mostly all zeros."""
        return compressor.compress(
            self.places.view(np.uint8).T.tobytes()
        ), compressor.compress(self.unpadded())

    @classmethod
    def unpack(
        cls, packed_locations: bytes, packed_texts: bytes, window: int
    ) -> Fragments:
        """Deserialize the output of :meth:`pack`."""
        byte_planes = np.frombuffer(
            zstandard.decompress(packed_locations), np.uint8
        ).reshape(8 * NUM_LOCATION_COLUMNS, -1)
        padded = np.zeros((byte_planes.shape[1], window + MAX_SUFFIXES - 1), np.uint8)
        fragments = cls(byte_planes.T.copy().view(np.int64), padded)
        padded[_prefix_masks(fragments.sizes, padded.shape[1])] = np.frombuffer(
            zstandard.decompress(packed_texts), np.uint8
        )
        return fragments


def _prefix_masks(sizes: np.ndarray, width: int) -> np.ndarray:
    return np.tri(width + 1, width, -1, dtype=bool).take(sizes, axis=0)


def group_rows_by_digit(digits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct digit with its row indices."""
    order = np.argsort(digits.astype(np.uint16), kind="stable")
    for rows in filter(len, np.split(order, find_run_starts(digits[order]))):
        yield int(digits[rows[0]]), rows


def batch_fragments(blocks: Iterable[Fragments], limit: float) -> Iterator[Fragments]:
    """Concatenate blocks into batches, flushing whenever the buffered text exceeds ``limit`` bytes."""
    buffer: list[Fragments] = []

    def flush() -> Fragments:
        batch = Fragments(
            np.vstack([block.places for block in buffer]),
            np.vstack([block.texts for block in buffer]),
        )
        buffer.clear()
        return batch

    buffered_bytes = 0
    for block in blocks:
        buffer.append(block)
        buffered_bytes += block.sizes.sum()
        if buffered_bytes > limit:
            yield flush()
            buffered_bytes = 0
    if buffered_bytes:
        yield flush()


def hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every ``ngram_size``-byte substring of ``data``."""
    num_ngrams = max(len(data) - ngram_size + 1, 0)
    words = sliding_uint64(data).astype(np.uint64)
    hashes = (words[:num_ngrams] >> 8 * max(8 - ngram_size, 0)) * _ODD_MULTIPLIER
    for offset in range(ngram_size - 8, 0, -8):
        hashes ^= hashes >> 32
        hashes += words[offset : offset + num_ngrams]
        hashes *= _ODD_MULTIPLIER
    return hashes


def to_ngram_bins(hashes: np.ndarray) -> np.ndarray:
    """Map n-gram hashes to the bins used for frequency counting."""
    return (hashes >> (64 - NGRAM_BIN_BITS)).view(np.int64)


@dataclass(frozen=True)
class Fragmenter:
    """Splits texts into fragments.

    Attributes:
        common: Mask of frequent n-gram bins. Their n-grams become a window's signature only if it contains
            no others, so that boilerplate does not skew all the distinct text around it into one bucket.
        share: Index of the signature shard to keep, out of ``shares`` shards.
    """

    window: int
    gram: int
    common: np.ndarray
    share: int = 0
    shares: int = 1

    def finer(self) -> Fragmenter:
        """Return a fragmenter with longer n-grams, to separate more of the windows that share a signature."""
        return Fragmenter(
            self.window, min(2 * self.gram, self.window), np.zeros_like(self.common)
        )

    def cut(
        self, data: np.ndarray, offsets: np.ndarray, text_locations: np.ndarray
    ) -> Iterator[Fragments]:
        """Yield fragments that cover each window once. ``text_locations`` has one ``places`` row per input text."""
        width = self.window + MAX_SUFFIXES - 1
        for chunk_start in range(0, len(data) - self.window + 1, _CHUNK_BYTES):
            chunk = data[chunk_start : chunk_start + _CHUNK_BYTES + self.window - 1]
            signatures = self._signatures(chunk)
            boundaries = (
                offsets[
                    slice(
                        *np.searchsorted(
                            offsets, [chunk_start, chunk_start + len(chunk)]
                        )
                    )
                ]
                - chunk_start
            )
            starts, counts = _find_signature_runs(
                signatures, np.concatenate([boundaries, boundaries - self.window + 1])
            )
            text_indices = np.searchsorted(offsets, chunk_start + starts, "right") - 1
            digits, shards = np.divmod(mix64(signatures[starts]) >> 1, self.shares)
            selected = np.flatnonzero(
                (chunk_start + starts + self.window <= offsets[text_indices + 1])
                & (shards == self.share)
            )
            starts = starts[selected]
            counts = counts[selected]
            text_indices = text_indices[selected]

            locations = text_locations.take(text_indices, axis=0)
            locations[:, START] += chunk_start + starts - offsets[text_indices]
            locations[:, SUFFIXES] = counts
            locations[:, SIGNATURE] = digits[selected]
            texts = sliding_window_view(np.pad(chunk, (0, width)), width)[starts]
            texts *= _prefix_masks(counts + self.window - 1, width)
            yield Fragments(locations, texts)

    def recut(self, fragments: Fragments) -> Iterator[Fragments]:
        """Re-fragment the same suffixes using this fragmenter's signatures."""
        return self.cut(
            fragments.unpadded(), sizes_to_offsets(fragments.sizes), fragments.places
        )

    def _signatures(self, data: np.ndarray) -> np.ndarray:
        hashes = hash_ngrams(data, self.gram)
        min_hashes = hashes >> 1
        min_hashes[self.common.take(to_ngram_bins(hashes))] |= 1 << 63
        num_covered = 1
        ngrams_per_window = self.window - self.gram + 1
        while num_covered < ngrams_per_window:
            step = min(num_covered, ngrams_per_window - num_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            num_covered += step
        return min_hashes


def _find_signature_runs(
    signatures: np.ndarray, forced_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of equal signatures, splitting runs longer than ``MAX_SUFFIXES``."""
    is_start = np.append(True, signatures[1:] != signatures[:-1])
    is_start[forced_starts[(forced_starts >= 0) & (forced_starts < len(is_start))]] = (
        True
    )
    starts = np.flatnonzero(is_start)
    fragments_per_run = -(-np.diff(starts, append=len(is_start)) // MAX_SUFFIXES)
    starts = np.repeat(starts, fragments_per_run) + MAX_SUFFIXES * concat_ranges(
        0, fragments_per_run
    )
    return starts, np.diff(starts, append=len(is_start))


def group_equal_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth_limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort suffixes of ``data`` by their first ``depth_limit`` bytes, most significant digit first.

    Each pass sorts the groups that are still tied by their next digit, which is as many bytes as fit in
    a machine word alongside the group id. A suffix is dropped as soon as it is unique. Returns the
    suffixes still tied at the depth limit, in sorted order, and their group ids.
    """
    digits = sliding_uint64(data)
    group_ids = np.zeros(len(suffixes), np.uint64)
    depth = 0
    while depth < depth_limit and len(suffixes):
        digit_bytes = min(
            (64 - int(group_ids[-1]).bit_length()) // 8, depth_limit - depth
        )
        keys = (group_ids << 8 * digit_bytes) | (
            digits[suffixes + depth] >> (64 - 8 * digit_bytes)
        )
        # Keys are nearly sorted after the first pass, which the stable sort exploits.
        order = np.argsort(keys, kind="stable" if depth else None)
        keys = keys[order]
        is_tied = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
        tied_indices = np.flatnonzero(is_tied[:-1] | is_tied[1:])
        suffixes = suffixes[order[tied_indices]]
        group_ids = np.cumsum(~is_tied[tied_indices], dtype=np.uint64) - 1
        depth += digit_bytes
    return suffixes, group_ids.view(np.int64)


def find_repeated_runs(fragments: Fragments) -> np.ndarray:
    """Return the locations of all suffix runs whose windows also occur in a fragment with a lower document id."""
    canonical_rows = fragments.first_copies()
    doc_ids = fragments.places[:, DOC_ID]
    counts = fragments.places[:, SUFFIXES]
    distinct_rows = np.flatnonzero(canonical_rows == np.arange(len(canonical_rows)))
    width = fragments.texts.shape[1]
    suffixes, group_ids = group_equal_suffixes(
        fragments.texts,
        concat_ranges(distinct_rows * width, counts[distinct_rows]),
        fragments.window,
    )
    rows, columns = np.divmod(suffixes, width)
    in_later_doc = (
        doc_ids[rows]
        > np.minimum.reduceat(doc_ids[rows], find_run_starts(group_ids))[group_ids]
    )

    is_repeated = np.zeros((len(canonical_rows), MAX_SUFFIXES + 1), bool)
    is_repeated[rows[in_later_doc], columns[in_later_doc]] = True
    is_repeated = is_repeated[canonical_rows] | _prefix_masks(
        np.where(doc_ids > doc_ids[canonical_rows], counts, 0), MAX_SUFFIXES + 1
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_repeated.ravel(), prepend=False)).reshape(-1, 2).T
    )
    rows, columns = np.divmod(starts, MAX_SUFFIXES + 1)
    runs = fragments.places[rows]
    runs[:, START] += columns
    runs[:, SUFFIXES] = ends - starts
    return runs
