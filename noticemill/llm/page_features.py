"""Extract hashed binary features for the two page views used to train the quality classifier.

The content view covers the words and symbols in the text. The metadata view has no lexical features:
it uses only the page's recorded metadata and layout metrics.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from noticemill.llm.arrays import (
    byte_view,
    sliding_uint64,
    sizes_to_offsets,
    find_run_starts,
)

FEATURE_BITS = 22
# Prefix lengths, in bytes, used to approximate word stems.
STEM_BYTES = (4, 5)
# Each layout metric is a ratio and produces one feature for each of these thresholds that it exceeds.
LEVELS = np.array(
    [
        0.003,
        0.01,
        0.02,
        0.04,
        0.06,
        0.08,
        0.11,
        0.15,
        0.2,
        0.25,
        0.3,
        0.35,
        0.4,
        0.5,
        0.6,
        0.8,
    ]
)

_SPACE, _LINE_BREAK, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = _KINDS = range(7)
_KIND_OF_BYTE = np.full(256, _SYMBOL, np.uint8)
_KIND_OF_BYTE[list(b" \t\r")] = _SPACE
_KIND_OF_BYTE[list(b"\n")] = _LINE_BREAK
_KIND_OF_BYTE[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = _LOWER
_KIND_OF_BYTE[ord("A") : ord("Z") + 1] = _UPPER
_KIND_OF_BYTE[ord("0") : ord("9") + 1] = _DIGIT
_KIND_OF_BYTE[list(b".,;:?'\"-()")] = _PUNCTUATION
# Tokens are sequences of letters and digits (1) or of punctuation and symbols (2).
_TOKEN_TYPE_OF_BYTE = np.array([0, 0, 1, 1, 1, 2, 2], np.uint8)[_KIND_OF_BYTE].tobytes()

_REPETITION_FEATURE = 0
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class Features(NamedTuple):
    """Sparse binary features of ``pages`` pages, as unordered (row, feature id) pairs that may contain duplicates."""

    pages: int
    rows: np.ndarray
    ids: np.ndarray

    def to_lists(self) -> pa.ListArray:
        """Return the distinct feature ids of each page."""
        pairs = np.sort(self.rows << FEATURE_BITS | self.ids)
        rows, ids = np.divmod(pairs[find_run_starts(pairs)], 1 << FEATURE_BITS)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(rows, minlength=self.pages)),
            ids.astype(np.int32),
        )

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> Features:
        """Build features from per-page lists of ids. The inverse of :meth:`to_lists`."""
        rows = np.repeat(np.arange(len(lists), dtype=np.int32), lists.value_lengths())
        return cls(len(lists), rows, lists.flatten().to_numpy())

    def matrix(self, selected_ids: np.ndarray) -> np.ndarray:
        """Return a dense boolean matrix with one row per page and one column per selected feature (at most 255)."""
        id_to_column = np.zeros(1 << FEATURE_BITS, np.uint8)
        id_to_column[selected_ids] = np.arange(1, len(selected_ids) + 1)
        has_feature = np.zeros((self.pages, len(selected_ids) + 1), bool)
        has_feature[self.rows, id_to_column[self.ids]] = True
        return has_feature[:, 1:]


def content_features(pages: pa.RecordBatch) -> Features:
    """Hash the lowercased tokens of ``data`` and their stems, and flag pages with four identical tokens in a row."""
    data, offsets = byte_view(pages["data"])
    text = data.tobytes()
    token_types = np.frombuffer(text.translate(_TOKEN_TYPE_OF_BYTE), np.uint8)
    is_boundary = np.zeros(len(token_types) + 1, bool)
    is_boundary[1:-1] = token_types[1:] != token_types[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(token_types[boundaries[:-1]])
    starts = boundaries[token_indices]
    lengths = np.diff(boundaries)[token_indices]
    rows = np.repeat(np.arange(len(pages)), np.diff(np.searchsorted(starts, offsets)))

    byte_windows = sliding_uint64(np.frombuffer(text.lower(), np.uint8))
    prefixes = byte_windows[starts] >> (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    token_keys = prefixes.copy()
    long_tokens = np.flatnonzero(lengths > 8)
    token_keys[long_tokens] += (
        byte_windows[starts[long_tokens] + lengths[long_tokens] - 8] * _ODD_MULTIPLIER
    )
    feature_groups = [(rows, token_keys)]
    for stem_bytes in STEM_BYTES:
        tokens_to_stem = np.flatnonzero(lengths > stem_bytes)
        feature_groups.append(
            (
                rows[tokens_to_stem],
                ~(byte_windows[starts[tokens_to_stem]] >> (64 - 8 * stem_bytes)),
            )
        )

    is_repeat = (token_keys[1:] == token_keys[:-1]) & (rows[1:] == rows[:-1])
    repetition_rows = rows[
        np.flatnonzero(is_repeat[2:] & is_repeat[1:-1] & is_repeat[:-2])
    ]
    feature_groups.append(
        (repetition_rows, np.full(len(repetition_rows), _REPETITION_FEATURE, np.uint64))
    )
    rows, keys = map(np.concatenate, zip(*feature_groups))
    return Features(
        len(pages), rows, (keys * _ODD_MULTIPLIER >> (64 - FEATURE_BITS)).view(np.int64)
    )


def metadata_features(pages: pa.RecordBatch) -> Features:
    """Extract features from the hashed ``tags`` and from the byte class ratios and compression ratio of ``data``."""
    data, offsets = byte_view(pages["data"])
    compressor = zstandard.ZstdCompressor(level=1)
    metrics = np.zeros((len(pages), len(_KINDS) + 1))
    for row, (start, end) in zip(metrics, zip(offsets, offsets[1:])):
        row[:-1] = np.bincount(
            _KIND_OF_BYTE, np.bincount(data[start:end], minlength=256)
        )
        row[-1] = len(compressor.compress(data[start:end]))
    ratios = metrics / np.maximum(np.diff(offsets), 1)[:, None]
    rows, metric_indices, level_indices = np.nonzero(ratios[:, :, None] > LEVELS)

    tags = Features.from_lists(pages["tags"])
    ids = [metric_indices * len(LEVELS) + level_indices, tags.ids % (1 << FEATURE_BITS)]
    return Features(len(pages), np.concatenate([rows, tags.rows]), np.concatenate(ids))


VIEWS = {"content": content_features, "metadata": metadata_features}
