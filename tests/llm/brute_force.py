"""Brute-force reference implementations of the operators, not intended to scale. Rows are (id, text) tuples."""

import re

import numpy as np
import xxhash


def encode_text(text):
    return (text or "").encode()


def tokenize_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encode_text(text).lower())


def find_true_ranges(mask):
    """Return the half-open ranges of consecutive true values in ``mask``."""
    return [match.span() for match in re.finditer(b"\1+", bytes(mask))]


def find_connected_components(num_nodes, edges):
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def find_repeated_spans(rows, window):
    """Yield (id, byte count, repeated spans, retained bytes) for each row."""
    first_seen = {}
    for doc_id, data in sorted(
        (doc_id, encode_text(text)) for doc_id, text in rows if doc_id is not None
    ):
        for start in range(len(data) - window + 1):
            first_seen.setdefault(data[start : start + window], doc_id)
    for doc_id, text in rows:
        data = encode_text(text)
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if doc_id is not None and first_seen[data[start : start + window]] < doc_id:
                repeat_mask[start : start + window] = b"\1" * window
        yield doc_id, len(data), find_true_ranges(repeat_mask), bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )


def contamination(rows, benchmark_items, window):
    """Yield (id, word count, contaminated spans, matched benchmark item ids) for each row."""
    ngram_index = {}
    for item_id, text in benchmark_items:
        item_words = tokenize_words(text)
        for start in range(max(len(item_words) - window + 1, 1) if item_words else 0):
            ngram_index.setdefault(
                tuple(item_words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in rows:
        doc_words = tokenize_words(text)
        match_mask = bytearray(len(doc_words))
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(doc_words) - length + 1):
                if item_ids := ngram_index.get(
                    tuple(doc_words[start : start + length])
                ):
                    match_mask[start : start + length] = b"\1" * length
                    matched_ids |= item_ids
        yield doc_id, len(doc_words), find_true_ranges(match_mask), sorted(
            map(str, matched_ids - {None})
        )


def fingerprint(text, shingle_words=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", encode_text(text).lower())
    offsets = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = np.array(
        [
            xxhash.xxh64(b" ".join(words[i : i + shingle_words]), 42).intdigest()
            for i in offsets
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def find_hamming_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def cluster_by_simhash(rows, shingle_words=3, max_distance=3):
    """Yield (id, unsigned fingerprint, minimum id in its connected component) for each row."""
    fingerprints = [fingerprint(text, shingle_words) for _, text in rows]
    for (doc_id, _), simhash, component in zip(
        rows,
        fingerprints,
        find_connected_components(
            len(rows), find_hamming_pairs(fingerprints, max_distance)
        ),
    ):
        yield doc_id, simhash, min(
            {rows[node][0] for node in component} - {None}, default=None
        )


def cluster_by_cosine(rows, min_cosine):
    """Yield (id, degree, minimum id in its connected component) for each (id, vector, label) row."""
    blocks = {}
    for index, (vec_id, vector, label) in enumerate(rows):
        vector = np.array(vector or [], np.float32).astype(np.float64)
        if None not in (vec_id, label) and np.isfinite(vector).all() and vector.any():
            blocks.setdefault((label, len(vector)), {})[index] = (
                vector / np.linalg.norm(vector)
            )
    edges = []
    for block in blocks.values():
        indices, unit_vectors = list(block), np.array(list(block.values()))
        edges += [
            (indices[a], indices[b])
            for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= min_cosine)
            if a != b
        ]
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows))
    for row, degree, component in zip(
        rows, degrees.tolist(), find_connected_components(len(rows), edges)
    ):
        yield row[0], degree, min(rows[node][0] for node in component)
