"""Reproducible sampling and lossless decoding of SentencePiece segmentations."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, when, xxhash64

from noticemill.llm.arrays import (
    to_binary_array,
    byte_view,
    sizes_to_offsets,
    slice_by_size,
)
from noticemill.llm.corpus import read_table, get_tokenizer_path, encode_utf8
from noticemill.llm.piece_lattice import PieceLattice

MODEL_FILE = "piece_bpe_32k.model"
ALPHA = 0.2

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
_TEXT_BYTES_PER_BATCH = 1 << 20


class PieceTokenizer:
    """A SentencePiece model with byte fallback, loaded on the driver and serialised with the tasks.

    Texts are not normalised, and out-of-vocabulary characters are encoded as bytes. This includes the
    model's own whitespace marker, so decoding restores every text exactly.

    A unigram model's scores are log-probabilities. A BPE model's scores are only merge ranks, so its
    piece probabilities are derived from vocabulary order using Zipf's law.
    """

    def __init__(self, model_path: str | None = None):
        model = sentencepiece.SentencePieceProcessor(
            model_file=model_path or get_tokenizer_path(MODEL_FILE)
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("lossless encoding needs a model with byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        ]
        texts = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARKER, " ")
            for piece in normal_ids
        }

        scores = np.array([model.get_score(piece) for piece in normal_ids])
        if (scores == scores.round()).all():
            frequencies = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(frequencies / frequencies.sum())
        alphabet = {text for text in texts.values() if len(text) == 1}
        self.pieces = {
            piece: (texts[piece], score)
            for piece, score in zip(normal_ids, scores)
            if {*texts[piece]} <= alphabet
        }
        self._lattice = PieceLattice(self.pieces, byte_ids)

        piece_bytes = {piece: text.encode() for piece, text in texts.items()} | {
            model.unk_id(): _REPLACEMENT
        }
        piece_bytes |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        self._spellings = pa.array(
            [
                *(piece_bytes.get(piece, b"") for piece in range(len(model))),
                _REPLACEMENT,
            ]
        )
        self._prefix = (
            b" "
            if model.encode("a", out_type=str)[0].startswith(_SPACE_MARKER)
            else b""
        )

    def encode(self, docs: DataFrame, alpha: float = ALPHA, seed: int = 0) -> DataFrame:
        """Sample a segmentation for each row of ``docs`` (``doc_id``, ``text``).

        Returns ``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless``, which reports whether the ids decode
        back to the text. Sampling depends only on ``seed``, id and text, never on partitioning or
        retries; use a new seed for each epoch. A higher ``alpha`` favours more probable segmentations.

        Null and empty texts produce no pieces. Duplicate rows get the same pieces, and a null id is treated like
        any other key. Invalid UTF-8 bytes are first replaced with U+FFFD. Other columns are ignored.
        """
        if alpha <= 0:
            raise ValueError("alpha must be positive")
        lattice = self._lattice
        prefix = self._prefix
        decode = self._decoder()

        @arrow_udf("piece_ids array<int>, lossless boolean")
        def sample_pieces(texts: pa.Array, seeds: pa.Array) -> pa.Array:
            results = []
            sizes = pc.binary_length(texts).to_numpy()
            for batch in slice_by_size(sizes, _TEXT_BYTES_PER_BATCH):
                inputs = pc.if_else(
                    sizes[batch] > 0,
                    pc.binary_replace_slice(texts[batch], 0, 0, prefix),
                    texts[batch],
                )
                ids = lattice.sample(*byte_view(inputs), seeds[batch].to_numpy(), alpha)
                results.append(
                    pa.StructArray.from_arrays(
                        [ids, pc.equal(decode(ids), texts[batch])],
                        ["piece_ids", "lossless"],
                    )
                )
            return pa.concat_arrays(results)

        result = sample_pieces(
            encode_utf8(make_valid_utf8("text")), xxhash64(lit(seed), "doc_id")
        )
        return docs.select("doc_id", result.alias("result")).selectExpr(
            "doc_id",
            "result.piece_ids",
            "bigint(size(result.piece_ids)) AS n_pieces",
            "result.lossless",
        )

    def decode(self, piece_ids: Column | str) -> Column:
        """Decode an array of ids to text. Null stays null, control ids are dropped, and invalid ids become U+FFFD."""
        ids = col(piece_ids) if isinstance(piece_ids, str) else piece_ids
        return when(
            ids.isNotNull(),
            make_valid_utf8(arrow_udf(self._decoder(), "binary")(ids).cast("string")),
        )

    def _decoder(self) -> Callable[[pa.Array], pa.Array]:
        piece_bytes = self._spellings
        prefix = self._prefix

        def decode(id_lists: pa.Array) -> pa.Array:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            invalid_id = len(piece_bytes) - 1
            data, offsets = byte_view(
                piece_bytes.take(
                    np.where((ids < 0) | (ids > invalid_id), invalid_id, ids)
                )
            )
            texts = to_binary_array(
                data,
                offsets[
                    sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
                ],
            )
            stripped = pc.if_else(
                pc.starts_with(texts, prefix),
                pc.binary_replace_slice(texts, 0, len(prefix), b""),
                texts,
            )
            return stripped.cast(pa.binary())

        return decode


def sampled_segmentations(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's sampled piece ids, their count, and whether they decode back to its text."""
    return PieceTokenizer().encode(read_table(spark, source, "documents"))
