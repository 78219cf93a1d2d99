"""Token counts per field or section, computed by tokenizing each full document once.

Tokenizing sections separately would produce different tokens at their boundaries, so the counts would not
sum to what a model is trained on. Instead, each token's character span is joined to the sections it
overlaps, and tokens that cross a boundary are allocated by one of :data:`ATTRIBUTION_RULES`.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    inline,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    transform,
)

from noticemill.llm.arrays import (
    byte_view,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
)
from noticemill.llm.corpus import read_table, get_tokenizer_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE. Whitespace is matched at most 65,536 characters at a
# time, because an unbounded run overflows the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"""

ATTRIBUTION_RULES = {
    "first": "to the section of its first character",
    "last": "to the section of its last character",
    "majority": "to the section with most of its characters, the earliest if several tie",
    "proportional": "to every section, by its share of the token's characters",
}

_TEXT_BYTES_PER_BATCH = 1 << 20
_MAX_LENGTH = 2**31 - 1


def concat_fields_with_sections(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate named fields and return the combined text and its sections.

    Null fields are treated as empty. Each separator belongs to the preceding field's section.
    """
    separators = [separator] * (len(fields) - 1) + [""]
    parts = {
        name: concat(coalesce(value, lit("")), lit(sep))
        for (name, value), sep in zip(fields.items(), separators)
    }
    return concat(*parts.values()), array(
        *(_section_struct(name, part) for name, part in parts.items())
    )


def split_lead_and_paragraphs(text: Column) -> Column:
    """Split text into sections: the first sentence as ``lead``, then each ``paragraph`` with its trailing newlines."""
    lead = regexp_extract(text, r"^[^.!?\n]*[.!?]*\s*", 0)
    paragraphs = regexp_extract_all(
        substr(text, length(lead) + 1), lit(r"[^\n]+\n*"), 0
    )
    return array_prepend(
        transform(paragraphs, lambda part: _section_struct("paragraph", part)),
        _section_struct("lead", lead),
    )


def attribute_tokens(
    docs: DataFrame,
    text: Column,
    sections: Column,
    rule: str = "majority",
    ranks_path: str | None = None,
) -> DataFrame:
    """Count the tokens of ``text`` in ``sections``, an array of consecutive (``name``, ``length`` in characters).

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_crossing`` (tokens that overlap several
    sections), ``sections`` (each with its ``tokens`` count) and ``unattributed`` (tokens past the last
    section). The last two always sum to ``n_tokens``. ``ranks_path`` is the path to a tiktoken ranks file.

    Null text and null section arrays are treated as empty, and null or negative lengths as zero. Sections are
    truncated at the end of the text. Special tokens are encoded as ordinary text, and invalid UTF-8 is replaced
    with U+FFFD. Rows are processed independently, so ids may be null or duplicated. Other columns are ignored.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    with open(ranks_path or get_tokenizer_path(RANKS_FILE), "rb") as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    token_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    token_sizes[list(ranks.values())] = list(map(len, ranks))

    @arrow_udf("n_tokens long, n_crossing long, tokens array<double>")
    def count_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        for texts, lengths in batches:
            chunks = slice_by_size(np.diff(byte_view(texts)[1]), _TEXT_BYTES_PER_BATCH)
            yield pa.concat_arrays(
                [
                    _count_section_tokens(
                        encoding, token_sizes, texts[chunk], lengths[chunk], rule
                    )
                    for chunk in chunks
                ]
            )

    prepared = docs.select(
        "doc_id",
        make_valid_utf8(coalesce(text, lit(""))).alias("text"),
        coalesce(sections, array()).alias("parts"),
    )
    lengths = array_append(col("parts.length"), _MAX_LENGTH)
    return prepared.select(
        "doc_id", "parts", count_tokens("text", lengths).alias("counts")
    ).selectExpr(
        "doc_id",
        "counts.n_tokens",
        "counts.n_crossing",
        """zip_with(parts, slice(counts.tokens, 1, size(parts)),
                    (part, n) -> struct(part.name AS name, part.length AS length, n AS tokens)) AS sections""",
        "element_at(counts.tokens, -1) AS unattributed",
    )


def sum_tokens_by_section(attributed_df: DataFrame) -> DataFrame:
    """Aggregate :func:`attribute_tokens` output by section ``name`` into total ``sections`` and ``tokens``."""
    sections = attributed_df.select(inline("sections"))
    return sections.groupBy("name").agg(
        count("*").alias("sections"), F.sum("tokens").alias("tokens")
    )


def section_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's token count, in total and for its lead and each paragraph, using the majority rule."""
    text = col("text")
    return attribute_tokens(
        read_table(spark, source, "documents"), text, split_lead_and_paragraphs(text)
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "n_crossing",
        "bigint(size(sections)) AS n_sections",
        "cast(sections.tokens AS array<long>) AS section_tokens",
    )


def _section_struct(name: str, text: Column) -> Column:
    return struct(lit(name).alias("name"), length(text).alias("length"))


def _count_section_tokens(
    encoding: tiktoken.Encoding,
    token_sizes: np.ndarray,
    texts: pa.Array,
    lengths: pa.Array,
    rule: str,
) -> pa.Array:
    """Count tokens per section, using character offsets into the concatenated texts."""
    data, offsets = byte_view(texts)
    byte_to_char = sizes_to_offsets(data & 0xC0 != 0x80)
    token_ids = [
        encoding.encode_to_numpy(text, disallowed_special=())
        for text in texts.to_pylist()
    ]
    token_bounds = sizes_to_offsets(token_sizes.take(np.concatenate(token_ids)))
    # A token containing part of a multi-byte character is treated as spanning the whole character.
    starts = byte_to_char.take(token_bounds[:-1] + 1) - 1
    ends = byte_to_char.take(token_bounds[1:])

    section_to_text = lengths.value_parent_indices().to_numpy()
    section_offsets = sizes_to_offsets(lengths.value_lengths())
    cumulative_lengths = sizes_to_offsets(
        np.clip(lengths.flatten().fill_null(0).to_numpy(), 0, _MAX_LENGTH)
    )
    text_bounds = byte_to_char[offsets]
    unclipped_ends = (
        cumulative_lengths[1:]
        + (text_bounds - cumulative_lengths[section_offsets])[section_to_text]
    )
    section_bounds = np.append(
        0, np.minimum(unclipped_ends, text_bounds[section_to_text + 1])
    )

    char_to_section = np.repeat(
        np.arange(len(section_to_text)), np.diff(section_bounds)
    )
    first_section = char_to_section.take(starts)
    last_section = char_to_section.take(ends - 1)
    crossing = np.flatnonzero(first_section != last_section)
    sections, weights = _allocate_boundary_tokens(
        starts[crossing],
        ends[crossing],
        first_section[crossing],
        last_section[crossing],
        section_bounds,
        rule,
    )
    interior_counts = np.bincount(
        first_section, first_section == last_section, len(section_to_text)
    )
    token_counts = interior_counts + np.bincount(
        sections, weights, len(section_to_text)
    )
    columns = {
        "n_tokens": pa.array(map(len, token_ids), pa.int64()),
        "n_crossing": np.bincount(
            section_to_text[first_section[crossing]], minlength=len(texts)
        ),
        "tokens": pa.ListArray.from_arrays(
            section_offsets, token_counts.astype(np.float64)
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _allocate_boundary_tokens(
    starts: np.ndarray,
    ends: np.ndarray,
    first_section: np.ndarray,
    last_section: np.ndarray,
    section_bounds: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the sections assigned to boundary-crossing tokens and their weights (``None`` means unit weights)."""
    if rule in ("first", "last"):
        return first_section if rule == "first" else last_section, None
    sections_per_token = last_section - first_section + 1
    tokens = np.repeat(np.arange(len(starts)), sections_per_token)
    sections = concat_ranges(first_section, sections_per_token)
    overlaps = np.minimum(ends[tokens], section_bounds[sections + 1]) - np.maximum(
        starts[tokens], section_bounds[sections]
    )
    if rule == "proportional":
        return sections, overlaps / (ends - starts)[tokens]
    return (
        sections[
            np.lexsort((-overlaps, tokens))[sizes_to_offsets(sections_per_token)[:-1]]
        ],
        None,
    )
