"""Detect and remove benchmark text in training documents using only DataFrame functions.

The benchmark's word n-grams are broadcast as a hash set. Each document n-gram is hashed and looked up
in the same codegen stage that scans the document, and hash matches are verified by comparing the
words. Only the matches are shuffled.

Words are sequences of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. N-grams are
``window`` words long. A shorter benchmark item yields a single n-gram, and an item without words yields none.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from noticemill.llm.corpus import left_join_results, read_table, unpack_with_text
from noticemill.llm.distribution import materialize

WINDOW = 10
MAX_BROADCAST_BYTES = 256 << 20

# All of ASCII except letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
# Overhead per row and per array element in a broadcast hash table, excluding the text itself.
_ROW_BYTES, _ELEMENT_BYTES = 96, 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the n-grams of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns, per row of ``docs``: ``doc_id``, ``n_words``, the maximal ``spans`` of words covered by matching
    n-grams, as sorted half-open ranges, and the sorted ids of the matched ``items``, as strings.

    Null text has no words, and an empty benchmark matches nothing. Rows with a null or duplicate id each get
    the result for their own text. Duplicate items count once; an item with a null id produces spans but is not
    listed. Other columns are ignored. A benchmark larger than ``max_broadcast_bytes`` uses a sort-merge join.
    """
    word_counts = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        coalesce(regexp_count("text", lit(_WORD)), lit(0))
        .cast("long")
        .alias("n_words"),
    )
    join_keys = {name: col(name) for name in ("doc_id", "text_hash")}
    return left_join_results(
        word_counts,
        join_keys,
        _find_contaminated_spans(docs, benchmark, window, max_broadcast_bytes),
    ).selectExpr(
        "row.doc_id",
        "row.n_words",
        "coalesce(spans, array()) AS spans",
        "coalesce(items, array()) AS items",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` in which :func:`find_contamination` finds no match, keeping all columns."""
    docs_with_spans = left_join_results(
        docs,
        _document_key(),
        _find_contaminated_spans(docs, benchmark, window, max_broadcast_bytes),
    )
    return docs_with_spans.filter("spans IS NULL").select("row.*")


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove the words matched by :func:`find_contamination` from ``text``, keeping all rows and columns.

    Each word is removed with its trailing whitespace and punctuation. The rest, including null text, is unchanged.
    """
    docs_with_spans = left_join_results(
        docs,
        _document_key(),
        _find_contaminated_spans(docs, benchmark, window, max_broadcast_bytes),
    )
    text, spans = col("row.text"), col("spans")
    tokens = when(
        spans.isNotNull(), regexp_extract_all(text, lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    )
    gap_starts = array_prepend(spans["end"], 0)

    def remove_spans(words: Column) -> Column:
        gap_ends = array_append(spans["start"], size(words))
        return flatten(
            zip_with(
                gap_starts,
                gap_ends,
                lambda start, end: F.slice(words, start + 1, end - start),
            )
        )

    # Wrap the tokens in a single-element array so the text is tokenized once, not once per span.
    clean_tokens = transform(array(tokens), remove_spans)[0]
    clean_text = concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0), array_join(clean_tokens, "")
    )
    return unpack_with_text(
        docs_with_spans, when(spans.isNull(), text).otherwise(clean_text)
    )


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report, per document, the number of words covered by benchmark 10-grams and a summary of the matched items."""
    contamination = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def _document_key() -> dict[str, Column]:
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def _split_words(text: Column) -> Column:
    is_ascii = octet_length(text) == length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(_WORD), 0)


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per n-gram of size ``length``, with ``start``, ``phrase`` and ``phrase_hash``."""
    last_start = size("words") - col("length")
    starts = when((col("length") > 0) & (last_start >= 0), sequence(lit(0), last_start))
    ngram = F.slice("words", col("start") + 1, col("length"))
    ngrams = df.withColumn("start", explode(starts)).withColumn("phrase", ngram)
    return ngrams.drop("words").withColumn("phrase_hash", xxhash64("phrase"))


def _find_ngram_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, max_broadcast_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("the window must be at least one word")
    tokenized_items = benchmark.select(
        col("item_id").cast("string"), _split_words(col("text")).alias("words")
    )
    item_ngrams = _explode_ngrams(
        tokenized_items.withColumn("length", least(size("words"), lit(window)))
    )
    ngram_lookup = materialize(
        item_ngrams.groupBy(
            col("phrase_hash").alias("known_hash"), col("phrase").alias("known_phrase")
        ).agg(sort_array(collect_set("item_id")).alias("items"))
    )
    row_bytes_expr = f"aggregate(known_phrase || items, {_ROW_BYTES}L, (n, s) -> n + {_ELEMENT_BYTES} + octet_length(s))"
    ngram_lengths, lookup_bytes = ngram_lookup.selectExpr(
        "collect_set(size(known_phrase))", f"coalesce(sum({row_bytes_expr}), 0)"
    ).first()

    tokenized_docs = docs.select(
        *(key.alias(name) for name, key in _document_key().items()),
        _split_words(col("text")).alias("words"),
    )
    doc_ngrams = _explode_ngrams(
        tokenized_docs.withColumn("length", explode(lit(sorted(ngram_lengths) or [0])))
    )
    # IS TRUE keeps the words out of the join key, so they are compared only when the hashes match.
    join_condition = expr(
        "phrase_hash = known_hash AND (phrase = known_phrase) IS TRUE"
    )
    matches = doc_ngrams.join(
        (
            broadcast(ngram_lookup)
            if lookup_bytes <= max_broadcast_bytes
            else ngram_lookup.hint("merge")
        ),
        join_condition,
    )
    return matches.selectExpr(
        *_document_key(), "start", "start + length AS end", "items"
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return the merged ``spans`` and ``items`` of each contaminated text. Its length bounds its match count."""
    key_cols = list(_document_key())
    doc_window = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = _find_ngram_matches(
        docs, benchmark, window, max_broadcast_bytes
    ).distinct()
    with_span_ids = matches.withColumn("opens", col("start") > prev_max_end).withColumn(
        "span", count_if("opens").over(doc_window)
    )

    all_items = sort_array(array_distinct(flatten(collect_set("items")))).alias("items")
    spans = with_span_ids.groupBy(*key_cols, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), all_items
    )
    return spans.groupBy(*key_cols).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"), all_items
    )
