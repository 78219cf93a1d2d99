"""Test that each pipeline stage removes the content it targets and preserves everything else."""

import corpus_pipeline
from noticemill.llm.corpus import read_table
from noticemill.llm.distribution import materialize
from noticemill.llm.sampled_pieces import PieceTokenizer
from tests.llm import brute_force
from tests.llm.texts import (
    PAGE_DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)


def run_stages(spark, docs_df, source):
    """Run the stages in order and return the (id, text) rows output by each."""
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, source))
        results.append(
            to_sorted_tuples(
                docs_df.select(
                    "doc_id",
                    (
                        "text"
                        if "text" in docs_df.columns
                        else PieceTokenizer().decode("piece_ids")
                    ),
                )
            )
        )
    return results


def write_source(table, directory, benchmark_items=()):
    table([], PAGE_DOCUMENTS_SCHEMA).write.parquet(f"{directory}/documents.parquet")
    table([], "doc_id long, quality int, toxic int").write.parquet(
        f"{directory}/labels.parquet"
    )
    table(enumerate(benchmark_items), "item_id long, text string").write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, corpus, stored):
    filtered, deduplicated, trimmed, decontaminated, decoded = run_stages(
        spark, read_table(spark, corpus, "documents"), corpus
    )

    low_quality_ids = {
        doc_id
        for doc_id, quality in stored("labels", "doc_id", "quality")
        if not quality
    }
    assert (
        set(filtered) < set(stored("documents", "doc_id", "text"))
        and len(filtered) > 140
    )
    assert len(low_quality_ids & dict(filtered).keys()) < len(low_quality_ids) / 2
    assert deduplicated == [
        row
        for row, (doc_id, _, cluster_id) in zip(
            filtered, brute_force.cluster_by_simhash(filtered)
        )
        if doc_id == cluster_id
    ]
    expected_trimmed = [
        (doc_id, retained.decode(errors="ignore"))
        for doc_id, _, _, retained in brute_force.find_repeated_spans(deduplicated, 50)
    ]
    assert (
        trimmed
        == to_sorted_tuples(row for row in expected_trimmed if row[1])
        != deduplicated
    )
    matches = brute_force.contamination(
        trimmed, stored("benchmark", "item_id", "text"), 10
    )
    assert (
        decontaminated
        == [row for row, (_, _, spans, _) in zip(trimmed, matches) if not spans]
        != trimmed
    )
    assert decoded == decontaminated


def test_removes_injected_duplicates_and_contamination_among_edge_cases(
    spark, table, tmp_path
):
    long_text = generate_text("long", 5000)
    passage = generate_text("passage", 60)
    benchmark_item = generate_text("item", 12)
    injected_docs = {
        100: long_text,
        101: long_text,
        102: f"{long_text} more",
        103: f"1 {passage} 1",
        104: f"{generate_text(4, 90)}2{passage}3",
    }
    rows = [
        *make_edge_case_rows(),
        *injected_docs.items(),
        (105, f"{generate_text(5, 50)} {benchmark_item}"),
    ]
    docs_df = with_conflicting_columns(
        table([(*row, None, None, None) for row in rows], PAGE_DOCUMENTS_SCHEMA)
    )
    *_, decoded = run_stages(
        spark, docs_df, write_source(table, tmp_path, [benchmark_item])
    )
    assert [row for row in decoded if row[0] in range(100, 106)] == [
        (100, long_text),
        (103, injected_docs[103]),
        (104, f"{generate_text(4, 90)}23"),
    ]


def test_empty_corpus_returns_empty_result(spark, table, tmp_path):
    result_df = corpus_pipeline.run(spark, write_source(table, tmp_path))
    assert (
        result_df.columns == ["doc_id", "piece_ids", "n_pieces", "lossless"]
        and result_df.isEmpty()
    )
