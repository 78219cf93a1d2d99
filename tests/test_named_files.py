"""Tests for publishing delimited files with exact file names for external consumers."""

import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from noticemill.errors import MismatchError
from noticemill.sinks import named_files
from noticemill.sinks.filesystem import FileSystem
from noticemill.sinks.joining import concat_part_files
from noticemill.sinks.named_files import (
    FileSet,
    FileLayout,
    StagedFiles,
    read_files,
    staged,
    write_files,
)
from tests.checks import (
    Stop,
    to_multiset,
    read_file_contents,
    read_csv_folder,
    inject_failure,
)
from tests.hostile import EDGE_CASE_STRINGS

LAYOUT = FileLayout({"first": "First Cell", "second": "Second"}, "\t")
HEADER = ["First Cell", "Second"]


@pytest.fixture
def file_set(spark, tmp_path):
    """Return a factory that builds a ``FileSet`` in ``files/today`` from ``(file_name, first, second)`` rows."""

    def make_file_set(rows, **options):
        indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
        records_df = spark.createDataFrame(
            indexed_rows, "id int, file_name string, first string, second string"
        )
        return FileSet(
            str(tmp_path / "files" / "today"), LAYOUT, records_df, ["id"], **options
        )

    return make_file_set


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(named_files, "MIN_PART_RECORDS", 10)


def make_edge_case_rows():
    """Generate rows of deliberately malformed synthetic text, with about 90% assigned to one file."""
    rng = random.Random(5)
    random_strings = (
        "".join(rng.choices('a0 \t\r\n"\\,#é\0\ufeff', k=rng.randint(0, 6)))
        for _ in range(900)
    )
    texts = [*EDGE_CASE_STRINGS, *random_strings, "long " * 100_000]
    return [
        (rng.choice(["big.csv"] * 9 + ["small.csv"]), text, rng.choice(texts[:-1]))
        for text in texts
    ]


def test_concatenated_parts_round_trip_through_standard_csv_reader(
    file_set, small_parts
):
    rows = make_edge_case_rows()
    files = file_set(rows)
    write_files(files)
    lines_by_file = read_csv_folder(files.folder)
    assert {name: lines[0] for name, lines in lines_by_file.items()} == {
        "big.csv": HEADER,
        "small.csv": HEADER,
    }
    records = (
        (name, *line) for name, lines in lines_by_file.items() for line in lines[1:]
    )
    assert to_multiset(records) == to_multiset(
        (name, first or "", second or "") for name, first, second in rows
    )


def test_values_round_trip_through_read_files(spark, file_set):
    rows = [("a b+c.csv", text or "", "end") for text in EDGE_CASE_STRINGS]
    files = file_set(rows)
    write_files(files)
    assert to_multiset(
        read_files(spark, files.folder, LAYOUT).collect()
    ) == to_multiset(rows)


def test_read_files_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "edited.csv").write_text("Second\tFirst Cell\nb\ta\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_files(spark, str(tmp_path), LAYOUT).collect()


def test_large_file_is_written_in_parts_and_concatenated_on_executors(
    file_set, small_parts, tmp_path, monkeypatch
):
    inject_failure(monkeypatch, FileSystem, "concat")
    with staged(
        file_set([("big.csv", "a", "b")] * 600 + [("small.csv", "a", "b")])
    ) as staged_files:
        assert staged_files.write() == {"big.csv": 600, "small.csv": 1}
        line_counts = [
            len(part.read_text().splitlines())
            for part in tmp_path.glob("files/*/parts/*big.csv/part-*")
        ]
        assert sum(line_counts) == 601 and max(line_counts) < 100
        staged_files.publish()
    assert len(read_csv_folder(tmp_path / "files" / "today")["big.csv"]) == 601


def test_unmounted_storage_uses_native_concat(spark, tmp_path):
    for name in "abc":
        (tmp_path / name).write_text(name * 2)
    fs = FileSystem(spark, str(tmp_path))
    fs.is_mounted = False
    concat_part_files(
        spark, fs, {str(tmp_path / "whole"): [str(tmp_path / name) for name in "cab"]}
    )
    assert (tmp_path / "whole").read_text() == "ccaabb"


def test_storage_without_concat_support_uses_one_part_per_file(
    file_set, small_parts, monkeypatch
):
    monkeypatch.setattr(named_files, "can_join", lambda fs: False)
    files = file_set([("big.csv", "a", "b")] * 100)
    write_files(files)
    assert read_csv_folder(files.folder) == {"big.csv": [HEADER] + [["a", "b"]] * 100}


def test_empty_report_includes_header(file_set):
    files = file_set([], single_name="report.csv")
    write_files(files)
    assert read_csv_folder(files.folder) == {"report.csv": [HEADER]}


def test_rerun_replaces_output_and_archives_previous_files(file_set, tmp_path):
    write_files(file_set([("kept.csv", "old", ""), ("gone.csv", "old", "")]))
    previous_output = read_file_contents(tmp_path / "files" / "today")
    write_files(file_set([("kept.csv", "new", "")]))
    assert read_csv_folder(tmp_path / "files" / "today") == {
        "kept.csv": [HEADER, ["new", ""]]
    }
    assert [
        read_file_contents(folder)
        for folder in (tmp_path / "files" / "_superseded").iterdir()
    ] == [previous_output]


def test_failure_before_commit_leaves_existing_output_unchanged(
    file_set, tmp_path, monkeypatch
):
    write_files(file_set([("a.csv", "old", "")]))
    previous_output = read_file_contents(tmp_path)
    inject_failure(monkeypatch, FileSystem, "supersede")
    with pytest.raises(Stop):
        write_files(file_set([("a.csv", "new", ""), ("b.csv", "new", "")]))
    assert read_file_contents(tmp_path) == previous_output


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.filter("id > 0"),
        lambda df: df.union(df),
        lambda df: df.replace("007", "7"),
    ],
    ids=["lost", "doubled", "altered"],
)
def test_corrupted_files_are_not_published(file_set, monkeypatch, damage):
    write_parts = StagedFiles._write_parts
    monkeypatch.setattr(
        StagedFiles, "_write_parts", lambda self, df: write_parts(self, damage(df))
    )
    files = file_set([("a.csv", "007", "x"), ("a.csv", "008", "y")])
    with pytest.raises(MismatchError, match="a.csv"):
        write_files(files)
    assert not Path(files.folder).exists()


def test_file_names_are_escaped_to_prevent_path_traversal(file_set, tmp_path):
    write_files(file_set([("../../escaped.csv", "a", "b")]))
    assert list(read_file_contents(tmp_path)) == ["files/today/..%2F..%2Fescaped.csv"]
