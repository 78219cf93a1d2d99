"""Assertions and test helpers for inspecting results."""

import csv
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb

from noticemill.plain_sql import plain_sql
from noticemill.sources.schemas import TABLE_SCHEMAS


class Stop(Exception):
    """A simulated failure that aborts a run."""


def to_multiset(rows):
    """Convert rows to a multiset of tuples, rounding floats."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def collect_by_key(df, key, *columns):
    """Collect ``columns`` into a dict indexed by the unique ``key``. A single column is not wrapped in a tuple."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(source, **query_overrides):
    """Return a DuckDB connection with a view per source table. Override queries read the table as ``stored``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(source) / f"{table}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            query = query_overrides.get(table, "FROM stored")
            connection.execute(
                f"CREATE VIEW {table} AS WITH stored AS (FROM '{file_pattern}') {query}"
            )
    return connection


def assert_same_rows(actual_df, relation):
    """Assert that a DataFrame matches a DuckDB relation, ignoring row order, and return the row count."""
    expected = relation.fetchall()
    assert actual_df.columns == relation.columns
    assert to_multiset(actual_df.collect()) == to_multiset(expected)
    return len(expected)


def assert_matches_sql(actual_df, job, source):
    return assert_same_rows(actual_df, connect_duckdb(source).sql(plain_sql(job)))


def read_csv_folder(directory, separator="\t"):
    """Parse every file in a directory with the standard CSV reader and return the rows by file name."""
    csv.field_size_limit(2**30)
    rows_by_file = {}
    for path in Path(directory).iterdir():
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows_by_file[path.name] = list(csv.reader(csv_file, delimiter=separator))
    return rows_by_file


def read_mailed_card_ids(settings):
    """Return the sorted card ids from the mailing files, grouped by date."""
    date_dirs = Path(settings.output_dir, "files", "mailing").glob("[0-9]*")
    return {
        path.name: sorted(
            row[0] for rows in read_csv_folder(path).values() for row in rows[1:]
        )
        for path in date_dirs
    }


def read_file_contents(directory):
    """Recursively read all files in a directory as bytes, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def inject_failure(monkeypatch, target, method_name, call=1):
    """Patch a method so that call number ``call`` raises :class:`Stop` instead of running."""
    original, calls = getattr(target, method_name), []

    def fail_on_nth_call(*args, **options):
        calls.append(None)
        if len(calls) == call:
            raise Stop(f"stopped at {method_name}")
        return original(*args, **options)

    monkeypatch.setattr(target, method_name, fail_on_nth_call)


@contextmanager
def session_options(spark, options):
    """Temporarily override config options on the shared Spark session."""
    original_options = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_options.items():
            spark.conf.set(name, value)
