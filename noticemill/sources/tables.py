"""Load and validate the source tables for a run."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from noticemill.errors import SchemaError
from noticemill.session import run_concurrently
from noticemill.sources.schemas import TABLE_SCHEMAS, get_schema_ddl

CATALOG_PREFIX = "catalog:"


@contextmanager
def _wrap_read_errors(table: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        raise SchemaError(f"{table} cannot be read ({error.getCondition()})") from error


class Sources:
    """Reader for the tables in ``source``, either a directory or a catalog database (``catalog:<database>``).

    In a directory, each table is a file or subdirectory named ``<name>.parquet``. ``sources["members"]``
    reads a table with its declared schema and raises on a missing column or type mismatch, which would
    otherwise silently produce an empty mailing. Each table's files are listed once, so the whole job sees
    the same files. A DataFrame passed under a table's name overrides that table.
    """

    def __init__(self, spark: SparkSession, source: str, **overrides: DataFrame):
        self.spark = spark
        self._source = str(source).rstrip("/")
        self._in_catalog = self._source.startswith(CATALOG_PREFIX)
        self._tables = overrides
        self._opened = dict(overrides)

    def path(self, table: str) -> str:
        """Return the table's Parquet path. Only valid for directory sources."""
        if self._in_catalog:
            raise ValueError(
                f"this job works on the files of {table}, so its source must be a folder"
            )
        return f"{self._source}/{table}.parquet"

    def as_stored(self, table: str) -> DataFrame:
        """Read the table with its stored schema, without validation."""
        if table in self._tables:
            return self._tables[table]
        with _wrap_read_errors(table):
            if self._in_catalog:
                return self.spark.table(
                    f"{self._source.removeprefix(CATALOG_PREFIX)}.{table}"
                )
            return self.spark.read.parquet(self.path(table))

    def __getitem__(self, table: str) -> DataFrame:
        self.check([table])
        return self._opened[table]

    def stored_before(self, cutoff_date: date) -> Sources:
        """Return the tables as of the start of ``cutoff_date``. Rows without a ``date_created`` are kept."""
        predicate = isnull("date_created") | (
            col("date_created").cast("date") < cutoff_date
        )
        filtered = {
            table: self[table].filter(predicate)
            for table, schema in TABLE_SCHEMAS.items()
            if "date_created" in schema
        }
        return Sources(self.spark, self._source, **{**self._tables, **filtered})

    def check(self, tables: Iterable[str]) -> None:
        """Open and validate tables concurrently, raising a single ``SchemaError`` that lists all failures."""
        pending_tables = [table for table in tables if table not in self._opened]
        errors_per_table = run_concurrently(
            self.spark, *(partial(self._open, table) for table in pending_tables)
        )
        errors = [error for table_errors in errors_per_table for error in table_errors]
        if errors:
            raise SchemaError("; ".join(errors))

    def _open(self, table: str) -> list[str]:
        """Validate a table against its declared schema, register it if valid, and return any error messages."""
        try:
            raw_df = self.as_stored(table)
        except SchemaError as error:
            return [str(error)]
        # Both Parquet timestamp types can be read as the declared timestamp_ntz.
        actual_types = {
            column: "timestamp_ntz" if dtype == "timestamp" else dtype
            for column, dtype in raw_df.dtypes
        }
        errors = [
            f"{table}.{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
            for column, dtype in TABLE_SCHEMAS[table].items()
            if actual_types.get(column) != dtype
        ]
        if not errors:
            self._opened[table] = self._as_declared(table, raw_df)
        return errors

    def _as_declared(self, table: str, raw_df: DataFrame) -> DataFrame:
        if raw_df.dtypes == list(TABLE_SCHEMAS[table].items()):
            return raw_df
        if self._in_catalog:
            return raw_df.selectExpr(
                *(
                    f"CAST({column} AS {dtype}) AS {column}"
                    for column, dtype in TABLE_SCHEMAS[table].items()
                )
            )
        return self.spark.read.schema(get_schema_ddl(table)).parquet(self.path(table))


def to_string_dataframe(
    spark: SparkSession, table: str, data: DataFrame | Iterable[Sequence[str | None]]
) -> DataFrame:
    """Convert a manually maintained list (a DataFrame or rows in column order) to an all-string DataFrame."""
    if isinstance(data, DataFrame):
        return data.selectExpr(
            *(f"string({column}) AS {column}" for column in TABLE_SCHEMAS[table])
        )
    return spark.createDataFrame(list(data), get_schema_ddl(table))
