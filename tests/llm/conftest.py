import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from tuples, using the documents schema by default."""

    def create_df(rows, schema_ddl=DOCUMENTS_SCHEMA):
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        return spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
        )

    return create_df


@pytest.fixture(scope="session")
def odd_docs(table):
    return with_conflicting_columns(table(make_edge_case_rows()))


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Path to a realistic dataset of 200 documents."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def stored(corpus):
    """Return a function that reads selected columns of a corpus table as tuples."""
    return lambda table_name, *columns: list(
        zip(
            *pq.read_table(f"{corpus}/{table_name}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )
