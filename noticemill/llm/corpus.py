"""Corpus table access and helpers shared by the operators."""

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from the ``source`` folder."""
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {name}, or pass the file's path"
        )
    return os.path.join(folder, name)


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes. Nulls are treated as empty."""
    return coalesce(text, lit("")).cast("binary")


def left_join_results(
    df: DataFrame, join_keys: Mapping[str, Column], results_df: DataFrame
) -> DataFrame:
    """Left-join ``results_df``, which must have at most one row per key, to ``df`` using null-safe equality.

    The input columns are packed into the ``row`` struct to avoid name collisions with the result columns.
    """
    packed_df = df.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in join_keys.items())
    )
    join_condition = [
        col(f"input.{name}").eqNullSafe(col(f"found.{name}")) for name in join_keys
    ]
    result_columns = [
        f"found.{name}" for name in results_df.columns if name not in join_keys
    ]
    return (
        packed_df.alias("input")
        .join(results_df.alias("found"), join_condition, "left")
        .select("input.row", *result_columns)
    )


def unpack_with_text(joined_df: DataFrame, text: Column) -> DataFrame:
    """Unpack the output of :func:`left_join_results`, replacing ``text`` and recomputing ``n_chars`` if present."""
    column_types = {
        field.name: field.dataType for field in joined_df.schema["row"].dataType
    }
    row = col("row").withField("text", col("text"))
    if "n_chars" in column_types:
        row = row.withField("n_chars", length("text").cast(column_types["n_chars"]))
    return (
        joined_df.select("row", text.alias("text"))
        .select(row.alias("row"))
        .select("row.*")
    )
