"""String helpers for blank and null handling, label mapping and percent-decoding."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    expr,
    lit,
    try_element_at,
)


def trim_or_empty(column: str) -> Column:
    """Trim a string, converting null to an empty string."""
    return expr(f"coalesce(trim({column}), '')")


def non_blank(column: str) -> Column:
    """Trim a string, converting empty and blank values to null."""
    return expr(f"nullif(trim({column}), '')")


def concat_non_blank(*columns: str) -> Column:
    """Concatenate the trimmed, non-blank values with a single space as the separator."""
    return concat_ws(" ", *map(non_blank, columns))


def empty_field_names(*columns: str) -> Column:
    """Return the names of the columns whose value is an empty string, in order and separated by semicolons.

    Whole-stage codegen would fuse per-column checks with the surrounding joins and filters into a method too
    large for the JVM to compile. Using a higher-order function keeps the expression out of that method.
    """
    values = ", ".join(columns)
    names = ", ".join(f"'{column}'" for column in columns)
    empty_names = f"zip_with(array({values}), array({names}), (value, name) -> if(value = '', name, NULL))"
    return expr(f"array_join({empty_names}, ';')")


def map_code_to_label(column: str, labels: Mapping[object, str]) -> Column:
    """Map a code to its label, returning an empty string for null or unmapped codes."""
    label_map = create_map(*(lit(item) for pair in labels.items() for item in pair))
    return coalesce(try_element_at(label_map, column), lit(""))


def percent_decode(column: str) -> Column:
    """Decode percent-encoded sequences such as ``%20``, which appear in the file names Spark reports."""
    return expr(f"coalesce(try_url_decode(replace({column}, '+', '%2B')), {column})")
