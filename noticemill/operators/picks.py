"""Deduplicate to the latest row per key.

Selection uses aggregates, so each map task reduces a key to one candidate before the shuffle and
hot keys do not cause skew. Nulls rank below all other values. The last ordering column should
uniquely identify the row; otherwise the remaining columns break ties, so the result never depends
on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def latest_struct(
    order_by: Sequence[str], value_columns: Sequence[str] = (), where: str | None = None
) -> Column:
    """Build an aggregate returning the top row by ``order_by`` as a struct of ``order_by`` and ``value_columns``.

    Only rows matching the SQL condition ``where`` are considered; the result is null if none match.
    """
    struct_expr = f"struct({', '.join(dict.fromkeys([*order_by, *value_columns]))})"
    return expr(
        f"max({struct_expr}) FILTER (WHERE {where})" if where else f"max({struct_expr})"
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    value_columns = [column for column in df.columns if column not in key]
    latest = df.groupBy(*key).agg(latest_struct(order_by, value_columns).alias("pick"))
    return latest.selectExpr(
        *(column if column in key else f"pick.{column}" for column in df.columns)
    )
