"""Compare two versions of a table by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when


def diff_by_key(
    old: DataFrame,
    new: DataFrame,
    key: str,
    columns: Sequence[str],
    *,
    only_old: str,
    only_new: str,
) -> DataFrame:
    """Return one row per key that was added, removed or changed in ``columns``, using null-safe comparison.

    ``change_kind`` is ``only_old``, ``only_new`` or 'changed'. Each compared column is returned as
    ``old_<name>`` and ``new_<name>``. The key must be unique on each side.
    """
    values = f"struct({', '.join(columns)})"
    joined = old.selectExpr(key, f"{values} AS old").join(
        new.selectExpr(key, f"{values} AS new"), key, "full"
    )
    change_kind = (
        when(isnull("old"), only_new).when(isnull("new"), only_old).otherwise("changed")
    )
    output_exprs = [
        f"{side}.{column} AS {side}_{column}"
        for column in columns
        for side in ("old", "new")
    ]
    changed = joined.filter("old IS DISTINCT FROM new").withColumn(
        "change_kind", change_kind
    )
    return changed.selectExpr(key, "change_kind", *output_exprs)
