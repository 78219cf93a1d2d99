"""Date parsing and sort key expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnull, trim, when

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_strict_date(column: str) -> Column:
    """Parse a string in exact yyyy-MM-dd format, returning null if it is not a valid date.

    The regex is checked first because a cast alone also accepts ``2025-9-8``, padding and the year 0.
    """
    return expr(
        rf"CASE WHEN {column} RLIKE r'^(?!0000){DATE_PATTERN}\z' THEN try_cast({column} AS DATE) END"
    )


def parse_date_prefix(column: str) -> Column:
    """Parse the first ten characters of a timestamp string as a date, returning null if invalid."""
    return parse_strict_date(f"left({column}, 10)")


def date_parse_error(column: str) -> Column:
    """Return the reason :func:`parse_date_prefix` fails, or null if the value is valid or null."""
    return (
        when(isnull(column) | parse_date_prefix(column).isNotNull(), None)
        .when(trim(column) == "", "blank")
        .when(col(column).rlike(f"^{DATE_PATTERN}"), "impossible_date")
        .otherwise("wrong_format")
    )


def date_pair_sort_key(primary: str, secondary: str) -> Column:
    """Pack two dates into a bigint sort key, nulls first. Unlike a struct, it fits in a hash aggregation buffer."""
    high, low = (
        f"coalesce(bigint(unix_date({column})), {-(2**31)}L)"
        for column in (primary, secondary)
    )
    return expr(f"shiftleft({high}, 32) | ({low} + {2**31}L)")
