"""Encode ranges of day or month indices (steps) as bitmasks.

Queries such as "in which months was this member covered" would otherwise need one row per member
and month. With bitmasks, a single ``bit_or`` aggregates a whole ``word`` of consecutive steps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Leave two bits of each bigint unused so that the mask arithmetic cannot overflow.
STEPS_PER_WORD = 62


def range_mask(start: str, end: str) -> Column:
    """Build the mask for steps ``start`` through ``end`` within the row's ``word``. Requires ``start <= end``."""

    def build_bit_expr(step: str) -> str:
        return f"shiftleft(1L, least(greatest({step} - word * {STEPS_PER_WORD}, 0), {STEPS_PER_WORD}))"

    return expr(f"{build_bit_expr(f'{end} + 1')} - {build_bit_expr(start)}")


def encode_step_masks(df: DataFrame, start: str, end: str) -> DataFrame:
    """Replace the zero-based range ``start`` to ``end`` with one (``word``, ``mask``) row per word it spans."""
    words = expr(
        f"explode(sequence(int({start} DIV {STEPS_PER_WORD}), int({end} DIV {STEPS_PER_WORD})))"
    )
    exploded = df.filter(f"{start} <= {end}").withColumn("word", words)
    return exploded.withColumn("mask", range_mask(start, end)).drop(start, end)


def first_step(mask: str) -> Column:
    """Return the step of the lowest set bit. The mask must be non-zero."""
    return expr(f"word * {STEPS_PER_WORD} + bit_count(({mask} & -{mask}) - 1)")


def explode_step_masks(df: DataFrame) -> DataFrame:
    """Explode ``word`` and ``mask`` into one ``step`` row per set bit."""
    return (
        df.withColumn("step", expr(f"explode(sequence(0, {STEPS_PER_WORD - 1}))"))
        .filter("getbit(mask, step) = 1")
        .withColumn("step", expr(f"word * {STEPS_PER_WORD} + step"))
        .drop("word", "mask")
    )
