"""Normalization and formatting of plan, county, postal and record codes."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from noticemill.functions.text import non_blank

DEFAULT_SEGMENT = "000"


def zero_pad(column: str, width: int) -> Column:
    """Restore leading zeros dropped by a spreadsheet. Non-numeric codes and codes longer than ``width`` are unchanged."""
    return expr(
        rf"if({column} RLIKE r'^[0-9]{{1,{width}}}\z', lpad({column}, {width}, '0'), {column})"
    )


def normalize_package_code(column: str) -> Column:
    """Zero-pad a manually entered benefit package code to three digits."""
    return zero_pad(column, 3)


def normalize_segment_code(column: str) -> Column:
    """Zero-pad a manually entered segment code to three digits. Empty maps to ``DEFAULT_SEGMENT`` (no segment)."""
    return when(col(column) == "", DEFAULT_SEGMENT).otherwise(zero_pad(column, 3))


def normalize_county_code(column: str) -> Column:
    """Zero-pad a manually entered state and county code to five digits."""
    return zero_pad(column, 5)


def coalesce_segment(*columns: str) -> Column:
    """Return the first non-blank segment, trimmed, falling back to ``DEFAULT_SEGMENT``."""
    return coalesce(*map(non_blank, columns), lit(DEFAULT_SEGMENT))


def format_zip_plus_four(zip_column: str, suffix_column: str) -> Column:
    """Format a ZIP+4 code, omitting the hyphen and suffix when the suffix is null."""
    return expr(f"{zip_column} || coalesce('-' || {suffix_column}, '')")


def record_id(member_id_column: str, file_date: date) -> Column:
    """Build the vendor's tracking ID for a letter from the card ID, campaign tag and file date."""
    return concat(member_id_column, lit(f"_SAR_{file_date:%Y%m%d}"))
