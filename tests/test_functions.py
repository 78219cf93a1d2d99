"""Edge case tests for column expressions."""

import csv
import random
from datetime import date

import pytest
from pyspark.sql.functions import upper

from noticemill.functions import codes, dates, text
from noticemill.functions.delimited import WHITESPACE, parse_delimited_line
from noticemill.functions.rules import Rule, first_match


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over string column ``a``, or ``a`` and ``b``, gives the expected values."""

    def assert_evaluates_to(expression, expected):
        inputs = [
            case if isinstance(case, tuple) else (case, None) for case in expected
        ]
        results = (
            spark.createDataFrame(inputs, "a string, b string")
            .select(expression)
            .collect()
        )
        assert dict(zip(expected, (row[0] for row in results))) == expected

    return assert_evaluates_to


def test_only_short_numeric_codes_are_zero_padded(check):
    unchanged = {code: code for code in ("003", "1234", "3A", "", "٣", "3\n")}
    check(codes.normalize_package_code("a"), {"3": "003", **unchanged})
    check(
        codes.normalize_county_code("a"),
        {"8000": "08000", "123456": "123456", "n/a": "n/a", None: None},
    )
    check(codes.normalize_segment_code("a"), {"": "000", "1": "001", "A": "A"})


def test_coalesce_segment_skips_blanks(check):
    check(
        codes.coalesce_segment("a", "b"),
        {(" 002 ", "001"): "002", ("  ", "001"): "001", (None, ""): "000"},
    )


def test_zip_suffix_is_appended_unless_null(check):
    expected = {
        ("01234", None): "01234",
        ("01234", "5678"): "01234-5678",
        ("01234", ""): "01234-",
        (None, "1"): None,
    }
    check(codes.format_zip_plus_four("a", "b"), expected)


def test_record_id_contains_card_id_and_file_date(check):
    check(
        codes.record_id("a", date(2025, 1, 2)),
        {"M*1": "M*1_SAR_20250102", "": "_SAR_20250102", None: None},
    )


def test_parse_strict_date_accepts_only_valid_iso_dates(check):
    invalid_dates = (
        "2025-02-29",
        "2025-9-8",
        " 2025-09-08",
        "2025-09-08\n",
        "2025-09-08 00:00",
        "0000-01-01",
        "",
        None,
    )
    check(
        dates.parse_strict_date("a"),
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )


def test_parse_date_prefix_ignores_trailing_text(check):
    check(
        dates.parse_date_prefix("a"),
        {"2025-09-08 junk": date(2025, 9, 8), " 2025-09-08": None, "2025-09": None},
    )


def test_date_parse_errors_are_classified(check):
    expected = {
        None: None,
        "2025-09-08x": None,
        "  ": "blank",
        "2025-13-01": "impossible_date",
        "\t": "wrong_format",
    }
    check(dates.date_parse_error("a"), expected)


def test_only_spaces_are_trimmed(check):
    check(text.trim_or_empty("a"), {None: "", "  a  b ": "a  b", "\ta\n": "\ta\n"})
    check(
        text.concat_non_blank("a", "b"),
        {(" Apt 1 ", "rear"): "Apt 1 rear", (" ", "rear"): "rear", (None, None): ""},
    )


def test_all_empty_fields_are_listed(check):
    check(
        text.empty_field_names("a", "b"),
        {("", ""): "a;b", ("x", ""): "b", ("x", "y"): ""},
    )


def test_unknown_codes_have_an_empty_label(check):
    check(
        text.map_code_to_label("a", {"x": "known"}), {"x": "known", "X": "", None: ""}
    )


def test_first_matching_rule_wins_and_null_does_not_match(check):
    rules = [Rule("a = b", "same"), Rule("a = 'x'", upper("a"))]
    check(
        first_match(rules, "other"),
        {("x", "x"): "same", ("x", None): "X", (None, None): "other"},
    )


def test_parse_delimited_line_matches_csv_reader_on_random_lines(spark):
    rng = random.Random(3)
    lines = {
        "".join(rng.choices('ab,,"""\\ \t\xa0', k=rng.randint(1, 12)))
        for _ in range(3000)
    }
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for line, parsed in df.select("line", parse_delimited_line("line")).collect():
        assert parsed == [
            field.strip(WHITESPACE) for field in next(csv.reader([line]))
        ], repr(line)


def test_long_quoted_field_is_parsed_without_truncation(check):
    field = 'a,""' * 100_000
    check(parse_delimited_line("a"), {f'"{field}",b': ['a,"' * 100_000, "b"]})


def test_date_pair_sort_key_matches_struct_ordering(spark):
    boundary_dates = (
        None,
        date(1, 1, 1),
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(9999, 12, 31),
    )
    pairs = [(first, second) for first in boundary_dates for second in boundary_dates]
    sort_keys = (
        spark.createDataFrame(pairs, "a date, b date")
        .select(dates.date_pair_sort_key("a", "b"))
        .collect()
    )
    assert sort_keys == sorted(set(sort_keys))
