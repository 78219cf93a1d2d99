"""Validate error records that clerks have corrected manually and decide which to release.

Correction lines have no member key, and any field may have been edited. Each line must therefore be
matched to a member first, and then pass the same validation as the source records.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, trim, when

from noticemill.functions.codes import (
    normalize_county_code,
    normalize_package_code,
    record_id,
    normalize_segment_code,
)
from noticemill.functions.delimited import parse_tsv_line
from noticemill.functions.rules import Rule, first_match
from noticemill.functions.text import empty_field_names
from noticemill.operators.picks import latest_struct
from noticemill.operators.skew import HotKeys
from noticemill.plans.classification import PENDING_WITHOUT_SPAN
from noticemill.plans.keys import (
    LETTER_KEY,
    MEMBER_KEY,
    PLAN_SEGMENT_KEY,
    SERVICE_AREA_KEY,
)
from noticemill.plans.lists import build_material_lookup, build_service_areas
from noticemill.plans.vendor import (
    FIELD_FORMATS,
    REQUIRED_FIELDS,
    VENDOR_FIELDS,
    ALLOWED_VALUES,
    invalid_format_condition,
)
from noticemill.settings import Settings
from noticemill.sinks.workspace import Workspace
from noticemill.sources.tables import Sources

ORIGIN_COLUMNS = ("line_id", "file_name", "line_no", "received_at")
# Number of extra cells after the vendor fields in an error file. Clerks clear them or use them for notes.
NOTE_CELLS = 2

# Join keys for matching a line to its record. The match must be unique.
CARD_JOIN_KEY = [*PLAN_SEGMENT_KEY, "member_id"]
NAME_JOIN_KEY = [*SERVICE_AREA_KEY, "name_key"]
NAME_KEY_EXPR = (
    "struct(upper(first_name) AS first, upper(last_name) AS last) AS name_key"
)

# Evaluated in order; the first matching rule rejects the line and sets the reason.
REJECTION_RULES = (
    Rule("line_check = 'unreadable'", "unreadable"),
    Rule("held IS NULL", "unknown_member"),
    Rule("NOT is_same_person", "identity_conflict"),
    Rule("startswith(held.standing, 'Do not report')", "withheld"),
    Rule("held.was_sent", "already_sent"),
    Rule("held.route <> 'error'", "not_in_error"),
    Rule("missing_fields <> ''", "incomplete"),
    Rule("malformed_fields <> ''", "malformed"),
    Rule("is_listed_county IS NULL", "unlisted_county"),
    Rule("is_listed_insert IS NULL AND takes_any_insert IS NULL", "unknown_material"),
    Rule(f"held.standing = '{PENDING_WITHOUT_SPAN}'", "awaiting_span"),
)


def parse_correction_lines(lines: DataFrame) -> DataFrame:
    """Parse the distinct non-header lines into vendor fields, which are all null if a line cannot be parsed."""
    cells = parse_tsv_line(
        "line_text", len(VENDOR_FIELDS), len(VENDOR_FIELDS) + NOTE_CELLS
    )
    fields = (
        f"cells[{position}] AS {field}" for position, field in enumerate(VENDOR_FIELDS)
    )
    return (
        lines.filter("line_no > 1")
        .distinct()
        .withColumn("cells", cells)
        .selectExpr(*lines.columns, *fields)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Normalize the vendor fields to undo spreadsheet formatting, then validate them.

    Adds ``missing_fields``, ``malformed_fields`` and ``line_check``. The record id is optional because
    a new one is generated on each release.
    """
    codes = {
        "pbp": normalize_package_code("pbp"),
        "segment_id": normalize_segment_code("segment_id"),
        "scc_code": normalize_county_code("scc_code"),
    }
    invalid_conditions = {
        field: expr(invalid_format_condition(field)) for field in FIELD_FORMATS
    }
    invalid_conditions |= {
        field: ~col(field).isin("", *allowed)
        for field, allowed in ALLOWED_VALUES.items()
    }
    error_columns = {
        "missing_fields": empty_field_names(
            *(field for field in REQUIRED_FIELDS if field != "record_id")
        ),
        "malformed_fields": concat_ws(
            ";",
            *(
                when(is_invalid, field)
                for field, is_invalid in invalid_conditions.items()
            ),
        ),
    }
    rules = (
        Rule("member_id IS NULL", "unreadable"),
        Rule("missing_fields <> ''", "incomplete"),
        # The file layout accepts any text as a print format; an orderable format is required only for release.
        Rule("malformed_fields NOT IN ('', 'alternate_format')", "bad_format"),
    )
    normalized = lines.withColumns(
        {field: trim(field) for field in VENDOR_FIELDS}
    ).withColumns(codes)
    return normalized.withColumns(error_columns).withColumn(
        "line_check", first_match(rules, "ok")
    )


def evaluate_corrections(
    lines: DataFrame,
    records: DataFrame,
    sent_letters: DataFrame,
    sources: Sources,
    settings: Settings,
) -> DataFrame:
    """Add the member key, a new record id, remaining validation errors and an ``outcome`` to each line.

    ``records`` holds today's routed records, read from a saved table. ``sent_letters`` holds the letters already sent.
    """
    workspace = Workspace(sources.spark)
    sent_keys = (
        sent_letters.select(*LETTER_KEY).distinct().withColumn("was_sent", lit(True))
    )
    matched = _with_matched_record(
        workspace.save("lines", validate_lines(lines)),
        records.join(sent_keys, LETTER_KEY, "left"),
        sources,
    )
    result_columns = {
        MEMBER_KEY: col(f"held.{MEMBER_KEY}"),
        "record_id": when(col("member_id") == "", "").otherwise(
            record_id("member_id", settings.run_date)
        ),
        "outcome": first_match(REJECTION_RULES, "released"),
    }
    evaluated = _with_reference_flags(matched, sources).withColumns(result_columns)
    columns = (
        *ORIGIN_COLUMNS,
        MEMBER_KEY,
        *VENDOR_FIELDS,
        "missing_fields",
        "malformed_fields",
        "outcome",
    )
    return _deduplicate_releases(
        workspace.save("judged", evaluated.selectExpr(*columns))
    )


def _with_matched_record(
    lines: DataFrame, records: DataFrame, sources: Sources
) -> DataFrame:
    """Add ``held``, the record a line corrects, and ``is_same_person``, whether its card id and name both match.

    A clerk may fill in a missing name or card id, but may not change one or enter another member's card id.
    """
    keyed_records = records.selectExpr("*", NAME_KEY_EXPR)
    record_struct = (
        f"struct({MEMBER_KEY}, member_id, name_key, route, standing, was_sent)"
    )

    def build_unique_lookup(join_key: list[str], alias: str) -> DataFrame:
        return keyed_records.groupBy(*join_key).agg(
            expr(f"if(count(*) = 1, max({record_struct}), NULL) AS {alias}")
        )

    def build_name_condition(alias: str) -> str:
        return f"{alias}.name_key.first IN ('', name_key.first) AND {alias}.name_key.last IN ('', name_key.last)"

    card_owners = (
        sources["members"]
        .groupBy(trim("member_id").alias("member_id"))
        .agg(expr(f"array(min({MEMBER_KEY}), max({MEMBER_KEY})) AS card_owners"))
    )
    matched_record_expr = f"""
        CASE WHEN {build_name_condition('by_card')} THEN by_card
             WHEN by_name.member_id = '' OR member_id = '' OR card_owners IS NOT NULL
             THEN coalesce(by_name, by_card) END"""
    has_no_other_owner = (
        f"coalesce(card_owners = array(held.{MEMBER_KEY}, held.{MEMBER_KEY}), true)"
    )
    card_condition = f"member_id IN ('', held.member_id) OR (held.member_id = '' AND {has_no_other_owner})"

    lines = lines.selectExpr("*", NAME_KEY_EXPR)
    lookups = (
        (
            CARD_JOIN_KEY,
            build_unique_lookup(CARD_JOIN_KEY, "by_card").filter("member_id <> ''"),
        ),
        (NAME_JOIN_KEY, build_unique_lookup(NAME_JOIN_KEY, "by_name")),
        (["member_id"], card_owners),
    )
    joined = lines
    for join_key, lookup in lookups:
        joined = HotKeys(lines, join_key).left_join(joined, "line_id", lookup)
    is_same_person = expr(f"{build_name_condition('held')} AND ({card_condition})")
    return joined.withColumn("held", expr(matched_record_expr)).withColumn(
        "is_same_person", is_same_person
    )


def _with_reference_flags(lines: DataFrame, sources: Sources) -> DataFrame:
    """Flag whether a line's county, material and insert are in the manually maintained lists (true or null)."""
    material_key = [*PLAN_SEGMENT_KEY, "material_id"]
    materials = (
        build_material_lookup(sources["materials"])
        .select(*material_key, "replacement_id")
        .distinct()
    )
    without_insert = materials.filter("replacement_id = ''").selectExpr(
        *material_key, "true AS takes_any_insert"
    )
    service_areas = build_service_areas(sources["inclusion"]).selectExpr(
        *SERVICE_AREA_KEY, "true AS is_listed_county"
    )
    return (
        lines.join(service_areas, SERVICE_AREA_KEY, "left")
        .join(
            materials.selectExpr("*", "true AS is_listed_insert"),
            materials.columns,
            "left",
        )
        .join(without_insert, material_key, "left")
    )


def _deduplicate_releases(evaluated: DataFrame) -> DataFrame:
    """Release at most one line per member, from their latest delivery, and only if its releasable lines agree."""
    content_hash = f"sha2(to_json(struct({', '.join(VENDOR_FIELDS)})), 256)"
    matched_lines = evaluated.filter(
        f"{MEMBER_KEY} IS NOT NULL AND outcome <> 'identity_conflict'"
    )
    deliveries = matched_lines.groupBy(MEMBER_KEY, "received_at").agg(
        expr(
            f"count(DISTINCT if(outcome = 'released', {content_hash}, NULL)) AS versions"
        ),
        expr("max(line_id) FILTER (WHERE outcome = 'released') AS line_id"),
    )
    latest = deliveries.groupBy(MEMBER_KEY).agg(
        latest_struct(["received_at"], ["versions", "line_id"]).alias("delivery")
    )
    outcome_rules = (
        Rule("outcome <> 'released'", col("outcome")),
        Rule(
            "received_at <=> delivery.received_at AND delivery.versions > 1",
            "conflicting",
        ),
        Rule("line_id = delivery.line_id", "released"),
    )
    joined = HotKeys(evaluated, [MEMBER_KEY]).left_join(evaluated, "line_id", latest)
    return joined.withColumn(
        "outcome", first_match(outcome_rules, "superseded")
    ).selectExpr(*evaluated.columns)
