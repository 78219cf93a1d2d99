"""Format records for the print vendor and route them to the mailing or an error file, or withhold them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from noticemill.functions.rules import Rule, first_match
from noticemill.functions.text import (
    trim_or_empty,
    empty_field_names,
    concat_non_blank,
    map_code_to_label,
)
from noticemill.plans.classification import build_comment, build_status_comment
from noticemill.plans.extract import build_extract
from noticemill.plans.keys import LETTER_KEY, MEMBER_KEY
from noticemill.plans.members import ALTERNATE_FORMATS, DataFrameFilter
from noticemill.settings import DEFAULTS, Settings
from noticemill.sources.tables import Sources

# The vendor's 22 fields in file order, mapped to their column headers.
VENDOR_FIELDS = {
    "member_id": "Member ID",
    "first_name": "FirstName",
    "last_name": "LastName",
    "addr1": "Addr1",
    "addr2": "Addr2",
    "city": "City",
    "state_code": "State",
    "zip": "Zip",
    "contract_id": "CContract",
    "pbp": "CPBP",
    "segment_id": "CSegment",
    "plan_name": "Plan Name",
    "scc_code": "SCC Code",
    "language_name": "Language",
    "alternate_format": "Alternate Format",
    "county_name": "County",
    "physical_state": "PhysicalState",
    "plan_state": "Plan State",
    "record_id": "Record ID",
    "record_type": "Record Type",
    "material_id": "Material ID",
    "replacement_id": "Plan Replacement ID",
}
OPTIONAL_FIELDS = ("addr2", "alternate_format", "county_name")
REQUIRED_FIELDS = tuple(
    field for field in VENDOR_FIELDS if field not in OPTIONAL_FIELDS
)

# Letter template for each record type in the materials list.
TEMPLATES = {"MA-Only": "SAR_MA", "MAPD": "SAR_MAPD", "DSNP": "SAR_DSNP"}

# Values the vendor accepts for each enumerated field.
ALLOWED_VALUES = {
    "language_name": ("ENGLISH", "SPANISH"),
    "alternate_format": tuple(ALTERNATE_FORMATS.values()),
    "record_type": tuple(TEMPLATES.values()),
}

# Regex patterns required by the vendor. Each must match the entire field.
FIELD_FORMATS = {
    "member_id": "[A-Za-z0-9*]+",
    "state_code": "[A-Z]{2}",
    "zip": "[0-9]{5}(-[0-9]{4})?",
    "contract_id": "[A-Z][0-9]{4}",
    "pbp": ".{3}",
    "segment_id": ".{3}",
    "scc_code": "[0-9]{5}",
    "physical_state": "[A-Z]{2}",
}

ROUTING_RULES = (
    Rule("startswith(comments, 'Do not report')", "withheld"),
    Rule("comments LIKE ANY ('Fallout%', 'BOM%') OR missing_fields <> ''", "error"),
)


def invalid_format_condition(field: str) -> str:
    """Return a SQL predicate that is true when a non-empty vendor field does not match its format."""
    return rf"({field} <> '' AND {field} NOT RLIKE r'(?s)^{FIELD_FORMATS[field]}\z')"


def with_vendor_fields(extract: DataFrame) -> DataFrame:
    """Add the vendor fields to the extract: trimmed, non-null and mapped to the vendor's values."""
    derived_columns = {
        "addr1": trim_or_empty("mail_address1"),
        "addr2": concat_non_blank("mail_address2", "mail_address3"),
        "city": trim_or_empty("mail_city"),
        "state_code": trim_or_empty("mail_state"),
        "zip": trim_or_empty("mail_zip"),
        "language_name": expr(
            "if(upper(trim(language_text)) IN ('SPA', 'SPANISH'), 'SPANISH', 'ENGLISH')"
        ),
        "record_type": map_code_to_label("record_type", TEMPLATES),
    }
    trimmed_columns = {
        field: trim_or_empty(field)
        for field in VENDOR_FIELDS
        if field not in derived_columns
    }
    return extract.withColumns(derived_columns | trimmed_columns)


def route_records(classified_extract: DataFrame) -> DataFrame:
    """Add the vendor fields, ``missing_fields`` and ``route`` to the classified extract.

    ``comments`` reports only the first problem and ignores blank values, so a row marked 'Valid' can
    still be routed to 'error'.
    """
    return (
        with_vendor_fields(classified_extract)
        .withColumn("missing_fields", empty_field_names(*REQUIRED_FIELDS))
        .withColumn("route", first_match(ROUTING_RULES, otherwise="mail"))
    )


def build_routed_records(
    sources: Sources, settings: Settings, member_filter: DataFrameFilter | None = None
) -> DataFrame:
    """Build, classify, format and route the extract for the vendor. ``standing`` is the status-only comment."""
    comment_columns = {
        "comments": build_comment(settings),
        "standing": build_status_comment(settings),
    }
    return route_records(
        build_extract(sources, settings, member_filter).withColumns(comment_columns)
    )


def vendor_records(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert every extract row to the print vendor's 22-field schema.

    Fields are trimmed and never null. The second and third address lines are concatenated, the language is
    normalized to SPANISH or ENGLISH, and the record type is mapped to its letter template.
    """
    extract = build_extract(Sources(spark, source), settings)
    return with_vendor_fields(extract).selectExpr(MEMBER_KEY, *VENDOR_FIELDS)


def row_routing(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each extract row's missing required fields and route it to 'mail', 'error' or 'withheld'.

    A row is withheld if its comment starts with 'Do not report'. Otherwise it is routed to 'error' if it
    is classified as fallout, has no material or has any ``missing_fields``.
    """
    routed = build_routed_records(Sources(spark, source), settings)
    return routed.selectExpr(*LETTER_KEY, "comments", "missing_fields", "route")
