"""Source table schemas."""


def _string_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "members": {
        "enrollment_id": "bigint",
        "mem_cod_num": "bigint",
        **_string_columns("member_id", "plan_id", "pbp", "segment_id", "src_data_key"),
        **_string_columns("current_eff_date", "term_date", "status_code"),
        "date_created": "timestamp_ntz",
    },
    "member_info": {
        "mem_cod_num": "bigint",
        **_string_columns("src_data_key", "first_name", "last_name", "language_code"),
        "accessibility_format": "int",
        **_string_columns("scc1", "scc2", "oec_county"),
    },
    "enrollment_spans": {
        "span_id": "bigint",
        "mem_cod_num": "bigint",
        **_string_columns("plan_id", "hic", "span_type", "span_value"),
        "start_date": "date",
        "end_date": "date",
        "date_created": "timestamp_ntz",
        "last_modified_date": "timestamp_ntz",
    },
    "enrollment_txns": {
        "txn_id": "bigint",
        "mem_cod_num": "bigint",
        **_string_columns("plan_id", "pbp_id", "segment_id"),
        "effective_date": "date",
        **_string_columns("trans_code", "reply_codes"),
        "trans_status": "int",
        "date_created": "timestamp_ntz",
    },
    "addresses": {
        "address_id": "bigint",
        "mem_cod_num": "bigint",
        **_string_columns(
            "src_data_key", "address_use", "address1", "address2", "address3"
        ),
        **_string_columns("city", "state_code", "zip", "zip_four"),
        "start_date": "date",
        "date_created": "timestamp_ntz",
    },
    "sent_letters": {
        "record_id": "string",
        "mem_cod_num": "bigint",
        **_string_columns("member_id", "contract_id", "pbp", "segment_id", "file_name"),
        "file_date": "date",
    },
    "inbox_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "feed": "string",
        "received_at": "timestamp_ntz",
        "line_text": "string",
    },
    "correction_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "received_at": "timestamp_ntz",
        "line_text": "string",
    },
    "member_status": _string_columns("status_code", "status_description"),
    "plan_catalog": _string_columns("plan_id", "pbp_id", "product_name"),
    "county_codes": _string_columns(
        "scc_code", "county_name", "state_code", "state_name"
    ),
    "inclusion": _string_columns(
        "contract_id", "pbp", "segment_id", "state_code", "county_name", "scc_code"
    ),
    "materials": _string_columns(
        "year_num",
        "record_type",
        "contract_id",
        "pbp",
        "segment_id",
        "state_name",
        "material_id",
        "replacement_id",
    ),
}


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[table].items()
    )
