"""Row-by-row builders for small source tables. Tests override only the values they depend on."""

import uuid
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from noticemill.plans.vendor import VENDOR_FIELDS
from noticemill.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
ROW_ID_COLUMNS = {
    "members": "enrollment_id",
    "enrollment_spans": "span_id",
    "enrollment_txns": "txn_id",
    "addresses": "address_id",
    "correction_lines": "line_id",
}

DEFAULT_PLAN_SEGMENT = {"contract_id": "X1000", "pbp": "001", "segment_id": "001"}
DEFAULT_VALUES = {
    "members": {
        "plan_id": "X1000",
        "pbp": "001",
        "segment_id": "001",
        "src_data_key": "210",
        "current_eff_date": "2025-01-01 00:00:00.000",
        "term_date": "2199-12-31 00:00:00.000",
        "status_code": "1",
    },
    "member_info": {
        "src_data_key": "210",
        "first_name": "Ada",
        "last_name": "Quill",
        "scc1": "01001",
    },
    "enrollment_spans": {
        "plan_id": "X1000",
        "start_date": date(2025, 1, 1),
        "end_date": date(2025, 12, 31),
    },
    "enrollment_txns": {
        "plan_id": "X1000",
        "pbp_id": "001",
        "trans_code": "61",
        "trans_status": 5,
    },
    "addresses": {
        "src_data_key": "210",
        "address1": "1 Elm St",
        "city": "Alphaville",
        "state_code": "AA",
        "zip": "01234",
        "start_date": date(2020, 1, 1),
    },
    "sent_letters": {
        **DEFAULT_PLAN_SEGMENT,
        "file_name": "first.csv",
        "file_date": date(2025, 9, 2),
    },
    "inbox_lines": {"received_at": datetime(2025, 9, 10)},
    "correction_lines": {
        "file_name": "corrected.csv",
        "line_no": 2,
        "received_at": datetime(2025, 9, 10),
    },
    "inclusion": {
        **DEFAULT_PLAN_SEGMENT,
        "state_code": "AA",
        "county_name": "Alder",
        "scc_code": "01001",
    },
    "materials": {
        **DEFAULT_PLAN_SEGMENT,
        "year_num": "2025",
        "record_type": "MAPD",
        "state_name": "Alphastate",
        "material_id": "LETTER_A",
        "replacement_id": "INSERT_A",
    },
}
# The vendor record for a member with all default values.
DEFAULT_VENDOR_RECORD = {
    **dict.fromkeys(VENDOR_FIELDS, ""),
    **{
        "first_name": "Ada",
        "last_name": "Quill",
        "addr1": "1 Elm St",
        "city": "Alphaville",
        "state_code": "AA",
    },
    **{
        "zip": "01234",
        **DEFAULT_PLAN_SEGMENT,
        "plan_name": "Harbor HMO",
        "scc_code": "01001",
        "language_name": "ENGLISH",
    },
    **{
        "county_name": "Alder",
        "physical_state": "AA",
        "plan_state": "Alphastate",
        "record_type": "SAR_MAPD",
    },
    **{"material_id": "LETTER_A", "replacement_id": "INSERT_A"},
}


def to_arrow_table(table, rows):
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[table].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def append_source_file(source, table, rows):
    """Simulate a feed delivery by adding one Parquet file to a table's directory."""
    table_dir = Path(source) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


class TablesBuilder:
    """Accumulate rows for all source tables and write them as Parquet."""

    def __init__(self):
        self.rows = {table: [] for table in TABLE_SCHEMAS}
        self._ids = count(1)

    def add(self, table, **overrides):
        row_id = (
            {ROW_ID_COLUMNS[table]: next(self._ids)} if table in ROW_ID_COLUMNS else {}
        )
        row = {
            **dict.fromkeys(TABLE_SCHEMAS[table]),
            **DEFAULT_VALUES.get(table, {}),
            **row_id,
            **overrides,
        }
        assert (
            row.keys() == TABLE_SCHEMAS[table].keys()
        ), f"{table} has no such column: {overrides}"
        self.rows[table].append(row)
        return row

    def write(self, directory, without=()):
        Path(directory).mkdir(parents=True, exist_ok=True)
        for table in self.rows.keys() - set(without):
            pq.write_table(
                to_arrow_table(table, self.rows[table]),
                Path(directory) / f"{table}.parquet",
            )
        return str(directory)


class CampaignBuilder(TablesBuilder):
    """Builder with prepopulated lookup tables: plan X1000-001-001 is withdrawn from county 01001 in state AA."""

    def __init__(self, directory):
        super().__init__()
        self._folder = directory
        for code, description in (
            ("1", "Enrolled"),
            ("2", "Pending"),
            ("3", "Not Enrolled"),
        ):
            self.add("member_status", status_code=code, status_description=description)
        self.add(
            "plan_catalog", plan_id="X1000", pbp_id="001", product_name="Harbor HMO"
        )
        self.add(
            "county_codes",
            scc_code="01001",
            county_name="Alder",
            state_code="AA",
            state_name="Alphastate",
        )
        self.add(
            "county_codes",
            scc_code="02001",
            county_name="Birch",
            state_code="BB",
            state_name="Betastate",
        )
        self.add("inclusion")
        self.add("materials")

    def member(self, key, *, info=(), home=(), mail=(), **enrollment):
        """Add a member who qualifies for a letter by default. Pass None for info, home or mail to omit that row."""
        self.add(
            "members", **{"mem_cod_num": key, "member_id": f"M{key}", **enrollment}
        )
        if info is not None:
            self.add("member_info", mem_cod_num=key, **dict(info))
        for address_use, address in (("1", home), ("2", mail)):
            if address is not None:
                self.add(
                    "addresses",
                    mem_cod_num=key,
                    address_use=address_use,
                    **dict(address),
                )

    def span(self, key, span_type, value, **overrides):
        return self.add(
            "enrollment_spans",
            mem_cod_num=key,
            span_type=span_type,
            span_value=value,
            **overrides,
        )

    def letter(self, key, **overrides):
        defaults = {
            "mem_cod_num": key,
            "member_id": f"M{key}",
            "record_id": f"M{key}_SAR_20250902",
        }
        return self.add("sent_letters", **{**defaults, **overrides})

    def correction(self, card_id, day=10, **overrides):
        """Add a manual correction (the default vendor record plus overrides) received on ``day`` of September."""
        line_text = "\t".join(
            {**DEFAULT_VENDOR_RECORD, "member_id": card_id, **overrides}.values()
        )
        return self.add(
            "correction_lines", line_text=line_text, received_at=datetime(2025, 9, day)
        )["line_id"]

    def file(self, feed, name, *lines, **overrides):
        """Add an inbox file containing a header and the given lines."""
        return [
            self.add(
                "inbox_lines",
                file_name=name,
                feed=feed,
                line_no=line_no,
                line_text=line_text,
                **overrides,
            )
            for line_no, line_text in enumerate(("header", *lines), start=1)
        ]

    def source(self, without=()):
        """Write the current tables and return the source directory."""
        return self.write(self._folder, without)
