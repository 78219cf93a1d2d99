"""Generate random adversarial tables that satisfy only the constraints the sources guarantee.

Values have low cardinality, so ties, overlaps and id collisions are common. One hot member key accounts
for a third of the history rows. All text is synthetic and deliberately corrupted.
"""

import random
from datetime import date, datetime

from tests.builder import DEFAULT_VENDOR_RECORD, TablesBuilder

HOT_MEMBER_KEY = 7
EDGE_CASE_STRINGS = (
    *(
        None,
        "",
        "  ",
        " padded ",
        "tab\there",
        'say "hi"',
        '"',
        '""',
        "back\\slash",
        "end\\",
        "a,b",
        "#hash",
    ),
    *("two\nlines", "two\r\nlines", "lone\rreturn", "\n", "Zoë 𝒜", " ", "NULL", "007"),
)
SAMPLE_DATES = (
    None,
    date(2015, 12, 31),
    date(2024, 2, 29),
    *(date(2025, 3, day) for day in (1, 2, 3)),
    date(2025, 10, 1),
)
INVALID_DATE_STRINGS = (
    None,
    "",
    " ",
    "2026-02-30",
    "2026-1-5",
    " 2026-01-05",
    "01/05/2026",
    "２０２６-01-05",
    "0000-01-01",
)
STORED_TIMESTAMPS = (
    None,
    datetime(2025, 1, 1),
    datetime(2025, 9, 1, 23, 59),
    datetime(2025, 9, 2),
    datetime(2025, 9, 20, 8),
)
CONTRACTS = ("X1000", "x2")
PACKAGES = ("001", "801")
SEGMENTS = ("000", "001", "002")
COUNTIES = ("01001", "02001", "03001")
UPLOAD_CELLS = (
    "",
    " ",
    "7",
    "\t01 ",
    '"a,b"',
    '"say ""hi"""',
    '"open',
    'mid"quote',
    '"a"b',
    "back\\",
    "٣",
)


class _RandomValueGenerator(random.Random):
    def mostly(self, common_values, rare_values, common_probability=0.85):
        return self.choice(
            common_values if self.random() < common_probability else rare_values
        )

    def code(self, valid_codes):
        """Return a random code, occasionally null or malformed."""
        code = self.choice(valid_codes)
        return self.mostly(
            [code], [None, "", " ", f" {code} ", code.lstrip("0"), code.lower()]
        )

    def text(self, default):
        return self.mostly([default], EDGE_CASE_STRINGS, 0.8)


def generate_adversarial_tables(seed, num_members=240):
    rng = _RandomValueGenerator(seed)
    builder = TablesBuilder()
    keys = range(-5, num_members - 5)
    _add_lookups(rng, builder)
    for key in keys:
        for source_key in ("210", "340"):
            if rng.random() < 0.93:
                _add_demographics(rng, builder, key, source_key)
    for _ in range(num_members * 4):
        _add_enrollment(
            rng, builder, rng.mostly(keys, [HOT_MEMBER_KEY], 0.67), num_members
        )
    for _ in range(num_members * 12):
        _add_history(
            rng, builder, rng.mostly(keys, [HOT_MEMBER_KEY], 0.67), num_members
        )
    _add_letters_and_files(rng, builder, keys)
    for table in sorted(
        builder.rows.keys() - {"member_status", "plan_catalog", "county_codes"}
    ):
        rows = builder.rows[table]
        rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    _add_corrections(rng, builder, keys)
    return builder


def _add_lookups(rng, builder):
    for code, description in (
        ("1", "Enrolled"),
        ("2", "Pending"),
        ("3", "Not Enrolled"),
        ("4", None),
    ):
        builder.add("member_status", status_code=code, status_description=description)
    counties = (
        ("01001", "AA", "Alpha"),
        ("02001", "BB", "Béta"),
        ("09001", "A0", "ALPHA"),
        ("", None, None),
    )
    for code, state, name in counties:
        builder.add(
            "county_codes",
            scc_code=code,
            county_name=rng.text("Alder"),
            state_code=state,
            state_name=name,
        )
    for contract in CONTRACTS:
        for package in PACKAGES:
            builder.add(
                "plan_catalog",
                plan_id=contract,
                pbp_id=package,
                product_name=f'Plan "{package}", HMO',
            )
    for _ in range(70):
        plan = {
            "contract_id": rng.code(CONTRACTS),
            "pbp": rng.code(PACKAGES),
            "segment_id": rng.code(SEGMENTS),
        }
        builder.add(
            "inclusion",
            **plan,
            state_code=rng.code(["AA", "BB"]),
            scc_code=rng.code(COUNTIES),
        )
        if rng.random() < 0.7:
            builder.add(
                "materials",
                **plan,
                record_type=rng.code(["MAPD", "MA-Only  ", "DSNP"]),
                state_name=rng.mostly(
                    ["Alpha", "alpha ", "BÉTA"], [None, "", "Gamma"], 0.9
                ),
                material_id=rng.mostly(["L1", "L2"], [None, "L3 "], 0.95),
                replacement_id=rng.mostly(["R1", "R2"], [None, "R\t3"], 0.95),
            )


def _add_demographics(rng, builder, key, source_key):
    builder.add(
        "member_info",
        mem_cod_num=key,
        src_data_key=source_key,
        first_name=rng.text("Ada"),
        last_name=rng.text("Quill"),
        language_code=rng.choice([None, "", "ENG", " spa ", "Spanish", "CHI"]),
        accessibility_format=rng.choice([None, 0, 1, 2, 3, 4, 9]),
        scc1=rng.code(COUNTIES),
    )


def _add_enrollment(rng, builder, key, num_members):
    start_dates = (
        "2024-01-01 00:00:00.000",
        "2025-01-01",
        "2025-01-01 00:00:00.000",
        "2025-10-01 00:00",
        "0001-01-01",
    )
    end_dates = (
        "2199-12-31 00:00:00.000",
        "2025-10-02T",
        "2025-10-01 23:59:59",
        "2025-09-15",
        "9999-12-31",
        "2199-12-31",
    )
    builder.add(
        "members",
        mem_cod_num=key,
        member_id=rng.mostly(
            [f"M{key}"],
            [
                None,
                "",
                f" M{rng.randrange(num_members)}",
                f"M{key}XX",
                f"m-{key}",
                "M0",
            ],
        ),
        plan_id=rng.mostly(CONTRACTS, [None, "X1000 "], 0.95),
        pbp=rng.mostly(PACKAGES, [None, "1"], 0.95),
        segment_id=rng.code(SEGMENTS),
        src_data_key=rng.mostly(["210"], ["340", "210 "]),
        current_eff_date=rng.mostly(start_dates, INVALID_DATE_STRINGS, 0.9),
        term_date=rng.mostly(end_dates, INVALID_DATE_STRINGS),
        status_code=rng.mostly(["1", "1", "2", "3", "4"], [None, "9"], 0.95),
        date_created=rng.choice(STORED_TIMESTAMPS),
    )


def _add_history(rng, builder, key, num_members):
    common_fields = {"mem_cod_num": key, "date_created": rng.choice(STORED_TIMESTAMPS)}
    plan_id = rng.mostly(CONTRACTS, [None, ""], 0.95)
    span_values = {
        "PBP": PACKAGES,
        "SEGC": (*SEGMENTS, " "),
        "SEGD": (*SEGMENTS, " "),
        "SCC": COUNTIES,
        "pbp": PACKAGES,
    }
    span_type = rng.choice(["PBP", *span_values])
    builder.add(
        "enrollment_spans",
        **common_fields,
        plan_id=plan_id,
        hic=rng.mostly(
            [f"H{key}"],
            [
                None,
                " ",
                f"H{rng.randrange(num_members)} ",
                f"M{rng.randrange(num_members)}",
            ],
            0.95,
        ),
        span_type=span_type,
        span_value=rng.code(span_values[span_type]),
        start_date=rng.choice(SAMPLE_DATES),
        end_date=rng.choice([*SAMPLE_DATES, date(2199, 12, 31), date(9999, 12, 31)]),
    )
    builder.add(
        "enrollment_txns",
        **common_fields,
        plan_id=plan_id,
        pbp_id=rng.code(PACKAGES),
        segment_id=rng.code(SEGMENTS),
        effective_date=rng.choice(SAMPLE_DATES),
        trans_code=rng.choice(["61", "61", "80", "51", None]),
        reply_codes=rng.choice(["287", "011,287", None]),
        trans_status=rng.mostly([5], [4, None]),
    )
    builder.add(
        "addresses",
        **common_fields,
        src_data_key=rng.mostly(["210"], ["340"], 0.9),
        address_use=rng.mostly(["1", "2"], ["3", None, "1 "]),
        address1=rng.text(rng.choice(["1 Elm St", " 1 ELM ST", "2 Oak St"])),
        address2=rng.choice(EDGE_CASE_STRINGS),
        address3=rng.choice(EDGE_CASE_STRINGS),
        city=rng.text("Alphaville"),
        state_code=rng.code(["AA", "AA", "BB"]),
        zip=rng.code(["01234", "56789"]),
        zip_four=rng.choice([None, None, "", " ", "0001"]),
        start_date=rng.choice(SAMPLE_DATES),
    )


def _add_letters_and_files(rng, builder, keys):
    for _ in range(len(keys) * 2):
        key = rng.mostly(keys, [HOT_MEMBER_KEY], 0.67)
        file_date = rng.choice([date(2025, 9, 2), date(2025, 9, 20)])
        card_id = rng.mostly([f"M{key}"], ["", " ", "M0", "m0", 'a"b,c'])
        builder.add(
            "sent_letters",
            mem_cod_num=key,
            member_id=card_id,
            record_id=rng.mostly(
                [f"{card_id}_SAR_{file_date:%Y%m%d}"], ["", "shared"], 0.95
            ),
            contract_id=rng.choice(CONTRACTS),
            pbp=rng.choice(PACKAGES),
            segment_id=rng.mostly(SEGMENTS, ["", "1"]),
            file_name=rng.choice(["a.csv", "b.csv"]),
            file_date=file_date,
        )

    def generate_response_line():
        record_id = rng.choice(builder.rows["sent_letters"])["record_id"]
        invalid_dates = ["", "2025-9-8", "2025-09-31", "2025-09-08 x"]
        mail_date = rng.mostly(
            ["2025-09-08", " 2025-08-30 ", "2025-09-25"], invalid_dates, 0.7
        )
        cells = [
            rng.mostly([record_id], [record_id.lower(), f" {record_id} ", "", "stray"]),
            mail_date,
            "extra",
        ]
        return "\t".join(cells[: rng.mostly([2], [0, 1, 3])])

    def generate_upload_line(*column_values):
        cells = [rng.mostly(values, UPLOAD_CELLS, 0.92) for values in column_values] + [
            "extra"
        ]
        return ",".join(
            cells[: rng.mostly([len(column_values)], range(len(cells) + 1))]
        )

    plan_values = (CONTRACTS, ("1", "801", "002"), ("", "1", "002"))
    line_generators = {
        "maildates": generate_response_line,
        "inclusion": lambda: generate_upload_line(
            *plan_values, ["AA"], ["Alder"], ["1001", "02001", "3001"]
        ),
        "materials": lambda: generate_upload_line(
            ["2026", ""],
            ["MAPD"],
            *plan_values,
            ["Alpha", "béta", "Aa"],
            ["L1", "L9"],
            ["R1", ""],
        ),
        "Materials": generate_response_line,
    }
    for feed, generate_line in line_generators.items():
        for file_index, num_lines in enumerate((1, 60, 90, 90)):
            received_at = datetime(2025, 9, rng.choice([10, 28]), 23, 59)
            file_metadata = {
                "file_name": f"{feed}_{file_index}.txt",
                "feed": feed,
                "received_at": received_at,
            }
            for line_no in range(1, num_lines + 1):
                builder.add(
                    "inbox_lines",
                    **file_metadata,
                    line_no=line_no,
                    line_text=generate_line(),
                )


def _add_corrections(rng, builder, keys):
    for _ in range(len(keys) * 8):
        record = DEFAULT_VENDOR_RECORD | {
            "member_id": rng.mostly(
                [f"M{rng.mostly(keys, [HOT_MEMBER_KEY], 0.67)}"], ["", "M0", "NEW"]
            ),
            "first_name": rng.mostly(["Ada", "ADA"], ["", "Bo"]),
            "pbp": rng.choice(["1", *PACKAGES]),
            "segment_id": rng.choice(["", *SEGMENTS]),
            "scc_code": rng.choice(["1001", *COUNTIES]),
            "material_id": rng.mostly(["L1"], ["L2", "L9"]),
            "replacement_id": rng.choice(["R1", "R2"]),
        }
        cells = [
            rng.mostly([cell], UPLOAD_CELLS + ('"tab\there"', "two\nlines"), 0.99)
            for cell in record.values()
        ]
        cells = [*cells, "done", "", "extra"][
            : rng.mostly([22, 23, 24], [0, 21, 25], 0.95)
        ]
        line_metadata = {
            "line_no": rng.mostly([2, 3], [1], 0.95),
            "received_at": rng.choice(STORED_TIMESTAMPS[1:]),
        }
        builder.add("correction_lines", **line_metadata, line_text="\t".join(cells))
    builder.rows["correction_lines"] += rng.choices(
        builder.rows["correction_lines"], k=len(keys)
    )
