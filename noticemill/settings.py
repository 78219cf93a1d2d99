"""Mailing campaign settings shared by all jobs."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import date
from pathlib import Path


@dataclass(frozen=True)
class Warehouse:
    """JDBC connection settings for the external warehouse.

    Attributes:
        url: JDBC URL, including any database-specific bulk export or load modes.
        user: Database username.
        password_variable: Name of the environment variable that holds the password.
        max_connections: Maximum number of concurrent connections per read or load.
        options: Additional options for Spark's JDBC source, passed through unchanged.
    """

    url: str
    user: str | None = None
    password_variable: str | None = None
    max_connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def jdbc_options(self) -> dict[str, str]:
        """Return the JDBC connection options, reading the password from the environment."""
        options = {"url": self.url, **self.options}
        if self.user:
            options["user"] = self.user
        if self.password_variable:
            if self.password_variable not in os.environ:
                raise ValueError(
                    f"the warehouse password variable {self.password_variable} is not set"
                )
            options["password"] = os.environ[self.password_variable]
        return options


@dataclass(frozen=True)
class Snapshot:
    """Settings for copying a warehouse query result into the catalog.

    Attributes:
        query: SQL query in the warehouse's dialect. It may end in a semicolon or a comment.
        table: Name of the target table.
        split_by: Numeric or date partition column for reading a large result in parallel.
    """

    query: str = "SELECT * FROM enrollment_txns;"
    table: str = "enrollment_txns"
    split_by: str | None = None


@dataclass(frozen=True)
class FirstStage:
    """Queries pushed down to the warehouse in the first stage of a two-stage extract.

    Attributes:
        member_base_query: Returns the ``member_base`` job's columns for the run date, plus ``status_code``
            if a whitelist is set. The ``:run_date`` placeholder is replaced with that date.
        state_pairs_query: Returns the distinct ``state_code`` and ``state_name`` pairs.
        split_by: Numeric partition column for reading the member base in parallel.
    """

    member_base_query: str = "SELECT * FROM member_base;"
    state_pairs_query: str = "SELECT DISTINCT state_code, state_name FROM county_codes;"
    split_by: str | None = "mem_cod_num"


@dataclass(frozen=True)
class Settings:
    """Dates, flags and locations for a run. The defaults describe the campaign for plan year 2026.

    Attributes:
        run_date: Logical date of the run. Jobs never read the system clock, so any date can be rerun.
        initial_run_date: Date of the campaign's first mailing.
        history_start: First reporting date of the monthly membership counts.
        source_system: Source system whose members are mailed.
        exclude_employer_groups: Exclude employer-group plans, whose package code starts with 8.
        status_whitelist: Keep only members with these status codes; None keeps all.
        exclude_future_disenrollments: Exclude members whose current enrollment has an end date.
        require_address_in_state: Exclude members whose physical address is not in their county's state.
        require_listed_state: Exclude members whose physical address is in a state that is not on the
            inclusion list for their plan segment and county.
        withhold_only_voided_ids: Withhold a not-enrolled member only if their card ID ends in XX.
        keep_open_ended: Treat an enrollment without a term date as active.
        own_source_addresses: Select addresses only from ``source_system`` rows, so that a newer
            row from another source cannot take precedence.
        strict_dates: Fail the run when an enrollment date cannot be parsed.
        file_prefix: Prefix for vendor file names.
        file_per_segment: Write one vendor file per plan segment instead of one per plan.
        field_separator: Field delimiter for vendor files.
        return_address: Return address for undeliverable letters.
        output_dir: Shared directory for tables, vendor files and stream state. If None, each call
            uses a new directory under ``spark.checkpoint.dir``.
        database: Catalog database for jobs that publish tables by name. If None, a new one is used.
        warehouse: Optional connection settings for the external warehouse.
        snapshot: Query whose result ``warehouse_snapshot`` copies.
        first_stage: First-stage queries for ``hybrid_extract`` and ``warehouse_extract_run``.
        extract_table: Catalog table that ``warehouse_extract_run`` publishes.
    """

    run_date: date = date(2025, 10, 1)
    initial_run_date: date = date(2025, 9, 2)
    history_start: date = date(2016, 1, 1)
    source_system: str = "210"

    exclude_employer_groups: bool = False
    status_whitelist: tuple[str, ...] | None = None
    exclude_future_disenrollments: bool = False
    require_address_in_state: bool = False
    require_listed_state: bool = False
    withhold_only_voided_ids: bool = False
    keep_open_ended: bool = False
    own_source_addresses: bool = False
    strict_dates: bool = False

    file_prefix: str = "2026SAR_Mailing_Fulfillment"
    file_per_segment: bool = True
    field_separator: str = "\t"
    return_address: str = "PO BOX 77, Tarnavale, QA 01003"

    output_dir: str | None = None
    database: str | None = None
    warehouse: Warehouse | None = None
    snapshot: Snapshot = Snapshot()
    first_stage: FirstStage = FirstStage()
    extract_table: str = "classified_extract"

    def __post_init__(self) -> None:
        # Require exact types: the string 'false' is truthy, and a datetime would shift date comparisons.
        for setting in fields(self):
            value = getattr(self, setting.name)
            expected_type = type(setting.default)
            if setting.default is not None and type(value) is not expected_type:
                raise ValueError(
                    f"{setting.name} must be of type {expected_type.__name__}, not {value!r}"
                )
        codes = self.status_whitelist
        if isinstance(codes, str) or not all(
            isinstance(code, str) for code in codes or ()
        ):
            raise ValueError(f"status_whitelist must be a list of texts, not {codes!r}")

    @classmethod
    def from_toml(cls, path: str | Path, **fallbacks: object) -> Settings:
        """Load settings from a TOML file keyed by attribute name. ``fallbacks`` override the class defaults."""
        values = {**fallbacks, **tomllib.loads(Path(path).read_text(encoding="utf-8"))}
        try:
            for name, section_cls in (
                ("warehouse", Warehouse),
                ("snapshot", Snapshot),
                ("first_stage", FirstStage),
            ):
                if name in values:
                    values[name] = section_cls(**values[name])
            if isinstance(values.get("status_whitelist"), list):
                values["status_whitelist"] = tuple(values["status_whitelist"])
            return cls(**values)
        except TypeError as error:
            raise ValueError(f"{path} does not fit the settings: {error}") from error


DEFAULTS = Settings()
