"""Tests for the CLI and the settings file."""

import inspect
from datetime import date
from pathlib import Path

import pytest

from noticemill.cli import main
from noticemill.registry import JOBS
from noticemill.settings import Settings, Warehouse

ROOT = Path(__file__).parents[1]


def test_every_job_is_listed_and_documented(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    for name, job in JOBS.items():
        assert inspect.getdoc(job).splitlines()[0] in listing
        assert f"`{name}`" in readme


def test_describe_prints_job_options(capsys):
    assert main(["describe", "receive_files"]) == 0
    assert "--option inbox_dir=...  required" in capsys.readouterr().out


def test_loads_example_settings():
    settings = Settings.from_toml(
        ROOT / "campaign.example.toml", run_date=date(2030, 1, 1)
    )
    assert settings.run_date == date(2030, 1, 1)
    assert (settings.warehouse.max_connections, settings.snapshot.split_by) == (
        16,
        "txn_id",
    )


@pytest.mark.parametrize(
    "text",
    [
        "run_dat = 2025-01-01",
        "run_date = '2025-01-01'",
        "source_system = 210",
        "status_whitelist = '12'",
        "strict_dates = 'false'",
        "[warehouse]\nuser = 'nobody'",
    ],
)
def test_rejects_invalid_settings(tmp_path, text):
    (tmp_path / "campaign.toml").write_text(text)
    with pytest.raises(ValueError):
        Settings.from_toml(tmp_path / "campaign.toml")


def test_password_is_read_from_environment_and_omitted_from_repr(monkeypatch):
    warehouse = Warehouse("jdbc:example", "clerk", "MADE_UP_PASSWORD")
    with pytest.raises(ValueError, match="is not set"):
        warehouse.jdbc_options()
    # Dummy password for this test.
    monkeypatch.setenv("MADE_UP_PASSWORD", "not-a-secret")
    assert warehouse.jdbc_options() == {
        "url": "jdbc:example",
        "user": "clerk",
        "password": "not-a-secret",
    }
    assert "not-a-secret" not in repr(Settings(warehouse=warehouse))
