import os
from pathlib import Path

import pytest

from noticemill.session import build_session
from noticemill.settings import Settings
from tests.builder import CampaignBuilder
from tests.hostile import generate_adversarial_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # On tiny tables, JIT optimisation and large memory pages cost more time than they save.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    """Path to a realistic dataset of 2,500 members."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory):
    """Path to a small adversarial dataset with nulls, ties, duplicates and edge-case strings."""
    return generate_adversarial_tables(seed=1).write(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def campaign(tmp_path):
    """Campaign builder with one plan segment and county on the inclusion list, and no members."""
    return CampaignBuilder(tmp_path / "source")


@pytest.fixture
def settings(tmp_path):
    """Default settings with a per-test temporary output directory."""
    return Settings(output_dir=str(tmp_path / "out"))
