import os
from pathlib import Path

import pytest

from tests import made_up
from tollhouse import Lakehouse
from tollhouse.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with daylight saving, to expose unintended timestamp conversions."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.memory": "2g",
    }
    session = start_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a sample extract of about 45,000 trips."""
    data_dir = os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder that holds sf0.01"
    )
    return str(Path(data_dir) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a small edge-case extract with nulls, duplicates, boundary values and malformed documents."""
    return made_up.write_extract(
        tmp_path_factory.mktemp("awkward"), made_up.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to an extract whose tables are all empty."""
    return made_up.write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    """An empty lakehouse at a path that requires URI escaping."""
    return Lakehouse(spark, str(tmp_path / "the lake"))
