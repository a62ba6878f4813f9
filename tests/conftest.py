import os
import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from deskpulse.operators.slicing import SLICE_ROWS_SETTING
from deskpulse.session import build_session
from tests.awkward_fleet import generate_edge_case_tables
from tests.tables import append_input_file, make_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a Spark session at UTC+05:30 so the half-hour offset exposes any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that sets Spark config values, and unset them after the test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(params=[1_000_000, 7], ids=["whole", "sliced"])
def sliced(request, setting) -> bool:
    """Run a test twice: without slicing, and with each key's rows split into small slices."""
    setting(SLICE_ROWS_SETTING, request.param)
    return request.param == 7


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame with an input table's schema."""
    return lambda table_name, rows: spark.createDataFrame(make_table(table_name, rows))


@pytest.fixture
def tables(tmp_path) -> Callable[..., str]:
    """Return a function that writes input tables and returns their directory."""
    return lambda **rows_by_table: write_tables(tmp_path / "input", **rows_by_table)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample fleets sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward) -> str:
    """Write the edge-case tables in random row order, with duplicates spread across files."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward.items():
        records = make_table(table_name, rows).to_pylist()
        random.Random(0).shuffle(records)
        for file_index in range(3):
            append_input_file(data_dir, table_name, records[file_index::3])
    return str(data_dir)
