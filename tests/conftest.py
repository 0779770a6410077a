"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from haulometer.operators import joins
from haulometer.session import build_session
from tests.rough_data import write_dirty_tables
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        metavar="FOLDER",
        help="compare with SQL on this folder under TEST_DATA_DIR, such as sf0.1, instead of on the damaged sample",
    )


def pytest_generate_tests(metafunc):
    if "compared_dir" in metafunc.fixturenames:
        folders = metafunc.config.getoption("--tables", None) or ["rough"]
        metafunc.parametrize("compared_dir", folders, indirect=True)


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory) -> str:
    """Return a folder of sample tables with injected nulls, ties, duplicates and skewed keys."""
    folder = str(tmp_path_factory.mktemp("rough"))
    write_dirty_tables(sample_dir, folder, seed=1)
    return folder


@pytest.fixture
def compared_dir(request, data_root) -> str:
    return (
        request.getfixturevalue("rough_dir")
        if request.param == "rough"
        else str(data_root / request.param)
    )


@pytest.fixture
def nothing_is_small(monkeypatch) -> None:
    """Make every broadcast size check fail to simulate very large tables."""
    monkeypatch.setattr(joins, "UNCOUNTED_BYTES", -1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written as a table during the test."""
    written_dfs = []
    for method_name in ("parquet", "saveAsTable"):

        def record_write(
            writer, *args, original=getattr(DataFrameWriter, method_name), **kwargs
        ):
            written_dfs.append(writer._df)
            original(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, method_name, record_write)
    return written_dfs


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes the given rows to a data folder, leaving all other tables empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )
