import os

import pyarrow.parquet as pq
import pytest

from shelfmark.session import get_session
from shelfmark.sources.tables import table_path
from tests import odd_rows
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "2g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The smallest sample dataset that is large enough to train a model."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """A small dataset with nulls, duplicates and edge-case texts."""
    return _write_tables(
        tmp_path_factory.mktemp("odd"),
        odd_rows.make_checkpoint_tables() | odd_rows.make_tables(),
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """A dataset with a model checkpoint and otherwise empty tables."""
    tables = odd_rows.make_checkpoint_tables() | {
        name: [] for name in odd_rows.make_tables()
    }
    return _write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session", params=["data_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def _sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def _write_tables(folder, tables):
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), table_path(folder, name))
    return str(folder)
