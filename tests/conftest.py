import os

import pytest

from spendtrail.session import build_session, session_settings
from spendtrail.sources.shop import order_lines
from spendtrail.workspace import make_unique_name
from tests.odd_shop import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def shop_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd_shop"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_shop"), {})


@pytest.fixture
def odd_lines(spark, odd_dir):
    return order_lines(spark, odd_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job output")


@pytest.fixture
def table():
    return make_unique_name("test_table")


@pytest.fixture
def as_at_scale(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
