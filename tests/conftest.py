"""Fixtures shared by all tests."""

import pytest

from stakelens.session import build_session
from stakelens.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse in a temporary directory."""
    return Warehouse.at(spark, tmp_path / "warehouse")
