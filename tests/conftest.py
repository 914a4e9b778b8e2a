"""Fixtures for the shared Spark session and the standard test tables.

``TEST_DATA_DIR`` points to the supplied datasets, one per scale factor. Query tests run on small tables
built by :mod:`tests.odd_tables`; set ``TEST_TABLES`` to a scale factor such as ``sf0.01`` to use that instead.
"""

import os
from pathlib import Path

import pytest

from kernelframe.session import build_session
from tests import odd_tables
from tests.brute_force import LocalTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Keep Arrow batches small so that every task processes several.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    session = build_session("kernelframe-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def supplied():
    """Return a function that opens the supplied dataset for a scale factor."""

    def open_dataset(scale_factor):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
                pytrace=False,
            )
        return LocalTables(str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor))

    return open_dataset


@pytest.fixture(scope="session")
def tables(tmp_path_factory, supplied):
    if "TEST_TABLES" in os.environ:
        return supplied(os.environ["TEST_TABLES"])
    return LocalTables(odd_tables.write(tmp_path_factory.mktemp("tables")))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return LocalTables(odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True))
