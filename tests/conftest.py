"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def odd_without_ties(data_root, scratch) -> str:
    """The odd tables, with one of the rows that tie for being an alert's or a verdict's latest (and its exact copies).

    Jobs may take any of such rows, so their results can be compared only where there is a single choice.
    """
    source, target = os.path.join(data_root, "odd"), os.path.join(scratch, "odd-without-ties")
    os.makedirs(target)
    times = {"alerts_raw.parquet": "ingest_ts", "alert_verdicts.parquet": "enriched_at"}
    for name in os.listdir(source):
        if name in times:
            duckdb.sql(
                f"""COPY (SELECT * FROM read_parquet('{source}/{name}') r QUALIFY dense_rank() OVER (
                      PARTITION BY alert_id, {times[name]} ORDER BY CAST(r AS VARCHAR)) = 1) TO '{target}/{name}'"""
            )
        elif name.endswith(".parquet"):
            os.symlink(f"{source}/{name}", f"{target}/{name}")
    return target


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tidewater-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
