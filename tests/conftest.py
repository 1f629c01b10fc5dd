"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import re
import sys
import tempfile

import pyarrow.parquet as pq
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from clickflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "clickflow-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickflow-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def table_dir(request, data_root) -> str:
    return os.path.join(data_root, request.param)


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="clickflow-test-")


def load_rows(base_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base_dir, f"{name}.parquet")).to_pylist()


def shuffle_keys(df) -> list[str]:
    """The keys of every shuffle in a query's plan; one that is used again counts once."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set("spark.sql.adaptive.enabled", "true")
    lines = [line for line in plan.splitlines() if "ReusedExchange" not in line]
    return [re.sub(r"#\d+L?", "", keys) for line in lines for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", line)]
