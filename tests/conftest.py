"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB connection."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from skyframe.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in ("flight_list", "flight_extract", "flight_feed"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def rows_of(values) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, con, sql: str) -> None:
    """Same column names and the same multiset of rows (doubles to 6 decimals)."""
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = rows_of(result.fetchall())
    assert df.columns == names
    assert rows_of(df.collect()) == expected


def rows_counted(df, node_name: str, metric: str) -> int:
    """Run `df` and sum a metric over its plan's nodes whose name contains `node_name`."""
    df.collect()

    def total(node) -> int:
        name = node.nodeName()
        if name.startswith("AdaptiveSparkPlan"):
            return total(node.executedPlan())
        if name.endswith("QueryStage"):
            return total(node.plan())
        own = node.metrics().apply(metric).value() if node_name in name and node.metrics().contains(metric) else 0
        return own + sum(total(node.children().apply(i)) for i in range(node.children().size()))

    return total(df._jdf.queryExecution().executedPlan())
