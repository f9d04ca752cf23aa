"""Shared fixtures: one local Spark session, the test tables and a DuckDB
connection with the same tables registered as views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tendero.session import RECOMMENDED_CONF

TABLES = ("categorias", "productos", "usuarios", "llamadas", "pedidos", "detalle_pedido",
          "respuestas_api")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tendero-tests-")
    builder = (SparkSession.builder.master("local[*]").appName("tendero-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "6g")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints"))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def as_multiset(rows) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_rows, ordered_by: list[int] | None = None):
    """Compare a Spark result with DuckDB rows as multisets; when
    ``ordered_by`` names key positions, also check the order of those keys."""
    got = rows_of(spark_df)
    assert len(got) == len(duck_rows)
    assert as_multiset(got) == as_multiset([tuple(r) for r in duck_rows])
    if ordered_by is not None:
        def key(r):
            return tuple(r[i] for i in ordered_by)
        assert [key(r) for r in got] == [key(tuple(r)) for r in duck_rows]
