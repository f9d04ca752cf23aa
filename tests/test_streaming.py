"""Streaming jobs end equal to their batch queries, across restarts,
batch boundaries and arrival order."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import as_multiset, rows_of
from tendero.operators import transcripts
from tendero.streaming import landed_orders, mine_calls, monthly_orders
from tendero.streaming.sources import table_stream


def _same(a, b):
    assert as_multiset(rows_of(a.select(*b.columns))) == as_multiset(rows_of(b))


def _write_parts(df, folder, name, parts, order_col=None, seed=5):
    """Split a table into ``parts`` files in arrival order (or shuffled)."""
    keyed = df.withColumn("__p", F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(parts)))
    if order_col is not None:
        keyed = keyed.withColumn("__p", F.ntile(parts).over(Window.orderBy(*order_col)) - 1)
    scratch = tempfile.mkdtemp(prefix="parts-")
    for i in range(parts):
        keyed.where(F.col("__p") == i).drop("__p").coalesce(1).write.parquet(f"{scratch}/{i}")
        part = [f for f in os.listdir(f"{scratch}/{i}") if f.endswith(".parquet")][0]
        shutil.copy(f"{scratch}/{i}/{part}", f"{folder}/{name}-{i}.parquet")


@pytest.mark.parametrize("restart", [False, True])
def test_stream_mine_calls(spark, sf001, restart):
    calls = spark.read.parquet(f"{sf001}/llamadas.parquet")
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    staged = tempfile.mkdtemp(prefix="stage-")
    _write_parts(calls, staged, "llamadas", 4)
    files = sorted(os.listdir(staged))
    for i, f in enumerate(files):
        shutil.copy(f"{staged}/{f}", f"{src}/{f}")
        if restart or i == len(files) - 1:
            mine_calls.first_call_mining_stream(
                table_stream(spark, src, "llamadas", 1), f"{out}/log", f"{out}/progress"
            ).awaitTermination()
    got = mine_calls.current_first_call_fields(spark, f"{out}/log")
    first = transcripts.first_call_per_user(calls)
    want = transcripts.mine_calls(first.select("llamada_id", "usuario_id", "transcripcion"))
    _same(got, want)


def test_stream_mine_calls_from_table_folder(spark, sf001):
    """A table that Spark wrote is a folder of part files; later folders and files add to it."""
    calls = spark.read.parquet(f"{sf001}/llamadas.parquet")
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    late = F.col("llamada_id") % 3 == 0
    for name, part in (("llamadas", ~late), ("llamadas-2", late)):
        calls.where(part).repartition(3).write.parquet(f"{src}/{name}.parquet")
        mine_calls.first_call_mining_stream(
            table_stream(spark, src, "llamadas"), f"{out}/log", f"{out}/progress").awaitTermination()
    first = transcripts.first_call_per_user(calls)
    _same(mine_calls.current_first_call_fields(spark, f"{out}/log"),
          transcripts.mine_calls(first.select("llamada_id", "usuario_id", "transcripcion")))


def test_stream_mine_calls_without_rows(spark, sf001):
    calls = spark.read.parquet(f"{sf001}/llamadas.parquet").limit(0)
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    calls.write.parquet(f"{src}/llamadas.parquet")
    mine_calls.first_call_mining_stream(
        table_stream(spark, src, "llamadas"), f"{out}/log", f"{out}/progress").awaitTermination()
    assert mine_calls.current_first_call_fields(spark, f"{out}/log").isEmpty()
