"""Joins with a key on very many rows are split over tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tendero.operators import components, insert_ignore
from tendero.session import stored

#: So small that a key of the test's size counts as skewed.
SMALL = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
         "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
         "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
         "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
         # tables of several partitions, small as they are
         "spark.sql.adaptive.coalescePartitions.enabled": "false",
         "spark.sql.files.openCostInBytes": "1", "spark.sql.files.maxPartitionBytes": "16k"}


@pytest.fixture
def plans(spark, monkeypatch):
    """Final plans of all tables that operators store on the way."""
    found = []

    def watched(frame, name):
        frame.collect()
        found.append(frame._jdf.queryExecution().executedPlan().toString())
        return stored(frame, name)

    for module in (components, insert_ignore):
        monkeypatch.setattr(module, "stored", watched)
    before = {key: spark.conf.get(key, None) for key in SMALL}
    for key, value in SMALL.items():
        spark.conf.set(key, value)
    yield found
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_placeholder_email(spark, plans):
    users = spark.range(30_000).repartition(8).select(
        "id", F.when(F.col("id") % 10 > 0, "").otherwise(F.md5(F.col("id").cast("string"))).alias("email"))
    inserted = insert_ignore.insert_ignore(users, ["id", "email"], F.struct("id"))
    assert inserted.count() == 3_001
    assert any("skew=true" in plan for plan in plans)


def test_hub_of_a_graph(spark, plans):
    links = spark.range(1, 30_000).repartition(8).select("id", F.lit(0).cast("long").alias("hub"))
    chain = spark.createDataFrame([(1, 40_000), (40_000, 40_001)], "id long, hub long")
    roots = components.smallest_reachable(links.union(chain))
    assert roots.where("root = 0").count() == 30_001
    assert any("skew=true" in plan for plan in plans)
