"""Read the shop's raw tables with their declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.schema import RAW_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    Only the columns a plan uses are read and filters reach the scan, because
    the schema is fixed up front and Catalyst prunes the rest.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]
