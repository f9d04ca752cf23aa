"""Streaming sources over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.schema import RAW_SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``folder``.

    Files named ``<name>.parquet`` or ``<name>-*.parquet``, and the files in
    folders of such names, are picked up as they appear, with the table's
    declared schema.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{.parquet,-*.parquet}}")
