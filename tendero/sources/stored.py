"""The stored (target) tables: one Parquet folder per table under a root.

Every write to a stored table is a named batch (``lote``), kept as its own
partition folder ``lote=<id>``. Writing a batch replaces that batch only
(dynamic partition overwrite), so a retried or resumed write of the same
batch never duplicates rows, and files become visible only when Spark's
write job commits, so an interrupted write leaves no partial table behind.
Readers see the union of all batches; a batch can be left out, which lets a
retried batch compare itself with everything stored before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.schema import SPECS, STORED, TableSpec

BATCH = "lote"


def write_batch(rows: DataFrame, path: str, batch: str, **sums: Column) -> dict[str, int]:
    """Replace batch ``batch`` of the partitioned folder at ``path``.

    Returns the rows written as ``filas`` and any further aggregates asked
    for, all taken while writing, so that nothing is read back to be counted.
    """
    counted = Observation()
    wanted = {"filas": F.count(F.lit(1)), **sums}
    (rows.observe(counted, *[value.alias(name) for name, value in wanted.items()])
     .withColumn(BATCH, F.lit(batch)).write.partitionBy(BATCH).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))
    found = counted.get
    return {name: int(found.get(name) or 0) for name in wanted}


def ensure_batches(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create the partitioned folder at ``path``, empty, unless it exists."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.StringType(), True)])
    spark.createDataFrame([], full).write.partitionBy(BATCH).mode("ignore").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 exclude: str | None = None, prefix: str | None = None,
                 only: str | None = None) -> DataFrame:
    """Rows of every batch at ``path``, leaving out batch ``exclude``, keeping
    only batches whose name starts with ``prefix`` or batch ``only``."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.StringType(), True)])
    df = spark.read.schema(full).parquet(path)
    if exclude is not None:
        df = df.where(F.col(BATCH) != exclude)
    if prefix is not None:
        df = df.where(F.col(BATCH).startswith(prefix))
    if only is not None:
        df = df.where(F.col(BATCH) == only)
    return df.select(*[f.name for f in schema.fields])


class StoredTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def ensure(self, specs: tuple[TableSpec, ...] = STORED) -> None:
        """Create every table that does not exist yet, empty and typed."""
        for spec in specs:
            ensure_batches(self.spark, self.path(spec.name), spec.schema)

    def read(self, name: str, exclude_batch: str | None = None,
             batch_prefix: str | None = None) -> DataFrame:
        return read_batches(self.spark, self.path(name), SPECS[name].schema, exclude_batch,
                            batch_prefix)

    def append(self, name: str, rows: DataFrame, batch: str) -> int:
        """Write ``rows`` as batch ``batch`` of table ``name``; how many they were."""
        self.ensure((SPECS[name],))
        return write_batch(rows.select(*SPECS[name].columns), self.path(name), batch)["filas"]

    def batch_sizes(self, name: str) -> DataFrame:
        """(lote, n): rows that each batch added to table ``name``."""
        schema = T.StructType([T.StructField(BATCH, T.StringType(), True)])
        return (self.spark.read.schema(schema).parquet(self.path(name))
                .groupBy(BATCH).agg(F.count(F.lit(1)).alias("n")))

    def register(self, database: str | None = None) -> None:
        """Publish each stored table as a temporary view for SQL clients."""
        for spec in STORED:
            view = f"{database}_{spec.name}" if database else spec.name
            self.read(spec.name).createOrReplaceTempView(view)
