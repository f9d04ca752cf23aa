"""First-call mining kept current as recorded calls stream in.

Each arriving call is mined as it streams in (a stateless projection), and
a streaming aggregate keeps, per user, the mined fields of the first call
seen so far (lowest call_pos, then lowest llamada_id). State therefore holds
seven short fields per user, never a transcript. In update mode each
micro-batch emits only users whose first call changed; they are written as
batch ``flujo-<id>`` of a log, and the current answer per user is the first
call over the log. The result does not depend on arrival order or batch boundaries, a
call arriving after others of its user still wins when it comes first, and a
restarted batch replaces its own earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tendero.functions.mining import MINED_COLUMNS, fields_from_hits, line_hits
from tendero.schema import RAW_SCHEMAS
from tendero.sources.stored import ensure_batches, read_batches, write_batch

LOG_COLUMNS = ("usuario_id", "call_pos", "llamada_id", *MINED_COLUMNS)


def mined_calls(calls: DataFrame) -> DataFrame:
    """Each call's place and mined fields: the columns of the log."""
    hits = calls.select("usuario_id", "call_pos", "llamada_id",
                        line_hits(F.col("transcripcion")).alias("__hits"))
    fields = fields_from_hits(F.col("__hits"))
    return hits.select("usuario_id", "call_pos", "llamada_id",
                       *[fields[c].alias(c) for c in MINED_COLUMNS])


def log_schema(spark: SparkSession) -> StructType:
    return mined_calls(spark.createDataFrame([], RAW_SCHEMAS["llamadas"])).select(*LOG_COLUMNS).schema


def first_call_mining_stream(calls: DataFrame, log_dir: str, progress_dir: str,
                             trigger: dict | None = None) -> StreamingQuery:
    ensure_batches(calls.sparkSession, log_dir, log_schema(calls.sparkSession))
    firsts = (mined_calls(calls).groupBy("usuario_id")
              .agg(F.min(F.struct("call_pos", "llamada_id", *MINED_COLUMNS)).alias("c")))

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("usuario_id", "c.*")
        write_batch(changed.select(*LOG_COLUMNS), log_dir, f"flujo-{batch_id}")

    return (firsts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", progress_dir)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_first_call_fields(spark: SparkSession, log_dir: str) -> DataFrame:
    """Per user, the mined fields of the first call logged so far."""
    log = read_batches(spark, log_dir, log_schema(spark))
    best = log.groupBy("usuario_id").agg(
        F.min(F.struct("call_pos", "llamada_id", *MINED_COLUMNS)).alias("b"))
    return best.select("usuario_id", "b.llamada_id", *[f"b.{c}" for c in MINED_COLUMNS])
