"""The monthly orders report maintained while orders stream in.

Lines are a fixed table, reduced once to a count and subtotal per order and
checkpointed. Each micro-batch of orders is joined to those totals and
reduced to per-order partials, written as batch ``flujo-<id>``; the report
combines all partials. Sums and flags combine exactly across batches, so an
order arriving after later months were reported still lands in its own
month, nothing is dropped for lateness, and a restarted batch replaces its
own earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tendero.plans.views import monthly_from_partials, monthly_partials, order_line_totals
from tendero.schema import RAW_SCHEMAS
from tendero.sources.stored import ensure_batches, read_batches, write_batch


def partials_schema(spark: SparkSession) -> StructType:
    """The columns of the partials, as the declared tables give them."""
    orders, lines = (spark.createDataFrame([], RAW_SCHEMAS[name]) for name in ("pedidos", "detalle_pedido"))
    return monthly_partials(orders, order_line_totals(lines)).schema


def monthly_orders_stream(orders: DataFrame, detalle: DataFrame, partials_dir: str,
                          progress_dir: str, trigger: dict | None = None) -> StreamingQuery:
    totals = order_line_totals(detalle).checkpoint()
    ensure_batches(detalle.sparkSession, partials_dir, partials_schema(detalle.sparkSession))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(monthly_partials(batch, totals), partials_dir, f"flujo-{batch_id}")

    return (orders.writeStream.foreachBatch(write)
            .option("checkpointLocation", progress_dir)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_monthly_orders(spark: SparkSession, partials_dir: str) -> DataFrame:
    """The report over all orders so far; empty while none with lines has arrived."""
    partials = read_batches(spark, partials_dir, partials_schema(spark))
    return monthly_from_partials(partials, combine=True)
