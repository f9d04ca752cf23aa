"""Continuous merge of landed order responses into the stored orders.

Each micro-batch reports its failed responses, parses the usable order
records, keeps valid orders of stored users and inserts those whose
``pedido_id`` is new, first arrival winning. The batch's inserts and
failures are written as batch ``flujo-<id>``: if the job stops after
writing but before recording progress, the restarted batch compares itself
with everything stored except its own earlier attempt and replaces it, so
no order is lost or duplicated. No watermark is used, so late orders are
merged like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tendero.plans.merge import merge_orders, valid_landed_orders
from tendero.sources.landed import failed_requests
from tendero.sources.stored import StoredTables, write_batch

STREAM_BATCH = "flujo-"


def merge_landed_orders_stream(responses: DataFrame, usuarios: DataFrame, stored: StoredTables,
                               progress_dir: str, failures_dir: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Start the merge; ``responses`` is a streaming frame of respuestas_api."""
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"{STREAM_BATCH}{batch_id}"
        batch = batch.persist()
        write_batch(failed_requests(batch), failures_dir, name)
        existing = stored.read("pedidos", exclude_batch=name)
        stored.append("pedidos", merge_orders(valid_landed_orders(batch, usuarios), existing), name)
        batch.unpersist()

    stored.ensure()
    return (responses.writeStream.foreachBatch(merge_batch)
            .option("checkpointLocation", progress_dir)
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_inserted_orders(stored: StoredTables) -> DataFrame:
    """Orders inserted by the stream so far."""
    return stored.read("pedidos", batch_prefix=STREAM_BATCH)
