"""The nightly refresh: landed responses in, clean constrained tables and
current reports out.

1. Landed responses are checked and parsed; failures are reported.
2. Landed users, orders and lines are merged into the raw tables without
   updating (arrival order decides among landed copies; an order needs a
   stored or newly merged user, a line such an order and a stored product),
   and so are landed calls with ids.
3. Users are repaired from their first call and cleaned.
4. All five tables are loaded under constraints into the stored tables
   (orphans discarded, invalid rows quarantined, key conflicts skipped).
5. Orphans are audited on the stored tables, and the three reports over them
   are stored for later sessions under ``reportes`` in the target folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.plans import load, merge, repair, reports, views
from tendero.session import stored
from tendero.sources import landed


@dataclass
class Refresh:
    summary: DataFrame
    loaded: load.LoadResult


def _count(df: DataFrame, step: str, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("filas")).select(
        F.lit(step).alias("paso"), F.lit(table).alias("tabla"), "filas")


def refresh_all(spark: SparkSession, raw: dict[str, DataFrame], target_root: str) -> Refresh:
    """Run the nightly refresh of ``raw`` (the seven raw tables) into
    ``target_root``. Returns a summary (paso, tabla, filas) and the load."""
    responses = raw["respuestas_api"]
    new_users = stored(merge.insert_ignore_landed_users(responses, raw["usuarios"]), "usuarios")
    usuarios = raw["usuarios"].unionByName(new_users)
    new_orders = stored(merge.insert_ignore_landed_orders(responses, raw["pedidos"], usuarios), "pedidos")
    pedidos = raw["pedidos"].unionByName(new_orders)
    new_lines = stored(merge.insert_ignore_landed_lines(
        responses, raw["detalle_pedido"], pedidos, raw["productos"]), "detalle")
    new_calls = stored(merge.insert_ignore_landed_calls(responses, raw["llamadas"]), "llamadas")
    llamadas = raw["llamadas"].unionByName(new_calls)
    # the load reads its input more than once, and mining calls takes long
    repaired = stored(repair.repair_users(usuarios, llamadas).users, "repaired")
    tables = {
        "categorias": raw["categorias"], "productos": raw["productos"], "usuarios": repaired,
        "pedidos": pedidos,
        "detalle_pedido": raw["detalle_pedido"].unionByName(new_lines.select(*raw["detalle_pedido"].columns)),
    }
    loaded = load.load_all(spark, tables, target_root)
    published = reports.store_reports(spark, views.reports(*[loaded.stored.read(n) for n in (
        "pedidos", "detalle_pedido", "productos", "categorias", "usuarios")]), f"{target_root}/reportes")
    parts = [
        _count(landed.failed_requests(responses), "respuestas_fallidas", "respuestas_api"),
        _count(new_users, "recibidos", "usuarios"), _count(new_orders, "recibidos", "pedidos"),
        _count(new_lines, "recibidos", "detalle_pedido"), _count(new_calls, "recibidos", "llamadas"),
        loaded.report.select(F.lit("insertadas").alias("paso"), "tabla",
                             F.col("insertadas").alias("filas")),
        loaded.audit.select(F.lit("huerfanos").alias("paso"), F.col("chequeo").alias("tabla"),
                            F.col("huerfanos").alias("filas")),
        published.select(F.lit("vista").alias("paso"), F.col("vista").alias("tabla"), "filas"),
    ]
    return Refresh(summary=reduce(DataFrame.unionByName, parts), loaded=loaded)
