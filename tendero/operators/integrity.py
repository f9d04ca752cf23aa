"""Referential integrity: keep rows whose parents exist, explain discards and
audit orphans.

Parent lookups are semi and anti joins on the parent's key; keys are never
collected to the driver. A child key that is very common (one product on a
tenth of all lines, one customer with a large share of orders) is handled by
Spark's adaptive skew-join splitting, or by a broadcast when the parent side
is small enough for the planner's size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_by_parent(child: DataFrame, parent: DataFrame, key: str,
                     parent_key: str | None = None) -> DataFrame:
    """Child rows whose ``key`` is not null and matches a parent row."""
    parent_key = parent_key or key
    parents = parent.select(F.col(parent_key).alias(key))
    return child.join(parents, key, "left_semi").select(*child.columns)


def orders_with_user(pedidos: DataFrame, usuarios: DataFrame) -> DataFrame:
    return filter_by_parent(pedidos, usuarios, "usuario_id")


def discarded_orders(pedidos: DataFrame, usuarios: DataFrame) -> DataFrame:
    """Orders without a known user, with ``motivo``."""
    missing = pedidos.join(usuarios.select("usuario_id"), "usuario_id", "left_anti") \
        .select(*pedidos.columns)
    motivo = F.when(F.col("usuario_id").isNull(), "usuario_nulo").otherwise("usuario_desconocido")
    return missing.select("pedido_id", "usuario_id", motivo.alias("motivo"))


def lines_with_parents(detalle: DataFrame, pedidos: DataFrame, usuarios: DataFrame,
                       productos: DataFrame) -> DataFrame:
    """Lines whose order survived the user filter and whose product exists."""
    kept_orders = orders_with_user(pedidos, usuarios)
    return (filter_by_parent(detalle, kept_orders, "pedido_id")
            .transform(lambda d: filter_by_parent(d, productos, "producto_id")))


def discarded_lines(detalle: DataFrame, pedidos: DataFrame, usuarios: DataFrame,
                    productos: DataFrame) -> DataFrame:
    """Lines not kept by ``lines_with_parents`` with the first reason that
    applies: unknown order, discarded order, null product, unknown product."""
    kept = orders_with_user(pedidos.select("pedido_id", "usuario_id"), usuarios)
    order_state = (pedidos.select("pedido_id", F.lit(False).alias("__k"))
                   .union(kept.select("pedido_id", F.lit(True)))
                   .groupBy("pedido_id").agg(F.max("__k").alias("__kept")))
    # a product has one row; taking keys once more would keep a hot one in one task
    products = productos.select("producto_id", F.lit(True).alias("__p"))
    flagged = (detalle.select("detalle_id", "pedido_id", "producto_id")
               .join(order_state, "pedido_id", "left")
               .join(products, "producto_id", "left"))
    motivo = (F.when(F.col("__kept").isNull(), "pedido_desconocido")
              .when(~F.col("__kept"), "pedido_descartado")
              .when(F.col("producto_id").isNull(), "producto_nulo")
              .when(F.col("__p").isNull(), "producto_desconocido"))
    return (flagged.select("detalle_id", "pedido_id", "producto_id", motivo.alias("motivo"))
            .where(F.col("motivo").isNotNull()))


#: The four parent links audited: (check, child table, key, parent table).
AUDITED_LINKS = (
    ("pedidos_sin_usuario", "pedidos", "usuario_id", "usuarios"),
    ("detalle_sin_pedido", "detalle_pedido", "pedido_id", "pedidos"),
    ("detalle_sin_producto", "detalle_pedido", "producto_id", "productos"),
    ("productos_sin_categoria", "productos", "categoria_id", "categorias"),
)


def order_reconciliation(pedidos: DataFrame, detalle: DataFrame) -> DataFrame:
    """Orders whose subtotal isn't exactly the sum of their lines' subtotals.

    One row per distinct order and subtotal; copies of a line count once. An
    order without lines has a sum of 0. Copies are left out before any line is
    moved, so that an order with very many of them costs no more than others.
    """
    sums = (detalle.groupBy("pedido_id", "detalle_id").agg(F.first("subtotal").alias("s"))
            .groupBy("pedido_id").agg(F.count(F.lit(1)).alias("n"), F.sum("s").alias("s")))
    total = F.coalesce("s", F.lit(0)).cast("decimal(20,2)")
    return (pedidos.select("pedido_id", "subtotal").distinct().join(sums, "pedido_id", "left")
            .select("pedido_id", "subtotal", F.coalesce("n", F.lit(0)).alias("lineas"),
                    total.alias("suma_lineas"),
                    (F.col("subtotal") - total).cast("decimal(20,2)").alias("diferencia"))
            .where("diferencia != 0"))


def orphan_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """(chequeo, huerfanos, ok) per audited link; a null key is an orphan."""
    rows = []
    for check, child, key, parent in AUDITED_LINKS:
        orphans = tables[child].select(key).join(tables[parent].select(key), key, "left_anti")
        rows.append(orphans.agg(F.count(F.lit(1)).alias("huerfanos"))
                    .select(F.lit(check).alias("chequeo"), "huerfanos",
                            (F.col("huerfanos") == 0).alias("ok")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


#: DuckDB statement of orders_with_user, used to test it.
ORDERS_WITH_USER_SQL = """
SELECT p.* FROM pedidos p
WHERE p.usuario_id IN (SELECT usuario_id FROM usuarios WHERE usuario_id IS NOT NULL)
"""

#: DuckDB statement of discarded_orders, used to test it.
DISCARDED_ORDERS_SQL = """
SELECT pedido_id, usuario_id,
       CASE WHEN usuario_id IS NULL THEN 'usuario_nulo' ELSE 'usuario_desconocido' END AS motivo
FROM pedidos p
WHERE p.usuario_id IS NULL
   OR p.usuario_id NOT IN (SELECT usuario_id FROM usuarios WHERE usuario_id IS NOT NULL)
"""

_KEPT_ORDERS = f"SELECT pedido_id FROM ({ORDERS_WITH_USER_SQL})"

#: DuckDB statement of lines_with_parents, used to test it.
LINES_WITH_PARENTS_SQL = f"""
SELECT d.* FROM detalle_pedido d
WHERE d.pedido_id IN ({_KEPT_ORDERS})
  AND d.producto_id IN (SELECT producto_id FROM productos WHERE producto_id IS NOT NULL)
"""

#: DuckDB statement of discarded_lines, used to test it.
DISCARDED_LINES_SQL = f"""
SELECT detalle_id, pedido_id, producto_id, motivo FROM (
  SELECT d.*, CASE
      WHEN d.pedido_id IS NULL OR d.pedido_id NOT IN (SELECT pedido_id FROM pedidos WHERE pedido_id IS NOT NULL)
        THEN 'pedido_desconocido'
      WHEN d.pedido_id NOT IN ({_KEPT_ORDERS}) THEN 'pedido_descartado'
      WHEN d.producto_id IS NULL THEN 'producto_nulo'
      WHEN d.producto_id NOT IN (SELECT producto_id FROM productos WHERE producto_id IS NOT NULL)
        THEN 'producto_desconocido'
    END AS motivo
  FROM detalle_pedido d) WHERE motivo IS NOT NULL
"""

#: DuckDB statement of orphan_audit, used to test it.
ORPHAN_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{check}' AS chequeo, count(*) AS huerfanos, count(*) = 0 AS ok
        FROM {child} c WHERE c.{key} IS NULL
          OR c.{key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)"""
    for check, child, key, parent in AUDITED_LINKS)
