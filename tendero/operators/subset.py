"""Repeatable samples, per-user limits, capped lists and pages.

Caps are enforced with ordered limits (``orderBy().limit()`` plans as a
per-partition top-k merged on one task), so a capped list never moves more
than ``cap`` rows per partition. When a cap bounds which parents matter (the
first ``cap`` users with orders cover the first ``cap`` orders), those
parents are found first and broadcast: the broadcast side is bounded by the
cap, not by the data, and the large table is filtered without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, key: str, n: int = 500, seed: int = 42) -> DataFrame:
    """``n`` distinct keys chosen by a seeded hash: the same seed and table
    give the same set on any layout, every key can be chosen, and copies of
    a key do not raise its chance."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return (keys.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key))
            .limit(n).select(key))


def rank_within(df: DataFrame, key: str, order: list[str], k: int, rank_col: str = "rango") -> DataFrame:
    """Rows ranked 1.. within each ``key`` by ``order`` (ascending, nulls
    first), keeping ranks up to ``k``.

    A ``row_number() <= k`` filter lets Spark cut each group to ``k`` rows
    before the shuffle, so a key with a huge share of rows stays cheap.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def first_per_user_orders(pedidos: DataFrame, k: int = 2) -> DataFrame:
    """At most the first ``k`` distinct order rows of every user."""
    order = ["fecha_pedido", "pedido_id"] + [c for c in pedidos.columns
                                             if c not in ("usuario_id", "fecha_pedido", "pedido_id")]
    rows = pedidos.where(F.col("usuario_id").isNotNull()).distinct()
    return rank_within(rows, "usuario_id", order, k).select(*pedidos.columns, F.col("rango").cast("int"))


def number_rows(df: DataFrame, order: list, name: str = "posicion") -> DataFrame:
    """Number an already capped, small frame 1, 2, ... in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def capped_order_rows(usuarios: DataFrame, pedidos: DataFrame, k: int = 2,
                      cap: int = 500) -> DataFrame:
    """Whole order rows: users ascending, each with its first ``k``, cut at ``cap``."""
    with_orders = (usuarios.select("usuario_id").where(F.col("usuario_id").isNotNull()).distinct()
                   .join(pedidos.select("usuario_id").distinct(), "usuario_id", "left_semi"))
    first_users = with_orders.orderBy("usuario_id").limit(cap)
    theirs = pedidos.join(F.broadcast(first_users), "usuario_id", "left_semi")
    ranked = first_per_user_orders(theirs.select(*pedidos.columns), k)
    top = ranked.orderBy("usuario_id", "rango").limit(cap)
    return number_rows(top, ["usuario_id", "rango"]).select("posicion", *pedidos.columns)


def capped_orders(usuarios: DataFrame, pedidos: DataFrame, k: int = 2, cap: int = 500) -> DataFrame:
    """The main columns of ``capped_order_rows``."""
    return capped_order_rows(usuarios, pedidos, k, cap).select(
        "posicion", "pedido_id", "usuario_id", "fecha_pedido", "estado", "total")


def capped_children(parents: DataFrame, children: DataFrame, key: str, child_order: list[str],
                    cap: int = 500, parent_pos: str = "posicion") -> DataFrame:
    """Children of ordered, capped ``parents`` in parent then child order,
    exact copies once, cut at exactly ``cap`` (even inside a parent).

    ``parents`` holds at most ``cap`` rows, so it is broadcast.
    """
    small = F.broadcast(parents.select(F.col(parent_pos).alias("__pp"), key))
    joined = children.join(small, key).select("__pp", *children.columns).distinct()
    order = ["__pp", *child_order]
    top = joined.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(cap)
    return number_rows(top, [F.col(c).asc_nulls_first() for c in order]).select(
        "posicion", *children.columns)


def capped_order_lines(orders: DataFrame, detalle: DataFrame, cap: int = 500) -> DataFrame:
    order = ["detalle_id"] + [c for c in detalle.columns if c != "detalle_id"]
    return capped_children(orders, detalle, "pedido_id", order, cap)


def page(df: DataFrame, order_by: str, limit: int, offset: int = 0) -> DataFrame:
    """One page in ``order_by`` order: skip ``offset`` rows, take ``limit``."""
    return df.orderBy(order_by).offset(offset).limit(limit)


_ORDER_COLS = ("fecha_pedido, pedido_id, estado, subtotal, descuento, costo_envio, total, "
               "direccion_envio_id, sucursal_id, cupon_id, notas")
_ORDER_NULLS_FIRST = ", ".join(f"{c} NULLS FIRST" for c in _ORDER_COLS.split(", "))

#: DuckDB statement of first_orders_per_user (k = 2), used to test it.
FIRST_ORDERS_PER_USER_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY usuario_id ORDER BY {_ORDER_NULLS_FIRST}) AS INTEGER)
       AS rango
FROM (SELECT DISTINCT * FROM pedidos WHERE usuario_id IS NOT NULL)
QUALIFY rango <= 2
"""

#: DuckDB statement of capped_orders (k = 2, cap = 500), used to test it.
CAPPED_ORDERS_SQL = f"""
WITH f AS ({FIRST_ORDERS_PER_USER_SQL}),
     u AS (SELECT DISTINCT usuario_id FROM usuarios WHERE usuario_id IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY f.usuario_id, f.rango) AS INTEGER) AS posicion,
       f.pedido_id, f.usuario_id, f.fecha_pedido, f.estado, f.total
FROM f JOIN u USING (usuario_id)
QUALIFY posicion <= 500
"""

_LINE_COLS = ("detalle_id", "pedido_id", "producto_id", "cantidad", "precio_unitario",
              "descuento_porcentaje", "subtotal")

#: DuckDB statement of capped_order_lines (cap = 500), used to test it.
CAPPED_ORDER_LINES_SQL = f"""
WITH o AS ({CAPPED_ORDERS_SQL}),
     l AS (SELECT DISTINCT o.posicion AS op, d.* FROM o JOIN detalle_pedido d USING (pedido_id))
SELECT CAST(row_number() OVER (ORDER BY op, {", ".join(c + " NULLS FIRST" for c in _LINE_COLS)})
            AS INTEGER) AS posicion, {", ".join(_LINE_COLS)}
FROM l QUALIFY posicion <= 500
"""

#: DuckDB statement of product_page (limit 120, offset 0), used to test it.
PRODUCT_PAGE_SQL = "SELECT * FROM productos ORDER BY producto_id LIMIT 120 OFFSET 0"

#: DuckDB statement of category_page (limit 15, offset 0), used to test it.
CATEGORY_PAGE_SQL = "SELECT * FROM categorias ORDER BY categoria_id LIMIT 15 OFFSET 0"
