"""Extracts of the shop: a linked sample (sampled users, their first orders,
those orders' lines, one page of products and of categories), and the whole
run from raw tables through staged files to loaded tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import integrity, subset
from tendero.plans import load, repair
from tendero.schema import STORED
from tendero.session import stored
from tendero.sources import staging_csv


@dataclass
class Extract:
    usuarios: DataFrame
    pedidos: DataFrame
    detalle_pedido: DataFrame
    productos: DataFrame
    categorias: DataFrame

    def frames(self) -> dict[str, DataFrame]:
        return dict(self.__dict__)


def extract_subset(usuarios: DataFrame, pedidos: DataFrame, detalle: DataFrame,
                   productos: DataFrame, categorias: DataFrame, *, users: int | None = 500,
                   seed: int = 42, orders_per_user: int = 2, order_cap: int | None = 500,
                   line_cap: int | None = 500, product_page: int = 120,
                   category_page: int = 15) -> Extract:
    """Sampled users (all their rows), up to ``orders_per_user`` orders each
    cut at ``order_cap``, their lines cut at ``line_cap``, and the first
    page of products and categories. ``None`` lifts a cap: all users, orders or
    lines that the others leave."""
    if users is not None:
        usuarios = usuarios.join(subset.sample_rows(usuarios, "usuario_id", users, seed),
                                 "usuario_id", "left_semi").select(*usuarios.columns)
    if order_cap is None:
        theirs = pedidos.join(usuarios.select("usuario_id"), "usuario_id", "left_semi")
        orders = subset.first_per_user_orders(theirs.select(*pedidos.columns), orders_per_user)
    else:
        orders = subset.capped_order_rows(usuarios, pedidos, orders_per_user, order_cap)
    if line_cap is None or order_cap is None:
        lines = detalle.join(orders.select("pedido_id"), "pedido_id", "left_semi").distinct()
        lines = lines if line_cap is None else lines.orderBy("pedido_id", "detalle_id").limit(line_cap)
    else:
        lines = subset.capped_order_lines(orders, detalle, line_cap)
    return Extract(usuarios=usuarios, pedidos=orders.select(*pedidos.columns),
                   detalle_pedido=lines.select(*detalle.columns),
                   productos=subset.page(productos, "producto_id", product_page),
                   categorias=subset.page(categorias, "categoria_id", category_page))


def extract_all(tables: dict[str, DataFrame]) -> Extract:
    """Repaired users, the orders of known users, those orders' lines, and all
    products and categories; repeated rows stay."""
    orders = integrity.orders_with_user(tables["pedidos"], tables["usuarios"])
    return Extract(usuarios=repair.repair_users(tables["usuarios"], tables["llamadas"]).users,
                   pedidos=orders,
                   detalle_pedido=integrity.filter_by_parent(tables["detalle_pedido"], orders, "pedido_id"),
                   productos=tables["productos"], categorias=tables["categorias"])


def extract_and_load(spark: SparkSession, tables: dict[str, DataFrame], staged_root: str,
                     target_root: str) -> load.LoadResult:
    """Repair users, stage the whole shop as CSV under ``staged_root`` and load
    the staged files, not the extract, into the stored tables at ``target_root``.

    Staged text has no empty strings: they load as null. Running it again on
    the same tables stages the same rows and inserts none.
    """
    for name, rows in extract_all(tables).frames().items():
        staging_csv.write_csv(rows, f"{staged_root}/{name}")
    # the load reads its input more than once, and text is slow to convert
    staged = {s.name: stored(staging_csv.read_csv(spark, f"{staged_root}/{s.name}", s.schema), f"typed-{s.name}")
              for s in STORED}
    return load.load_all(spark, staged, target_root)
