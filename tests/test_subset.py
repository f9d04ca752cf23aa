"""Samples, per-user limits, caps and pages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import as_multiset, data_root, duck, rows_of
from tendero import jobs
from tendero.operators import subset
from tendero.plans import extract

FOLDERS = ["sf0.01", "odd"]
CASES = [(jobs.first_orders_per_user, subset.FIRST_ORDERS_PER_USER_SQL),
         (jobs.capped_orders, subset.CAPPED_ORDERS_SQL),
         (jobs.capped_order_lines, subset.CAPPED_ORDER_LINES_SQL),
         (jobs.product_page, subset.PRODUCT_PAGE_SQL),
         (jobs.category_page, subset.CATEGORY_PAGE_SQL)]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, folder, job, sql):
    src = f"{data_root()}/{folder}"
    got = rows_of(job(spark, src))
    want = [tuple(r) for r in duck(src).execute(sql).fetchall()]
    assert as_multiset(got) == as_multiset(want)


def test_sample_is_repeatable_and_fair(spark, sf001):
    users = spark.read.parquet(f"{sf001}/usuarios.parquet")
    a = {r[0] for r in subset.sample_rows(users, "usuario_id", 500, 7).collect()}
    b = {r[0] for r in subset.sample_rows(users.repartition(13), "usuario_id", 500, 7).collect()}
    c = {r[0] for r in subset.sample_rows(users.union(users), "usuario_id", 500, 7).collect()}
    assert a == b == c and len(a) == 500
    ids = sorted(r[0] for r in users.select("usuario_id").distinct().collect())
    assert a <= set(ids)
    low = sum(1 for x in a if x <= ids[len(ids) // 2])
    assert 180 < low < 320
    assert a != {r[0] for r in subset.sample_rows(users, "usuario_id", 500, 8).collect()}
    small = spark.createDataFrame([(1,), (1,), (2,)], "usuario_id long")
    assert sorted(r[0] for r in subset.sample_rows(small, "usuario_id", 500).collect()) == [1, 2]


def test_caps_on_small_rows(spark):
    users = spark.createDataFrame([(1,), (2,), (3,)], "usuario_id long")
    cols = "pedido_id long, usuario_id long, fecha_pedido date, estado string, total decimal(10,2)"
    import datetime as dt
    d = dt.date(2024, 1, 1)
    orders = spark.createDataFrame(
        [(10, 1, d, "x", None), (11, 1, d, "x", None), (12, 1, d, "x", None),
         (20, 2, d, "x", None), (21, 2, d, "x", None), (30, 3, d, "x", None)], cols)
    got = [r["pedido_id"] for r in subset.capped_orders(users, orders, 2, 3).orderBy("posicion").collect()]
    assert got == [10, 11, 20]
    lines = spark.createDataFrame([(i, 10, 1) for i in range(5)],
                                  "detalle_id long, pedido_id long, producto_id long")
    capped = subset.capped_orders(users, orders, 2, 500)
    assert subset.capped_order_lines(capped, lines).count() == 5


def test_extract_keeps_its_caps_when_order_ids_repeat(spark):
    import datetime as dt
    users = spark.createDataFrame([(i,) for i in range(4)], "usuario_id long")
    orders = spark.createDataFrame(
        [(i, i % 4, dt.date(2024, 1, 1), state, None) for i in range(12) for state in ("x", "y", "y")],
        "pedido_id long, usuario_id long, fecha_pedido date, estado string, total decimal(10,2)")
    lines = spark.createDataFrame([(i, i % 12, 1) for i in range(60)],
                                  "detalle_id long, pedido_id long, producto_id long")
    products = spark.createDataFrame([(1,)], "producto_id long")
    categories = spark.createDataFrame([(1,)], "categoria_id long")
    frames = (users, orders, lines, products, categories)
    capped = extract.extract_subset(*frames, order_cap=7)
    assert capped.pedidos.count() == 7
    assert max(r["count"] for r in capped.pedidos.groupBy("usuario_id").count().collect()) == 2
    free = extract.extract_subset(*frames, users=None, order_cap=None, line_cap=None)
    assert (free.usuarios.count(), free.pedidos.count(), free.detalle_pedido.count()) == (4, 8, 20)


def test_extract_subset_is_linked(spark, sf001):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in jobs.SHOP_TABLES}
    ex = extract.extract_subset(*[t[n] for n in jobs.SHOP_TABLES], users=50, order_cap=60, line_cap=70)
    assert ex.usuarios.select("usuario_id").distinct().count() == 50
    assert ex.pedidos.count() <= 60
    assert ex.pedidos.groupBy("usuario_id").count().where("count > 2").count() == 0
    assert ex.detalle_pedido.count() == 70
    assert ex.pedidos.join(ex.usuarios, "usuario_id", "left_anti").count() == 0
    assert ex.detalle_pedido.join(ex.pedidos, "pedido_id", "left_anti").count() == 0
    assert ex.productos.count() == 120 and ex.categorias.count() == 15
    report = dict(rows_of(jobs.extract_subset(spark, sf001)))
    assert report["productos"] == 120 and report["detalle_pedido"] == 500
    assert ex.pedidos.where(F.col("usuario_id").isNull()).count() == 0
