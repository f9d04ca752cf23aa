"""User repair from calls against the plain-Python rules, whole tables."""

from __future__ import annotations

import pandas as pd
import pytest

import rules_model as M
from conftest import as_multiset, data_root, rows_of
from tendero import jobs
from tendero.plans import repair
from tendero.schema import USUARIOS

FOLDERS = ["sf0.01", "odd"]


def _records(folder, name):
    df = pd.read_parquet(f"{data_root()}/{folder}/{name}.parquet").astype(object)
    return [{k: (None if v is None or (isinstance(v, float) and pd.isna(v)) else v)
             for k, v in r.items()} for r in df.to_dict("records")]


def model_backfill(users, calls):
    incomplete = {u["usuario_id"] for u in users if any(u[f] is None for f in M.PROFILE)}
    first = {}
    for c in sorted(calls, key=lambda c: (c["call_pos"], c["llamada_id"])):
        first.setdefault(c["usuario_id"], c)
    out = []
    for u in users:
        r = dict(u)
        call = first.get(u["usuario_id"]) if u["usuario_id"] in incomplete else None
        if call is not None:
            mined = M.mine(call["transcripcion"])
            for f in M.PROFILE:
                if r[f] is None:
                    r[f] = mined[f"{f}_llamada"]
        out.append(r)
    return out


def _tuples(rows):
    return [tuple(r[c] for c in USUARIOS.columns) for r in rows]


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_and_repair_match_model(spark, folder):
    src = f"{data_root()}/{folder}"
    users, calls = _records(folder, "usuarios"), _records(folder, "llamadas")
    filled = model_backfill(users, calls)
    assert as_multiset(rows_of(jobs.backfill_users(spark, src))) == as_multiset(_tuples(filled))
    cleaned = [M.clean_row(r) for r in filled]
    assert as_multiset(rows_of(jobs.repair_users(spark, src))) == as_multiset(_tuples(cleaned))
    still = [tuple(r[c] for c in ("usuario_id", "nombre", "apellido", "telefono", "edad", "genero"))
             for r in filled if any(r[f] is None for f in M.PROFILE)]
    assert as_multiset(rows_of(jobs.still_incomplete_users(spark, src))) == as_multiset(still)
    coverage = {r["campo"]: tuple(r)[1:] for r in jobs.repair_coverage(spark, src).collect()}
    for f in M.PROFILE:
        assert coverage[f] == (sum(u[f] is None for u in users), sum(r[f] is None for r in filled),
                               sum(r[f] is None for r in cleaned))


def test_backfill_never_changes_present_values(spark, sf001):
    users = spark.read.parquet(f"{sf001}/usuarios.parquet")
    calls = spark.read.parquet(f"{sf001}/llamadas.parquet")
    before = users.groupBy("usuario_id").count().where("count = 1").select("usuario_id")
    a = users.join(before, "usuario_id")
    b = repair.backfill_users(users, calls).join(before, "usuario_id")
    joined = a.alias("a").join(b.alias("b"), "usuario_id")
    for f in M.PROFILE:
        assert joined.where(f"a.{f} IS NOT NULL AND NOT (a.{f} <=> b.{f})").count() == 0
    no_calls = repair.backfill_users(users, calls.limit(0))
    assert no_calls.exceptAll(users).count() == 0 and users.exceptAll(no_calls).count() == 0


def test_stage_counts_are_consistent(spark, sf001):
    counts = dict(rows_of(jobs.stage_counts(spark, sf001)))
    assert counts["usuarios_incompletos"] == jobs.incomplete_users(spark, sf001).count()
    assert counts["usuarios_aun_incompletos"] <= counts["usuarios_incompletos"]
    assert counts["pedidos_descartados"] == jobs.discarded_orders(spark, sf001).count()
    assert counts["detalles_descartados"] == jobs.discarded_lines(spark, sf001).count()
    assert len(counts) == 10


def test_refresh_all_loads_clean_tables(spark, sf001):
    from tendero.plans import refresh
    from tendero.session import fresh_dir
    raw = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in jobs.RAW_TABLES}
    result = refresh.refresh_all(spark, raw, fresh_dir(spark, "test-refresh"))
    summary = {(r[0], r[1]): r[2] for r in result.summary.collect()}
    assert all(summary[("huerfanos", c)] == 0 for c in
               ("pedidos_sin_usuario", "detalle_sin_pedido", "detalle_sin_producto",
                "productos_sin_categoria"))
    assert summary[("recibidos", "pedidos")] > 0 and summary[("recibidos", "usuarios")] > 0
    users = result.loaded.stored.read("usuarios")
    assert users.groupBy("usuario_id").count().where("count > 1").count() == 0
    assert summary[("vista", "vista_pedidos_mensuales")] == spark.table("vista_pedidos_mensuales").count()
