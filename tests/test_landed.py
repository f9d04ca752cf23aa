"""Landed API responses against a plain-Python reading, and the merges."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
import load_model
from conftest import data_root, rows_of
from tendero import jobs

FOLDERS = ["sf0.01", "odd"]


def _records(folder, name):
    df = pd.read_parquet(f"{data_root()}/{folder}/{name}.parquet").astype(object)
    out = []
    for r in df.to_dict("records"):
        out.append({k: (None if v is None or v is pd.NaT or (isinstance(v, float) and pd.isna(v))
                        else v) for k, v in r.items()})
    return out


# Made-up responses for the test: loosely typed, absent and null fields,
# overflowing and impossible values, broken bodies.
ODD_BODIES = [
    (1, 200, None, '{"data": [{"pedido_id": "7.0", "usuario_id": 5.9, "fecha_pedido": "2025-02-30",'
                   ' "estado": "Entregado", "subtotal": "12.345", "total": 100000000.00,'
                   ' "descuento": null, "extra": 1, "cupon_id": "abc", "notas": "a,\\"b\\"\\nc"},'
                   ' 3, {"pedido_id": -2.5, "fecha_pedido": "2024-1-05", "subtotal": -0.005,'
                   ' "costo_envio": "1e2", "total": "99999999.994"}], "total": 2}'),
    (2, 200, None, '{"data": []}'),
    (3, 200, None, '{"total": 0}'),
    (4, 200, None, '{"data": {"a": 1}}'),
    (5, 200, None, '{"data": [{"pedido_id": 1'),
    (6, 200, None, '[1, 2]'),
    (7, 500, "boom", None),
    (8, None, None, '{"data": []}'),
    (9, 200, None, None),
    (10, 404, None, '{"error": "not found"}'),
]


# Made-up bodies for the test: almost JSON, lists within strings, exact numbers.
ARRIVED = dt.datetime(2025, 7, 1)
STRICT_BODIES = {
    1: ('{"data": "[1]"}', "sin_data"),
    2: ('{"data": "[{\\"usuario_id\\": 1}]"}', "sin_data"),
    3: ("{'data': []}", "json_invalido"),
    4: ('{"data": []} trailing', "json_invalido"),
    5: ('{"data": []}, {"data": []}', "json_invalido"),
    6: ('{"data": []}] [', "json_invalido"),
    7: ('{"data": [01]}', "json_invalido"),
    8: ('{"data": [], 1: 2}', "json_invalido"),
    9: ('{"data": NaN}', "json_invalido"),
    10: ("", "json_invalido"),
    11: (' {"data": ["{\\"usuario_id\\": 1}", null, [], -1.5e3, true]} ', None),
    12: ('{"n": -0.5, "data": [{"usuario_id": 9007199254740993.0, "telefono": 3001234567.0,'
         ' "nombre": 1.10, "apellido": "a \\"1\\" 2 \\\\", "edad": 34.9, "ciudad": " 7 ",'
         ' "email": null}]}', None),
    13: ('{"data": [{"usuario_id": 13, "nombre": "' + "1 \\n" * 20_000 + '"}]}', None),
}


def test_each_body_is_parsed_once(spark, sf001):
    for job in (jobs.failed_requests, jobs.landed_orders, jobs.landed_users):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parse_json") + plan.count("parseJson") == 1, plan


def _arrival(r):
    return (r["recibido_en"], r["respuesta_id"], r["posicion"])


def test_customer_summary_after_merge_keeps_counts(spark, sf001):
    before = {(r[0], r[1]): r[5] for r in rows_of(jobs.customer_summary(spark, sf001))}
    after = {(r[0], r[1]): r[5] for r in rows_of(jobs.customer_summary_after_merge(spark, sf001))}
    assert all(after[k] >= v for k, v in before.items())
    assert sum(after.values()) > sum(before.values())
