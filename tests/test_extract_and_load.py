"""The whole run from raw tables through staged files to loaded tables."""

from __future__ import annotations

import tempfile

import pytest

import load_model
from conftest import data_root, rows_of
from tendero.plans import extract
from tendero.schema import STORED
from tendero.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_staged_files_load_as_row_by_row(spark, folder):
    raw = {n: read_table(spark, f"{data_root()}/{folder}", n) for n in (*(s.name for s in STORED), "llamadas")}
    root = tempfile.mkdtemp(prefix="whole-run-")
    result = extract.extract_and_load(spark, raw, f"{root}/staged", f"{root}/tienda")
    rows = {name: [{c: None if v == "" else v for c, v in r.asDict().items()} for r in frame.collect()]
            for name, frame in extract.extract_all(raw).frames().items()}
    expected, stored = load_model.load(rows)
    assert sorted(rows_of(result.report)) == sorted(expected)
    for name in ("usuarios", "productos", "categorias"):
        assert len(rows[name]) == raw[name].count()
    for spec in STORED:
        keys = {r[0] for r in result.stored.read(spec.name).select(spec.primary_key).collect()}
        assert keys == {r[spec.primary_key] for r in stored[spec.name]}
    again = extract.extract_and_load(spark, raw, f"{root}/staged", f"{root}/tienda").report
    assert not any(r["insertadas"] for r in again.collect())
