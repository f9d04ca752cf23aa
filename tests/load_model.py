"""A row-at-a-time model of the constrained load, for tests.

It inserts rows one by one in key order and skips any row whose primary or
unique key is taken, exactly as a database with ON CONFLICT DO NOTHING
would; the Spark load must reach the same result with set operations.
"""

from __future__ import annotations

from tendero.schema import STORED, TableSpec

DISCARD = {"pedidos": {"usuario_id": "usuarios"},
           "detalle_pedido": {"pedido_id": "pedidos", "producto_id": "productos"}}
RANGES = {"precio": lambda v: v < 0, "costo": lambda v: v < 0,
          "edad": lambda v: v < 0 or v > 120, "cantidad": lambda v: v <= 0,
          "precio_unitario": lambda v: v < 0}


def broken_rules(row: dict, spec: TableSpec, stored_keys: dict[str, set]) -> list[str]:
    out = [f"no_nulo:{c}" for c in spec.not_null if row[c] is None]
    out += [f"longitud:{c}" for c, n in spec.max_length.items()
            if row[c] is not None and len(row[c].rstrip(" ")) > n]
    out += [f"rango:{c}" for c in spec.ranges if row[c] is not None and RANGES[c](row[c])]
    if spec.name == "productos" and row["categoria_id"] is not None \
            and row["categoria_id"] not in stored_keys["categorias"]:
        out.append("padre:categoria_id")
    return out


def sort_key(cols):
    return lambda r: tuple((r[c] is not None, r[c]) for c in cols)


def insert_sequentially(rows: list[dict], keys: list[str], order: list[str],
                        taken: dict[str, set] | None = None) -> list[dict]:
    taken = taken or {k: set() for k in keys}
    out = []
    for r in sorted(rows, key=sort_key(order)):
        if any(r[k] is not None and r[k] in taken[k] for k in keys):
            continue
        out.append(r)
        for k in keys:
            if r[k] is not None:
                taken[k].add(r[k])
    return out


def load(tables: dict[str, list[dict]], stored: dict[str, list[dict]] | None = None,
         stop_after: str | None = None):
    """Returns (report rows, stored tables) after loading ``tables``."""
    stored = {s.name: list((stored or {}).get(s.name, [])) for s in STORED}
    report = []
    for spec in STORED:
        pk_sets = {s.name: {r[s.primary_key] for r in stored[s.name]} for s in STORED}
        rows = tables[spec.name]
        disc = viol = 0
        candidates = []
        for r in rows:
            if any(r[c] is None or r[c] not in pk_sets[p] for c, p in DISCARD.get(spec.name, {}).items()):
                disc += 1
            elif broken_rules(r, spec, pk_sets):
                viol += 1
            else:
                candidates.append(r)
        keys = [spec.primary_key, *spec.unique]
        taken = {k: {r[k] for r in stored[spec.name] if r[k] is not None} for k in keys}
        order = keys + [c for c in spec.columns if c not in keys]
        inserted = insert_sequentially(candidates, keys, order, taken)
        stored[spec.name] += inserted
        report.append((spec.name, len(rows), disc, viol,
                       len(rows) - disc - viol - len(inserted), len(inserted)))
        if stop_after == spec.name:
            break
    return report, stored
