"""Declared column rules of the stored tables, checked as data-quality jobs.

Spark's Parquet tables do not enforce NOT NULL, CHECK or VARCHAR limits, so
each rule is a predicate evaluated in one projection. A null value passes
every rule except its own NOT NULL. A text over its length limit passes when
every character beyond the limit is a space (such text is stored truncated).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.schema import SPECS, TableSpec
from tendero.session import stored


def rule_predicates(spec: TableSpec) -> list[tuple[str, Column]]:
    """(rule name, true when broken) for the table's column rules."""
    rules = [(f"no_nulo:{c}", F.col(c).isNull()) for c in spec.not_null]
    rules += [(f"longitud:{c}", F.coalesce(F.length(F.rtrim(F.col(c))) > n, F.lit(False)))
              for c, n in spec.max_length.items()]
    rules += [(f"rango:{c}", F.coalesce(spec.out_of_range(c), F.lit(False))) for c in spec.ranges]
    return rules


def with_broken_rules(df: DataFrame, spec: TableSpec,
                      parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """``df`` plus ``reglas``: the names of the rules each row breaks.

    ``parents`` maps a referencing column to a table of the values it may have,
    each once and never null; any other but null breaks ``padre:<column>``.
    They are joined as read, so that a parent of very many rows can be split.
    """
    checks = rule_predicates(spec)
    out = df
    for col, parent in (parents or {}).items():
        flag = f"__has_{col}"
        out = out.join(parent.select(col).withColumn(flag, F.lit(True)), col, "left")
        checks.append((f"padre:{col}", F.col(col).isNotNull() & F.col(flag).isNull()))
    named = F.array(*[F.when(pred, F.lit(name)) for name, pred in checks])
    # most rows break none; the list is made for the others only
    broken = F.when(reduce(Column.__or__, (pred for _, pred in checks)),
                    F.array_except(named, F.array(F.lit(None).cast("string"))))
    return out.select(*df.columns, F.coalesce(broken, F.array().cast("array<string>")).alias("reglas"))


def quarantine(df: DataFrame, spec: TableSpec,
               parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rows that break at least one rule, with their ``reglas``.

    Unlike stored ones, ``parents`` may repeat keys or lack them.
    """
    unique = {col: stored(parent.select(col).where(F.col(col).isNotNull()).distinct(), "parent-keys")
              for col, parent in (parents or {}).items()}
    return with_broken_rules(df, spec, unique).where(F.size("reglas") > 0)


def violations(df: DataFrame, spec: TableSpec,
               parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per distinct (primary key, broken rule)."""
    key = spec.primary_key
    return (quarantine(df, spec, parents)
            .select(key, F.explode("reglas").alias("regla")).distinct())


def _violations_sql(spec: TableSpec, parent_sql: dict[str, str] | None = None) -> str:
    """DuckDB statement of the violations of ``spec``'s table."""
    ranges = {"precio": "precio < 0", "costo": "costo < 0", "edad": "edad < 0 OR edad > 120",
              "cantidad": "cantidad <= 0", "precio_unitario": "precio_unitario < 0"}
    preds = [(f"no_nulo:{c}", f"{c} IS NULL") for c in spec.not_null]
    preds += [(f"longitud:{c}", f"length(rtrim({c}, ' ')) > {n}") for c, n in spec.max_length.items()]
    preds += [(f"rango:{c}", ranges[c]) for c in spec.ranges]
    preds += [(f"padre:{c}", f"{c} IS NOT NULL AND {c} NOT IN ({q})")
              for c, q in (parent_sql or {}).items()]
    key = spec.primary_key
    return " UNION ".join(f"SELECT {key}, '{rule}' AS regla FROM {spec.name} WHERE {pred}"
                          for rule, pred in preds)


#: DuckDB statements of the per-table rule violations, used to test them.
CONSTRAINT_VIOLATIONS_SQL = {
    "categorias": _violations_sql(SPECS["categorias"]),
    "productos": _violations_sql(
        SPECS["productos"],
        {"categoria_id": "SELECT categoria_id FROM categorias WHERE categoria_id IS NOT NULL"}),
    "usuarios": _violations_sql(SPECS["usuarios"]),
    "pedidos": _violations_sql(SPECS["pedidos"]),
    "detalle_pedido": _violations_sql(SPECS["detalle_pedido"]),
}
