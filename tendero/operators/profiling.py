"""Profiling of raw tables: null counts, incomplete users, repeated keys and
rows, shared e-mails and stage counts.

Each profile is one aggregation pass: counts are taken with conditional
aggregates in a single ``agg`` and turned into rows with ``stack``, so a
table is scanned once however many columns are profiled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.functions.text import normalize_email
from tendero.schema import PROFILE_FIELDS, USUARIOS


def _stack(pairs: Sequence[tuple[str, Column]]) -> Column:
    return F.stack(F.lit(len(pairs)), *[x for name, c in pairs for x in (F.lit(name), c)])


def null_profile(df: DataFrame) -> DataFrame:
    """(columna, filas, nulos) for every column; '' is not null."""
    counts = df.agg(F.count(F.lit(1)).alias("__filas"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.select(_stack([(c, F.col(c)) for c in df.columns]).alias("columna", "nulos"),
                         F.col("__filas").alias("filas")).select("columna", "filas", "nulos")


def any_null(cols: Sequence[str]) -> Column:
    return reduce(or_, [F.col(c).isNull() for c in cols])


def incomplete_rows(df: DataFrame, cols: Sequence[str] = PROFILE_FIELDS) -> DataFrame:
    """Rows where at least one of ``cols`` is null."""
    return df.where(any_null(cols))


def still_incomplete(backfilled: DataFrame) -> DataFrame:
    """Backfilled rows still missing a profile field, shown with the columns
    a person reviewing the repair looks at first."""
    return incomplete_rows(backfilled).select("usuario_id", "nombre", "apellido", "telefono",
                                              "edad", "genero")


def row_count(df: DataFrame, name: str, label: str = "etapa") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias(label), "filas")


def stage_counts(named: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """(etapa, filas) for each named frame."""
    return reduce(DataFrame.unionByName, [row_count(df, name) for name, df in named])


def fingerprint(cols: Sequence[str]) -> list[Column]:
    """A row's 128-bit digest as `__high` and `__low`: equal rows share it, nulls included."""
    # the hash passes over nulls, so each value comes with whether it is one
    parts = [x for c in cols for x in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*parts).alias("__high"), F.xxhash64(F.lit("low"), *reversed(parts)).alias("__low")]


def repeated_keys(df: DataFrame, name: str) -> DataFrame:
    """(tabla, filas, claves, claves_repetidas, filas_repetidas) of a table.

    Rows are first grouped on the key and a fingerprint of all columns (copies
    collapse map-side, however many there are, and long texts stay where they
    are), then on the key; the final counts come from those groups.
    """
    key = df.columns[0]
    distinct_rows = (df.select(F.col(key), *fingerprint(df.columns))
                     .groupBy(key, "__high", "__low").agg(F.count(F.lit(1)).alias("__n")))
    per_key = distinct_rows.groupBy(key).agg(F.sum("__n").alias("n"),
                                             F.count(F.lit(1)).alias("d"))
    return per_key.agg(
        F.sum("n").alias("filas"),
        F.count(F.col(key)).alias("claves"),
        F.count_if((F.col("n") >= 2) & F.col(key).isNotNull()).alias("claves_repetidas"),
        F.sum("d").alias("distintas"),
    ).select(F.lit(name).alias("tabla"), F.coalesce("filas", F.lit(0)).alias("filas"), "claves",
             "claves_repetidas",
             (F.coalesce("filas", F.lit(0)) - F.coalesce("distintas", F.lit(0))).alias("filas_repetidas"))


def shared_emails(usuarios: DataFrame) -> DataFrame:
    """Normalized e-mails held by two or more distinct users.

    (email, usuarios, filas): distinct ids and rows carrying the address.
    """
    normalized = (usuarios.select("usuario_id", normalize_email("email").alias("email"))
                  .where(F.col("email").isNotNull()))
    return (normalized.groupBy("email")
            .agg(F.count_distinct("usuario_id").alias("usuarios"),
                 F.count(F.lit(1)).alias("filas"))
            .where(F.col("usuarios") >= 2))


def _null_profile_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS columna, count(*) AS filas, count(*) - count({c}) AS nulos FROM usuarios"
        for c in USUARIOS.columns)


#: DuckDB statement of null_profile over usuarios, used to test it.
NULL_PROFILE_SQL = _null_profile_sql()

#: DuckDB statement of incomplete_users, used to test it.
INCOMPLETE_USERS_SQL = "SELECT * FROM usuarios WHERE " + " OR ".join(
    f"{c} IS NULL" for c in PROFILE_FIELDS)

# Unicode whitespace, as DuckDB character codes, for trimming e-mails.
_WS_CODES = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203),
             8232, 8233, 8239, 8287, 12288]
_WS_SQL = " || ".join(f"chr({c})" for c in _WS_CODES)

#: DuckDB statement of shared_emails, used to test it.
SHARED_EMAILS_SQL = f"""
SELECT email, count(DISTINCT usuario_id) AS usuarios, count(*) AS filas
FROM (SELECT usuario_id, trim(lower(email), {_WS_SQL}) AS email FROM usuarios
      WHERE email IS NOT NULL)
GROUP BY email HAVING count(DISTINCT usuario_id) >= 2
"""

_FIRST_COLUMNS = {"usuarios": "usuario_id", "llamadas": "llamada_id", "pedidos": "pedido_id",
                  "detalle_pedido": "detalle_id", "productos": "producto_id",
                  "categorias": "categoria_id", "respuestas_api": "respuesta_id"}

#: DuckDB statement of repeated_keys, used to test it.
REPEATED_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS tabla, count(*) AS filas, count(DISTINCT {k}) AS claves,
          (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL
                                 GROUP BY {k} HAVING count(*) >= 2)) AS claves_repetidas,
          count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS filas_repetidas
        FROM {t}"""
    for t, k in _FIRST_COLUMNS.items())
