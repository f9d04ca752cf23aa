"""Transcript mining over a table of calls.

Calls are never grouped or shuffled to be mined: each transcript is split
into its lines inside its own row and the mining rules run over that array,
so the work is a single projection over the calls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.functions import mining


def customer_lines(calls: DataFrame) -> DataFrame:
    """(llamada_id, linea, texto) for every line spoken by the customer.

    The whole transcript is stripped and split on ``\\n``; ``linea`` is the
    0-based piece number and a piece is kept when it starts with exactly
    ``Cliente:``. Null, empty and blank transcripts give no rows.
    """
    exploded = calls.select(
        "llamada_id",
        F.posexplode(mining.transcript_lines(F.col("transcripcion"))).alias("linea", "texto"))
    return (exploded.where(mining.is_customer_line(F.col("texto")))
            .select("llamada_id", F.col("linea").cast("int").alias("linea"), "texto"))


def mine_phone(lines: DataFrame) -> DataFrame:
    return lines.select("llamada_id", "linea",
                        mining.value_of(F.col("texto"), mining.PHONE).alias("telefono"))


def mine_age(lines: DataFrame) -> DataFrame:
    return lines.select("llamada_id", "linea",
                        mining.value_of(F.col("texto"), mining.AGE).cast("int").alias("edad"))


def mine_gender(lines: DataFrame) -> DataFrame:
    """Rule a, else rule b; ``disparo`` tells whether either fired."""
    t = F.col("texto")
    full = mining.value_of(t, mining.GENDER)
    return lines.select("llamada_id", "linea",
                        (full.isNotNull() | mining.fired(t, mining.GENDER_SHORT)).alias("disparo"),
                        F.coalesce(full, mining.value_of(t, mining.GENDER_SHORT)).alias("genero"))


def mine_name(lines: DataFrame) -> DataFrame:
    return lines.select("llamada_id", "linea",
                        *[mining.value_of(F.col("texto"), mining.NAME, at).alias(field)
                          for at, field in enumerate(mining.NAME.fields)])


def mine_email(lines: DataFrame) -> DataFrame:
    return lines.select("llamada_id", "linea", mining.value_of(F.col("texto"), mining.EMAIL).alias("email"))


def mine_city(lines: DataFrame) -> DataFrame:
    return lines.select("llamada_id", "linea", mining.value_of(F.col("texto"), mining.CITY).alias("ciudad"))


def mine_calls(calls: DataFrame, rules: Sequence[mining.Rule] = mining.DEFAULT_RULES) -> DataFrame:
    """One row per call with the seven ``*_llamada`` fields, by a list of rules.

    On a line the first rule that fires wins; across lines the last value of a
    field does. Fields that no rule writes are null. The line hits are computed
    once per call in their own projection and the seven fields are read from
    them, so each transcript is mined once.
    """
    hits = calls.select("llamada_id", "usuario_id",
                        mining.line_hits(F.col("transcripcion"), rules).alias("__hits"))
    fields = mining.fields_from_hits(F.col("__hits"), rules)
    return hits.select("llamada_id", "usuario_id",
                       *[fields[c].alias(c) for c in mining.MINED_COLUMNS])


def first_call_per_user(calls: DataFrame) -> DataFrame:
    """Each user's call with the lowest call_pos, then lowest llamada_id.

    A min over a struct is a plain aggregate, so map-side partial aggregation
    keeps one call per user per partition before the shuffle: a user with a
    huge share of all calls costs no more than any other.
    """
    first = F.min(F.struct("call_pos", "llamada_id", "transcripcion")).alias("c")
    return (calls.where(F.col("usuario_id").isNotNull()).groupBy("usuario_id").agg(first)
            .select("usuario_id", "c.llamada_id", "c.call_pos", "c.transcripcion"))


def call_mining_stats(calls: DataFrame) -> DataFrame:
    """Per profile field, how many calls yield it, out of all calls."""
    mined = mine_calls(calls)
    fields = ["nombre", "apellido", "email", "telefono", "ciudad", "edad", "genero"]
    counts = mined.agg(F.count(F.lit(1)).alias("total"),
                       *[F.count(f"{f}_llamada").alias(f) for f in fields])
    stack = F.stack(F.lit(len(fields)), *[x for f in fields for x in (F.lit(f), F.col(f))])
    return counts.select(stack.alias("campo", "llamadas"), "total")


#: DuckDB statement of first_call_per_user, used to test it.
FIRST_CALL_PER_USER_SQL = """
SELECT usuario_id, llamada_id, call_pos, transcripcion FROM (
  SELECT *, row_number() OVER (PARTITION BY usuario_id ORDER BY call_pos, llamada_id) AS rn
  FROM llamadas WHERE usuario_id IS NOT NULL) WHERE rn = 1
"""
