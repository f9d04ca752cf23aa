"""Repair of user records from their support calls, then cleaning.

Only users missing a profile field have their calls mined, and only their
first call: calls are reduced to one per user by an aggregate (map-side
partial aggregation absorbs users with very many calls), semi-joined to the
incomplete user ids, mined in one projection and left-joined back. The
backfill happens before cleaning, so mined values are cleaned like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.operators import normalize, profiling, transcripts
from tendero.operators.backfill import backfill
from tendero.schema import PROFILE_FIELDS

MINED = {f: f"{f}_llamada" for f in PROFILE_FIELDS}


def call_patch(usuarios: DataFrame, llamadas: DataFrame, only_incomplete: bool = True) -> DataFrame:
    """Mined fields of each (incomplete) user's first call, one row per user."""
    first = transcripts.first_call_per_user(llamadas)
    if only_incomplete:
        ids = profiling.incomplete_rows(usuarios).select("usuario_id").distinct()
        first = first.join(ids, "usuario_id", "left_semi")
    return transcripts.mine_calls(first)


def backfill_users(usuarios: DataFrame, llamadas: DataFrame) -> DataFrame:
    """Users with null profile fields filled from their first call; no cleaning."""
    return backfill(usuarios, call_patch(usuarios, llamadas), "usuario_id", MINED)


@dataclass
class Repair:
    backfilled: DataFrame
    still_incomplete: DataFrame
    users: DataFrame


def repair_users(usuarios: DataFrame, llamadas: DataFrame) -> Repair:
    """Backfill from calls, list rows still incomplete, clean all rows."""
    backfilled = backfill_users(usuarios, llamadas)
    return Repair(backfilled=backfilled,
                  still_incomplete=profiling.still_incomplete(backfilled),
                  users=normalize.clean_users(backfilled))


def repair_coverage(usuarios: DataFrame, llamadas: DataFrame) -> DataFrame:
    """Per profile field, null rows before repair, after backfill, after
    cleaning: (campo, nulos_antes, nulos_tras_relleno, nulos_tras_limpieza).

    One pass over the users: original, backfilled and cleaned values are
    counted side by side in a single aggregate.
    """
    before = usuarios.select("usuario_id",
                             *[F.col(f).alias(f"__antes_{f}") for f in PROFILE_FIELDS], *PROFILE_FIELDS)
    filled = backfill(before, call_patch(usuarios, llamadas), "usuario_id", MINED)
    cleaning = normalize.CLEANING
    aggs = []
    for f in PROFILE_FIELDS:
        cleaned = cleaning[f](F.col(f)) if f in cleaning else F.col(f)
        aggs += [F.count_if(F.col(f"__antes_{f}").isNull()).alias(f"a_{f}"),
                 F.count_if(F.col(f).isNull()).alias(f"r_{f}"),
                 F.count_if(cleaned.isNull()).alias(f"l_{f}")]
    counts = filled.agg(*aggs)
    stack = F.stack(F.lit(len(PROFILE_FIELDS)),
                    *[x for f in PROFILE_FIELDS
                      for x in (F.lit(f), F.col(f"a_{f}"), F.col(f"r_{f}"), F.col(f"l_{f}"))])
    return counts.select(stack.alias("campo", "nulos_antes", "nulos_tras_relleno",
                                     "nulos_tras_limpieza"))


def mining_agreement(usuarios: DataFrame, llamadas: DataFrame) -> DataFrame:
    """Per profile field, how often values mined from first calls can be
    compared with known ones, and how often both are equal once cleaned:
    (campo, comparables, coinciden)."""
    mined = call_patch(usuarios, llamadas, only_incomplete=False)
    patch = normalize.clean_users(mined.select("usuario_id", *[
        F.col(m).cast(usuarios.schema[f].dataType).alias(f) for f, m in MINED.items()]))
    known = normalize.clean_users(usuarios.select("usuario_id", *PROFILE_FIELDS))
    both = known.join(patch.toDF("usuario_id", *MINED.values()), "usuario_id")
    counts = both.agg(*[x for f, m in MINED.items() for x in (
        F.count(F.col(f) == F.col(m)).alias(f), F.count_if(F.col(f) == F.col(m)).alias(m))])
    stack = F.stack(F.lit(len(MINED)), *[x for f, m in MINED.items() for x in (F.lit(f), F.col(f), F.col(m))])
    return counts.select(stack.alias("campo", "comparables", "coinciden"))
