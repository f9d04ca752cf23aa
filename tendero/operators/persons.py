"""Accounts that belong to one person, found through shared e-mails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.functions.text import normalize_email
from tendero.operators.components import smallest_reachable
from tendero.session import stored


def persons(usuarios: DataFrame) -> DataFrame:
    """(usuario_id, persona_id) per account; the person's id is its lowest account.

    Accounts sharing a normalized e-mail are one person, however long the chain
    of shared e-mails. Each account is linked to the lowest one with its e-mail
    only, so an e-mail of very many accounts gives no more links than accounts.
    """
    known = usuarios.where(F.col("usuario_id").isNotNull())
    emails = (known.select("usuario_id", normalize_email("email").alias("email"))
              .where("email != ''").distinct())
    # stored, so that the accounts of a very common e-mail can be split over tasks
    lowest = stored(emails.groupBy("email").agg(F.min("usuario_id").alias("menor")), "lowest-accounts")
    roots = smallest_reachable(emails.join(lowest, "email").select("usuario_id", "menor"))
    return (known.select("usuario_id").distinct()
            .join(roots.toDF("usuario_id", "raiz"), "usuario_id", "left")
            .select("usuario_id", F.coalesce("raiz", "usuario_id").alias("persona_id")))


def customers_by_person(usuarios: DataFrame, pedidos: DataFrame) -> DataFrame:
    """Per person: accounts, distinct orders, total spend and last order date.

    Copies of an order add to the spend again; those of a user row don't.
    """
    accounts = persons(usuarios)
    orders = (pedidos.select("usuario_id", "pedido_id", "total", "fecha_pedido")
              .join(accounts, "usuario_id").groupBy("persona_id", "pedido_id")
              .agg(F.sum("total").alias("total"), F.max("fecha_pedido").alias("fecha"))
              .groupBy("persona_id")
              .agg(F.count("pedido_id").alias("pedidos"), F.sum("total").alias("gasto"),
                   F.max("fecha").alias("ultimo_pedido")))
    return (accounts.groupBy("persona_id").agg(F.count(F.lit(1)).alias("cuentas"))
            .join(orders, "persona_id", "left")
            .select("persona_id", "cuentas", F.coalesce("pedidos", F.lit(0)).alias("total_pedidos"),
                    F.col("gasto").cast("decimal(20,2)").alias("gasto_total"), "ultimo_pedido"))
