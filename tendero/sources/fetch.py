"""Keyed REST fetching: one GET per key, landed as responses.

The keys are spread over a fixed number of partitions, each fetched by one
task through ``mapInPandas``; that partition count bounds how many requests
run at once, and each task pauses every ``pause_every`` keys to pace the
API. A request that fails or times out is landed with its error instead of
stopping the job. Because a retried task or a repeated action would send its
requests again, responses should be landed (written) once and read back
before any further use; ``land_responses`` does that.

The transport is a plain callable ``url -> (status, body, error)``, so tests
and other HTTP clients can be plugged in; ``http_get`` is the default.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.schema import RESPUESTAS_SCHEMA
from tendero.sources.stored import write_batch

Transport = Callable[[str], tuple]

FETCHED_SCHEMA = "clave long, url string, estado_http int, cuerpo string, error string, recibido_en timestamp"


def http_get(url: str, timeout: float = 10.0) -> tuple:
    """GET ``url``: (status, body, error); a timeout gives no status."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8"), None
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", "replace") if e.fp else None
        return e.code, body, f"HTTP {e.code}"
    except Exception as e:  # network errors and timeouts are landed, not raised
        return None, None, f"{type(e).__name__}: {e}"


def fetch_by_key(keys: DataFrame, key: str, url_template: str, transport: Transport = http_get,
                 partitions: int = 8, pause_every: int = 50, pause_seconds: float = 0.2) -> DataFrame:
    """One request per distinct non-null ``key``; ``url_template`` holds
    ``{key}``. Returns (clave, url, estado_http, cuerpo, error, recibido_en)."""
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = 0
        for batch in batches:
            rows = []
            for k in batch[key].tolist():
                url = url_template.format(key=k)
                try:
                    status, body, error = transport(url)
                except Exception as e:  # a broken transport must not stop the job
                    status, body, error = None, None, f"{type(e).__name__}: {e}"
                rows.append((int(k), url, status, body, error, pd.Timestamp.now(tz="UTC")))
                done += 1
                if pause_every and done % pause_every == 0:
                    time.sleep(pause_seconds)
            out = pd.DataFrame(rows, columns=["clave", "url", "estado_http", "cuerpo", "error",
                                              "recibido_en"])
            out["estado_http"] = out["estado_http"].astype("Int32")
            yield out

    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return distinct.repartition(partitions, key).mapInPandas(fetch, FETCHED_SCHEMA)


def as_responses(fetched: DataFrame, recurso: str, key_column: str) -> DataFrame:
    """Fetched rows in the landed-response layout, keyed by ``key_column``
    (usuario_id or pedido_id); ``respuesta_id`` is a hash of resource and key."""
    key_cols = {"usuario_id": F.lit(None).cast("long"), "pedido_id": F.lit(None).cast("long")}
    key_cols[key_column] = F.col("clave")
    return fetched.select(
        F.xxhash64(F.lit(recurso), F.col("clave")).alias("respuesta_id"),
        F.lit(recurso).alias("recurso"), key_cols["usuario_id"].alias("usuario_id"),
        key_cols["pedido_id"].alias("pedido_id"), "recibido_en", "estado_http", "cuerpo", "error")


def land_responses(responses: DataFrame, path: str, batch: str) -> DataFrame:
    """Write responses as batch ``batch`` at ``path`` and read them back, so
    later steps never send the requests again."""
    write_batch(responses.select(*[f.name for f in RESPUESTAS_SCHEMA.fields]), path, batch)
    spark = responses.sparkSession
    return spark.read.parquet(path).where(F.col("lote") == batch).drop("lote")
