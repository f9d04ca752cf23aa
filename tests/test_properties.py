"""Random text through the Spark expressions and the plain-Python rules."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import rules_model as M
from tendero.functions import mining, text

# Made-up text for the test: words, digits, punctuation and many kinds of
# whitespace, mixed at random.
PIECES = ["Cliente:", "cliente:", " ", "  ", "\t", "\n", "\r\n", " ", " ", "\x1c",
          "Tengo", "tengo", "años", "es", "es el", "número es", "teléfono es", "me llamo",
          "soy", "con", "habla", "soy de", "vivo en", "ciudad es", "resido en", "mujer",
          "HOMBRE", "no binario", "no-binario", "nobinario", "Otro", "f", "m", "p.m.", "x", "X",
          "ext", "Ext.", "extension", "ana", "María", "ÑANDÚ", "o'neil", "d.c.", "3ra", "José",
          "Agüero", "ß", "İ", "é", "+57", "(300)", "123-4567", "300.123.4567", "12", "345",
          "7", "a.b@Example.com", "@", ".", ",", "-", "_", "¿", "?", "1e3"]


def _strings(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) + rng.choice(["", " "]) for _ in range(rng.randint(0, 9)))
            for _ in range(n)]


@pytest.fixture(scope="module")
def samples(spark):
    values = _strings(11, 1500) + [None, ""]
    return values, spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, s string")


def test_cleaning_expressions(samples):
    values, df = samples
    out = df.select("i", text.squeeze_ws("s").alias("sq"), text.normalize_email("s").alias("em"),
                    text.normalize_phone("s").alias("ph"), text.title_case("s").alias("tc"),
                    text.normalize_gender("s").alias("ge")).orderBy("i").collect()
    for row, v in zip(out, values):
        assert row["sq"] == M.squeeze(v), repr(v)
        assert row["em"] == M.email(v), repr(v)
        assert row["ph"] == M.phone(v), repr(v)
        assert row["ge"] == M.gender(v), repr(v)
        assert row["tc"] == M.title(v), repr(v)


def test_line_rules(samples):
    values, df = samples
    lines = df.select("i", F.concat(F.lit("Cliente: "), F.col("s")).alias("l"))
    out = lines.select(
        "i", "l", mining.value_of(F.col("l"), mining.PHONE).alias("ph"),
        mining.value_of(F.col("l"), mining.AGE).cast("int").alias("age"),
        mining.value_of(F.col("l"), mining.GENDER).alias("ga"),
        mining.fired(F.col("l"), mining.GENDER_SHORT).alias("gbf"),
        mining.value_of(F.col("l"), mining.GENDER_SHORT).alias("gbv"),
        mining.value_of(F.col("l"), mining.NAME).alias("first"),
        mining.value_of(F.col("l"), mining.NAME, 1).alias("rest"),
        mining.value_of(F.col("l"), mining.EMAIL).alias("em"),
        mining.value_of(F.col("l"), mining.CITY).alias("city")).orderBy("i").collect()
    for row in out:
        line = row["l"]
        if line is None:
            continue
        assert row["ph"] == M.line_phone(line), repr(line)
        assert row["age"] == M.line_age(line), repr(line)
        fired, g = M.line_gender(line)
        if row["ga"] is not None:
            assert (True, row["ga"]) == (fired, g), repr(line)
        else:
            assert (row["gbf"], row["gbv"] if row["gbf"] else None) == (fired, g), repr(line)
        name = (row["first"], row["rest"]) if row["first"] else None
        assert name == M.line_name(line), repr(line)
        assert row["em"] == M.line_email(line), repr(line)
        assert row["city"] == M.line_city(line), repr(line)


def test_whole_transcripts(spark):
    rng = random.Random(5)
    texts = ["\n".join(rng.choice(["Cliente: ", "Agente: ", " Cliente: ", ""]) + s
                       for s in _strings(rng.randint(0, 10 ** 6), rng.randint(0, 6)))
             for _ in range(400)]
    df = spark.createDataFrame([(i, 1, 0, t) for i, t in enumerate(texts)],
                               "llamada_id long, usuario_id long, call_pos int, transcripcion string")
    from tendero.operators.transcripts import mine_calls
    got = {r["llamada_id"]: r.asDict() for r in mine_calls(df).collect()}
    for i, t in enumerate(texts):
        want = M.mine(t)
        assert {k: got[i][k] for k in want} == want, repr(t)
