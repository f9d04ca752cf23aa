"""Mining with rule lists that the caller supplies."""

from __future__ import annotations

import re

import rules_model as M
from conftest import data_root
from tendero.functions import mining
from tendero.functions.mining import Rule
from tendero.operators.transcripts import mine_calls
from tendero.sources.tables import read_table

LETTER = "[a-záéíóúüñ]"
#: Fields and patterns of the strict rules, in order.
STRICT = [
    (("email",), r"([a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,})"),
    (("telefono",), r"([+(]?[0-9][0-9 .()-]{6,})"),
    (("edad",), r"tengo ([0-9]{1,3}) años"),
    (("ciudad",), r"(?:soy de|vivo en|ciudad es|resido en) (L+(?: (?!desde )L+)*)"),
    (("nombre", "apellido"), r"(?:me llamo|nombre es|habla|soy|^con) (L+) (L+(?:[ '-]L+)*)"),
    (("genero",), r"^(?:soy )?(femenino|masculino|mujer|hombre|no[ -]?binario|[fm]$)"),
]


def strict_by_hand(text: str | None) -> dict[str, object]:
    found = dict.fromkeys(column.removesuffix("_llamada") for column in mining.MINED_COLUMNS)
    for _, line in M.customer_lines(text):
        answer = line[len("Cliente:"):].strip()
        for fields, pattern in STRICT:
            match = re.search(pattern.replace("L", LETTER), answer, re.IGNORECASE)
            values = list(match.groups()) if match else None
            if match and fields == ("telefono",):
                values = [re.sub(r"[^0-9+]", "", values[0])]
                match = 7 <= len(values[0].strip("+")) <= 15
            if match:
                change = {"email": str.lower, "edad": int, "ciudad": M.title}.get(fields[0], str)
                found.update(zip(fields, map(change, values)))
                break
    return found


def calls(spark, texts):
    return spark.createDataFrame([(at, 1, 0, text) for at, text in enumerate(texts)],
                                 "llamada_id long, usuario_id long, call_pos int, transcripcion string")


def test_strict_rules_on_recorded_calls(spark):
    rows = read_table(spark, f"{data_root()}/sf0.01", "llamadas")
    texts = {row["llamada_id"]: row["transcripcion"] for row in rows.collect()}
    got = {row["llamada_id"]: {column.removesuffix("_llamada"): row[column] for column in mining.MINED_COLUMNS}
           for row in mine_calls(rows, mining.STRICT_RULES).collect()}
    assert got == {key: strict_by_hand(text) for key, text in texts.items()}


def test_strict_rules_avoid_false_hits(spark):
    # made-up lines for the test
    texts = ["Cliente: Soy de Lima", "Cliente: A las 3 p.m.", "Cliente: Con Ana Díaz-Paz", "Cliente: F",
             "Cliente: Vivo en San José desde 2020", "Cliente: hablo con otro agente", "Cliente: (300) 123-45.67"]
    got = [tuple(row)[2:] for row in mine_calls(calls(spark, texts), mining.STRICT_RULES).orderBy("llamada_id").collect()]
    assert got == [(None,) * 4 + ("Lima", None, None), (None,) * 7, ("Ana", "Díaz-Paz") + (None,) * 5,
                   (None,) * 6 + ("F",), (None,) * 4 + ("San José", None, None), (None,) * 7,
                   (None,) * 3 + ("3001234567",) + (None,) * 3]


def test_own_rules(spark):
    rules = [Rule(("apellido", "nombre"), r"(\w+), (\w+)", value="capital"),
             Rule(("genero",), r"\b(ella|él|elle)\b", recode={"ella": "Femenino", "él": "Masculino"})]
    texts = ["Cliente: RUIZ, ana", "Cliente: ella\nCliente: elle", "Cliente: Ella", None]
    got = [tuple(row)[2:] for row in mine_calls(calls(spark, texts), rules).orderBy("llamada_id").collect()]
    empty = (None,) * 7
    assert got == [("Ana", "Ruiz") + (None,) * 5, empty, empty, empty]


def test_no_rules_find_nothing(spark):
    assert tuple(mine_calls(calls(spark, ["Cliente: Soy Ana Ruiz"]), []).first())[2:] == (None,) * 7
