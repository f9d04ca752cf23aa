"""Cleaning of user records: whitespace, e-mail, gender, phone and name case.

Each step rewrites some columns in place and keeps every row; a step whose
column is absent leaves the frame unchanged. All work is one projection.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tendero.functions import text

#: Text profile fields whose whitespace is squeezed (``pais`` is left alone).
SQUEEZED = ("nombre", "apellido", "email", "telefono", "ciudad", "genero")
#: Fields title-cased run of letters by run of letters.
TITLED = ("nombre", "apellido", "ciudad")


def _apply(df: DataFrame, cols: Iterable[str], fn) -> DataFrame:
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: fn(c) for c in present}) if present else df


def squeeze_whitespace(df: DataFrame, cols: Iterable[str] = SQUEEZED) -> DataFrame:
    return _apply(df, cols, text.squeeze_ws)


def normalize_email(df: DataFrame, col: str = "email") -> DataFrame:
    return _apply(df, [col], text.normalize_email)


def normalize_gender(df: DataFrame, col: str = "genero") -> DataFrame:
    return _apply(df, [col], text.normalize_gender)


def normalize_phone(df: DataFrame, col: str = "telefono") -> DataFrame:
    return _apply(df, [col], text.normalize_phone)


def title_case(df: DataFrame, cols: Iterable[str] = TITLED) -> DataFrame:
    return _apply(df, cols, text.title_case)


#: Per column, the composed cleaning of ``clean_users``; other columns pass.
CLEANING = {
    "nombre": lambda c: text.title_case(text.squeeze_ws(c)),
    "apellido": lambda c: text.title_case(text.squeeze_ws(c)),
    "email": lambda c: text.normalize_email(text.squeeze_ws(c)),
    "telefono": lambda c: text.normalize_phone(text.squeeze_ws(c)),
    "ciudad": lambda c: text.title_case(text.squeeze_ws(c)),
    "genero": lambda c: text.normalize_gender(text.squeeze_ws(c)),
}


def clean_users(df: DataFrame) -> DataFrame:
    """Squeeze whitespace, then normalize e-mail, gender and phone, then
    title-case names and city, each on the result of the one before."""
    return (df.transform(squeeze_whitespace)
              .transform(normalize_email)
              .transform(normalize_gender)
              .transform(normalize_phone)
              .transform(title_case))
