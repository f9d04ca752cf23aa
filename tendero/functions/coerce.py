"""Coercion of loosely typed text (staged CSV, exports of other tools) to a
table's declared types.

Rules, by declared type:

* integers: a number written as text, truncated toward zero (``7.0`` is 7,
  ``3.9`` is 3);
* booleans: ``true``/``false`` in any case, or a number whose integer part is
  non-zero (``1``, ``2``, ``1.0``) for true and zero for false;
* decimals: a number rounded to the declared scale, halves away from zero,
  failing when it does not fit the declared precision;
* dates: ``YYYY-MM-DD`` naming a real calendar day;
* text: unchanged.

Empty text and ``NaN`` (any case) are null. A value that does not convert is
null and its column is named in ``fallidas``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.schema import TableSpec

NUMBER = T.DecimalType(38, 18)


def _missing(raw: Column) -> Column:
    return raw.isNull() | (F.trim(raw) == "") | (F.lower(F.trim(raw)) == "nan")


def coerce_value(raw: Column, dtype: T.DataType) -> Column:
    """``raw`` text converted to ``dtype`` by the rules above, or null."""
    number = raw.try_cast(NUMBER)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return number.try_cast(dtype)
    if isinstance(dtype, T.BooleanType):
        word = F.lower(F.trim(raw))
        return (F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False))
                .otherwise(number.try_cast("long") != 0))
    if isinstance(dtype, T.DecimalType):
        rounded = F.round(number, dtype.scale)
        limit = F.lit(10 ** (dtype.precision - dtype.scale))
        return F.when(F.abs(rounded) < limit, rounded.cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(raw, "yyyy-MM-dd"))
    return raw.cast(dtype)


def coerce_strictly(name: str, dtype: T.DataType) -> Column:
    """The text column ``name`` converted by the rules above; a value that does
    not convert raises."""
    raw = F.col(name)
    if isinstance(dtype, T.StringType):
        return raw
    value = F.when(~_missing(raw), coerce_value(raw, dtype))
    refused = F.raise_error(F.concat(F.lit(f"{name}: not a {dtype.simpleString()}: "), raw)).cast(dtype)
    return F.when(~_missing(raw) & value.isNull(), refused).otherwise(value)


def coerce_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The table's columns (text in ``df``) in declared types, plus
    ``fallidas``: columns whose non-empty value did not convert."""
    values, failed = {}, []
    for field in spec.schema.fields:
        raw = F.col(field.name).cast("string")
        if isinstance(field.dataType, T.StringType):
            values[field.name] = F.col(field.name)
            continue
        value = F.when(~_missing(raw), coerce_value(raw, field.dataType))
        values[field.name] = value
        failed.append(F.when(~_missing(raw) & value.isNull(), F.lit(field.name)))
    fallidas = F.filter(F.array(*failed), lambda x: x.isNotNull()) if failed else F.array()
    return df.select(*[values[f.name].alias(f.name) for f in spec.schema.fields],
                     fallidas.cast("array<string>").alias("fallidas"))
