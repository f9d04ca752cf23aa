"""Python functions of one text as Spark column functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

#: Results that are held as Python objects.
AT_ONCE = 256


def column_function(prepare: Callable[[], Callable[[Any], Any]],
                    result: DataType) -> Callable[[Column], Column]:
    """Turn a function of one value into a column function over Arrow batches.

    `prepare` runs once per task and returns the function, so that vocabularies
    and models load once. Texts are taken one at a time and results handed on
    a few at a time, so that a batch never exists as Python objects. The result is marked as not to be
    repeated, so that a later filter on it doesn't compute it again.
    """
    arrow_type = to_arrow_type(result)

    @F.arrow_udf(returnType=result)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for values in batches:
            for start in range(0, len(values), AT_ONCE):
                yield pa.array([function(value.as_py()) for value in values[start:start + AT_ONCE]],
                               arrow_type)

    return apply.asNondeterministic()
