"""Text column expressions used to clean customer records.

All of them are built from Spark's own string and regex functions, so they run
inside the JVM next to the data; none goes through Python. Patterns use
Java's ``(?U)`` flag so that ``\\s``, ``\\d`` and case folding follow Unicode,
and the whitespace class also holds the four information separators
(U+001C..U+001F) that Python counts as whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Any Unicode whitespace character (use inside a ``(?U)`` pattern).
WS = r"[\s\x1c-\x1f]"

#: Gender spellings recoded by the cleaning step; any other value passes.
GENDER_RECODE = {
    "F": "Femenino", "f": "Femenino", "Mujer": "Femenino", "mujer": "Femenino",
    "M": "Masculino", "m": "Masculino", "Hombre": "Masculino", "hombre": "Masculino",
    "No binario": "Otro", "no binario": "Otro", "Otro": "Otro", "otro": "Otro",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(_col(c), rf"(?U)\A{WS}+|{WS}+\z", "")


def squeeze_ws(c: Column | str) -> Column:
    """Collapse every whitespace run to one space, then strip."""
    return F.trim(F.regexp_replace(_col(c), rf"(?U){WS}+", " "))


def normalize_email(c: Column | str) -> Column:
    """Lower-case (full Unicode) and strip; no validation."""
    return strip_ws(F.lower(_col(c)))


def normalize_gender(c: Column | str) -> Column:
    """Exact whole-value recode of the known gender spellings."""
    c = _col(c)
    mapping = F.create_map(*[F.lit(x) for kv in GENDER_RECODE.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, c), c)


def normalize_phone(c: Column | str) -> Column:
    """Digits of a phone with any extension dropped; null unless 7-15 digits.

    Strip; drop a final ``x``/``X`` plus digits; drop a final ``ext``,
    ``ext.`` or ``extension`` (any case), optional whitespace and digits; keep
    the digits. A leading ``+`` is not kept.
    """
    c = _col(c)
    s = strip_ws(c)
    s = strip_ws(F.regexp_replace(s, r"(?U)[xX]\d+\z", ""))
    s = strip_ws(F.regexp_replace(s, rf"(?iU)(?:ext\.?|extension){WS}*\d+\z", ""))
    digits = F.regexp_replace(s, r"(?U)\D", "")
    n = F.length(digits)
    return F.when(strip_ws(c) == "", F.lit(None).cast("string")) \
        .when((n >= 7) & (n <= 15), digits)


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Unlike ``initcap``, which only breaks on spaces, a run ends at any
    non-letter: ``o'neil`` gives ``O'Neil`` and ``3ra`` gives ``3Ra``.
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substr(r, F.lit(1), F.lit(1))),
                                  F.lower(F.substr(r, F.lit(2)))))
        .otherwise(r))
    return F.when(c.isNotNull(), F.array_join(cased, ""))
