"""Rules that read customer profile fields out of call transcript lines.

A rule is data: the fields it writes, a pattern whose groups hold their values
and how values are written. A list of rules compiles into one Column over a
line, so it can run on an exploded table of lines or inside ``transform`` over a
call's array of lines without leaving the JVM. A rule searches for the first
(leftmost) hit in the line; the first rule of the list that fires ends the line.

``DEFAULT_RULES``, in the order they are tried:

1. phone   - fires only when the hit holds a valid 7-15 digit phone
2. age     - ``Tengo N años`` (case-sensitive)
3. gender  - a full gender word (rule a), else a short form (rule b) that may
             fire without a value
4. name    - two or more words after ``me llamo``, ``soy``, ``con``, ``habla``
5. e-mail  - first ``local@domain.tld``
6. city    - words after ``soy de``, ``vivo en``, ``ciudad es``, ``resido en``

``STRICT_RULES`` avoid most false hits of these: "Soy de Lima" names a city and
nobody, and "a las 3 p.m." says nothing of gender.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendero.functions.text import WS, strip_ws, title_case

#: Prefix that marks a line spoken by the customer.
CUSTOMER_PREFIX = "Cliente:"
VALID_PHONE = r"(?U)\A\+?\d{7,15}\z"


@dataclass(frozen=True)
class Rule:
    """One mining rule; lists of them can be kept as JSON or in a table.

    ``pattern`` is a Java regular expression with a group for each of the one
    or two ``fields``; groups match at least one character. ``value`` says how a
    group is written: ``text`` as it is, ``lower``, ``title`` or ``capital``
    case, or ``phone``: digits and ``+`` only, and the rule fires only if 7 to
    15 digits are left. With ``recode`` a group's lower-case text is looked up
    instead, and the rule fires with a null for text that isn't there.

    ``search`` is what the pattern is held against: the ``line`` with its
    speaker tag, the ``answer`` after the tag, or the line with ``every_tag``
    removed; the last two are stripped of white space.
    """

    fields: tuple[str, ...]
    pattern: str
    value: str = "text"
    search: str = "answer"
    recode: dict[str, str] | None = None


# A whole word: not preceded or followed by a letter, digit or underscore.
_NOT_WORD = r"[\p{L}\p{N}_]"
# Letters of a name or city word: a-z and á é í ó ú ñ, in either case.
# Only the lead-in words ignore case; other letters (ü, İ, ...) end a word.
_WORD = "[A-Za-zÁÉÍÓÚÑáéíóúñ][A-Za-zÁÉÍÓÚÑáéíóúñ]+"

# Lead-ins of a phone number are tried in this order at each position.
PHONE = Rule(("telefono",), rf"(?iU)(?:número es|teléfono es|es el|es){WS}*([+\d\s\x1c-\x1f.\-()]+)",
             value="phone", search="every_tag")
AGE = Rule(("edad",), rf"(?U)[Tt]engo{WS}+(\d{{1,3}}){WS}+años", search="line")
GENDER = Rule(("genero",), rf"(?iU)(?<!{_NOT_WORD})(femenino|masculino|mujer|hombre|no binario|otro)(?!{_NOT_WORD})",
              value="capital", search="line")
GENDER_SHORT = Rule(
    ("genero",), rf"(?iU)(?<!{_NOT_WORD})(femenino|masculino|mujer|hombre|f|m|no binario|nobinario|no-binario|otro)"
                 rf"(?!{_NOT_WORD})",
    search="line", recode=dict.fromkeys(("no binario", "nobinario", "no-binario", "otro"), "Otro"))
NAME = Rule(("nombre", "apellido"), rf"(?U)(?iu:me llamo|soy|con|habla){WS}+({_WORD}) ({_WORD}(?: {_WORD})*)",
            search="line")
EMAIL = Rule(("email",), r"([a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,})", value="lower", search="line")
CITY = Rule(("ciudad",), rf"(?U)(?iu:soy de|vivo en|ciudad es|resido en){WS}+"
                         rf"({_WORD}(?:{WS}+[A-Za-zÁÉÍÓÚÑáéíóúñ]+)*)", value="title", search="line")

DEFAULT_RULES = (PHONE, AGE, GENDER, GENDER_SHORT, NAME, EMAIL, CITY)

_L = "[a-záéíóúüñ]"
STRICT_RULES = (
    Rule(("email",), r"(?iu)([a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,})", value="lower"),
    Rule(("telefono",), r"([+(]?[0-9][0-9 .()-]{6,})", value="phone"),
    Rule(("edad",), r"(?iu)tengo ([0-9]{1,3}) años"),
    Rule(("ciudad",), rf"(?iu)(?:soy de|vivo en|ciudad es|resido en) ({_L}+(?: (?!desde ){_L}+)*)", value="title"),
    Rule(("nombre", "apellido"), rf"(?iu)(?:me llamo|nombre es|habla|soy|^con) ({_L}+) ({_L}+(?:[ '-]{_L}+)*)"),
    Rule(("genero",), r"(?iu)^(?:soy )?(femenino|masculino|mujer|hombre|no[ -]?binario|[fm]$)"),
)


def is_customer_line(line: Column) -> Column:
    return line.startswith(CUSTOMER_PREFIX)


def _capitalize(c: Column) -> Column:
    return F.concat(F.upper(F.substr(c, F.lit(1), F.lit(1))), F.lower(F.substr(c, F.lit(2))))


def _phone(c: Column) -> Column:
    digits = F.regexp_replace(c, r"(?U)[^\d+]", "")
    return F.when(digits.rlike(VALID_PHONE), digits)


SEARCHED = {
    "line": lambda line: line,
    "answer": lambda line: strip_ws(F.substr(line, F.lit(len(CUSTOMER_PREFIX) + 1))),
    "every_tag": lambda line: strip_ws(F.replace(line, F.lit(CUSTOMER_PREFIX), F.lit(""))),
}
WRITTEN = {"text": lambda value: value, "lower": F.lower, "title": title_case, "capital": _capitalize,
           "phone": _phone}


def group_of(line: Column, rule: Rule, at: int = 0) -> Column:
    """What a rule's pattern finds for one of its fields, or null without a hit."""
    return F.nullif(F.regexp_extract(SEARCHED[rule.search](line), rule.pattern, at + 1), F.lit(""))


def value_of(line: Column, rule: Rule, at: int = 0) -> Column:
    """The value that a rule gives for one of its fields, as text, or null."""
    found = group_of(line, rule, at)
    if rule.recode is None:
        return WRITTEN[rule.value](found)
    value = F.lit(None).cast("string")
    for text, code in rule.recode.items():
        value = F.when(F.lower(found) == text, code).otherwise(value)
    return value


def fired(line: Column, rule: Rule) -> Column:
    """Whether a rule fires on a line."""
    return (value_of(line, rule) if rule.value == "phone" else group_of(line, rule)).isNotNull()


def line_hit(line: Column, rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """The first rule that fires on a customer line, as (regla, valor, valor2).

    ``regla`` is the rule's place in the list; ``valor2`` is the value of its
    second field. Null when no rule fires.
    """
    hit = F.lit(None).cast("struct<regla:int,valor:string,valor2:string>")
    for place, rule in reversed(list(enumerate(rules))):
        second = value_of(line, rule, 1) if len(rule.fields) > 1 else F.lit(None).cast("string")
        hit = F.when(fired(line, rule), F.struct(
            F.lit(place).alias("regla"), value_of(line, rule).alias("valor"), second.alias("valor2"))).otherwise(hit)
    return hit


def transcript_lines(text: Column) -> Column:
    """The stripped transcript split on ``\\n`` (null for a null text)."""
    return F.split(strip_ws(text), "\n", -1)


def line_hits(text: Column, rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """The hit of every customer line of a transcript that fires, in order."""
    lines = F.filter(transcript_lines(text), is_customer_line)
    return F.filter(F.transform(lines, lambda line: line_hit(line, rules)), lambda h: h.isNotNull())


def fields_from_hits(hits: Column, rules: Sequence[Rule] = DEFAULT_RULES) -> dict[str, Column]:
    """The seven ``*_llamada`` fields from a call's line hits: across lines
    the last firing of a field wins, even when it writes null."""
    def last(field: str) -> Column:
        first, second = ([place for place, rule in enumerate(rules) if rule.fields[at:at + 1] == (field,)]
                         for at in (0, 1))
        hit = F.try_element_at(F.filter(hits, lambda h: h["regla"].isin(*first, *second)), F.lit(-1))
        if first and second:
            return F.when(hit["regla"].isin(*first), hit["valor"]).otherwise(hit["valor2"])
        return hit["valor2"] if second else hit["valor"]

    return {column: last(column.removesuffix("_llamada")).cast("int" if column == "edad_llamada" else "string")
            for column in MINED_COLUMNS}


#: Output order of the mined fields.
MINED_COLUMNS = ("nombre_llamada", "apellido_llamada", "email_llamada", "telefono_llamada",
                 "ciudad_llamada", "edad_llamada", "genero_llamada")
