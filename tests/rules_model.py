"""What cleaning and mining should give, worked out character by character.

Tests run this scanner over whole tables and random text and compare with the
Spark expressions.
"""

from __future__ import annotations

import re
from itertools import takewhile
from string import ascii_letters, digits

PROFILE = ("nombre", "apellido", "email", "telefono", "ciudad", "edad", "genero")
GENDERS = {"Femenino": ("F", "f", "Mujer", "mujer"), "Masculino": ("M", "m", "Hombre", "hombre"),
           "Otro": ("No binario", "no binario", "Otro", "otro")}
NAME_LETTERS = ascii_letters + "ÁÉÍÓÚÑáéíóúñ"


def squeeze(value):
    return value if value is None else " ".join(re.split(r"\s+", value)).strip()


def email(value):
    return value and value.strip().lower()


def gender(value):
    return next((name for name, spellings in GENDERS.items() if value in spellings), value)


def title(value):
    before = [" ", *(value or "")]
    return value and "".join(c.lower() if b.isalpha() else c.upper() if c.isalpha() else c
                             for b, c in zip(before, value))


def phone(value):
    rest = (value or "").strip()
    for marks, gap in ((("x",), False), (("extension", "ext.", "ext"), True)):
        stem = rest.rstrip(digits)
        if stem != rest:
            stem = stem.rstrip() if gap else stem
            cut = next((len(mark) for mark in marks if stem.lower().endswith(mark)), 0)
            rest = stem[:-cut].strip() if cut else rest
    number = "".join(c for c in rest if c in digits)
    return number if 7 <= len(number) <= 15 else None


def clean_row(row: dict) -> dict:
    """A user row with all cleaning steps applied."""
    steps = {"nombre": title, "apellido": title, "ciudad": title, "email": email,
             "genero": gender, "telefono": phone}
    return {name: steps[name](squeeze(value)) if name in steps else value for name, value in row.items()}


def places_after(line: str, phrases: tuple[str, ...], whole_words: bool = False):
    """(phrase as written, what follows) at every place of a phrase, from the left."""
    for at in range(len(line)):
        for phrase in phrases:
            found, rest = line[at:at + len(phrase)], line[at + len(phrase):]
            edges = (line[at - 1:at] if at else "") + "|" + rest[:1]
            if found.lower() == phrase and not (
                    whole_words and any(c.isalnum() or c == "_" for c in edges)):
                yield found, rest


def run_of(text: str, allowed: str, spaces: bool = False) -> str:
    return "".join(takewhile(lambda c: c in allowed or (spaces and c.isspace()), text))


def line_phone(line):
    body = line.replace("Cliente:", "").strip()
    for _, rest in places_after(body, ("número es", "teléfono es", "es el", "es")):
        if run := run_of(rest, digits + "+.-()", spaces=True):
            kept = "".join(c for c in run if c in digits + "+")
            number = kept.removeprefix("+")
            return kept if number.isdigit() and 7 <= len(number) <= 15 else None
    return None


def line_age(line):
    for found, rest in places_after(line, ("tengo",)):
        number = run_of(rest.lstrip(), digits)
        after = rest.lstrip()[len(number):]
        if (found[1:] == "engo" and rest[:1].isspace() and 1 <= len(number) <= 3
                and after[:1].isspace() and after.lstrip().startswith("años")):
            return int(number)
    return None


def line_gender(line):
    """(whether the line states a gender, the value it gives)."""
    full = ("femenino", "masculino", "mujer", "hombre", "no binario", "otro")
    for found, _ in places_after(line, full, whole_words=True):
        return True, found.capitalize()
    for found, _ in places_after(line, ("f", "m", "nobinario", "no-binario"), whole_words=True):
        return True, "Otro" if "binario" in found.lower() else None
    return False, None


def line_name(line):
    for _, rest in places_after(line, ("me llamo", "soy", "con", "habla")):
        words = run_of(rest.lstrip(), NAME_LETTERS + " ").split(" ")
        named = list(takewhile(lambda word: len(word) > 1, words))
        if rest[:1].isspace() and len(named) > 1:
            return named[0], " ".join(named[1:])
    return None


def line_email(line):
    found = re.search(r"[\w.%+-]+@[a-z0-9.-]+\.[a-z]{2,}", line, re.ASCII | re.IGNORECASE)
    return found and found[0].lower()


def line_city(line):
    for _, rest in places_after(line, ("soy de", "vivo en", "ciudad es", "resido en")):
        place = run_of(rest.lstrip(), NAME_LETTERS, spaces=True).rstrip()
        if rest[:1].isspace() and len(run_of(place, NAME_LETTERS)) > 1:
            return title(place)
    return None


def customer_lines(text):
    return [(at, line) for at, line in enumerate((text or "").strip().split("\n"))
            if line.startswith("Cliente:")]


def stated(line: str) -> dict:
    """The fields that a line gives: those of the first rule that it meets."""
    fired, value = line_gender(line)
    name = line_name(line) or (None, None)
    candidates = ({"telefono": line_phone(line)}, {"edad": line_age(line)},
                  {"genero": value or (fired and "")}, {"nombre": name[0], "apellido": name[1]},
                  {"email": line_email(line)}, {"ciudad": line_city(line)})
    return next((fields for fields in candidates if next(iter(fields.values())) not in (None, False)), {})


def mine(text) -> dict:
    """The seven fields of a call; later lines win."""
    merged = dict.fromkeys(PROFILE)
    for _, line in customer_lines(text):
        merged |= stated(line)
    return {f"{field}_llamada": value if value != "" else None for field, value in merged.items()}
