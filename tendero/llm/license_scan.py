"""Licence statements in texts, by known sentences and the order they come in.

Texts are read as plain words, so that line breaks, comment signs and quotes
don't matter, and every name of a licence becomes its SPDX identifier. Then

1. each known licence sentence becomes its identifier, whatever owner or
   product it names, and each notice that grants something under licences
   becomes their names; a mere mention doesn't count;
2. ordered rules turn sequences of these identifiers into licences, the most
   specific first. Any text may stand between two sentences.

A notice that gives no version states the licence's family, such as `GPL` or
`BSD`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every statement has one of these, in lower case; other texts need no reading.
ANCHORS = ("licen", "redistribut", "granted", "unencumbered", "commons", "gpl", "gfdl", "cc0", "bsd",
           "apache", "cddl", "eupl", "wtfpl", "odbl", "zlib", "expat")
#: Short names that other words contain count only where a notice may have them.
SHORT_NAMES = r"\bcc\W+(?:by|zero)\b|(?:under|to|by)\W+(?:\w+\W+){0,12}?(?:mit|isc|mpl|epl|ofl|afl)\b"

#: Texts become lower-case words of a-z and 0-9 with one space between them.
PLAIN = [
    (r"(?<=[0-9])\+", " or later "),
    (r"licen[sc]e\s*[:=]", "license is "),
    (r"licen[sc]e[-.](?:apache|mit|bsd)\b(?:\.(?:txt|md))?", " "),  # files
    (r"licenc", "licens"),
    (r"[^a-z0-9]+", " "),
]

_LATER = r" or (?:at your option )?(?:any )?(?:later|newer|higher|greater|above)(?: versions?)?"
_VERSION = r"(?: public)?(?: license)? ?(?:version|v)? ?([0-9])(?: ([0-9]))?(?![0-9])"


def _gnu(name: str, short: str) -> list[tuple[str, str]]:
    version = (rf"\b{short}(?: license)?(?: as published by the free software foundation(?: inc)?)?"
               r"(?: either)? ?(?:version|v)? ?([1-3])(?: ([0-3]))?(?![0-9])(?: of the license)?"
               r"(?: as published by the free software foundation(?: inc)?)?(?: either)?")
    return [(version + _LATER, f"<{name}-$1.$2-or-later>"), (version, f"<{name}-$1.$2-only>"),
            (rf"\b{short}\b", f"<{name}>")]


def _versioned(name: str, words: str) -> list[tuple[str, str]]:
    return [(rf"\b(?:{words}){_VERSION}", f"<{name}-$1.$2>"), (rf"\b(?:{words})\b", f"<{name}>")]


def _creative_commons(parts: str) -> tuple[str, str]:
    return (rf"\bcc by{parts}\b(?: license)?(?: version| v)?(?: ([1-4]) ([05])\b)?",
            f"<CC-BY{parts.upper().replace(' ', '-')}-$1.$2>")


#: Names of licences and what takes their place, in this order.
NAMES = [
    (r"\bversion ([0-9](?: [0-9])?)(" + _LATER + r")? of the "
     r"((?:gnu|apache|mozilla|eclipse|european|affero)(?: [a-z]+){0,4}? license|[al]?gpl|mpl|epl)\b",
     "$3 version $1$2"),
    (r"\b(?:gnu )?affero (?:general public license|gpl)\b", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library)(?: or lesser)? (?:general public license|gpl)\b", "lgpl"),
    (r"\b(?:gnu )?general public license\b", "gpl"),
    (r"\b(?:gnu )?free documentation license\b", "gfdl"),
    (r"\bgnu (?=[al]?gpl|gfdl)", ""),
    (r"\b([al]?gpl|gfdl) \1(?= |v?[0-9]|$)", "$1"),
    *_gnu("AGPL", "agpl"), *_gnu("LGPL", "lgpl"), *_gnu("GPL", "gpl"), *_gnu("GFDL", "gfdl"),
    (r"\b(?:https? )?creativecommons org licenses by\b", "cc by"),
    (r"\b(?:https? )?creativecommons org publicdomain zero\b", "cc0"),
    (r"\b(?:creative commons|cc) attribution\b", "cc by"),
    (r"\bcc by non ?commercial\b", "cc by nc"),
    (r"\bcc by( nc)? no ?deriv(?:ative|ativ)?(?:s| works)?\b", "cc by$1 nd"),
    (r"\bcc by( nc)? share ?alike\b", "cc by$1 sa"),
    *map(_creative_commons, (" nc sa", " nc nd", " nc", " nd", " sa", "")),
    (r"\b(?:creative commons )?(?:cc0|cc zero|creative commons zero)(?: license)?(?: version| v)?(?: ?1 0)?\b"
     r"(?: universal)?", "<CC0-1.0>"),
    *_versioned("Apache", r"apache(?: software)?(?= ?(?:public |license|version|v ?[12]|[12]\b)|[12]\b)"),
    *_versioned("MPL", r"mozilla public license(?: mpl)?|mpl"),
    *_versioned("EPL", r"eclipse public license(?: epl)?|epl"),
    *_versioned("EUPL", r"european union public licen[sc]e(?: eupl)?|eupl"),
    *_versioned("CDDL", r"common development and distribution license(?: cddl)?|cddl"),
    *_versioned("OFL", r"(?:sil )?open font license(?: ofl)?|(?:sil )?ofl"),
    *_versioned("BSL", r"boost software license"),
    *_versioned("Artistic", r"artistic license"),
    *_versioned("AFL", r"academic free license(?: afl)?|afl"),
    *_versioned("ODbL", r"(?:open data commons )?open database license(?: odbl)?|odbl"),
    (r"\b(?:0bsd|bsd zero clause|zero clause bsd|bsd 0 clause)\b", "<0BSD>"),
    (r"\b(?:bsd (?:2|two) clause|(?:2|two) clause bsd|(?:simplified|free) ?bsd)\b", "<BSD-2-Clause>"),
    (r"\b(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)\b", "<BSD-3-Clause>"),
    (r"\b(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)\b", "<BSD-4-Clause>"),
    (r"\bbsd\b(?! style| like| type)", "<BSD>"),
    (r"\bmit 0\b|\bmit no attribution\b", "<MIT-0>"),
    (r"\b(?:mit|expat)(?: x11| expat)?\b(?! style| like| type)", "<MIT>"),
    (r"\bisc\b(?! style| like| type)", "<ISC>"),
    (r"\bzlib(?: libpng)?\b", "<Zlib>"),
    (r"\bunlicense\b", "<Unlicense>"),
    (r"\bwtfpl\b|\bdo what the fuck you want to public license\b", "<WTFPL>"),
    # a version without a second number, and names without any
    (r"-\.(?:-only)?>", ">"),
    (r"\.(?=-o|>)", ".0"),
]

_ISC = (r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee "
        r"is hereby granted")
#: Known sentences, or the part that tells them, in words with names replaced; the first that fits counts.
SENTENCES = [
    ("title LGPL-3.0-only", r"<LGPL-3.0-only> 29 june 2007"),
    ("gnu-title $1", r"<((?:[AL]?GPL|GFDL)-[0-9.]+-only)> (?:[0-9]+ )?(?:february|june|november|march) [12][0-9]{3}\b"),
    ("gnu-end", r"end of terms and conditions|addendum how to use this license for your documents"),
    ("title Apache-2.0", r"<Apache-2.0> january 2004"),
    ("title CC0-1.0", r"legal code <CC0-1.0>"),
    ("bsd-grant", r"redistribution and use (?:of this software )?in source and binary forms with or without "
                  r"modification (?:are|is) permitted provided that the following conditions are met"),
    ("bsd-advertising", r"all advertising materials mentioning features"),
    ("bsd-endorsement", r"be used to endorse or promote products derived from"),
    ("apache-name", r"may not be called apache"),
    ("bsd-disclaimer", r"\bthis software is provided\b"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  r"associated documentation files? the software to deal in the software without restriction"),
    ("mit-conditions", r"to do so subject to the following conditions"),
    ("mit-no-conditions", r"to do so(?= the software is provided)"),
    ("only BSL-1.0", r"permission is hereby granted free of charge to any person or organization obtaining a copy of "
                     r"the software and accompanying documentation covered by this license"),
    ("only ISC", _ISC + r" provided that the above copyright notice and this permission notice appear in all copies"),
    ("only 0BSD", _ISC + r"(?! provided)"),
    ("only Zlib", r"permission is granted to anyone to use this software for any purpose including commercial "
                  r"applications and to alter it and redistribute it freely"),
    ("only HPND-sell-variant", r"permission to use copy modify distribute and sell this software and its "
                               r"documentation for any purpose is hereby granted"),
    ("only PostgreSQL", r"permission to use copy modify and distribute this software and its documentation for any "
                        r"purpose without fee and without a written agreement is hereby granted"),
    ("only HPND", r"permission to use copy modify and distribute this software and its documentation for any purpose "
                  r"(?:and )?(?:without fee )?is hereby granted"),
    ("only PSF-2.0", r"this license agreement is between the python software foundation"),
    ("only Unlicense", r"this is free and unencumbered software released into the public domain"),
]

#: What may stand between a permission and the clause that tells its licence.
_CLAUSES = r"(?:\[bsd-(?:advertising|endorsement)\]|<[^>]+>)*?"
#: Sequences of identifiers that make up a licence's text, in this order.
RULES = [
    # these texts end with a notice to copy, which says nothing about themselves
    ("$1", r"\[gnu-title ([^\]]+)\](?:(?!\[gnu-title).)*?\[gnu-end\](?:<[^>]+-or-later>)?"),
    ("$1", r"\[(?:title|only) ([^\]]+)\]"),
    ("Apache-1.1", rf"\[bsd-grant\]{_CLAUSES}\[apache-name\]"),
    ("BSD-4-Clause", rf"\[bsd-grant\]{_CLAUSES}\[bsd-advertising\]{_CLAUSES}\[bsd-endorsement\]"),
    ("BSD-3-Clause", rf"\[bsd-grant\]{_CLAUSES}\[bsd-endorsement\]"),
    ("BSD-2-Clause", r"\[bsd-grant\]"),
    ("MIT", r"\[mit-grant\]\[mit-conditions\]"),
    ("MIT-0", r"\[mit-grant\]\[mit-no-conditions\]"),
]

_ONE = r"<[A-Za-z0-9.-]+>"
_TERMS = r"(?: (?:the|a|an|this|its|terms?|conditions|and|of|your|choice|following|permissive|free|open|source|license)){0,8}"
#: Words that grant something under the licences named right after them.
NOTICE = (
    r"(?<!\b(?:not|never|longer|not be|cannot be|should be|would be|could be|other software that is) )"
    # what holds for many others is no statement of one's own
    r"(?<!\b(?:many|most|some|several|few|other) [a-z0-9]{1,20} (?:are|were|is) )\b(?:"
    r"(?:(?:re|sub)?licensed?|licenses|released?|(?:re)?distributed?|modify|available|published|provided|covered"
    r"|offered|shared|issued|used?|dedicated|open sourced|copied|copying)(?: (?!not )[a-z0-9]+){0,6}? under"
    r"|subject to|governed by|bound by|license is|license identifier(?: is)?)"
    rf"(?:(?: either| both| any| one)(?: of)?{_TERMS}(?: licenses)? {_ONE}(?:(?: [a-z0-9]+){{0,16}}? {_ONE})?"
    rf"|{_TERMS} {_ONE})"
    rf"(?:(?: license)?(?: and| or){{1,2}}(?: under)?{_TERMS} {_ONE}){{0,4}}"
    rf"|\b(?:is|are) {_ONE} licensed\b")


def replaced(text: Column, changes: list[tuple[str, str]]) -> Column:
    return reduce(lambda done, change: F.regexp_replace(done, *map(F.lit, change)), changes, text)


def sentence_ids(text: Column) -> Column:
    """A text's known sentences as `[identifier]` and its notices' licences as `<SPDX>`, in order."""
    named = replaced(F.lower(text), PLAIN + NAMES)
    marked = replaced(named, [(words, f"[{name}]") for name, words in SENTENCES])
    found = F.regexp_extract_all(marked, F.lit(rf"\[[^\]]+\]|{NOTICE}"), F.lit(0))
    return F.flatten(F.transform(found, lambda x: F.regexp_extract_all(x, F.lit(r"\[[^\]]+\]|<[^>]+>"), F.lit(0))))


def statements(text: Column) -> Column:
    """The licences of a text's passages and notices, as `<SPDX>-text` and `<SPDX>-notice`."""
    ruled = replaced(F.array_join(sentence_ids(text), ""), [(ids, f"{{{name}}}") for name, ids in RULES])
    stated = F.regexp_extract_all(ruled, F.lit(r"\{[^}]+\}|<[^>]+>"), F.lit(0))
    return F.array_distinct(F.transform(stated, lambda x: F.concat(
        F.regexp_replace(x, r"[{}<>]", ""), F.when(F.startswith(x, F.lit("{")), "-text").otherwise("-notice"))))


def may_state(text: Column) -> Column:
    """Whether a text has words that every licence statement needs."""
    # a one-element array gives the lower-cased text a name, so that it is made once
    return F.exists(F.array(F.lower(text)), lambda words: reduce(
        Column.__or__, (F.contains(words, F.lit(x)) for x in ANCHORS)) | words.rlike(SHORT_NAMES))


def licenses(found: Column) -> Column:
    """The statements' licences, each once, sorted; families only if no version is stated."""
    names = F.array_distinct(F.transform(found, lambda x: F.regexp_replace(x, "-(?:text|notice)$", "")))
    return F.transform(F.array(names), lambda all_names: F.array_sort(F.filter(
        all_names, lambda name: ~F.exists(all_names, lambda other: F.startswith(other, F.concat(name, F.lit("-")))
                                          & F.substr(other, F.length(name) + 2).rlike("^[0-9][.-]")))))[0]


def license_scan(text: Column) -> Column:
    """A struct of the `licenses` that each whole text states and the `sentences` that do.

    Both are empty for null and empty texts and those that state no licence.
    """
    none = F.array().cast("array<string>")
    found = F.when(may_state(text), statements(text)).otherwise(none)
    return F.transform(F.array(found), lambda x: F.struct(
        F.when(F.size(x) > 0, licenses(x)).otherwise(none).alias("licenses"), x.alias("sentences")))[0]
