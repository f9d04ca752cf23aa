"""Operators on single texts, held against libraries and brute force."""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm.corpus import documents, texts
from tendero.llm import byte_bpe, license_scan, quality_rules, token_counts
from tendero.llm.pretokens import PATTERN

VOCABULARIES = os.environ["TOKENIZER_DIR"]


def by_id(frame, *columns):
    return {row["doc_id"]: tuple(row[c] for c in columns) if len(columns) > 1 else row[columns[0]]
            for row in frame.collect()}


def test_token_counts_equal_the_librarys(spark):
    path = f"{VOCABULARIES}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    got = by_id(documents(spark).select("doc_id", token_counts.token_count(F.col("text"), path)
                                        .alias("tokens")), "tokens")
    assert got == {at: len(library.encode(text or "", add_special_tokens=False).ids)
                   for at, text in enumerate(texts())}


def test_other_tokenizers_are_refused(spark):
    with pytest.raises(ValueError):
        token_counts.token_count(F.col("text"), f"{VOCABULARIES}/word_bpe_49k.json")


def test_token_ids_equal_the_librarys_and_decode_to_the_text(spark):
    path = f"{VOCABULARIES}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = documents(spark).select("doc_id", "text", byte_bpe.encode(F.col("text"), path).alias("ids"))
    rows = ids.select("*", byte_bpe.decode(F.col("ids"), path).alias("back"),
                      byte_bpe.round_trip(F.col("text"), path).alias("both")).collect()
    assert len(rows) == len(texts())
    for row in rows:
        text = row["text"] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["back"]) == text.encode()
        assert bytes(row["both"]["ids"]) == b"".join(i.to_bytes(4, "little") for i in row["ids"])
        assert bytes(row["both"]["decoded"]) == text.encode()


def quality_by_hand(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = defaultdict(list)
    for at in range(len(words) - 2):
        windows[tuple(words[at:at + 3])].append(at)
    repeated = {at + i for found in windows.values() if len(found) > 1 for at in found for i in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def ngram_share_by_hand(text: str, n: int) -> float:
    words, seen, inside = text.split(), set(), set()
    for at in range(len(words) - n + 1):
        gram = tuple(words[at:at + n])
        inside.update(range(at, at + n) if gram in seen else ())
        seen.add(gram)
    return sum(len(words[at]) for at in inside) / sum(map(len, words))


def test_quality_measures(spark):
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = documents(spark).select("doc_id", quality_rules.quality(F.col("text")).alias("q")).select(
        "doc_id", "q.*")
    assert by_id(rows, *columns) == {at: quality_by_hand(text) for at, text in enumerate(texts())}
    for row in rows.collect():
        text = texts()[row["doc_id"]] or ""
        assert row["base_failed"] == (row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"])
        assert not (row["base_failed"] and row["kept"])
        if row["n_words"] > 10 and text.isascii():
            assert row["share_5"] == pytest.approx(ngram_share_by_hand(text, 5))
            assert row["share_10"] == pytest.approx(ngram_share_by_hand(text, 10))


def test_text_with_a_large_repeated_part_goes():
    plain = " ".join(f"w{i}" for i in range(100))
    assert quality_rules.measure(plain)["kept"]
    assert not quality_rules.measure(plain + " " + " ".join(f"w{i}" for i in range(30)))["kept"]


def test_licenses(spark):
    wrapped = ("# Copyright\nLicensed under the Apache License, Version 2.0 (the \"License\");\n"
               "you may not use this file except in compliance with\nthe License. "
               "You may obtain a copy of the License at\nhttp://example.org")
    rows = [None, "", "No licence here.", "Some text.\nReleased under the MIT License.",
            "no stop before\nLicensed under CC BY-NC 4.0.", wrapped,
            "Released under the MIT License. Licensed under the Apache License, Version 2.0.",
            "This work is licensed under the GNU General Public License, version 3.\n" * 3]
    found = documents(spark, rows).select(
        "doc_id", license_scan.license_scan(F.col("text")).alias("f")).select("doc_id", "f.*")
    assert by_id(found, "licenses") == {
        0: [], 1: [], 2: [], 3: ["MIT"], 4: ["CC-BY-NC-4.0"], 5: ["Apache-2.0"],
        6: ["Apache-2.0", "MIT"], 7: ["GPL-3.0-only"]}


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""
OWNER = """3. Neither the name of Example Labs, Inc. nor the names of its contributors may be
   used to endorse or promote products derived from this software."""
GNU = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {} General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction{}, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:
THE SOFTWARE IS PROVIDED "AS IS"."""
STATED = [
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("Widgets is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy "
     "of the MPL was not distributed with this\n// file, You can obtain one at", ["MPL-2.0"]),
    (GNU.format("Lesser", "2.1"), ["LGPL-2.1-or-later"]), (GNU.format("Affero", "3"), ["AGPL-3.0-or-later"]),
    (GNU.format("", "2"), ["GPL-2.0-or-later"]),
    ("modify it under the terms of the GNU General Public License version 2 as published by the Free "
     "Software Foundation.", ["GPL-2.0-only"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted, provided that the above copyright notice and this permission notice appear in all "
     "copies.", ["ISC"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
     ["CC-BY-SA-4.0"]),
    ("This work is dedicated to the public\ndomain under CC0 1.0.", ["CC0-1.0"]),
    (BSD.format(OWNER), ["BSD-3-Clause"]), (BSD.format(""), ["BSD-2-Clause"]),
    (BSD.format("") + BSD.format(OWNER), ["BSD-2-Clause", "BSD-3-Clause"]),
    ("Licensed under either of\n * Apache License, Version 2.0 ([LICENSE-APACHE](LICENSE-APACHE))\n"
     " * MIT license ([LICENSE-MIT](LICENSE-MIT))\nat your option.", ["Apache-2.0", "MIT"]),
    ("# SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0-or-later"]),
    ("Released under GPLv2+.", ["GPL-2.0-or-later"]), ("Released under the BSD license.", ["BSD"]),
    ("This manual is published under the GFDL 1.3.", ["GFDL-1.3-only"]),
    ("Published under CC Zero.", ["CC0-1.0"]), ("Released under CC\nBY 4.0.", ["CC-BY-4.0"]),
    (BSD.format("2. " + "A long clause goes on and on. " * 400 + OWNER), ["BSD-3-Clause"]),
    # a licence's own sentences, with any text between them
    (MIT.format(" " + "and so on " * 60), ["MIT"]), (MIT.format(""), ["MIT"]),
    (MIT.format("").replace(", subject to the following conditions:", "."), ["MIT-0"]),
    (BSD.format("3. All advertising materials mentioning features must say so.\n" + OWNER), ["BSD-4-Clause"]),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\nTerms. Works under the LGPL are others.\nEND OF TERMS AND "
     "CONDITIONS\nHow to Apply These Terms to Your New Programs\n" + GNU.format("", "2"), ["GPL-2.0-only"]),
    ("Neither name may be used to endorse or promote products derived from this.", []),
    ("This article explains why many projects are released under the MIT License.", []),
    ("It is not licensed under the MIT License.", []), ("The MIT License is short, the GPL is long.", []),
]


def test_licences_in_their_usual_wording(spark):
    found = documents(spark, [text for text, _ in STATED]).select(
        "doc_id", license_scan.license_scan(F.col("text")).alias("f")).select("doc_id", "f.*")
    assert by_id(found, "licenses") == {at: names for at, (_, names) in enumerate(STATED)}
    assert all(bool(row["licenses"]) == bool(row["sentences"]) for row in found.collect())


def test_sentences_become_identifiers_in_their_order(spark):
    text = BSD.format(OWNER) + "\nThe manual is licensed under the MIT License."
    found = documents(spark, [text]).select(license_scan.sentence_ids(F.col("text")).alias("ids"))
    assert found.first()["ids"] == ["[bsd-grant]", "[bsd-endorsement]", "[bsd-disclaimer]", "<MIT>"]


def test_no_notice_is_passed_over_unread(spark):
    names = ["the GNU GPL", "AGPL", "LGPL", "GFDL", "CC BY", "cc-by-sa", "CC\tZERO", "CC0", "Apache", "MPL", "EPL",
             "EUPL", "CDDL", "OFL", "ODbL", "AFL", "0BSD", "BSD", "MIT", "Expat", "ISC", "zlib", "WTFPL",
             "Creative\nCommons Zero", "either of the terms of your choice of the following MIT"]
    found = documents(spark, [f"Published under {name} 2" for name in names]).select(
        license_scan.may_state(F.col("text")).alias("read"),
        F.size(license_scan.statements(F.col("text"))).alias("n"))
    assert found.where("read AND n > 0").count() == len(names)


def test_empty_tables(spark):
    none = documents(spark, []).select(
        quality_rules.quality(F.col("text")), license_scan.license_scan(F.col("text")),
        token_counts.token_count(F.col("text"), f"{VOCABULARIES}/byte_bpe_50k.json"))
    assert none.count() == 0
