"""Operators that compare documents with each other or with a benchmark."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from llm.corpus import documents, prose, texts
from tendero.llm import decontamination, simhash, warc
from tendero.llm.decontamination import contamination
from tendero.operators.components import smallest_reachable
from tendero.session import fresh_dir


def fingerprint_by_hand(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [words[i:i + 3] for i in range(len(words) - 2)] or [words] * bool(words)
    hashes = [xxh64_intdigest(" ".join(x), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components_by_hand(prints: dict[int, int], radius: int) -> dict[int, int]:
    root = {x: x for x in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates(spark):
    rows = texts()[:40] + [texts()[8] + " x", texts()[20], ""]
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"])
           for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    prints = {at: fingerprint_by_hand(text) for at, text in enumerate(rows)}
    roots = components_by_hand(prints, 2)
    assert got == {at: (prints[at], roots[at]) for at in prints}


def test_close_fingerprints_are_linked_in_tiles_and_slices(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 5)
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(60)]
    values += [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values for _ in "ab"]
    values = list(dict.fromkeys(values + [values[0] ^ (1 << 60) ^ (1 << bit) for bit in range(50)]))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in signed], "fp long")
    root = {r["node"]: r["root"] for r in smallest_reachable(simhash.near_links(frame, 2)).collect()}
    expected = components_by_hand(dict(enumerate(values)), 2)
    groups = {}
    for at, value in enumerate(signed):
        groups.setdefault(root.get(value, value), set()).add(expected[at])
    assert all(len(group) == 1 for group in groups.values())
    assert len(groups) == len(set(expected.values()))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(99, 98), (5, 5)], "a long, b long")
    got = {r["node"]: r["root"] for r in smallest_reachable(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 99: 98}


def contamination_by_hand(text: str | None, items: dict[int, str | None]) -> tuple:
    def words(value):
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), value or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    own, hit, found = words(text), set(), set()
    for item, value in items.items():
        theirs = words(value)
        size = min(13, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for at in range(len(own) - size + 1):
            if tuple(own[at:at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def test_contamination(spark):
    items = {1: prose("en", 40, 100), 2: prose("de", 13, 101), 3: "Short Élan item!", 4: None, 5: "",
             6: "repeat " * 20, 7: prose("en", 40, 100), 12: "one two three four five six seven"}
    passage, german = items[1].split(), items[2]
    rows = [*texts()[:30], items[1], " ".join(passage[5:17]), " ".join(passage[5:18]),
            prose("en", 100, 5) + " ".join(passage[3:30]).upper() + prose("en", 60, 6),
            prose("en", 2000, 7) + german, german + german, "a short élan item", "a short Élan item.",
            "repeat " * 12, "repeat " * 13, "repeat " * 500, items[12] + " " + items[12], "one two three"]
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"])
           for r in contamination(documents(spark, rows), benchmark).collect()}
    assert got == {at: contamination_by_hand(text, items) for at, text in enumerate(rows)}


def test_a_phrase_that_both_repeat_does_not_multiply(spark):
    texts_words = spark.createDataFrame([("doc", "again " * 1000), ("item", "again " * 300)], "id string, text string")
    both = texts_words.select("id", decontamination.words(F.col("text")).alias("words"))
    spans = decontamination.shared_spans(both.where("id = 'doc'"), both.where("id = 'item'"), short=[])
    # places inside the item look alike; only those near its ends have fewer words around them
    assert spans.count() <= 1000 * 2 * decontamination.WINDOW
    assert tuple(spans.agg(F.min("first"), F.max("last")).first()) == (0, 999)


def test_contamination_without_items(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert contamination(documents(spark), benchmark).where("n_hit > 0").count() == 0


def test_archives_give_back_every_capture(spark):
    payloads = [None, "", "page", "page", "WARC/1.1\r\n\r\nodd \x00 é🙂\r\n\r\n", "x" * 200_000, "page"]
    pages = spark.createDataFrame(
        [(10 - at, None if at == 2 else f"https://example.org/a b/{at}?q=1#é", text)
         for at, text in enumerate(payloads)], "page_id long, url string, html string")
    folder = fresh_dir(spark, "archive-test")
    warc.write_warc(pages.select("page_id", "url", F.col("html").cast("binary").alias("payload")),
                    folder, "2020-01-01T00:00:00Z")
    found = {int(r["metadata"]["fields"]["page-id"]): r for r in
             warc.captures(warc.read_warc(spark, folder)).collect()}
    assert len(found) == len(payloads)
    first = {}
    for page, text in sorted((10 - at, text or "") for at, text in enumerate(payloads)):
        response, original = found[page]["response"], first.setdefault(text, page)
        assert response["type"] == ("response" if original == page else "revisit")
        assert response["payload_bytes"] == len(text.encode())
        assert response["payload_digest"] == found[original]["response"]["payload_digest"]
        assert found[page]["request"]["type"] == "request"
        if original == page:
            assert bytes(response["payload"]) == text.encode()
        else:
            assert response["refers_to"] == found[original]["response"]["record_id"]
