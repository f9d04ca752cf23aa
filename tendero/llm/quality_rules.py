"""Quality rules on the repetition inside a text.

Text that repeats itself is found by how much of it lies in repeats: the
characters of words inside n-grams that came before in the same text, for
several n, and the characters of lines equal to an earlier line. Limits on
these shares follow the published rules for filtering web text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from tendero.llm.columns import column_function

#: Largest share of a text's word characters inside repeated n-grams, by n.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's word characters in lines equal to an earlier line.
LINE_LIMIT = 0.20
#: A text needs so many words.
MIN_WORDS = 50
#: At most so many per cent of the words may lie in repeated 3-word windows.
MAX_REPEAT_PERCENT = 50

WHITE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

QUALITY = StructType([
    *(StructField(name, LongType(), False) for name in
      ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    StructField("line_share", DoubleType(), False),
    *(StructField(f"share_{n}", DoubleType(), False) for n in NGRAM_LIMITS),
    StructField("base_failed", BooleanType(), False),
    StructField("kept", BooleanType(), False),
])


def covered(hashes: np.ndarray, n: int, n_words: int, later_only: bool) -> np.ndarray:
    """Which words lie in an n-gram that occurs twice or more.

    `hashes` has one value for each n-gram. With `later_only` an n-gram's first
    occurrence doesn't count.
    """
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    repeated = order[1:][same]
    if not later_only:
        repeated = np.union1d(repeated, order[:-1][same])
    edges = np.zeros(n_words + 1, np.int64)
    edges[repeated] += 1
    edges[repeated + n] -= 1  # no start occurs twice in `repeated`
    return np.cumsum(edges[:-1]) > 0


def characters(text: bytes) -> int:
    """Code points in UTF-8."""
    return len(text.decode())


def measure(text: str | None) -> dict[str, object]:
    """All measures of one text and the verdict on it."""
    data = (text or "").encode()
    words = data.split()  # bytes split at exactly the ASCII white space
    n_words = len(words)
    word_chars = characters(data.translate(None, WHITE))
    lines = [line for line in data.split(b"\n") if line.strip()]
    seen: set[bytes] = set()
    repeated_lines = [line for line in lines if line in seen or seen.add(line)]
    line_chars = sum(characters(line.translate(None, WHITE)) for line in repeated_lines)

    number_of = dict(zip(words, range(n_words)))
    ids = np.fromiter(map(number_of.__getitem__, words), np.uint64, n_words)
    n_repeat_words, shares = 0, dict.fromkeys(NGRAM_LIMITS, 0.0)
    if n_words > 3:
        triples, ids = exact_triples(ids), scatter(ids)
        n_repeat_words = int(covered(triples, 3, n_words, later_only=False).sum())
        if n_repeat_words:  # a longer repeat holds a repeated triple
            lengths = np.fromiter(
                (len(word) if word.isascii() else characters(word) for word in words),
                np.int64, n_words)
            rolling = ids
            for n in range(2, max(NGRAM_LIMITS) + 1):
                if n > n_words - 1:
                    break
                rolling = rolling[:-1] * np.uint64(0x9E3779B97F4A7C15) + ids[n - 1:]
                if n in NGRAM_LIMITS:
                    inside = covered(rolling, n, n_words, later_only=True)
                    shares[n] = float(lengths[inside].sum()) / word_chars
    line_share = line_chars / word_chars if word_chars else 0.0
    base_failed = n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    return {
        "n_words": n_words, "word_chars": word_chars,
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_dup_lines": len(repeated_lines), "n_repeat_words": n_repeat_words,
        "line_share": line_share, **{f"share_{n}": share for n, share in shares.items()},
        "base_failed": base_failed,
        "kept": not base_failed and line_share <= LINE_LIMIT and all(
            shares[n] <= limit for n, limit in NGRAM_LIMITS.items()),
    }


def scatter(ids: np.ndarray) -> np.ndarray:
    """Spread word numbers over 64 bits, so that sums of them hardly meet."""
    mixed = (ids + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(29))


def exact_triples(ids: np.ndarray) -> np.ndarray:
    """A number for each 3-word window, equal only for equal windows."""
    pairs = np.unique(ids[:-1] << np.uint64(32) | ids[1:], return_inverse=True)[1]
    return pairs[:-1].astype(np.uint64) << np.uint64(32) | ids[2:]


def quality(text: Column) -> Column:
    """A struct of measures for each whole text, with `base_failed` and `kept`.

    Words are runs of characters other than ASCII white space. Null and empty
    texts have no words and fail.
    """
    return column_function(lambda: measure, QUALITY)(text)
