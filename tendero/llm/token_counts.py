"""Token counts of whole texts under a byte-level BPE tokenizer.

Most pieces of a text are themselves single tokens. Which vocabulary strings
encode alone as one token is proved once, before any text is read; pieces among
them count as one without merging, and only the rest are merged.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from tendero.llm.columns import column_function
from tendero.llm.memo import Memo
from tendero.llm.pretokens import pretokens


def byte_letters() -> dict[int, int]:
    """The printable letter that byte-level vocabulary files write for each byte.

    Printable Latin-1 bytes stand for themselves; the others are numbered from
    U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: byte for byte in printable} | {
        byte: 0x100 + number for number, byte in enumerate(others)}


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The texts among the vocabulary strings that merge into one token."""
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    found = set()
    for string in tokenizer.get_vocab(with_added_tokens=False):
        if len(tokenizer.model.tokenize(string)) == 1:
            try:
                found.add(bytes(byte_of[ord(c)] for c in string).decode())
            except (KeyError, UnicodeDecodeError):
                continue  # part of a character; no piece of a text equals it
    return frozenset(found)


def counter(tokenizer_json: str, whole: Iterable[str]) -> Callable[[str | None], int]:
    """A function that counts the tokens of one text; `whole` are known single tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    merge, letters, whole = tokenizer.model.tokenize, byte_letters(), frozenset(whole)

    def count_piece(piece: str) -> int:
        if piece in whole:
            return 1
        return len(merge(piece.encode().decode("latin-1").translate(letters)))

    counts = Memo(count_piece)

    def count(text: str | None) -> int:
        if not text:
            return 0
        if any(token in text for token in added):
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(counts.__getitem__, pretokens(text)))

    return count


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of each whole text, as the tokenizer library gives it.

    `tokenizer_file` is the tokenizer's JSON file, read where the plan is made.
    Strings of added tokens inside a text count as the library's default has
    it; nothing is added, cut or padded. Null and empty texts have 0 tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    splitter = json.loads(tokenizer_json)
    if splitter["normalizer"] or splitter["pre_tokenizer"] != {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True,
            "use_regex": True}:
        raise ValueError(f"{tokenizer_file} doesn't hold a plain byte-level tokenizer")
    whole = whole_tokens(Tokenizer.from_str(tokenizer_json))
    return column_function(lambda: counter(tokenizer_json, whole), LongType())(text)
