"""The pieces of a text that byte-level BPE vocabularies merge separately."""

from __future__ import annotations

import re

from tokenizers.pre_tokenizers import ByteLevel

#: Split pattern of the byte-level vocabularies.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Latin-1's letters, numbers and white space, as the pattern's classes have them.
LETTERS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
NUMBERS = r"0-9\xb2\xb3\xb9\xbc-\xbe"
SPACES = r"\t-\r \x85\xa0"

_find = re.compile(
    f" ?[{LETTERS}]+| ?[{NUMBERS}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
    f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+").findall
_library = ByteLevel(add_prefix_space=False, use_regex=True)


def pretokens(text: str) -> list[str]:
    """Split a text; the pieces joined give the text again.

    Unicode versions disagree on which code points are letters, but not in
    Latin-1, which most texts keep to and which a plain pattern splits fast.
    Other texts are split by the tokenizer library itself, so that its version
    of Unicode decides.
    """
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return [text[start:end] for _, (start, end) in _library.pre_tokenize_str(text)]
    return _find(text)
