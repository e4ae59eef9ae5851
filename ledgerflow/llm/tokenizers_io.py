"""Reading a tokenizer file and cutting texts into the pieces that it encodes alone.

The ``regex`` module and the tokenizer library know different versions of
Unicode.  Texts made only of ``SETTLED`` characters are cut by the faster
``regex`` pattern; all others by the library's own rules.  Both ways give the
same pieces.
"""

from __future__ import annotations

import os

import regex

#: Characters whose class (letter, number, space, other) is the same in every
#: version of Unicode that the two sides may know: Latin, combining marks, Greek,
#: Cyrillic, punctuation, currency, arrows, symbols, kana, CJK, Hangul, emoji.
SETTLED = regex.compile(
    r"[\x00-\u036f\u0391-\u03a1\u03a4-\u03ce\u0400-\u0527\u1e00-\u1eff\u2000-\u2060"
    r"\u20a0-\u20b9\u2100-\u214f\u2190-\u21ff\u2500-\u27bf\u3000-\u303f\u3041-\u3096"
    r"\u3099-\u30ff\u4e00-\u9fcc\uac00-\ud7a3\uff01-\uff9f\U0001f300-\U0001f5ff]*+")


def load_tokenizer(source: str):
    """A tokenizer from the text of its JSON file, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def read_tokenizer_file(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def is_settled(text: str) -> bool:
    return text.isascii() or SETTLED.fullmatch(text) is not None


def byte_alphabet() -> list[str]:
    """The printable character that byte-level tokenizers write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]
