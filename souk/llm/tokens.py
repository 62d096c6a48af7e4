"""Token ids of whole texts, one word at a time.

Both vocabularies split a text before any of their merges at places that a blank
marks, so a text's ids are the ids of its words in a row. Words repeat far more
often than texts: each is tokenized once and then looked up.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Iterable
from operator import attrgetter

from tokenizers import Tokenizer

from souk.llm.common import tokenizer_file

#: Words remembered at a time, and the longest that is.
MOST_WORDS, LONGEST_WORD = 1_000_000, 64
#: Latin letters, then ASCII marks but the apostrophe: no rule but the merges applies within either part.
_PLAIN = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")
#: A single line break between words is a token of its own.
_BROKEN = re.compile(r"( ?\S+)\n(\S+)")
#: A blank that starts a word belongs to it in the byte-level vocabulary.
_WITH_BLANK = re.compile(r"(?= \S)")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the others as code points from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: chr(byte) if byte in printable else chr(next(others)) for byte in range(256)}


_ID = attrgetter("id")


def _packed(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class WordIds(dict):
    """Little-endian unsigned 32-bit ids of a text, from a vocabulary of the tokenizers library."""

    def __init__(self, name: str, folder: str | None = None):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file(folder, name))
        self.keeps_blanks = self.tokenizer.normalizer is None
        self.letters = _byte_letters()
        self.merges = self.tokenizer.model

    def _ids(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain and plain[3]:
            return self[plain[1] + plain[2]] + self[plain[3]]
        if plain:
            word = word if self.keeps_blanks else plain[2].lower()
            merged = self.merges.tokenize(word.encode().decode("latin-1").translate(self.letters))
            return _packed(map(_ID, merged))
        broken = _BROKEN.fullmatch(word)
        if broken:
            return self[broken[1]] + self["\n"] + self[broken[2]]
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        words = _WITH_BLANK.split(text) if self.keeps_blanks else text.replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words))
