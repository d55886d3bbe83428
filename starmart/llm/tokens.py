"""Token ids of whole texts, encoded word by word through a bounded cache.

The vocabularies used here never join characters across white space, so a text's
ids are those of its space-free chunks in order. A corpus repeats most of its
chunks, which makes one dictionary lookup per chunk enough for nearly all of them.
"""

from __future__ import annotations

import os
import re
import string
import unicodedata
from functools import lru_cache
from struct import pack

import numpy as np

WORD_VOCABULARY = "word_bpe_49k.json"

#: After a letter or number, the vocabulary always cuts before these.
_PUNCTUATION = string.punctuation.replace("'", "")


class _ByteLetters(dict):
    """The vocabulary's own letters for the UTF-8 bytes of each character, for ``str.translate``."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        self[code] = letters
        return letters


class ChunkIds(dict):
    """Ids of each chunk as little-endian unsigned 32-bit bytes.

    With ``most`` chunks it starts anew and keeps the old ones aside, from where those still in use come back.
    """

    def __init__(self, path: str, most: int = 200_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = sorted(t.content.lower() for t in self._tokenizer.get_added_tokens_decoder().values())
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self._mark = re.match(r"\W*", os.path.commonprefix(special))[0]  # quick to look for, and the same in any case
        self._most = most
        self._aside: dict[str, bytes] = {}
        self._letters = _ByteLetters()

    def __missing__(self, chunk: str) -> bytes:
        if chunk in self._aside:
            packed = self._aside[chunk]
        elif self._mark in chunk and self._special.search(chunk.lower()):  # such a token has an id of its own, but only as it is written
            packed = self._whole(chunk)
        elif chunk.isalpha() and chunk == chunk.lower() and unicodedata.is_normalized("NFC", chunk):
            # one word that normalisation leaves as it is: the merges alone are a third of the work
            word = chunk if chunk.isascii() else chunk.translate(self._letters)
            packed = pack(f"<{len(ids := [x.id for x in self._tokenizer.model.tokenize(word)])}I", *ids)
        elif chunk.isascii() and chunk != (low := chunk.lower()):
            packed = self[low]
        elif (word := chunk.rstrip(_PUNCTUATION)) != chunk and word[-1:].isalnum() and len(word[-1].lower()) == 1:  # else lower case adds a mark, which belongs to the punctuation
            packed = self[word] + self[chunk[len(word) :]]
        else:
            packed = self._whole(chunk)
        if len(self) >= self._most:
            self._aside = dict(self)
            self.clear()
        self[chunk] = packed
        return packed

    def _whole(self, chunk: str) -> bytes:
        return np.array(self._tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for NULL."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) if text else b""


@lru_cache(maxsize=2)
def chunk_ids(path: str) -> ChunkIds:
    """The cache of this process for one vocabulary file of lower-case words."""
    return ChunkIds(path)


def word_vocabulary() -> str:
    """Path of the default vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
