"""Token ids of whole texts with a public tokenizer file."""

from __future__ import annotations

import os
from array import array
from functools import cache
from unicodedata import is_normalized

import regex

from refwatch.llm.texts import LOWER

#: The parts that the tokenizer's file splits a word into.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Byte-level vocabularies write each byte as one visible character: itself, or the next free one from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {byte: 256 + at for at, byte in enumerate(b for b in range(256) if b not in VISIBLE)}
#: Words whose ids one Python worker remembers.
WORD_CACHE = 500_000
#: Ends each document.
END_ID = 1


def word_tokenizer() -> str:
    """The default vocabulary: lower case, no token spans white space."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers, encoded when first asked for.

    Words are lower-cased and split here and only their parts go to the vocabulary's model. That saves most of the
    tokenizer's time, and words that differ in punctuation share their parts. Unusual words take the whole way.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def modelled(self, part: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(part)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORD_CACHE:
            self.clear()
        text = word.decode("utf-8", "replace")
        if word.isalpha():
            ids = self.modelled(text.lower())
        elif "<|" in text or not text.isprintable() or not is_normalized("NFC", text):
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        elif len(parts := PARTS.findall("".join(map(str.lower, text)))) > 1:
            ids = b"".join([self[part.encode()] for part in parts])
        else:
            ids = self.modelled(parts[0].encode().decode("latin-1").translate(BYTE_CHARS))
        self[word] = ids
        return ids


@cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_ids(text: bytes, path: str) -> bytes:
    """All ids of a text and the end id.

    The tokenizer lower-cases and drops white space, so words can be encoded one by one; texts that may hold
    special tokens, which are told apart by case, keep their case.
    """
    words = (text if b"<|" in text else text.translate(LOWER)).split()
    return b"".join([*map(word_ids(path).__getitem__, words), END_ID.to_bytes(4, "little")])
