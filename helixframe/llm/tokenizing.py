"""Token ids and counts of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import regex

from helixframe.llm.remembering import WordMemory

#: How byte-level tokenizers split a text when their file states no pattern.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> str:
    """The letter that stands for each byte in byte-level vocabularies: printable
    bytes for themselves, the others for the code points from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class WordTokens(WordMemory):
    """A word's token ids by word, filled on first use by a tokenizer of the
    tokenizers library, whose results it equals.

    Words of Latin letters, digits and signs are split by the tokenizer file's own
    pattern and given to its model directly. All others, and those that may hold
    a special token, take the library's whole path.
    """

    _PLAIN = re.compile("[ !-;=-~¡-ÿ]*")

    def __init__(self, data: str, keep=lambda ids: ids):
        """``data``: the tokenizer's JSON text; ``keep``: what to remember of the ids."""
        super().__init__(lambda word: keep(self._encode(word.decode())))
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use all cores
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(data)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, stated = self.tokenizer.model, json.loads(data)
        steps = [s["type"] for s in (stated["normalizer"] or {"normalizers": []}).get("normalizers", [{"type": "?"}])]
        self.lower = "Lowercase" in steps
        splits = (stated["pre_tokenizer"] or {}).get("pretokenizers", [stated["pre_tokenizer"] or {"type": "?"}])
        pattern = splits[0].get("pattern", {}).get("Regex", BYTE_LEVEL_PATTERN)
        known = ([s["type"] for s in splits] in (["ByteLevel"], ["Split", "ByteLevel"])
                 and not splits[-1]["add_prefix_space"] and set(steps) <= {"NFC", "Replace", "Lowercase"})
        self.pieces = regex.compile(pattern).findall if known else None
        self.letters = _byte_letters()

    def _encode(self, text: str) -> list[int]:
        if self.pieces and text.isascii() and text.isprintable() and "<" not in text:  # bytes stand for themselves
            pieces = self.pieces(text.lower() if self.lower else text)
            if " " in text:
                pieces = [piece.replace(" ", self.letters[32]) for piece in pieces]
            if len(pieces) == 1:
                return [token.id for token in self.model.tokenize(pieces[0])]
            return [token.id for piece in pieces for token in self.model.tokenize(piece)]
        if self.pieces and self._PLAIN.fullmatch(text):
            return [token.id for piece in self.pieces(text.lower() if self.lower else text)
                    for token in self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class WordIds:
    """Token ids of whole texts, for tokenizers that drop white space and so never
    join characters across it."""

    def __init__(self, data: str):
        self.words = WordTokens(data, lambda ids: array("I", ids).tobytes())

    def __call__(self, text: bytes, end_id: int) -> np.ndarray:
        """Ids of ``text`` followed by ``end_id``, as little-endian 32-bit integers."""
        ids = b"".join(map(self.words.__getitem__, text.split())) + end_id.to_bytes(4, "little")
        return np.frombuffer(ids, "<u4")


class TokenCounts:
    """Numbers of tokens of whole texts, for byte-level tokenizers whose pre-tokens
    take one leading space with them."""

    #: No pre-token continues over a single space between two other characters.
    _BORDER, _RUN = re.compile(r"(?<=\S) (?=\S)"), re.compile(r"\s\s")

    def __init__(self, data: str):
        self.words = WordTokens(data, len)

    def __call__(self, text: bytes) -> int:
        """Tokens of ``text``: counts per distinct word, joined to the text's words."""
        if self._RUN.search(held := text.decode()):
            words = [part.encode() for part in self._BORDER.split(held)]
        else:
            words = text.split(b" ")
        return self.words[words[0]] + sum(map(self.words.__getitem__, [b" " + w for w in words[1:]]))
