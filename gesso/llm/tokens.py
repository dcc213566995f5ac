"""Token ids of whole texts, with every distinct word merged once per worker.

A tokenizer whose splitter drops white space gives a word the same ids in any
text, so ids can be remembered by word. Other tokenizers encode text by text.
"""

from __future__ import annotations

import json
import struct

import numpy as np
import regex
from tokenizers import Tokenizer

from gesso.llm.common import Memory

# Letters below U+0250 and visible ASCII: characters on which composition and
# character classes agree between Unicode versions.
_PLAIN = regex.compile(r"[!-~¡-ɏ]+")


def byte_letters() -> list[str]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class WordSplitter:
    """Splits a word into the pieces that a tokenizer merges one by one.

    ``pattern`` is None if the tokenizer is not known to treat words one by one.
    """

    def __init__(self, spec: str):
        parts = json.loads(spec)
        inner = lambda x, name: [*(x or {}).get(name, [x or {}])]
        cleaning = inner(parts.get("normalizer"), "normalizers")
        splitting = inner(parts.get("pre_tokenizer"), "pretokenizers")
        self.pattern = None
        self.letters = byte_letters()
        self.special = [x["content"] for x in parts.get("added_tokens", [])]
        self.keeps_letters = False  # whether a run of letters is always one piece
        if ([x.get("type") for x in cleaning] == ["NFC", "Replace", "Lowercase"]
                and [x.get("type") for x in splitting] == ["Split", "ByteLevel"]
                and splitting[0]["behavior"] == "Removed" and splitting[0]["invert"]
                and not splitting[1]["add_prefix_space"] and not splitting[1]["use_regex"]
                and r"[^\s" in splitting[0]["pattern"]["Regex"]
                and not any(x["lstrip"] or x["rstrip"] for x in parts.get("added_tokens", []))):
            rule = splitting[0]["pattern"]["Regex"]
            self.pattern = regex.compile(rule)
            before, letters, _ = rule.partition(r"|[\p{L}]+|")
            self.keeps_letters = (bool(letters) and all(x.startswith("'") for x in before.split("|"))
                                  and not any(x.isalpha() for x in self.special))

    def pieces(self, word: str) -> list[str] | None:
        """The word's pieces, or None where only the library can tell."""
        if self.keeps_letters and word.isascii() and word.isalpha():
            return [word.lower()]
        if not _PLAIN.fullmatch(word):
            return None
        lower = word.lower()
        if self.keeps_letters and lower.isalpha():
            return [lower]
        for special in self.special:
            if special in word:
                return None
        return self.pattern.findall(lower)

    def spelled(self, piece: str) -> str:
        return piece if piece.isascii() else "".join(self.letters[b] for b in piece.encode())


def words_of(text: str) -> list[str]:
    """White-space separated stretches; other white space stays inside and is dropped later."""
    return text.replace("\n", " ").split(" ")


class TokenEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit bytes, as the library gives them."""

    def __init__(self, spec: str, limit: int = 200_000):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.splitter = WordSplitter(spec)
        self.by_word = Memory(self._word, limit)
        self.by_piece = Memory(self._piece, limit)

    def _piece(self, piece: str) -> bytes:
        found = [x.id for x in self.tokenizer.model.tokenize(self.splitter.spelled(piece))]
        return struct.pack(f"<{len(found)}I", *found)

    def _word(self, word: str) -> bytes:
        pieces = self.splitter.pieces(word)
        if pieces is None:
            return self._whole(word)
        if len(pieces) == 1:
            return self.by_piece[pieces[0]]
        return b"".join(map(self.by_piece.__getitem__, pieces))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.splitter.pattern is None:
            return self._whole(text)
        return b"".join(map(self.by_word.__getitem__, words_of(text)))


def read_vocabulary(path: str) -> str:
    """The tokenizer's definition, read where the job starts and sent along with the tasks."""
    with open(path, encoding="utf-8") as source:
        return source.read()
