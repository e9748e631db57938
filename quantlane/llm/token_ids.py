"""Token ids of whole texts, encoding each distinct word once per worker.

Two kinds of tokenizer are supported: byte-level BPE that keeps a leading space with its word, and
byte-level BPE with word ends that drops white space. In both, no token reaches from a run of
letters into the sign or space behind it. A text can therefore be cut there, and each distinct
piece encoded once; the ids joined together are those of the whole text.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

# The White_Space property, which the tokenizers' own patterns use; Python's \s has four more.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_SIGNS = r"!-/:-@\[-`{-~"
# Latin letters that no normal form changes.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ſ"
_WORD = f"[{_LETTERS}]+(?![^{_SIGNS}{_SPACE}])"
_WITH_SPACES = re.compile(f" ?{_WORD}| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_WITHOUT_SPACES = re.compile(f"{_WORD}|[^{_SPACE}]+")
_ONE_WORD = re.compile(f" ?[{_LETTERS}]+")

# Byte-level BPE writes each byte as one printable character: printable Latin-1 bytes as
# themselves, the others as the characters from U+0100 on, in order.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_NAMES = {b: 256 + i for i, b in enumerate(_OTHERS)}

# Pieces remembered per worker, about 100 MB; others are encoded again in each batch.
REMEMBERED = 500_000
# Longer pieces are rare; they are encoded but not remembered.
LONGEST_REMEMBERED = 64


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    ``definition`` is the tokenizer file's content, so that workers need no access to the file.
    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._drops_space = self._slow([" a"]) == self._slow(["a"])
        self._drops_case = self._slow(["A"]) == self._slow(["a"])
        self._known: dict[str, bytes] = {}

    def _slow(self, pieces: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _word(self, piece: str) -> bytes:
        """Ids of a piece that is one run of letters: the model needs no splitting for it."""
        named = piece.encode("utf-8").decode("latin-1").translate(_BYTE_NAMES)
        return np.array([t.id for t in self._model.tokenize(named)], dtype="<u4").tobytes()

    def _pieces(self, text: str | None) -> list[str]:
        text = text or ""
        if self._drops_case and "Σ" not in text:  # str.lower treats a final sigma by context
            text = text.lower()
        return (_WITHOUT_SPACES if self._drops_space else _WITH_SPACES).findall(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        pieces = [self._pieces(t) for t in texts]
        known = self._known
        new = {p for ps in pieces for p in ps if p not in known}
        words = {p for p in new if _ONE_WORD.fullmatch(p)}
        found = {p: self._word(p) for p in words}
        rest = list(new - words)
        for i in range(0, len(rest), 4096):
            found.update(zip(rest[i : i + 4096], self._slow(rest[i : i + 4096])))
        room = REMEMBERED - len(known)
        if room >= len(found) and all(len(p) <= LONGEST_REMEMBERED for p in found):
            known.update(found)
            return [b"".join(map(known.__getitem__, ps)) for ps in pieces]
        for p in [p for p in found if len(p) <= LONGEST_REMEMBERED][: max(0, room)]:
            known[p] = found.pop(p)
        return [b"".join([known[p] if p in known else found[p] for p in ps]) for ps in pieces]


_encoders: dict[int, TextEncoder] = {}


def encoder(definition: str) -> TextEncoder:
    """The worker's encoder for a tokenizer definition; it keeps what it has learned."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


def batches_of(texts: list[str | None], chars: int = 2_000_000):
    """Slices of a list that hold about ``chars`` characters each, to bound working memory."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
