"""SimHash fingerprints of word shingles, computed one text at a time with numpy.

A fingerprint is 64 bits: each shingle votes with the bits of its XXH64 hash, and a bit is set
when more than half of the shingles set it. Texts that share most shingles differ in few bits.
"""

from __future__ import annotations

import numpy as np
import xxhash

SEED = 42

# Row b holds the eight bits of byte value b, lowest bit first.
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """Hashes of every run of ``words`` words, repeats included.

    Words are separated by spaces, tabs and line breaks (the six ASCII ones); A-Z are
    lower-cased. A text with fewer words gives one hash of all its words, an empty one none.
    """
    # bytes.lower and bytes.split touch exactly A-Z and the ASCII white space.
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, dtype=np.uint64)
    line = b" ".join(parts)
    if len(parts) <= words:
        return np.array([xxhash.xxh64_intdigest(line, SEED)], dtype=np.uint64)
    spaces = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces[words - 1 :].tolist(), len(line)]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends)], dtype=np.uint64)


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit SimHash of a text as a signed integer; zero when it has no word."""
    hashes = shingle_hashes(text or "", words)
    if not len(hashes):
        return 0
    spots = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_PLACE
    tally = np.bincount(spots.ravel(), minlength=2048).reshape(8, 256)
    votes = (tally @ _BITS_OF_BYTE).ravel()
    packed = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(packed.view("<i8")[0])
