"""Vectorised words, word hashes and shingles of whole texts, shared by the corpus operators.

Words are runs of bytes other than space, tab, newline, vertical tab, form feed
and carriage return; only the letters A-Z are lower-cased.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
# Longer spans are hashed one by one, so that one endless word costs no more than its length.
_LONG = 64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (shift, multiply, shift)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, which at least eight more bytes must follow."""
    eights = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    hashes = mix(lengths.astype(np.uint64) * _ODD ^ eights[starts] & _MASKS[np.minimum(lengths, 8)])
    for at in range(8, _LONG, 8):
        more = np.flatnonzero(lengths > at)
        if not len(more):
            break
        hashes[more] = mix(hashes[more] * _ODD ^ eights[starts[more] + at] & _MASKS[np.minimum(lengths[more] - at, 8)])
    for i in np.flatnonzero(lengths > _LONG):
        span = data[starts[i] : starts[i] + lengths[i]]
        hashes[i] = int.from_bytes(hashlib.blake2b(span, digest_size=8).digest(), "little")
    return hashes


def word_spans(texts: list[bytes | None], small: bool = True) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All texts joined by a space and in small letters, each word's start and length in that, and each text's bounds.

    Text ``i`` has the words ``bounds[i]:bounds[i + 1]``; a missing text counts as empty.
    With ``small`` false the letters stay as they are.
    """
    data = b" ".join(t or b"" for t in texts) + b" " * 9
    data = data.lower() if small else data
    size = np.fromiter((len(t or b"") + 1 for t in texts), dtype=np.int64, count=len(texts))
    solid = ~_SPACE[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(solid, prepend=False))
    starts = edges[0::2]
    return data, starts, edges[1::2] - starts, np.searchsorted(starts, np.concatenate([[0], np.cumsum(size)]))


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words in order, and the bounds of each text's words in them."""
    data, starts, lengths, bounds = word_spans(texts)
    return span_hashes(data, starts, lengths), bounds


def runs(texts: list[bytes | None], size: int = 4_000_000) -> Iterator[slice]:
    """Slices of texts that hold about ``size`` bytes together; a longer text is one of its own."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if i > first and held + len(text or b"") > size:
            yield slice(first, i)
            first, held = i, 0
        held += len(text or b"")
    if texts:
        yield slice(first, len(texts))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct hashes of every ``width`` consecutive words.

    A shorter text has its whole word sequence as its one shingle; no words give none.
    """
    if not len(words):
        return words
    width = min(width, len(words))
    out = words[: len(words) - width + 1]
    for k in range(1, width):
        out = mix(out * _ODD + words[k : len(words) - width + 1 + k])
    return np.unique(mix(out + np.uint64(width)))
