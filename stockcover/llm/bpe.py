"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into slices (words with their leading space, numbers, punctuation,
white space, English contractions) by a small automaton, and the byte pairs of
each slice are merged by rank.  The automaton runs over all characters of a
batch at once: every character is a transition function on the automaton's
states, functions compose associatively, so blocks of characters are composed
side by side and a scan over the blocks gives each its entry state.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockcover.llm.words import span_hashes

# What a character can be.  A white-space character counts by what follows it, an apostrophe by
# the letters that follow it (one for 's 't 'm 'd, two for 're 've 'll).
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE_BEFORE, BLANK_BEFORE, BLANK, TEXT_END = range(9)
# What the automaton is in after a character.
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, AFTER_SPACE, ONE_MORE, TWO_MORE = range(8)
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_BLOCK = 256
_NONE = 1 << 30
_BATCH_CHARS = 1_000_000
_CACHE_SLICES = 250_000
# Longer slices are merged one by one with a heap, in time that grows with their length alone.
_LONG_SLICE = 256


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of each code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        dtype=np.uint8, count=sys.maxunicode + 1)
    table[_WHITE] = BLANK
    return table


def _step(state: int, char: int) -> tuple[int, bool]:
    """The next state, and whether this character begins a slice."""
    if char == TEXT_END:
        return FREE, True
    if state in (ONE_MORE, TWO_MORE):
        return (FREE if state == ONE_MORE else ONE_MORE), False
    if char == BLANK:
        return IN_BLANKS, state != IN_BLANKS
    if char == SPACE_BEFORE:
        return AFTER_SPACE, True
    if char == BLANK_BEFORE:
        return FREE, True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(char, IN_OTHERS)
    if state in (run, AFTER_SPACE):
        return run, False
    if char in (SHORT, LONG):
        return (ONE_MORE if char == SHORT else TWO_MORE), True
    return run, True


def _quads() -> tuple[np.ndarray, np.ndarray]:
    """The composed function of every four characters, and a bit for each of them that begins a slice."""
    after, begins = np.empty((9, 8), np.uint16), np.empty((9, 8), np.uint8)
    for char in range(9):
        for state in range(8):
            after[char, state], begins[char, state] = _step(state, char)
    composed, bits = after, begins
    for k in range(1, 4):
        bits = (bits[:, None, :] | begins[:, composed].transpose(1, 0, 2) << k).reshape(-1, 8)
        composed = after[:, composed].transpose(1, 0, 2).reshape(-1, 8)
    return composed.ravel(), bits.astype(np.uint8).ravel()


_NEXT, _BEGINS = _quads()


def _symbols(chars: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Each code point as what it is to the automaton."""
    kind = _classes()[chars]
    kind[text_ends] = BLANK  # white space that ends a text stays together
    last = np.flatnonzero((kind[:-1] == BLANK) & (kind[1:] != BLANK))
    kind[last] = np.where(chars[last] == 32, SPACE_BEFORE, BLANK_BEFORE)
    kind[text_ends] = TEXT_END
    quotes = np.flatnonzero(chars == 39)
    if len(quotes):
        one = chars[np.minimum(quotes + 1, len(chars) - 1)]
        two = chars[np.minimum(quotes + 2, len(chars) - 1)]
        kind[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        r_or_v = np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))
        kind[quotes[r_or_v | (one == ord("l")) & (two == ord("l"))]] = LONG
    return kind


def slice_starts(chars: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Where the slices begin among ``chars``; ``text_ends`` are the places of the NUL marks after each text."""
    symbols = np.append(_symbols(chars, text_ends), np.full(-len(chars) % _BLOCK, TEXT_END, np.uint8)).astype(np.uint16)
    quads = ((symbols[0::4] * 9 + symbols[1::4]) * 9 + symbols[2::4]) * 9 + symbols[3::4]
    # One row for each place in a block, so that a step over all blocks reads memory in order.
    rows = np.ascontiguousarray(quads.reshape(-1, _BLOCK // 4).T) * np.uint16(8)
    blocks = rows.shape[1]
    functions = np.repeat(np.arange(8, dtype=np.uint16)[:, None], blocks, axis=1)
    for row in rows:
        functions = _NEXT.take(row + functions)
    # The scan over the blocks: after each doubling, a block's function covers twice as many blocks before it.
    reach = 1
    while reach < blocks:
        functions[:, reach:] = np.take_along_axis(functions[:, reach:], functions[:, :-reach].astype(np.intp), axis=0)
        reach *= 2
    state = np.append(np.uint16(FREE), functions[FREE, :-1])
    begins = np.empty(rows.shape, dtype=np.uint8)
    for i, row in enumerate(rows):
        at = row + state
        begins[i] = _BEGINS.take(at)
        state = _NEXT.take(at)
    bits = np.unpackbits(np.ascontiguousarray(begins.T).reshape(-1, 1), axis=1, count=4, bitorder="little")
    return np.flatnonzero(bits.ravel()[: len(chars)])


class Vocabulary(dict):
    """Merge ranks of a byte-level vocabulary; as a dict, the ids (little-endian 32-bit) of slices merged so far, by hash."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        by_id = sorted((i, b) for b, i in ranks.items())
        self.sizes = np.zeros(by_id[-1][0] + 1, dtype=np.int64)
        self.sizes[[i for i, _ in by_id]] = [len(b) for _, b in by_id]
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(b for _, b in by_id), dtype=np.uint8)
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = sorted((ranks[b[:k]] << 32 | ranks[b[k:]], i) for b, i in ranks.items() for k in range(1, len(b))
                       if b[:k] in ranks and b[k:] in ranks)
        self.pairs, self.merges = np.array(pairs).reshape(-1, 2).T.copy()

    def _learn(self, slices: dict[int, bytes]) -> None:
        """Merge these slices and keep their ids."""
        many = {}
        for name, piece in slices.items():
            if (whole := self.ranks.get(piece)) is not None:
                self[name] = whole.to_bytes(4, "little")
            elif len(piece) > _LONG_SLICE:
                self[name] = np.array(self._merged_long(piece), dtype="<u4").tobytes()
            else:
                many[name] = piece
        if many:
            self.update(zip(many, self._merged([*many.values()])))

    def _merged(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each slice: its adjacent pair of lowest rank is merged, leftmost first, until none is known.

        One step merges one pair of every slice; finished slices leave the arrays.
        """
        parts = self.single[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        ranks = self._pair_ranks(parts[:-1], parts[1:])
        ranks = np.append(np.where(owner[1:] == owner[:-1], ranks, _NONE), _NONE)
        done = []
        while len(parts):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), first)
            ready = lowest >> 32 == _NONE
            at = lowest[~ready] & 0xFFFFFFFF
            parts[at] = ranks[at]
            keep = np.ones(len(parts), dtype=bool)
            keep[at + 1] = False
            if ready.any():
                out = np.repeat(ready, np.diff(first, append=len(parts)))
                done.append((owner[out], parts[out]))
                keep &= ~out
            ranks[at] = ranks[at + 1]
            place = np.cumsum(keep) - 1
            parts, owner, ranks = parts[keep], owner[keep], ranks[keep]
            at = place[at]
            right = at[np.append(owner[1:], -1)[at] == owner[at]]
            ranks[right] = self._pair_ranks(parts[right], parts[right + 1])
            left = at[(at > 0) & (owner[at - 1] == owner[at])]
            ranks[left - 1] = self._pair_ranks(parts[left - 1], parts[left])
        owner, parts = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        data = parts[order].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(owner)) * 4).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbouring tokens together, which is also the id of what they merge into."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.merges[at], _NONE)

    def _merged_long(self, piece: bytes) -> list[int]:
        """The same for an endless slice, with a heap of pairs and a linked list of parts."""
        from heapq import heapify, heappop, heappush

        ranks, n = self.ranks, len(piece)
        ends = list(range(1, n + 1))  # of the part that starts here; 0 once merged into another
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = ends[i]
            if not middle or middle >= n or ends[middle] != end:
                continue
            ends[i], ends[middle] = end, 0
            if end < n:
                before[end] = i
                if (r := ranks.get(piece[i : ends[end]])) is not None:
                    heappush(heap, (r, i, ends[end]))
            if i and (r := ranks.get(piece[before[i] : end])) is not None:
                heappush(heap, (r, before[i], end))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : ends[i]]])
            i = ends[i]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        joined = "\0".join([*texts, ""])
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = slice_starts(chars, ends)
        # From code points to bytes.
        data = joined.encode("utf-8", "surrogatepass") + b"\0" * 8
        wide = 1 + (chars > 0x7F) + (chars > 0x7FF).astype(np.int64) + (chars > 0xFFFF)
        places = (np.cumsum(wide) - wide)[starts]
        lengths = np.diff(places, append=len(data) - 8)
        names, first, slices = np.unique(span_hashes(data, places, lengths), return_index=True, return_inverse=True)
        if len(self) > _CACHE_SLICES:
            self.clear()
        names = names.tolist()
        self._learn({n: data[a:b] for n, a, b in zip(names, places[first].tolist(), (places + lengths)[first].tolist())
                     if n not in self})
        merged = [self[n] for n in names]
        sizes = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        offsets = np.cumsum(sizes) - sizes
        sizes = sizes[slices]
        # The mark after a text is a slice of its own, and has no ids.
        marks = np.searchsorted(starts, ends)
        sizes[marks] = 0
        ids_end = np.cumsum(sizes)
        ids = np.frombuffer(b"".join(merged), dtype="<u4")[
            np.repeat(offsets[slices] - (ids_end - sizes), sizes) + np.arange(ids_end[-1])].tobytes()
        cuts = (ids_end[marks] * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *cuts], cuts)]

    def ends(self, ids: bytes) -> np.ndarray:
        """The byte offset at which each token ends in the decoded text."""
        return np.cumsum(self.sizes[np.frombuffer(ids, dtype="<u4")])

    def decode(self, ids: bytes, ends: np.ndarray | None = None) -> bytes:
        """The bytes of the ids, each copied to its place by the token offsets."""
        tokens = np.frombuffer(ids, dtype="<u4")
        if not len(tokens):
            return b""
        ends = self.ends(ids) if ends is None else ends
        shift = self.places[tokens] - (ends - self.sizes[tokens])
        return self.bytes[np.repeat(shift, self.sizes[tokens]) + np.arange(ends[-1])].tobytes()


@lru_cache(2)
def _loaded(lines: bytes) -> Vocabulary:
    return Vocabulary({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines()) if a})


def read_ranks(path: str) -> bytes:
    """The lines of a rank file: a token's bytes in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


def _batches(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of bounded length together; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > _BATCH_CHARS:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def encode(df: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids, ends)`` for each row of ``df``, in any order.

    ``ids`` are the token ids as little-endian unsigned 32-bit integers, ``ends``
    the byte offset (32-bit likewise) at which each token ends in the UTF-8 text.
    A missing or empty text has no ids.  Repeated rows stay repeated and other
    columns are not read.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    schema = T.StructType([T.StructField("key", df.schema[key].dataType), T.StructField("ids", T.BinaryType()),
                           T.StructField("ends", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _loaded(shared.value)
        for batch in batches:
            texts, at = [t or "" for t in batch.column(1).to_pylist()], 0
            for part in _batches(texts):
                ids = vocabulary.encode(part)
                ends = [vocabulary.ends(x).astype("<u4").tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(ids, pa.binary()), pa.array(ends, pa.binary())],
                    names=["key", "ids", "ends"])
                at += len(part)

    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)


def decode(df: DataFrame, ranks: bytes, key: str = "doc_id") -> DataFrame:
    """``(key, ids, decoded)``: the bytes that the ``ids`` and ``ends`` of :func:`encode` stand for."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    schema = T.StructType([T.StructField("key", df.schema[key].dataType), T.StructField("ids", T.BinaryType()),
                           T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _loaded(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [vocabulary.decode(ids or b"", np.frombuffer(ends or b"", "<u4").astype(np.int64))
                         for ids, ends in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.binary())],
                                                 names=["key", "ids", "decoded"])

    return df.select(F.col(key).alias("key"), "ids", "ends").mapInArrow(run, schema).withColumnRenamed("key", key)
