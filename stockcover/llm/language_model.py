"""Text probabilities by an interpolated Kneser-Ney bigram model with three discounts.

The counts are made in Spark and stored as sorted hash arrays, one set of files
for each range of word hashes; workers map the files into memory and search them.
"""

from __future__ import annotations

import math
import mmap
import os
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Any
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcover.llm.storage import shared_folder, stage
from stockcover.llm.words import mix, runs, span_hashes, word_spans

# The end of a text, which is a token, and stands before the first word too.
END = np.uint64(0x5BD1E995C2B2AE35)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PAIRS_AT_ONCE = 1_500_000
# Text bytes for each range of word hashes.
_RANGE_BYTES = 4_000_000
# A large model has more files than a process may hold open.  From Python 3.13 on a map needs no open file.
_CLOSED = {"trackfd": False} if sys.version_info >= (3, 13) else {}
_MAPS = 50_000 if _CLOSED else 500


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words with :data:`END` after each text, and the place of each text's first token."""
    data, starts, lengths, bounds = word_spans(texts)
    out = np.insert(span_hashes(data, starts, lengths), bounds[1:], END)
    return out, bounds[:-1] + np.arange(len(texts))


def _before(words: np.ndarray) -> np.ndarray:
    return np.append(END, words[:-1])


def _pair_keys(first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    """A hash for each pair of words, sorted like the ranges of the first one."""
    mixed = mix(first * _ODD + second)
    return mixed if not bits else first >> np.uint64(64 - bits) << np.uint64(64 - bits) | mixed >> np.uint64(bits)


def _ranges(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), dtype=np.int64)


def _summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The sorted distinct keys, where each first stood, and its sum of each of the counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], order[first], *[np.add.reduceat(c[order], first) if len(first) else c for c in counts]


def _dealt(ranges: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row for each range, with its part of each column as bytes."""
    order = np.argsort(ranges, kind="stable")
    own, first = np.unique(ranges[order], return_index=True)
    ends = np.append(first[1:], len(order))
    parts = [pa.array([c[order[a:b]].tobytes() for a, b in zip(first, ends)], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(own), *parts], names=["range", *names])


def _gathered(batches: Iterable[pa.RecordBatch], names: list[str], key: Callable[..., np.ndarray]) -> list[np.ndarray]:
    """The hashes and last the counts of a range's rows, one for each key, sorted by it.

    Equal keys are summed as the rows come in, so that a range with a very common
    word takes the space of its different keys, not of all rows about it.
    """
    held = [[np.empty(0, np.uint64) for _ in names] + [np.empty(0, np.int64)]]
    waiting = merged = 0

    def summed() -> list[np.ndarray]:
        *hashes, n = [np.concatenate(column) for column in zip(*held)]
        _, at, n = _summed(key(*hashes), n)
        return [*[x[at] for x in hashes], n]

    for batch in batches:
        for i in range(batch.num_rows):
            row = [np.frombuffer(batch.column(name)[i].as_py(), np.uint64) for name in names]
            held.append([*row, np.frombuffer(batch.column("n")[i].as_py(), np.uint32).astype(np.int64)])
            waiting += len(row[0])
            if waiting > max(_PAIRS_AT_ONCE, merged):
                held = [summed()]
                waiting, merged = 0, len(held[0][0])
    return summed()


def _write(folder: str, own: int, **arrays: np.ndarray) -> None:
    """Each array as a file of its own, put in place whole, so that a repeated task leaves the same files."""
    for name, values in arrays.items():
        part = f"{folder}/.{uuid.uuid4().hex}.npy"
        np.save(part, values)
        os.replace(part, f"{folder}/{own}-{name}.npy")


def _discounts(ones: float, twos: float, threes: float, fours: float) -> list[float]:
    """What is taken off counts of one, two, and three or more."""
    if not (ones and twos and threes):
        return [0.5, 0.75, 0.9]
    y = ones / (ones + 2 * twos)
    return [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.05) for k, a, b in ((1, ones, twos), (2, twos, threes), (3, threes, fours))]


@dataclass(frozen=True)
class Model:
    """Where the arrays lie and the totals that go with them."""

    folder: str
    bits: int
    words: int
    distinct: int
    discounts: tuple[float, ...]
    pairs: int
    word_discounts: tuple[float, ...]
    word_freed: float

    def _found(self, keys: np.ndarray, name: str, *values: str) -> list[np.ndarray]:
        """The stored values of each key, zero where it is unknown."""
        order = np.argsort(keys)
        keys = keys[order]
        ranges = _ranges(keys, self.bits)
        own, first = np.unique(ranges, return_index=True)
        out: list[np.ndarray] = []
        for r, a, b in zip(own.tolist(), first.tolist(), [*first[1:].tolist(), len(keys)]):
            stored = _mapped(self.folder, r, name)
            if stored is None or not len(stored):
                continue
            at = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
            known = stored[at] == keys[a:b]
            for i, value in enumerate(values):
                column = _mapped(self.folder, r, value)
                if len(out) <= i:
                    out.append(np.zeros((len(keys), *column.shape[1:])))
                out[i][order[a:b][known]] = column[at[known]]
        return out or [np.zeros((len(keys), 4) if v == "word_counts" else len(keys)) for v in values]

    def score(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token its count in the training texts, and its log10 probability after the one before it."""
        own, counts = self._found(words, "words", "word_counts")[0], self._found(words, "seconds", "second_counts")[0]
        first = np.vstack([self._found(np.array([END]), "words", "word_counts")[0], own[:-1]])
        taken = np.append(0, self.word_discounts)[np.minimum(counts, 3).astype(int)]
        low = (counts - taken + self.word_freed / (self.distinct + 1)) / max(self.pairs, 1)
        if not self.pairs:
            low = np.full(len(words), 1.0)
        pair = self._found(_pair_keys(_before(words), words, self.bits), "pairs", "pair_counts")[0]
        taken = np.append(0, self.discounts)[np.minimum(pair, 3).astype(int)]
        freed = first[:, 1:] @ np.array(self.discounts)
        seen = first[:, 0] > 0
        high = np.where(seen, (pair - taken + freed * low) / np.where(seen, first[:, 0], 1), low)
        return own[:, 0], np.log10(high)


@lru_cache(_MAPS)
def _mapped(folder: str, own: int, name: str) -> np.ndarray | None:
    path = f"{folder}/{own}-{name}.npy"
    if not os.path.exists(path):
        return None
    if os.path.getsize(path) <= 128:
        return np.load(path)
    with open(path, "rb") as file:
        np.lib.format.read_magic(file)
        shape, _, kind = np.lib.format.read_array_header_1_0(file)
        return np.ndarray(shape, kind, mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, **_CLOSED), file.tell())


def fit(texts: DataFrame, folder: str | None = None) -> Model:
    """The model of the first column of ``texts``, its arrays stored in ``folder``.

    The folder must be one that all machines mount; by default it is a new one
    under the session's checkpoint folder, removed when the application ends.
    """
    spark = texts.sparkSession
    place = urlparse(folder or shared_folder(spark, "language-model"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"workers map the model's files into memory, so its folder must be mounted: {place.geturl()}")
    path = place.path
    texts = texts.select(F.col(texts.columns[0]).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, size / _RANGE_BYTES))))

    def count(batches):
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            second = np.concatenate(held)
            first = np.concatenate([_before(x) for x in held])
            _, at, n = _summed(mix(first * _ODD + second), np.ones(len(first), dtype=np.uint32))
            order = np.argsort(first[at])  # runs of equal words shrink in the shuffle
            at, n = at[order], n[order]
            return _dealt(_ranges(first[at], bits), [first[at], second[at], n.astype(np.uint32)], ["first", "second", "n"])

        for batch in batches:
            column = batch.column(0).cast(pa.binary()).to_pylist()
            for part in runs(column):
                held.append(tokens(column[part])[0])
                if sum(map(len, held)) > _PAIRS_AT_ONCE:
                    yield flush()
                    held = []
        if held:
            yield flush()

    def store(key: tuple[Any, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs that begin in one range, and how many different words stand before each second one."""
        first, second, n = _gathered(batches, ["first", "second"], lambda a, b: _pair_keys(a, b, bits))
        keys = _pair_keys(first, second, bits)
        words, _, *counts = _summed(first, n, *[(n == k).astype(np.int64) for k in (1, 2)], (n > 2).astype(np.int64))
        _write(path, key[0].as_py(), pairs=keys, pair_counts=n.astype(np.float32), words=words, word_counts=np.stack(counts, axis=1))
        seconds, _, before = _summed(second, np.ones(len(second), dtype=np.uint32))
        out = _dealt(_ranges(seconds, bits), [seconds, before.astype(np.uint32)], ["second", "n"])
        totals = [int(n.sum()), len(words), *[int((n == k).sum()) for k in range(1, 5)]]
        yield out.append_column("totals", pa.array([totals] + [[0] * 6] * (len(out) - 1), pa.list_(pa.int64())))

    def follow(key: tuple[Any, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(6, dtype=np.int64)

        def added() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                np.add(totals, np.array(batch.column("totals").to_pylist()).sum(axis=0), out=totals)
                yield batch

        words, n = _gathered(added(), ["second"], lambda x: x)
        _write(path, key[0].as_py(), seconds=words, second_counts=n.astype(np.float32))
        own = [int(n.sum()), *[int((n == k).sum()) for k in range(1, 5)], int((n > 2).sum())]
        yield pa.RecordBatch.from_arrays([pa.array([[*totals.tolist(), *own]], pa.list_(pa.int64()))], names=["totals"])

    counted = (texts.mapInArrow(count, "range long, first binary, second binary, n binary")
               .groupBy("range").applyInArrow(store, "range long, second binary, n binary, totals array<long>")
               .groupBy("range").applyInArrow(follow, "totals array<long>"))
    found = stage(counted).agg(*[F.sum(F.col("totals")[i]) for i in range(12)]).first()
    total = [x or 0 for x in found]
    below = _discounts(*total[7:11])
    freed = below[0] * total[7] + below[1] * total[8] + below[2] * total[11]
    return Model(path, bits, total[0], total[1], tuple(_discounts(*total[2:6])), total[6], tuple(below), freed)


def score(df: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, n_known, base_score, score)``: log10 probabilities of each whole text.

    ``base_score`` weighs each token by its count alone, with a tenth added.  A
    missing or empty text is one end token.  Repeated rows are scored each.
    """
    kind = df.schema[key].dataType.simpleString()

    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for part in runs(texts):
                words, first = tokens(texts[part])
                counts, scores = model.score(words)
                base = np.log10((counts + 0.1) / (model.words + 0.1 * (model.distinct + 1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.start, part.stop - part.start), pa.array(np.diff(first, append=len(words))),
                     pa.array(np.add.reduceat((counts > 0).astype(np.int64), first)), pa.array(np.add.reduceat(base, first)),
                     pa.array(np.add.reduceat(scores, first))], names=["key", "n_tokens", "n_known", "base_score", "score"])

    return (df.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, n_tokens long, n_known long, base_score double, score double").withColumnRenamed("key", key))
