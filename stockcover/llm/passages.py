"""Removing passages that a corpus already holds elsewhere, by runs of consecutive sentences.

A run is hashed from every sentence on: it takes at least :data:`SENTENCES` of
them and as many as :data:`WORDS` words need.  Sentences end at a line's end and
at punctuation, commas included, so that a passage copied from the middle of a
sentence soon lines up again.  Where no end comes for :data:`STRETCH` words, the
words themselves tell where to cut, so that all copies are cut at the same places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockcover.llm.storage import stage
from stockcover.llm.words import mix, runs, span_hashes, word_spans

SENTENCES = 2
WORDS = 13
STRETCH = 8
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?,;:"])
# The last bytes of wide full stops, commas and the like.
_WIDE_ENDS = ("。", "，", "！", "？", "、", "；", "：")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size - 1``, modulo 2**64."""
    out = np.full(size, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _cuts(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The word with the smallest hash in every :data:`STRETCH` consecutive words that have no sentence end."""
    before = np.append(0, np.cumsum(ends))
    first = np.flatnonzero(before[STRETCH:] == before[:-STRETCH])
    least, at = words[first], first.copy()
    for k in range(1, STRETCH):
        less = words[first + k] < least
        least[less] = words[first[less] + k]
        at[less] = first[less] + k
    return at


def sentence_runs(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every run: its text, its first word there, its number of words, and the hash of its words in order."""
    data, starts, lengths, bounds = word_spans(texts)
    if not len(starts):
        return tuple(np.empty(0, dtype=d) for d in (np.int64, np.int64, np.int64, np.uint64))
    raw = np.frombuffer(data, dtype=np.uint8)
    last = starts + lengths - 1
    ends = _ENDS[raw[last]] | (raw[last + 1] == 10)
    if any(mark.encode() in data for mark in _WIDE_ENDS):
        three = raw[np.maximum(last - 2, 0)].astype(np.int64) << 16 | raw[np.maximum(last - 1, 0)].astype(np.int64) << 8 | raw[last]
        ends |= np.isin(three, [int.from_bytes(mark.encode(), "big") for mark in _WIDE_ENDS])
    ends[bounds[1:][bounds[1:] > 0] - 1] = True
    words = span_hashes(data, starts, lengths)
    ends[_cuts(words, ends)] = True
    stops = np.flatnonzero(ends) + 1  # of each sentence
    begins = np.append(0, stops[:-1])
    # The first sentence end that is far enough on, both in sentences and in words.
    to = np.maximum(np.searchsorted(stops, begins + WORDS), np.arange(len(stops)) + SENTENCES - 1)
    text = np.searchsorted(bounds, begins, side="right") - 1
    fits = to < len(stops)
    begins, text, to = begins[fits], text[fits], stops[to[fits]]
    fits = to <= bounds[text + 1]
    begins, text, to = begins[fits], text[fits], to[fits]
    # Words weigh by powers of an odd number; dividing by the first one's power makes a run's sum the same anywhere.
    sums = np.append(np.uint64(0), np.cumsum(words * _powers(_BASE, len(starts)), dtype=np.uint64))
    hashes = mix((sums[to] - sums[begins]) * _powers(_INVERSE, len(starts))[begins])
    return text, begins - bounds[text], to - begins, hashes


def _hashed(batches):
    for batch in batches:
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        for part in runs(texts):
            text, at, size, hashes = sentence_runs(texts[part])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), *[batch.column(i).slice(part.start).take(pa.array(text)) for i in (0, 2)],
                 pa.array(at.astype(np.int32)), pa.array(size.astype(np.int32))], names=["run", "key", "text_key", "at", "size"])


def without(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without these spans of words (first word, number of words), and how many words went."""
    _, starts, _, _ = word_spans([text])
    gone = np.zeros(len(starts) + 1, dtype=np.int64)
    at, size = np.array(spans, dtype=np.int64).T
    np.add.at(gone, np.minimum(at, len(starts)), 1)
    np.add.at(gone, np.minimum(at + size, len(starts)), -1)
    gone = np.cumsum(gone)[:-1] > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    places = np.append(starts, len(text))
    kept = zip([0, *places[edges[1::2]].tolist()], [*places[edges[0::2]].tolist(), len(text)])
    return b"".join(text[a:b] for a, b in kept), int(gone.sum())


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", removed: str | None = None) -> DataFrame:
    """``df`` with its texts cut: a run of sentences stays only where it comes first, by key and place.

    With ``removed``, a column of that name tells how many words went from each
    row.  Rows are never dropped; a text that is all repeats becomes empty, a
    missing one stays missing.  Texts of fewer than thirteen words have no runs.  Rows that repeat both key and text are one document and are cut alike; a key
    that is missing or stands for several texts does not mix them up.
    """
    kind = df.schema[key].dataType.simpleString()
    found = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key")).mapInArrow(
        _hashed, f"run long, key {kind}, text_key long, at int, size int")
    first = stage(found.groupBy("run").agg(F.min(F.struct("key", "text_key", "at")).alias("first"), F.max(F.struct("key", "text_key", "at")).alias("last"))
                  .where("first <> last").select("run", "first"))
    # A run that overlaps its own first place, as in one word said many times, only goes from that place's end on.
    again = found.join(first, "run").where("not (struct(key, text_key, at) <=> first)").withColumn("from", F.expr(
        "if(key <=> first.key and text_key = first.text_key, greatest(at, first.at + size), at)"))
    spans = stage(again.groupBy(F.col("key").alias("_key"), F.col("text_key").alias("_text_key"))
                  .agg(F.collect_set(F.struct("from", F.expr("at + size - from").alias("size"))).alias("_spans")))
    rows = df.drop(removed) if removed else df
    schema = T.StructType([*rows.schema.fields, T.StructField(removed or "_removed", T.LongType())])
    place = rows.columns.index(text)

    def cut(batches):
        for batch in batches:
            texts = batch.column(place).cast(pa.binary()).to_pylist()
            lists = batch.column(batch.num_columns - 1)
            pairs = list(zip(lists.flatten().field(0).to_pylist(), lists.flatten().field(1).to_pylist()))
            counts, at = [0] * len(texts), 0
            for i, size in enumerate(pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_pylist()):
                if size and texts[i]:
                    texts[i], counts[i] = without(texts[i], pairs[at : at + size])
                at += size
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], names=schema.names)

    out = rows.join(spans, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_text_key")), "left").drop("_key", "_text_key").mapInArrow(cut, schema)
    return out if removed else out.drop("_removed")
