"""Token ids of documents in binary files of packed blocks, in the order of the documents' keys.

A file holds the ids of many documents on end, in blocks of :data:`BLOCK` ids.
Of each block the smallest id is subtracted and the rest is packed at the width
that most of its ids need; the few larger ones stand in a list of exceptions
that is patched in when the block is read.  A footer has each block's start,
smallest id, width and number of exceptions, and each document's key and end,
so that any stretch of ids is read without what comes before it.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcover.llm.storage import shared_folder, stage
from stockcover.llm.words import runs, span_hashes, word_spans

BLOCK = 1024
# The share of a block's ids that its width must hold.
PERCENTILE = 95
_TRAILER = struct.Struct("<QQQ8s")
_MARK = b"packids1"
# A worker forgets the words it has encoded beyond so many words or ids.
_KEPT_WORDS, _KEPT_IDS = 2_000_000, 16_000_000
_PLAIN, _MARKS = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_PLAIN[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_MARKS[list(b".,;:!?")] = True
_IDS_AT_ONCE = 1 << 20


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each row's 64 values, side by side in ``width`` 64-bit words."""
    out = np.zeros((width, len(values)), dtype=np.uint64)
    for i, column in enumerate(np.ascontiguousarray(values.T) & np.uint64((1 << width) - 1) if width else ()):
        word, shift = divmod(i * width, 64)
        out[word] |= column << np.uint64(shift)
        if shift + width > 64:
            out[word + 1] |= column >> np.uint64(64 - shift)
    return np.ascontiguousarray(out.T)


def _unpacked(words: np.ndarray, width: int) -> np.ndarray:
    """The reverse of :func:`_packed`."""
    words = np.ascontiguousarray(words.T)
    out = np.zeros((64, words.shape[1]), dtype=np.uint64)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        out[i] = words[word] >> np.uint64(shift)
        if shift + width > 64:
            out[i] |= words[word + 1] << np.uint64(64 - shift)
    return np.ascontiguousarray((out & np.uint64((1 << width) - 1)).T)


def pack_blocks(ids: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of each block of ``ids``, and each one's smallest id, width and number of exceptions.

    A last block that is not full is filled up with its smallest id.
    """
    if not len(ids):
        return [], np.zeros(0, "<u4"), np.zeros(0, "u1"), np.zeros(0, "<u2")
    full = np.append(ids, np.repeat(ids[len(ids) // BLOCK * BLOCK :].min(initial=2**32 - 1), -len(ids) % BLOCK)).reshape(-1, BLOCK)
    lowest = full.min(axis=1)
    rest = (full - lowest[:, None]).astype(np.uint64)
    at = BLOCK * PERCENTILE // 100
    widths = np.ceil(np.log2(np.partition(rest, at, axis=1)[:, at].astype(np.float64) + 1)).astype("u1")
    blocks: list[bytes] = [b""] * len(full)
    exceptions = np.zeros(len(full), dtype="<u2")
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        packed = _packed(rest[own].reshape(-1, 64), width).reshape(len(own), BLOCK // 64 * width)
        row, place = np.nonzero(rest[own] >> np.uint64(width))
        values = rest[own[row], place].astype("<u4")
        ends = np.searchsorted(row, np.arange(len(own) + 1))
        exceptions[own] = np.diff(ends)
        for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            blocks[own[i]] = packed[i].tobytes() + place[a:b].astype("<u2").tobytes() + values[a:b].tobytes()
    return blocks, lowest.astype("<u4"), widths, exceptions


class PackedFile:
    """One file of packed ids, open for reading."""

    def __init__(self, uri: str):
        store, path = fs.FileSystem.from_uri(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        blocks, documents, self.size, mark = _TRAILER.unpack(self.file.read_at(_TRAILER.size, size - _TRAILER.size))
        if mark != _MARK:
            raise ValueError(f"{uri} is not a file of packed ids")
        length = blocks * 15 + 8 + documents * 17
        footer, at = self.file.read_at(length, size - _TRAILER.size - length), 0

        def column(kind: str, count: int) -> np.ndarray:
            nonlocal at
            at += np.dtype(kind).itemsize * count
            return np.frombuffer(footer, kind, count, at - np.dtype(kind).itemsize * count)

        self.starts = column("<u8", blocks + 1)
        self.lowest, self.widths, self.exceptions = column("<u4", blocks), column("u1", blocks), column("<u2", blocks)
        self.keys, self.ends, self.known = column("<i8", documents), column("<u8", documents), column("u1", documents)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` to before ``stop``; only the blocks that hold them are read."""
        if start >= stop:
            return np.zeros(0, dtype="<u4")
        first, last = start // BLOCK, -(-stop // BLOCK)
        offset = int(self.starts[first])
        data = self.file.read_at(int(self.starts[last]) - offset, offset)
        places = (self.starts[first : last + 1] - self.starts[first]).astype(np.int64)
        widths = self.widths[first:last]
        out = np.empty((last - first, BLOCK), dtype=np.uint64)
        for width in np.unique(widths).tolist():
            own = np.flatnonzero(widths == width)
            words = np.frombuffer(b"".join([data[a : a + BLOCK * width // 8] for a in places[own].tolist()]), "<u8")
            out[own] = _unpacked(words.reshape(-1, width) if width else np.zeros((len(own) * BLOCK // 64, 0), "<u8"), width).reshape(-1, BLOCK)
        for i in np.flatnonzero(self.exceptions[first:last]).tolist():
            count, at = int(self.exceptions[first + i]), int(places[i]) + BLOCK * int(widths[i]) // 8
            out[i, np.frombuffer(data, "<u2", count, at)] = np.frombuffer(data, "<u4", count, at + 2 * count)
        out += self.lowest[first:last, None]
        return out.ravel()[start - first * BLOCK : stop - first * BLOCK].astype("<u4")


class WordIds:
    """A tokenizer and the ids of the words that it has met.

    The tokenizer must drop white space and never merge a letter or digit with a
    punctuation mark after it, so that a text's ids are those of its words and
    of the marks after them, one after the other.
    """

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        self.tokenizer = Tokenizer.from_buffer(definition)
        self._forget()

    def _forget(self) -> None:
        self.names, self.places, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, dtype="<u4")

    def _learn(self, names: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        at = np.searchsorted(self.names, names)
        self.places = np.insert(self.places, at, len(self.pool) + np.cumsum(sizes) - sizes)
        self.sizes, self.names = np.insert(self.sizes, at, sizes), np.insert(self.names, at, names)
        self.pool = np.append(self.pool, np.fromiter(chain.from_iterable(found), "<u4", sizes.sum()))

    def encode(self, texts: list[bytes | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts on end, each text's followed by ``end_id``, and where each text's end."""
        data, starts, lengths, bounds = word_spans(texts, small=False)
        chars = np.frombuffer(data, dtype=np.uint8)
        marks = np.flatnonzero(_PLAIN[chars[:-1]] & _MARKS[chars[1:]]) + 1
        bounds = bounds + np.searchsorted(marks, np.append(starts, len(data))[bounds])
        ends = np.sort(np.concatenate([starts + lengths, marks]))
        starts = np.sort(np.concatenate([starts, marks]))
        lengths = ends - starts
        names, first, words = np.unique(span_hashes(data, starts, lengths), return_index=True, return_inverse=True)
        if len(self.names) > _KEPT_WORDS or len(self.pool) > _KEPT_IDS:
            self._forget()
        new = ~np.isin(names, self.names, assume_unique=True)
        if new.any():
            spans = zip(starts[first[new]].tolist(), (starts + lengths)[first[new]].tolist())
            self._learn(names[new], [data[a:b].decode() for a, b in spans])
        own = np.searchsorted(self.names, names)[words]
        sizes = self.sizes[own]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.pool[np.repeat(self.places[own] - ends[:-1], sizes) + np.arange(ends[-1])]
        return np.insert(ids, ends[bounds[1:]], end_id), ends[bounds[1:]] + np.arange(1, len(texts) + 1)


@lru_cache(1)
def _loaded(definition: bytes) -> WordIds:
    """The tokenizer of this worker, kept with its words from task to task."""
    return WordIds(definition)


def _write(batches: Iterator[pa.RecordBatch], words: WordIds, end_id: int, uri: str) -> tuple[int, int]:
    """Write the documents of one task as one file; returns how many documents and ids it holds."""
    store, path = fs.FileSystem.from_uri(uri)
    starts, index, keys, ends, known = [0], [], [], [], []
    held, written = np.zeros(0, dtype="<u4"), 0
    with store.open_output_stream(path) as out:

        def put(ids: np.ndarray) -> None:
            blocks, *columns = pack_blocks(ids)
            index.append(columns)
            starts.extend((starts[-1] + np.cumsum([len(b) for b in blocks], dtype=np.int64)).tolist())
            out.write(b"".join(blocks))

        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            keys.append(batch.column(0).fill_null(0).to_numpy())
            known.append(batch.column(0).is_valid().to_numpy(zero_copy_only=False))
            for part in runs(texts):
                ids, own = words.encode(texts[part], end_id)
                ends.append(own + written)
                written += len(ids)
                held = np.concatenate([held, ids])
                whole = len(held) // BLOCK * BLOCK
                put(held[:whole])
                held = held[whole:]
        put(held)
        columns = [np.concatenate(c) for c in zip(*index)]
        for values, kind in ((starts, "<u8"), *zip(columns, ("<u4", "u1", "<u2")), (np.concatenate([*keys, []]), "<i8"),
                             (np.concatenate([*ends, []]), "<u8"), (np.concatenate([*known, []]), "u1")):
            out.write(np.asarray(values).astype(kind).tobytes())
        documents = sum(map(len, keys))
        out.write(_TRAILER.pack(len(starts) - 1, documents, written, _MARK))
    return documents, written


def write(df: DataFrame, definition: bytes, end_id: int, folder: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and store the ids in files, by ascending key; returns ``(file, part, documents, ids)`` of each.

    ``definition`` is the tokenizer's JSON file, ``key`` a column of whole
    numbers.  ``end_id`` follows each document's ids; a missing text counts as
    empty, so it has that id alone.  Rows without a key come first, and rows
    that repeat one are ordered by a hash of their text.  Other columns are not
    read.  Each task writes a file of a new name, and only files that the result
    names count, so a task that is lost and repeated leaves nothing wrong.
    An empty table has no files.
    """
    folder = folder or shared_folder(df.sparkSession, "packed-ids")
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = f"{folder}/{uuid.uuid4().hex}.ids"
        documents, ids = _write(batches, _loaded(shared.value), end_id, uri)
        part = TaskContext.get().partitionId()
        if documents:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (uri, part, documents, ids)], names=["file", "part", "documents", "ids"])

    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    rows = rows.repartitionByRange("key", "text_key").sortWithinPartitions("key", "text_key").select("key", "text")
    return stage(rows.mapInArrow(run, "file string, part long, documents long, ids long"))


def read(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, start, ids)`` of each document in the files that :func:`write` has made.

    ``start`` counts the ids of all documents before it, over all files; ``ids``
    are little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = PackedFile(uri)
                ends = np.append(0, file.ends).astype(np.int64)
                cuts = np.flatnonzero(np.diff(ends // _IDS_AT_ONCE, append=-1))
                for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist()):
                    if a == b:
                        continue
                    own = ends[a : b + 1]
                    data, places = file.ids(int(own[0]), int(own[-1])).tobytes(), (4 * (own - own[0])).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.keys[a:b], mask=file.known[a:b] == 0), pa.array(own[:-1] + before),
                         pa.array([data[x:y] for x, y in zip(places[:-1], places[1:])], pa.binary())], names=["key", "start", "ids"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    # A task for each file: so few and short rows would else be put together again.
    return listed.repartition(max(1, files.count()), "file").mapInArrow(run, "key long, start long, ids binary").withColumnRenamed("key", key)
