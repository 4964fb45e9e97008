"""Phrases of two to four words that belong together, for each language.

The texts are mined by partitioning.  They form a few shards; a phrase that
reaches the support over all texts must reach that shard's part of it in at
least one shard.  So each shard is mined completely at the lowered support,
first for pairs of words and then for longer phrases of frequent pairs.  The
phrases frequent in any shard are put together, without those that the shards'
counts show to miss the support, and these candidates alone are counted over all texts.  Mining counts hashes, and a bit table of fixed size
carries its findings to the last pass, which counts the words themselves: a
phrase let through by chance is counted like any other and fails the support.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcover.llm.storage import stage
from stockcover.llm.words import mix, span_hashes

LONGEST = 4
SHARDS = 6
_TABLE_BITS = 29
_ODD = np.uint64(0x9E3779B97F4A7C15)
_CUT, _SPACE = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_CUT[list(b".,;:!?\n\x0b\x0c\r")] = True
_SPACE[list(b" \t")] = True
_RUN_BYTES = 4_000_000


def _owners(texts: list[bytes], starts: np.ndarray) -> np.ndarray:
    """The text in which each place of the joined texts lies."""
    return np.searchsorted(np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))), starts, side="right")


def _words(texts: list[bytes], langs: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The joined small letters of all texts, the words' starts and ends, and for each length its phrases' hashes and first words."""
    data = (b"\n".join(texts) + b"\n" * 9).lower()
    chars = np.frombuffer(data, dtype=np.uint8)
    cuts = _CUT[chars]
    edges = np.flatnonzero(np.diff(~(cuts | _SPACE[chars]), prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    piece = np.searchsorted(np.flatnonzero(cuts), starts)
    lengths = np.fromiter(map(len, langs), np.int64, len(langs))
    lang = span_hashes(b"".join(langs) + b" " * 8, np.cumsum(lengths) - lengths, lengths)
    words = span_hashes(data, starts, ends - starts)

    def phrases() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes = mix(words ^ lang[_owners(texts, starts)])
        for k in range(min(LONGEST, len(words))):
            if k:
                hashes = mix(hashes[:-1] * _ODD + words[k:])
            whole = np.flatnonzero(piece[: len(hashes)] == piece[k:])
            yield hashes[whole], whole

    return data, starts, ends, phrases()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[bytes]]]:
    """Languages and texts in runs of some megabytes, over the borders of the batches."""
    langs, texts, held = [], [], 0
    for batch in batches:
        for lang, text in zip(*(batch.column(i).cast(pa.binary()).to_pylist() for i in (0, 1))):
            langs.append(lang)
            texts.append(text)
            held += len(text)
            if held >= _RUN_BYTES:
                yield langs, texts
                langs, texts, held = [], [], 0
    if texts:
        yield langs, texts


def _frequent_in_a_shard(rows: DataFrame, support: int, pairs: bytes | None = None) -> DataFrame:
    """Hashes of the phrases that reach their part of the support in one of the shards, and may reach all of it.

    Without ``pairs`` these are words and pairs of words; with the table of
    frequent pairs, they are the longer phrases made of such pairs alone.
    """
    shared = pairs and rows.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for langs, texts in _texts(batches):
            _, starts, _, phrases = _words(texts, langs)
            frequent = np.zeros(len(starts) + LONGEST, dtype=bool)
            for k, (own, first) in enumerate(phrases, 1):
                if shared and k == 2:
                    frequent[first[_known(np.frombuffer(shared.value, dtype=np.uint64), own)]] = True
                if (k > 2) != bool(shared):
                    continue
                if shared:
                    own = own[np.logical_and.reduce([frequent[first + i] for i in range(k - 1)])]
                hashes, counts = np.unique(own, return_counts=True)
                for at in range(0, len(hashes), 1 << 16):
                    part = slice(at, at + (1 << 16))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes[part]), shard, np.int8)), pa.array(hashes[part].view(np.int64)),
                                                      pa.array(counts[part].astype(np.int32))], names=["shard", "hash", "n"])

    counted = rows.mapInArrow(run, "shard byte, hash long, n int").groupBy("shard", "hash").agg(F.sum("n").alias("n"))
    part = -(-support // SHARDS)
    # A shard where a phrase is not frequent has it less than ``part`` times, so this is the most that all shards can hold.
    most = F.sum("n") + (SHARDS - F.count("*")) * (part - 1)
    return counted.where(F.col("n") >= part).groupBy("hash").agg(most.alias("most")).where(F.col("most") >= support).select("hash")


def _bit_table(hashes: DataFrame) -> bytes:
    """Two bits for each hash in a table whose size does not depend on their number."""
    places = F.array(*[F.shiftrightunsigned("hash", s).bitwiseAND((1 << _TABLE_BITS) - 1) for s in (0, 64 - _TABLE_BITS)])
    bits = hashes.select(F.explode(places).alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(at & 63)))").alias("bits")).toArrow()
    table = np.zeros(1 << (_TABLE_BITS - 6), dtype=np.int64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return table.tobytes()


def _known(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), dtype=bool)
    for shift in (0, 64 - _TABLE_BITS):
        at = hashes >> np.uint64(shift) & np.uint64((1 << _TABLE_BITS) - 1)
        found &= (table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def _counted(rows: DataFrame, table: bytes) -> DataFrame:
    """``(lang, phrase, f)`` over all texts for the phrases in the table; the empty phrase counts all words."""
    shared = rows.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, dtype=np.uint64)
        for langs, texts in _texts(batches):
            data, starts, ends, phrases = _words(texts, langs)
            words = np.bincount(_owners(texts, starts), minlength=len(texts))
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.binary()), pa.array([b""] * len(langs), pa.binary()), pa.array(words)],
                                             names=["lang", "phrase", "f"])
            for k, (hashes, words) in enumerate(phrases):
                own = np.flatnonzero(_known(bits, hashes))
                _, first, counts = np.unique(hashes[own], return_index=True, return_counts=True)
                first = words[own[first]]
                spans = zip(starts[first].tolist(), ends[first + k].tolist())
                text_of = _owners(texts, starts[first]).tolist()
                yield pa.RecordBatch.from_arrays([pa.array([langs[i] for i in text_of], pa.binary()),
                                                  pa.array([b" ".join(data[a:b].split()) for a, b in spans], pa.binary()), pa.array(counts)],
                                                 names=["lang", "phrase", "f"])

    return rows.mapInArrow(run, "lang binary, phrase binary, f long").groupBy(
        F.col("lang").cast("string").alias("lang"), F.col("phrase").cast("string").alias("phrase")).agg(F.sum("f").alias("f"))


def collocations(df: DataFrame, support: int = 30, covered_percent: int = 80, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)`` of each language's ``top`` phrases.

    Words end at spaces and tabs, and no phrase crosses one of ``. , ; : ! ?``
    or a line end; the letters A-Z are made small.  ``a`` counts a phrase's
    occurrences, ``l`` and ``r`` those of its two parts at the cut where they
    belong together least, and ``n`` all words of the language.  The score is
    two million times ``a / (l + r)``, rounded down.  A phrase is left out if a
    longer one that holds it has ``covered_percent`` of its occurrences.
    Ties go to more occurrences, then to the phrase that sorts first.  Missing
    texts count as empty, missing languages as ``und``; other columns are not
    read, and an empty table gives no rows.
    """
    rows = df.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    short = _bit_table(_frequent_in_a_shard(rows, support))
    table = np.frombuffer(short, np.int64) | np.frombuffer(_bit_table(_frequent_in_a_shard(rows, support, short)), np.int64)
    counts = stage(_counted(rows, table.tobytes()).where((F.col("f") >= support) | (F.col("phrase") == "")))
    phrases = counts.where("phrase <> ''")
    words = F.split("phrase", " ")
    longer = phrases.withColumn("words", words).where(F.size("words") > 1)
    cut = longer.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"), F.expr("array_join(slice(words, k + 1, 4), ' ')").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr("(cast(a as decimal(20,0)) * 2000000BD) div (cast(l as decimal(20,0)) + r)")
    weakest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    covers = longer.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("cover"))
    kept = weakest.join(covers, ["lang", "phrase"], "left").where(
        F.col("cover").isNull() | (F.col("cover").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * covered_percent))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
