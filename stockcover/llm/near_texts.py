"""Near-duplicate texts: an exact join of word-shingle sets by Jaccard similarity.

Sets are indexed by their first few shingles, rarest first; two sets over the
threshold must share one of these.  Work is saved by relations between sets:
equal sets are one, each set is first compared with one leader of its lists
only, and a set linked to its leader takes over the leader's group, so that it is
not compared with the group's other sets.  What remains skips the blocks of a
list whose sizes are too far off, then single entries by position and by a bitmap
that bounds how much two sets differ, and is then compared exactly.  Two sets that
share many lists meet in the first of them, by the order that all sets keep.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcover.llm.components import components
from stockcover.llm.storage import discard, stage
from stockcover.llm.words import mix, runs, shingles, word_hashes

# Shingles are counted in so many slots by their hash; slots that several share only make the order less sharp.
_SLOTS = 1 << 24
_SLICE = 1 << 16
# Partitions with fewer texts than this are counted together, as each task's counts take the same space.
_TEXTS_AT_LEAST = 4_000
# A set is compared with one leader for each of so many of its lowest shingles, and of its rare ones.
LEADERS = 3
# A bitmap has at least this many bits, and two for each shingle; the number doubles from size to size.
_MARK_BITS = 1024
# Bits of the short bitmap that index entries carry, to skip most pairs where lists meet.
_SHORT_BITS = 512
# Index entries carry so many of the set's earlier ones, to tell lists where two sets have met before.
_EARLIER = 24


def _sets(texts: list[bytes | None], width: int):
    words, bounds = word_hashes(texts)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield shingles(words[a:b], width)


def shingle_ranks(texts: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each slot are over all texts: 0 for none, 8 more for each doubling, 255 at most.

    The ranks only order the shingles of a set, so a task's counts may stop at
    255 for a slot without changing which texts are found.
    """

    def count(batches):
        slots = np.zeros(_SLOTS, np.uint32)
        for batch in batches:
            column = batch.column(0).cast(pa.binary()).to_pylist()
            for part in runs(column):
                for found in _sets(column[part], width):
                    np.add.at(slots, (found & np.uint64(_SLOTS - 1)).astype(np.int64), 1)
        slots = np.minimum(slots, 255).astype(np.uint8).reshape(-1, _SLICE)
        for at in range(0, len(slots), 16):
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(at, at + 16), pa.int32()), pa.array([x.tobytes() for x in slots[at : at + 16]], pa.binary())], names=["slice", "texts"])

    def add(batches):
        held = {}
        for batch in batches:
            for at, texts in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[at] = held.get(at, 0) + np.frombuffer(texts.as_buffer(), np.uint8).astype(np.int64)
        for at, texts in held.items():
            ranks = np.minimum(8 * np.log2(1 + texts), 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([ranks.tobytes()], pa.binary())], names=["slice", "ranks"])

    parts = max(1, texts.count() // _TEXTS_AT_LEAST)
    counted = texts.coalesce(parts).mapInArrow(count, "slice int, texts binary").repartition("slice").mapInArrow(add, "slice int, ranks binary")
    ranks = np.zeros((_SLOTS // _SLICE, _SLICE), np.uint8)
    for at, own in counted.collect():
        ranks[at] = np.frombuffer(own, np.uint8)
    return ranks.reshape(-1)


def _indexed(rows: DataFrame, width: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """Each text's set: its size, a hash that equal sets share, its lowest shingles, its index entries, and its bitmap."""
    ranked = rows.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            for part in runs(texts):
                sizes, names, leads, entries, marks, short = [], [], [], [], [], []
                for found in _sets(texts[part], width):
                    rank = ranked.value[(found & np.uint64(_SLOTS - 1)).astype(np.int64)].astype(np.uint64)
                    rarest = np.argsort(rank << np.uint64(56) | found >> np.uint64(8), kind="stable")
                    first = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                    bits = max(_MARK_BITS, 1 << (2 * len(found)).bit_length())
                    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                    sizes.append(len(found))
                    names.append(int(mix(np.array([mix(found).sum(dtype=np.uint64) + np.uint64(len(found))]))[0].view(np.int64)))
                    entries.append(found[rarest[:first]].view(np.int64))
                    leads.append(np.union1d(found[:LEADERS].view(np.int64), entries[-1][:LEADERS]))
                    marks.append(np.packbits(odd.astype(bool), bitorder="little").view(np.int64))
                    odd = odd.reshape(-1, _SHORT_BITS).sum(axis=0) & 1
                    short.append(np.packbits(odd.astype(bool), bitorder="little").view(np.int64))
                own = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                     *[pa.array(x, pa.list_(pa.int64())) for x in (leads, entries, marks, short)]],
                    names=["key", "text_key", "size", "set", "leads", "entries", "marks", "short"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, text_key long, size long, set long, leads array<long>, entries array<long>, marks array<long>, short array<long>")


def _linked(pairs: DataFrame, single: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Those ``(a, b)`` pairs of sets whose similarity, computed from their whole texts, reaches the threshold."""

    def run(batches):
        for batch in batches:
            left, right = (batch.column(c).cast(pa.binary()).to_pylist() for c in (2, 3))
            linked = []
            for x, y in zip(left, right):
                x, y = _sets([x, y], width)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    where = pairs
    for side in "ab":
        columns = {c: f"{side}_{c}" for c in ("key", "text_key", "size", "marks")}
        where = where.join(single.select("set", *columns).withColumnsRenamed({"set": side} | columns), side)
    # Two sets differ at least where their bitmaps do, and at most so much if they are to link.
    # The longer of two bitmaps is folded to the length of the other.
    folded = ("if(size({0}) > size({1}), zip_with(slice({0}, 1, size({1})), slice({0}, size({1}) + 1, size({1})), (x, y) -> x ^ y), {0})")
    differ = (f"aggregate(zip_with({folded.format('a_marks', 'b_marks')}, {folded.format('b_marks', 'a_marks')}, "
              "(x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x)")
    close = stage(where.where(f"100 * a_size >= {percent} * b_size and 100 * b_size >= {percent} * a_size")
                  .where(f"{differ} <= a_size + b_size - 2 * ceil({percent} * (a_size + b_size) / {100 + percent})")
                  .select("a", "b", *[f"{side}_{c}" for side in "ab" for c in ("key", "text_key")]))
    where = close
    for side in "ab":
        texts = rows.withColumnsRenamed({"key": "k", "text_key": "t"})
        where = where.join(texts, (F.col(f"{side}_key") == F.col("k")) & (F.col(f"{side}_text_key") == F.col("t"))).select(
            *[c for c in where.columns if c not in (f"{side}_key", f"{side}_text_key")], F.col("text").alias(f"text_{side}"))
    linked = stage(where.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long").distinct())
    discard(close)
    return linked


def _meetings(lists: DataFrame, percent: int) -> DataFrame:
    """``(a, b)`` sets of different groups that meet in a list and may link; most pairs only once, in their first list.

    Each list is cut into blocks by size, and a block meets only itself and the
    next one, as sets further apart in size cannot link.
    """
    lists = lists.withColumn("block", F.floor(F.log("size") / math.log(101 / percent)))
    other = lists.select(*[F.col(c).alias(f"{c}_b") if c != "shingle" else F.col(c) for c in lists.columns])
    least = f"ceil({percent} * (size + size_b) / {100 + percent})"
    differ = " + ".join(f"bit_count(bits{i} ^ bits{i}_b)" for i in range(_SHORT_BITS // 64))
    return (lists.withColumn("block_b", F.explode(F.array("block", F.col("block") + 1))).join(other, ["shingle", "block_b"])
            .where("own <> own_b and (block < block_b or set < set_b)")
            .where(f"100 * size >= {percent} * size_b and 100 * size_b >= {percent} * size")
            .where(f"{differ} <= size + size_b - 2 * {least}")
            .where(f"1 + least(at, at_b) + least(size - at, size_b - at_b) - 1 >= {least}")
            .where("not arrays_overlap(earlier, earlier_b)")
            .select(F.col("set").alias("a"), F.col("set_b").alias("b")))


def near_texts(df: DataFrame, percent: int = 90, width: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)`` for each row: the group of texts that links of near-equal texts connect.

    Two texts link when the intersection of their sets of ``width``-word shingles
    holds at least ``percent`` per cent of the union.  ``component_id`` is the
    smallest key in the group.  Texts without words, and missing ones, have no
    shingles and stay alone; a text of fewer words than ``width`` is one shingle.
    Rows that repeat a key are compared each by its own text.  Rows without a key
    stay alone, with no ``component_id``.
    """
    rows = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    sets = stage(_indexed(rows, width, percent, shingle_ranks(rows.select("text"), width)))
    full = sets.where("size > 0 and key is not null")
    single = stage(full.groupBy("set").agg(F.min(F.struct("key", "text_key")).alias("at"), *[F.first(c).alias(c) for c in ("size", "leads", "entries", "marks", "short")])
                   .select("set", "at.*", "size", "leads", "entries", "marks", "short"))

    sized = stage(sets.select("key", "size", "set"))
    discard(sets)

    early = single.select("set", F.explode("leads").alias("shingle"))
    leaders = stage(early.groupBy("shingle").agg(F.min("set").alias("leader"), F.count("*").alias("n")).where("n > 1").select("shingle", "leader"))
    led = early.join(leaders, "shingle").where("set <> leader").select(F.col("set").alias("a"), F.col("leader").alias("b")).distinct()
    links = _linked(led, single, rows, width, percent)

    # Most entries are in no other set and lead nowhere.
    entries = single.select("set", F.posexplode("entries").alias("at", "shingle"))
    several = entries.groupBy("shingle").count().where("count > 1").select("shingle")
    shared = entries.join(several, "shingle").groupBy("set").agg(F.sort_array(F.collect_list(F.struct("at", "shingle"))).alias("entries"))
    index = stage(shared.join(single.select("set", "size", "short"), "set"))

    def lists_left(*more: Column) -> DataFrame:
        """The index lists that hold sets of more than one group, as far as links are known."""
        groups = components(links).withColumnsRenamed({"id": "set", "component_id": "own"})
        known = stage(index.join(groups, "set", "left").withColumn("own", F.coalesce("own", "set")))
        lists = known.select("*", F.posexplode("entries").alias("place", "entry")).select("set", "size", "own", "entry.*", *more)
        mixed = stage(lists.groupBy("shingle").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.min_by("set", F.struct("own", F.xxhash64("set", "shingle"))).alias("leader"))
                      .where("low <> high").select("shingle", "low", "leader"))
        left = stage(lists.join(mixed, "shingle"))
        discard(known)
        discard(mixed)
        return left

    # Each set against the leaders that it shares most lists with.  Lists of one group have different leaders,
    # as a set may be near to some of a group's sets and not to others.
    led = (lists_left().where("own <> low").groupBy("set", "leader").count()
           .groupBy("set").agg(F.slice(F.sort_array(F.collect_list(F.struct("count", "leader")), asc=False), 1, LEADERS).alias("most"))
           .select("set", F.explode("most.leader").alias("leader")))
    links = stage(links.union(_linked(led.select(F.col("set").alias("a"), F.col("leader").alias("b")), single, rows, width, percent)))

    # Whatever no leader has connected, by all entries.
    earlier = F.slice("entries.shingle", F.lit(1), F.least("place", F.lit(_EARLIER))).alias("earlier")
    lists = lists_left(*[F.col("short")[i].alias(f"bits{i}") for i in range(_SHORT_BITS // 64)], earlier).drop("low", "leader")
    pairs = _meetings(lists, percent).distinct()
    links = links.union(_linked(pairs, single, rows, width, percent))

    groups = components(links).withColumnsRenamed({"id": "set", "component_id": "own"})
    named = single.select("set", "key").join(groups, "set", "left").withColumn("own", F.coalesce("own", "set"))
    named = stage(named)
    smallest = named.groupBy("own").agg(F.min("key").alias("component_id"))
    named = stage(named.join(smallest, "own").select("set", "component_id"))
    discard(single)
    return (sized.where("size > 0 and key is not null").join(named, "set").select(F.col("key").alias(key), F.col("size").alias("n_shingles"), "component_id")
            .union(sized.where("size = 0 or key is null").select("key", "size", "key")))
