"""Repair of conversations whose turns were dropped, emptied, cut off, repeated or given a wrong role.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  The cheapest edits that lead there are found by
divide and conquer over the turns: cost vectors with one entry for each of four
states run forwards and backwards to the middle, the best state there splits
the task in two, and each half is solved alike, so only the turns themselves
are held.  Among equally cheap repairs the one whose letters sort first wins.

Spark deals the turns out in sorted ranges.  A conversation may span many of
them: each range is first summed up by what it costs from each state to each
other, which gives the states at its borders.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcover.llm.storage import stage
from stockcover.operators.positions import dealt_by_range

START, SYSTEM, USER, ASSISTANT = range(4)
_REPLY = (USER, USER, ASSISTANT, USER)
_NAMES = {USER: "user", ASSISTANT: "assistant"}
# The inserted turns that make an end of each state.
_TAIL = ("", "II", "I", "")
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
# No state is worse than another by more than this once a turn follows, so dearer ones cannot win.
_HOPELESS = 8
_FROM_START = ((0, 0), None, None, None)
_SPACE = " \t\n\x0b\x0c\r"


@lru_cache(None)
def _moves(state: int, code: str) -> tuple[tuple[int, str, int], ...]:
    """The cost, letters and next state of each way to treat one turn, with turns inserted before it."""
    out = []
    for inserted in range(3):
        cost, letters, reply = INSERT * inserted, "I" * inserted, _REPLY[state]
        out.append((cost + DELETE, letters + "D", state))
        if code != "x":
            cost += TRUNCATED * (code in "SUA!")
            out.append((cost + REROLE, letters + "R", reply))
            if code.lower() == ("a" if state == USER else "u"):
                out.append((cost, letters + "K", reply))
            elif code.lower() == "s" and state == START:
                out.append((cost, letters + "K", SYSTEM))
        state = reply
    return tuple(out)


def _ranked(best: list[tuple | None]) -> tuple[int, tuple]:
    """The lowest cost, and each state's cost above it with the place of its letters in sorted order."""
    low, order = min(b[0] for b in best if b), sorted(b[1:] for b in best if b)
    return low, tuple(b and (b[0] - low, order.index(b[1:])) for b in best)


@lru_cache(1 << 16)
def _forward(vector: tuple, code: str, prune: bool) -> tuple[int, tuple]:
    best: list[tuple | None] = [None] * 4
    for state, entry in enumerate(vector):
        if entry and not (prune and entry[0] > _HOPELESS):
            for cost, letters, to in _moves(state, code):
                found = (entry[0] + cost, entry[1], letters)
                best[to] = min(best[to] or found, found)
    return _ranked(best)


@lru_cache(1 << 16)
def _backward(vector: tuple, code: str) -> tuple:
    costs = [min(cost + vector[to] for cost, _, to in _moves(state, code)) for state in range(4)]
    return tuple(c - min(costs) for c in costs)


def _run(vector: tuple, codes: str, prune: bool) -> tuple[int, tuple]:
    total = 0
    for code in codes:
        cost, vector = _forward(vector, code, prune)
        total += cost
    return total, vector


def edits(codes: str, enter: int, leave: int) -> str:
    """The cheapest edits from state ``enter`` to ``leave``: Keep, Rerole, Delete or Insert, a letter each."""
    if leave == START or enter == leave == SYSTEM:
        return "D" * len(codes)
    if leave == SYSTEM:
        kept = codes.rfind("s" if "s" in codes else "S")
        return "D" * kept + "K" + "D" * (len(codes) - kept - 1)
    if len(codes) == 1:
        return min((cost, letters) for cost, letters, to in _moves(enter, codes) if to == leave)[1]
    middle = len(codes) // 2
    _, before = _run(tuple((0, 0) if s == enter else None for s in range(4)), codes[:middle], True)
    after = tuple(0 if s == leave else math.inf for s in range(4))
    for code in reversed(codes[middle:]):
        after = _backward(after, code)
    crossing = min((s for s in range(4) if before[s]), key=lambda s: (before[s][0] + after[s], before[s][1]))
    return edits(codes[:middle], enter, crossing) + edits(codes[middle:], crossing, leave)


def summary(codes: str) -> list[int]:
    """What a stretch of turns costs from each state to each, with the place of its letters; -1 where it never leads."""
    out = []
    for enter in range(4):
        total, vector = _run(tuple((0, 0) if s == enter else None for s in range(4)), codes, False)
        out += [x for entry in vector for x in ((total + entry[0], entry[1]) if entry else (-1, -1))]
    return out


def borders(stretches: list[list[int]]) -> list[tuple[int, int]]:
    """The states in which the best repair enters and leaves each of a conversation's stretches, by their summaries."""
    vector, before = _FROM_START, []
    for own in stretches:
        before.append(vector)
        best: list[tuple | None] = [None] * 4
        for s, to in ((s, to) for s in range(4) for to in range(4) if vector[s] and own[8 * s + 2 * to] >= 0):
            found = (vector[s][0] + own[8 * s + 2 * to], vector[s][1], own[8 * s + 2 * to + 1])
            best[to] = min(best[to] or found, found)
        vector = _ranked(best)[1]
    leave = min((s for s in range(4) if vector[s]), key=lambda s: (vector[s][0] + INSERT * len(_TAIL[s]), vector[s][1]))
    out = []
    for own, vector in zip(reversed(stretches), reversed(before)):
        enter = min((s for s in range(4) if vector[s] and own[8 * s + 2 * leave] >= 0),
                    key=lambda s: (vector[s][0] + own[8 * s + 2 * leave], vector[s][1]))
        out.append((enter, leave))
        leave = enter
    return out[::-1]


def _repaired(turns: list[dict], audit: str, state: int) -> list[dict]:
    """The turns that the edits leave, from ``state`` on."""
    out, rest = [], iter(turns)
    for letter in audit:
        turn = {"role": "", "text": ""} if letter == "I" else next(rest)
        if letter == "D":
            continue
        system = letter == "K" and turn["role"][:1] == "s"
        state = SYSTEM if system else _REPLY[state]
        out.append({"role": turn["role"] if letter == "K" else _NAMES[state], "text": turn["text"]})
    return out


_TURN = "struct<place: long, turn: long, role: string, text: string, fault: string, code: string>"
_STRETCH = f"id struct<conversation: long>, part int, turns array<{_TURN}>, audit string, repaired array<struct<role: string, text: string>>"


def repair(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``(id, part, turns, audit, repaired)`` of each stretch of a conversation, usually one for each conversation.

    Turns are ordered by number, missing ones first, then by role and text.  A
    missing role or text counts as one space, and rows without a conversation
    form one together.  ``fault`` names a turn's first fault: ``blank``,
    ``duplicate`` (an earlier turn has the same role and text) or ``truncated``
    (no end of a sentence).  Blank and repeated turns are always deleted.
    Other columns are not read; an empty table gives no rows.
    """
    rows = df.select(F.col(conversation).cast("long").alias("conversation"), F.col(turn).cast("long").alias("turn"),
                     *[F.coalesce(c, F.lit(" ")).alias(name) for c, name in ((role, "role"), (text, "text"))])
    rows = dealt_by_range(rows, ["conversation", "turn", "role", "text"]).withColumns({
        "bare": F.rtrim("text", F.lit(_SPACE)), "at": F.struct("_range", "_place")})
    rows = rows.withColumn("same", F.struct("conversation", "role", F.sha2("text", 256)))
    first = rows.where("bare <> ''").groupBy("same").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    initial = F.substring("role", 1, 1)
    fault = (F.when(F.col("bare") == "", "blank").when(F.col("at") > F.col("first"), "duplicate")
             .when(~F.substring("bare", -1, 1).isin(".", "!", "?"), "truncated"))
    known = F.when(initial.isin("s", "u", "a"), initial)
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.coalesce(F.upper(known), F.lit("!")))
            .otherwise(F.coalesce(known, F.lit("?"))))
    turns = rows.join(first, "same", "left").withColumn("fault", fault).withColumn("code", code)
    stretches = stage(turns.groupBy(F.struct("conversation").alias("id"), F.col("_range").alias("part")).agg(F.sort_array(F.collect_list(
        F.struct(F.col("_place").alias("place"), "turn", "role", "text", "fault", "code"))).alias("turns")))

    @F.pandas_udf("array<int>")
    def summed(codes: pd.Series) -> pd.Series:
        return codes.map(summary)

    @F.pandas_udf("array<array<int>>")
    def crossed(own: pd.Series) -> pd.Series:
        return own.map(lambda stretches: [list(b) for b in borders([list(s) for s in stretches])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                enter, leave = row.pop("border")
                last = row.pop("last")
                row["audit"] = edits("".join(t["code"] for t in row["turns"]), enter, leave) + (_TAIL[leave] if last else "")
                row["repaired"] = _repaired(row["turns"], row["audit"], enter)
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    one = pa.struct([("place", pa.int64()), ("turn", pa.int64()), *[(n, pa.string()) for n in ("role", "text", "fault", "code")]])
    schema = pa.schema([("id", pa.struct([("conversation", pa.int64())])), ("part", pa.int32()), ("turns", pa.list_(one)), ("audit", pa.string()),
                        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    sums = stretches.select("id", "part", summed(F.expr("array_join(turns.code, '')")).alias("sum"))
    listed = sums.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("part", "sum"))).alias("own"))
    found = listed.select("id", F.col("own.part").alias("parts"), crossed("own.sum").alias("borders")).select(
        "id", F.element_at("parts", -1).alias("end"), F.explode(F.arrays_zip("parts", "borders")).alias("b"))
    found = found.select("id", F.col("b.parts").alias("part"), F.col("b.borders").alias("border"), (F.col("b.parts") == F.col("end")).alias("last"))
    return stretches.join(found, ["id", "part"]).select("id", "part", "turns", "border", "last").mapInArrow(run, _STRETCH)


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}


def reports(stretches: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation of :func:`repair`: its faults, the edits with their cost, and a digest of the repaired text.

    ``gaps`` counts the turn numbers missing between the first and the last, and
    ``illegal`` the neighbours whose roles may not follow each other.  A
    conversation's stretches pass through one task one by one, because its
    digest covers the whole text in order; only its edits are held.
    """
    schema = pa.schema([("key", pa.int64()), *[(n, pa.int64()) for n in _COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, counts, audit, digest, started, initial, turn = None, None, [], None, False, None, None

        def row() -> pa.RecordBatch:
            values = {"key": key, **{n: counts[n] for n in _COUNTS}, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
            return pa.RecordBatch.from_pylist([values], schema=schema)

        for batch in batches:
            for part in batch.to_pylist():
                if counts is None or part["id"]["conversation"] != key:
                    if counts is not None:
                        yield row()
                    key, counts, audit, digest = part["id"]["conversation"], Counter(), [], hashlib.sha256()
                    started, initial, turn = False, None, None
                for t in part["turns"]:
                    counts[t["fault"]] += 1
                    counts["illegal"] += initial is not None and initial + t["role"][:1] not in ("su", "ua", "au")
                    if t["turn"] is not None:
                        counts["gaps"] += max(0, t["turn"] - turn - 1) if turn is not None else 0
                        turn = t["turn"]
                    initial = t["role"][:1]
                letters = part["audit"].replace("I", "")
                counts["cost"] += sum(_COSTS[x] for x in part["audit"])
                counts["cost"] += TRUNCATED * sum(x != "D" and t["fault"] == "truncated" for x, t in zip(letters, part["turns"]))
                audit.append(part["audit"])
                for t in part["repaired"]:
                    digest.update(("\n" * started + f"{t['role']}:{t['text']}").encode())
                    started = True
        if counts is not None:
            yield row()

    types = ", ".join(["key long", *[f"{n} long" for n in _COUNTS], "audit string", "repaired_sha256 string"])
    ordered = stretches.select("id", "part", F.expr("transform(turns, t -> named_struct('turn', t.turn, 'role', t.role, 'fault', t.fault))").alias("turns"),
                               "audit", "repaired")
    return ordered.repartition("id").sortWithinPartitions("id", "part").mapInArrow(run, types).withColumnRenamed("key", conversation)
