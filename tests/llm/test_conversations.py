"""Repair of conversations against every possible series of edits, and against one pass over whole conversations."""

import hashlib
import random
import re
from itertools import product

from stockcover.llm import conversations as c


def all_edits(codes):
    """The cheapest edits of a few turns, by trying all of them."""
    inserts = ["", "u", "a", "ua", "au"]
    ways = []
    for code in codes:
        own = [(3, "D", "")]
        if code != "x":
            extra = code in "SUA!"
            own += [(extra, "K", code.lower()), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
        ways.append([(cost + 2 * len(i), "I" * len(i) + letter, i + role) for i in inserts for cost, letter, role in own])
    ways.append([(2 * len(i), "I" * len(i), i) for i in inserts])
    return min((sum(w[0] for w in chosen), "".join(w[1] for w in chosen)) for chosen in product(*ways)
               if re.fullmatch("(s?(ua)+)?", "".join(w[2] for w in chosen)))[1]


def in_stretches(codes, size):
    parts = [codes[i : i + size] for i in range(0, len(codes), size)]
    borders = c.borders([c.summary(p) for p in parts])
    return "".join(c.edits(p, *b) for p, b in zip(parts, borders)) + c._TAIL[borders[-1][1]]


def test_edits_equal_the_best_of_all():
    random.seed(1)
    for _ in range(150):
        codes = "".join(random.choices("suaSUA?!x", k=random.randint(1, 3)))
        assert in_stretches(codes, 3) == all_edits(codes) == in_stretches(codes, 1), codes


def best_in_one_pass(codes):
    """The cheapest edits, with whole audits carried along."""
    best = {c.START: (0, "")}
    for code in codes:
        new = {}
        for state, (cost, audit) in best.items():
            for more, letters, to in c._moves(state, code):
                found = (cost + more, audit + letters)
                new[to] = min(new.get(to, found), found)
        best = new
    return min((cost + 2 * len(c._TAIL[s]), audit + c._TAIL[s]) for s, (cost, audit) in best.items())[1]


def test_long_conversations_and_their_stretches():
    random.seed(2)
    for weights in ([1] * 9, [1, 20, 20, 1, 2, 2, 1, 1, 3], [9, 1, 1, 9, 1, 1, 1, 1, 9], [0, 0, 0, 1, 0, 0, 0, 0, 30]):
        for size in (2, 9, 40, 300):
            codes = "".join(random.choices("suaSUA?!x", weights, k=size))
            assert best_in_one_pass(codes) == in_stretches(codes, size) == in_stretches(codes, 7), codes


def test_odd_conversations(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", "cut off"), (2, 0, "user", " \n"),
            (None, None, None, "No role."), (None, 3, "assistant", None), (3, None, "system", "Be kind.\n"), (3, 5, "user", "So?"), (3, 6, "assistant", "Good!")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, part int")
    got = {r.conv_id: r for r in c.reports(c.repair(df)).collect()}
    digest = {k: hashlib.sha256(v.encode()).hexdigest() for k, v in {
        1: "user:Hi.\nassistant:Yes?", 2: "", None: "", 3: "system:Be kind.\n\nuser:So?\nassistant:Good!"}.items()}
    assert tuple(got[1]) == (1, 2, 0, 1, 1, 1, 6, "KKDD", digest[1])
    assert tuple(got[2]) == (2, 0, 1, 0, 0, 0, 3, "D", digest[2])
    assert tuple(got[3]) == (3, 0, 0, 0, 0, 0, 0, "KKK", digest[3])
    assert tuple(got[None])[1:] == (0, 1, 0, 0, 1, 6, "DD", digest[None])
    assert c.reports(c.repair(df.limit(0))).count() == 0


def test_one_conversation_over_many_ranges(spark):
    random.seed(3)
    # Chat turns made up for the test.
    rows = [(7, i, random.choice(["user", "assistant", "tool"]), random.choice([f"Turn {i}.", f"turn {i}", "Again.", ""])) for i in range(600)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = c.repair(df).cache()
        assert parts.count() > 3
        got = c.reports(parts).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    seen, codes = set(), ""
    for _, _, role, text in rows:
        start = {"user": "u", "assistant": "a", "tool": "?"}[role]
        codes += "x" if not text or (role, text) in seen else start if text.endswith(".") else {"?": "!"}.get(start, start.upper())
        seen.add((role, text))
    assert [r.audit for r in got] == [best_in_one_pass(codes)]
