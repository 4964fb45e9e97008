"""Common phrases against plain counting, and packed token ids against the tokenizer library."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from stockcover.llm import packed_ids, phrases


def plain_phrases(rows, support, top):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    covers = Counter()
    for (lang, *w), a in f.items():
        for k in range(2, len(w)):
            for i in range(len(w) - k + 1):
                covers[(lang, *w[i : i + k])] = max(covers[(lang, *w[i : i + k])], a)
    out = []
    for (lang, *w), a in f.items():
        if len(w) > 1 and a >= support and not (covers[(lang, *w)] >= support and 100 * covers[(lang, *w)] >= 80 * a):
            cuts = [(2000000 * a // (f[(lang, *w[:k])] + f[(lang, *w[k:])]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            out.append((lang, -score, -a, " ".join(w).encode(), f[(lang, *w[:k])], f[(lang, *w[k:])], n[lang]))
    ranked, seen = [], Counter()
    for lang, score, a, phrase, left, right, words in sorted(out):
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.append((lang, seen[lang], phrase.decode(), -a, left, right, words, -score))
    return ranked


def test_phrases_equal_plain_counts(spark):
    random.seed(6)
    words = ["new", "York", "é", "EST", "of", "the", "a", "x" * 90, "it's", " ", "漢字", "state"]
    gaps = [" "] * 9 + ["  ", "\t", ". ", ",", "\n", " : "]
    rows = [("".join(random.choice(words[: random.randint(1, 12)]) + random.choice(gaps) for _ in range(random.randint(0, 40))),
             random.choice(["en", "en", "fr", None, "und"])) for _ in range(500)]
    rows += [(None, "en"), ("", "de"), ("The State of New York " * 2000, "en"), ("one two three four. " * 40, "fr")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, hash int").repartition(7)
    got = phrases.collocations(df, support=30, top=60).collect()
    assert sorted(map(tuple, got)) == sorted(plain_phrases(rows, 30, 60)) and len(got) > 50
    assert phrases.collocations(df.limit(0)).count() == 0


def test_phrases_frequent_in_one_shard_only_are_dropped_by_all_shards_counts(spark):
    texts = [["both sides " * 5 + ". " + "here alone " * (9 * (shard == 2))] for shard in range(phrases.SHARDS)]
    rows = spark.createDataFrame(spark.sparkContext.parallelize([["en", *t] for t in texts], phrases.SHARDS), "lang string, text string")
    # Of each two words and their two pairs, "sides both" stands four times in each shard.
    assert phrases._frequent_in_a_shard(rows, 30).count() == 3


def test_blocks_are_packed_and_patched(tmp_path):
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0, "<u4"), np.full(1024, 7, "<u4"), rng.integers(0, 50_000, 1023).astype("<u4"), rng.integers(0, 2**32, 2050).astype("<u4"),
                np.where(rng.random(5000) < 0.02, 2**32 - 1, rng.integers(90, 99, 5000)).astype("<u4")):
        blocks, lowest, widths, exceptions = packed_ids.pack_blocks(ids)
        sizes = [len(b) for b in blocks]
        assert len(blocks) == -(-len(ids) // 1024) and sizes == (128 * widths.astype(int) + 6 * exceptions.astype(int)).tolist()
    assert max(sizes) < 1024


def test_packed_files_hold_the_library_s_ids(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        definition = file.read()
    random.seed(7)
    parts = ["Word", "it's", "'", "'ll", " ", "  ", "\n", "\x0b", "\x1c", " ", " ", "é", "é", "a.̸b", "12", "3.5", "²", ".", "!?", ";", "a,b", "漢", "😀",
             "<|endoftext|>", "<|", "|>", "\0", "İ", "ß", "don't."]
    texts = ["".join(random.choices(parts, k=random.randint(0, 14))) for _ in range(3000)] + [None, "", "long " * 30_000, "x" * 5000]
    rows = [(3 * i, t, "k") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(6)
    got = sorted(map(tuple, packed_ids.read(packed_ids.write(df, definition, end_id=1)).collect()))
    library, start = Tokenizer.from_buffer(definition), 0
    for (doc_id, text, _), found in zip(rows, got, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[0], found[1], np.frombuffer(found[2], "<u4").tolist()) == (doc_id, start, ids), repr(text)
        start += len(ids)
    assert zlib.crc32(got[-1][2]) and packed_ids.read(packed_ids.write(df.limit(0), definition, end_id=1)).count() == 0


def test_rows_without_a_key_and_repeated_rows(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        definition = file.read()
    df = spark.createDataFrame([(None, "b"), (2, "a b"), (2, "a b"), (2, None), (1, "c")], "doc_id long, text string")
    got = packed_ids.read(packed_ids.write(df, definition, end_id=1)).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 1, 2, 2, 2] and sum(len(r.ids) for r in got) == 4 * 11
