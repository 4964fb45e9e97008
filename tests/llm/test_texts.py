"""Corpus operators on whole texts, against plain versions on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from stockcover.llm import bpe, language_model, near_texts, packing, passages, private_data, quality

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PASSAGE = ("The river rose in the night, and by the morning the lower fields were under water. "
           "Nobody had moved the sheep, so the boys went out with two boats, and they came back at noon. ")


def documents(spark, texts):
    """Rows with an extra column whose name an operator uses inside."""
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, size string")


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_encoding_equals_the_tokenizer_library_and_decodes_back(spark, ranks):
    random.seed(5)
    parts = ["'s", "'", "ll", "'ll", "'re", " ", "  ", "\n", "\t", "a", "Be", "é", "12", "²", ".", "!!", "\0", "\x1c", " ", "漢", "😀", "word"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(3000)]
    texts += [None, "", "a" * 3000, " " * 700, "ab c" * 900]
    vocabulary = bpe._loaded(ranks)
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    encoded = bpe.encode(documents(spark, texts), ranks)
    got = {r.doc_id: r for r in bpe.decode(encoded, ranks).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == plain.encode_ordinary(text or "")
        assert got[i].decoded == (text or "").encode()


def base_spans(text):
    found = []
    forms = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    for rank, (kind, form) in enumerate(zip(private_data.FORMS, forms)):
        for m in re.finditer(form, text or ""):
            digits = [int(c) for c in re.sub("[^0-9]", "", m[0])]
            check = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            valid = {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else True,
                     "card": 12 <= len(digits) <= 19 and check % 10 == 0, "phone": 9 <= len(digits) <= 15}
            if valid[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def test_personal_data_has_the_places_of_a_plain_search(spark):
    # Made-up addresses and numbers; the card number is the usual test number.
    random.seed(2)
    parts = ["a", "@", "b.c", ".", "22", "256", ".1", " ", "-", "+1", "é", "😀", "_", "a@b.c", "1.2.3.4", "4111 1111 1111 1111", "+1 (555) 010-4567"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 14))) for _ in range(2000)] + [None, "", "1" * 20000, "1.1.1.1 " * 900]
    for row in private_data.personal_data(documents(spark, texts)).collect():
        assert [(s.start, s.rank, s.end, s.kind) for s in row.base] == base_spans(texts[row.doc_id])


def test_words_that_only_stand_beside_one_address_are_revealed(spark):
    # Made up: one address that always comes with the same odd word, among texts that have common words.
    texts = [f"note {i} asks zanzibarette at jo@made-up.example today" for i in range(4)] + [f"note asks today {i}" for i in range(60)]
    rows = {r.doc_id: r.text for r in private_data.sanitised(documents(spark, texts)).collect()}
    assert all("zanzibarette" not in rows[i] and "jo@" not in rows[i] and "[email]" in rows[i] for i in range(4))
    assert all(rows[i] == texts[i] for i in range(4, 64))


def test_a_name_beside_an_address_that_is_mentioned_once_is_revealed(spark):
    # Made up: the name and the address.
    texts = ["note asks zanzibarette at jo@made-up.example today"] + [f"note asks at today {i}" for i in range(60)]
    rows = {r.doc_id: r.text for r in private_data.sanitised(documents(spark, texts)).collect()}
    assert "zanzibarette" not in rows[0] and rows[0].startswith("note asks ") and rows[0].endswith(" at [email] today")
    assert all(rows[i] == texts[i] for i in range(1, 61))


def test_a_revealing_word_goes_from_the_whole_text(spark):
    # Made up: the name and the address, which stand far apart in a letter.
    letter = "Dear Zanzibarette, " + "note asks at today " * 30 + "and zanzibarette asks jo@made-up.example today"
    rows = {r.doc_id: r.text for r in private_data.sanitised(documents(spark, [letter] + [f"dear note and asks at today {i}" for i in range(60)])).collect()}
    assert "anzibarette" not in rows[0] and rows[0].startswith("Dear ") and rows[0].endswith(" asks [email] today")


def test_copies_of_a_text_do_not_hide_a_revealing_word(spark):
    # Made up: the name and the address.
    texts = [f"note asks zanzibarette at jo@made-up.example today {i % 4}" for i in range(100)] + [f"note asks at today {i}" for i in range(100)]
    found = private_data.personal_data(documents(spark, texts)).where("size(base) > 0").collect()
    assert len(found) == 100 and all([(s.start, s.end) for s in r.revealing] == [(10, 22)] for r in found)


def test_a_passage_stays_only_where_it_comes_first(spark):
    texts = ["Some start here. " + PASSAGE + "An end.", "Another start of it " + PASSAGE + "Other end.", None, "", "Short text.", PASSAGE]
    rows = {r.doc_id: r for r in passages.without_repeats(documents(spark, texts), removed="gone").collect()}
    assert [rows[i].text for i in (0, 2, 3, 4)] == [texts[i] for i in (0, 2, 3, 4)]
    assert "sheep" not in rows[1].text and rows[1].text.startswith("Another start of it") and rows[1].text.endswith("Other end.")
    assert rows[5].gone > 25 and passages.without_repeats(documents(spark, []).where("false")).count() == 0


def test_a_passage_without_sentence_ends_is_found(spark):
    rng = random.Random(7)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    shared = [words(60) for _ in range(40)]
    texts = [f"{words(30)} {p} {words(30)}" for p in shared] + [f"{words(25)} {p} {words(25)}" for p in shared]
    rows = {r.doc_id: r for r in passages.without_repeats(documents(spark, texts), removed="gone").collect()}
    assert all(rows[i].text == texts[i] for i in range(40)) and all(30 <= rows[i].gone <= 60 for i in range(40, 80))


def test_texts_that_share_a_key_or_have_none_are_cut_each_on_its_own(spark):
    clean = " ".join(f"Word{i} stands here." for i in range(40))
    for key in (None, 5):
        rows = [(1, PASSAGE), (key, "A start. " + PASSAGE + "An end."), (key, clean)] if key else [(None, PASSAGE), (None, PASSAGE + "An end."), (None, clean)]
        got = [r.text for r in passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
        assert clean in got and sum("sheep" in t for t in got) == 1


def test_one_word_said_many_times_keeps_its_first_run(spark):
    row = passages.without_repeats(documents(spark, ["ha " * 500]), removed="gone").first()
    assert row.gone > 400 and row.text.count("ha") >= passages.WORDS


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def test_near_texts_equal_a_comparison_of_all_pairs(spark):
    random.seed(3)
    texts = [None, "", "one two", "One  TWO", "x"]
    for _ in range(25):
        words = [random.choice("abcdefgh") + str(random.randint(0, 30)) for _ in range(random.choice([12, 60, 150]))]
        for _ in range(random.randint(1, 6)):
            copy = list(words)
            for _ in range(random.randint(0, 3)):
                copy[random.randrange(len(copy))] = "new" + str(random.randint(0, 99))
            texts.append(" ".join(copy))
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(group.copy(), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_texts.near_texts(documents(spark, texts)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_texts_that_share_many_shingles_are_paired_once(spark, monkeypatch):
    random.seed(8)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for t in range(12):
        copy = list(words)
        for place in random.sample(range(5, 395), 4):
            copy[place] = f"new{t}x{place}"
        texts.append(" ".join(copy))
    found = []
    meetings = near_texts._meetings

    def counted(lists, percent):
        pairs = meetings(lists, percent)
        found.extend(tuple(p) for p in pairs.collect())
        return pairs

    monkeypatch.setattr(near_texts, "_meetings", counted)
    near_texts.near_texts(documents(spark, texts)).collect()
    assert found and len(found) == len(set(found))


def test_model_probabilities_sum_to_one_and_counts_are_exact(spark):
    texts = ["a b A c", "a b b", "c a b", "", None]
    df = documents(spark, texts)
    model = language_model.fit(df.select("text"))
    words = language_model.tokens([b"a", b"b", b"c"])[0][0::2]
    for first in [*words, language_model.END, np.uint64(7)]:
        after = [model.score(np.array([first, w], dtype=np.uint64))[1][1] for w in [*words, language_model.END, np.uint64(99)]]
        assert abs(sum(10 ** p for p in after) - 1) < 1e-9
    row = next(r for r in language_model.score(df, model).collect() if r.doc_id == 1)
    expected = sum(np.log10((c + 0.1) / (15 + 0.1 * 5)) for c in (4, 4, 4, 5))
    assert (row.n_tokens, row.n_known, model.words) == (4, 4, 15) and abs(row.base_score - expected) < 1e-9


def test_a_model_of_many_files_keeps_none_of_them_open(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "_RANGE_BYTES", 64)
    df = documents(spark, [f"the word{i} and the word{i + 1}" for i in range(400)])
    model = language_model.fit(df.select("text"), str(tmp_path))
    before = len(os.listdir("/proc/self/fd"))
    counts, scores = model.score(language_model.tokens([f"the word{i}".encode() for i in range(400)])[0])
    assert model.bits >= 7 and (counts > 0).all() and np.isfinite(scores).all()
    assert len(os.listdir("/proc/self/fd")) < before + (20 if language_model._CLOSED else 520)


def test_rows_of_a_range_are_summed_as_they_come(monkeypatch):
    monkeypatch.setattr(language_model, "_PAIRS_AT_ONCE", 10)
    largest = []
    summed = language_model._summed
    monkeypatch.setattr(language_model, "_summed", lambda keys, *counts: (largest.append(len(keys)), summed(keys, *counts))[1])
    row = pa.RecordBatch.from_arrays([pa.array([np.arange(8, dtype=np.uint64).tobytes()]), pa.array([np.ones(8, dtype=np.uint32).tobytes()])],
                                     names=["second", "n"])
    words, n = language_model._gathered([row] * 100, ["second"], lambda x: x)
    assert words.tolist() == list(range(8)) and n.tolist() == [100] * 8 and max(largest) <= 32


def test_packing_keeps_every_token_once_and_fills_sequences(spark):
    random.seed(4)
    costs = {64: 64, 128: 130, 256: 270}
    texts = ["x" * random.choice([3, 40, 70, 100, 300, 900]) for _ in range(400)] + [None, ""]
    rows = packing.pack(documents(spark, texts), costs).collect()
    by_text, by_sequence = {}, {}
    for r in rows:
        by_text.setdefault(r.doc_id, []).append((r.start, r.length))
        if r.sequence:
            by_sequence.setdefault((r.sequence, r.capacity), []).append((r.position, r.length))
    for i, text in enumerate(texts):
        at = 0
        for start, length in sorted(by_text[i]):
            assert start == at
            at += length
        assert at == len(text or "")
    for (_, capacity), parts in by_sequence.items():
        at = 0
        for position, length in sorted(parts):
            assert position == at
            at += length
        assert at <= capacity and capacity in costs and all(at > c or c == capacity for c in costs if c < capacity)
    assert sum(map(len, filter(None, texts))) > 0.95 * sum(c for _, c in by_sequence)


def test_sequences_can_be_built_from_the_packed_pieces(spark, tmp_path):
    rng = random.Random(8)
    texts = [" ".join(f"é{rng.randrange(10**6)}" for _ in range(n)) for n in (3, 50, 4000, 9000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])] + [(1, texts[0])], "doc_id long, text string")
    rows = corpus_pipeline.training_sequences(spark, df, str(tmp_path)).collect()
    assert all(len(r.content or b"") == r.length for r in rows)
    for i in (0, 2, 3):
        assert b"".join(r.content for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)).decode() == texts[i]
    assert {r.content.decode() for r in rows if r.doc_id == 1} == {texts[0], texts[1]}


def test_quality_is_learned_for_texts_that_are_held_out(spark):
    random.seed(6)
    words = ["river", "stone", "light", "under", "morning", "field", "paper", "quiet", "Harbour", "seven"]
    good = [" ".join(random.choices(words, k=random.randint(20, 90))) + "." for _ in range(300)]
    bad = [random.choice([g.upper().replace(" ", "!! "), " ".join(w for w in g.split()[:9] for _ in range(9)), g.replace(" ", "$$ ")]) for g in good]
    rows = [(t, int(i < 300), zlib.crc32(t.encode()) % 3 == 1) for i, t in enumerate(good + bad)] + [(None, None, True), ("", None, True)]
    df = spark.createDataFrame(rows, "text string, quality int, held boolean")
    scored = quality.score(df.where("held"), quality.train(df.where("not held"))).collect()
    known = [r for r in scored if r.quality is not None]
    assert np.mean([(r.score >= 0.5) == r.quality for r in known]) > 0.95 and all(0 <= r.score <= 1 for r in scored)
    empty = quality.train(df.where("false"))
    assert quality.score(df, empty).where("score = 0.5").count() == len(rows)


def test_missing_texts_and_copies_have_their_share_in_the_sample(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "fit", lambda rows, labels: seen.append(rows))
    texts = F.expr("case when id % 4 = 0 then null when id % 4 = 1 then 'one copied text' else concat('text ', id) end")
    quality.train(spark.range(8000).select(texts.alias("text"), F.lit(1).alias("quality")), sample=800)
    empty = (seen[0] == 0).all(axis=1).sum()
    copied = (seen[0][:, 0] == np.log(len("one copied text"))).sum()
    assert 650 < len(seen[0]) < 950 and 130 < empty < 270 and 130 < copied < 270


def test_labels_of_their_own_table_reach_only_the_sample(spark, monkeypatch):
    seen, joined = [], []
    monkeypatch.setattr(quality, "fit", lambda rows, labels: seen.append(labels))
    join = type(spark.range(1)).join
    monkeypatch.setattr(type(spark.range(1)), "join", lambda left, *args: joined.append(left) or join(left, *args))
    documents = spark.range(8000).selectExpr("id as doc_id", "concat('text ', id) as text")
    quality.train(documents, spark.range(0, 8000, 2).selectExpr("id as doc_id", "int(id % 4 = 0) as quality"), sample=800)
    assert 650 < len(seen[0]) < 950 and 0.4 < seen[0].mean() < 0.6
    assert all("text" not in rows.columns or rows.count() < 2000 for rows in joined)


def test_digest_of_no_text_is_that_of_no_bytes(spark, ranks):
    row = bpe.encode(documents(spark, [None]), ranks).first()
    assert hashlib.sha256(row.ids).hexdigest() == hashlib.sha256(b"").hexdigest()
