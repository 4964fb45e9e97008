"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by their form.  How strongly a word in the same text
reveals the person is estimated from the corpus: the pointwise mutual information
of word and address, against the information that the address itself carries.
Words over a threshold are generalised, those over a higher one removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcover.llm.storage import stage

# The form of each kind.  Atomic repeats and the looks behind keep the search linear in the text:
# a match can only begin where a run of its characters begins, or where the last match ended.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A character that every match of the kind has, to pass over most texts quickly.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_WORD = r"(?<![\p{L}\p{N}])\p{L}{3,}+(?!\p{N})"
# Texts as which the corpus as a whole counts beside those that hold an address, so that few of them prove less than many.
PRIOR = 0.5
GENERALISE, REMOVE = 0.8, 0.95
_RUN = 256


def located(text: str, form: str) -> Column:
    """The leftmost non-overlapping matches of ``form`` in an SQL expression: ``array<struct<start, end, match>>``.

    Places are in code points, the end exclusive.  What lies between the matches
    gives their distances; these are summed in runs, so that a text with very
    many matches takes no quadratic time.
    """
    form = form.replace("\\", "\\\\")
    return F.expr(f"""
        flatten(transform(
            filter(array(regexp_extract_all({text}, '{form}', 0)), m -> size(m) > 0),
            m -> flatten(transform(
                array(transform(split({text}, '{form}', -1), p -> length(p))),
                gaps -> flatten(transform(
                    transform(sequence(0, (size(m) - 1) div {_RUN}), run -> named_struct('run', run * {_RUN},
                        'at', aggregate(slice(gaps, 1, run * {_RUN}), 0, (a, g) -> a + g)
                            + aggregate(slice(m, 1, run * {_RUN}), 0, (a, x) -> a + length(x)))),
                    r -> transform(slice(m, r.run + 1, {_RUN}), (x, k) -> named_struct(
                        'start', r.at + aggregate(slice(gaps, r.run + 1, k + 1), 0, (a, g) -> a + g)
                            + aggregate(slice(m, r.run + 1, k), 0, (a, y) -> a + length(y)),
                        'match', x))))))))""")


def _valid(kind: str) -> str:
    """Whether a match ``s.match`` of the kind is one, as SQL."""
    if kind == "ip":
        return r"s.match rlike '^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\\.|$)){4}$'"
    digits = "regexp_replace(s.match, '[^0-9]', '')"
    if kind == "card":
        # From the right, every second digit is doubled and its own digits are added.
        doubled = "aggregate(transform(split(reverse(d), ''), (c, i) -> if(i % 2 = 0, int(c), int(c) * 2 - if(int(c) > 4, 9, 0))), 0, (a, x) -> a + x)"
        return f"exists(array({digits}), d -> length(d) between 12 and 19 and {doubled} % 10 = 0)"
    return f"length({digits}) between 9 and 15" if kind == "phone" else "true"


def base_spans(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with an array column for each kind of :data:`FORMS`: its valid matches in the whole text."""
    return df.select("*", *[
        F.when(F.col(text).contains(_NEEDS[kind]), located(text, form)).alias(f"{kind}_found") for kind, form in FORMS.items()
    ]).select(*df.columns, *[F.expr(f"""transform(filter(coalesce({kind}_found, array()), s -> {_valid(kind)}),
        s -> named_struct('start', s.start, 'end', s.start + length(s.match), 'kind', '{kind}', 'rank', {rank}, 'match', s.match))""").alias(kind)
        for rank, kind in enumerate(FORMS)])


def _small(text: str) -> Column:
    """The text in small letters, each at its old place: the dotted capital I alone would become two code points."""
    return F.lower(F.replace(F.col(text), F.lit("İ"), F.lit("i")))


def _revealing(named: DataFrame, texts: DataFrame, rows: float) -> DataFrame:
    """``(text_key, word, kind)`` of the words in each text that reveal one of its addresses or numbers by more than the thresholds.

    ``named`` has the texts with addresses, with their ``entities``, and ``texts`` all ``rows`` of them.  Both hold
    copies once, so that all counts are of different texts.
    """
    words = F.array_distinct(F.split("small", r"[^\p{L}\p{N}]+"))
    used = texts.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("with_word"))
    entities = named.select("text_key", F.explode("entities").alias("entity"))
    # Those of one text only share all their counts, so one stands for them.
    entities = (entities.join(entities.groupBy("entity").agg(F.count("*").alias("with_entity")), "entity")
                .select("text_key", "with_entity", F.expr("if(with_entity = 1, string(text_key), entity)").alias("entity")).distinct())
    # A word in more texts than this stays under the lower threshold even if it is in every text of the address.
    most = f"{rows} * pow(with_entity / {rows}, {GENERALISE}) + 1"
    pairs = stage(named.select("text_key", F.explode(words).alias("word")).where(r"word rlike '^\\p{L}{3,}$'").join(used, "word")
                  .join(entities, "text_key").where(f"with_word <= {most}"))
    together = pairs.groupBy("entity", "word").agg(F.count("*").alias("together"), F.first("with_entity").alias("with_entity"), F.first("with_word").alias("with_word"))
    strong = (together.withColumn("informs", F.log2(F.lit(rows) / F.col("with_entity")))
              .withColumn("expected", F.greatest("with_word", "together") / F.lit(rows))
              .withColumn("shared", F.log2((F.col("together") + PRIOR * F.col("expected")) / ((F.col("with_entity") + PRIOR) * F.col("expected"))))
              .where(F.col("shared") >= GENERALISE * F.col("informs")).where("informs > 0")
              .select("entity", "word", F.when(F.col("shared") >= REMOVE * F.col("informs"), "removed").otherwise("generalised").alias("kind")))
    return pairs.select("text_key", "entity", "word").join(strong, ["entity", "word"]).groupBy("text_key", "word").agg(F.max("kind").alias("kind"))


def personal_data(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, text_key, base, revealing)`` for each row: spans of addresses and numbers, and of words that reveal them.

    Spans are ``struct<start, end, kind, ...>`` in code points, the base ones by
    start and then in the order of :data:`FORMS`; kinds may overlap.  A revealing
    word has one wherever it stands in the text outside of these.  A missing or
    empty text has none.  ``text_key`` tells apart rows that repeat a key with
    another text; repeated rows get the same spans.
    """
    rows = df.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    spans = base_spans(rows.withColumn("text_key", F.xxhash64("text"))).withColumn("base", F.array_sort(F.expr(
        f"transform(concat({', '.join(FORMS)}), s -> named_struct('start', s.start, 'rank', s.rank, 'end', s.end, 'kind', s.kind, 'match', s.match))")))
    found = stage(spans.select("key", "text_key", "base", F.when(F.size("base") > 0, _small("text")).alias("small")))
    named = stage(found.where("small is not null").groupBy("text_key").agg(F.first("small").alias("small"), F.first("base").alias("base"))
                  .withColumn("entities", F.expr("array_distinct(transform(base, b -> lower(b.match)))")))
    texts = rows.select("text").distinct().select(_small("text").alias("small"))
    marks = _revealing(named, texts, float(found.select("text_key").distinct().count()))
    places = named.select("text_key", F.inline(located("small", _WORD))).withColumnRenamed("match", "word").join(marks, ["text_key", "word"])
    terms = (places.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.length("word")).alias("end"), "kind"))).alias("words"))
             .join(named.select("text_key", "base"), "text_key")
             .select(F.col("text_key").alias("t"), F.expr("filter(words, w -> not exists(base, b -> b.start < w.end and w.start < b.end))").alias("revealing")))
    terms = stage(terms)
    return (found.join(terms, F.col("text_key") == F.col("t"), "left")
            .select(F.col("key").alias(key), "text_key", "base", F.coalesce("revealing", F.expr("cast(array() as array<struct<start:int,end:int,kind:string>>)")).alias("revealing")))


def sanitised(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with each address, number and revealing word of its texts replaced by its kind in brackets, or removed.

    Columns and other rows stay as they are.  Where spans overlap, the first one's
    mark stands for all that they cover.
    """
    found = personal_data(df, key, text).where("size(base) > 0").dropDuplicates([key, "text_key"]).select(
        F.col(key).alias("_key"), F.col("text_key").alias("_text_key"), F.expr("""array_sort(concat(
            transform(base, s -> named_struct('start', s.start, 'end', s.end, 'kind', s.kind)),
            transform(revealing, s -> named_struct('start', s.start, 'end', s.end, 'kind', s.kind))))""").alias("_spans"))
    cleaned = F.expr(f"""aggregate(_spans, named_struct('done', '', 'at', 0),
        (a, s) -> if(s.end <= a.at, a, named_struct(
            'done', concat(a.done, substring({text}, a.at + 1, greatest(s.start - a.at, 0)),
                           if(s.start < a.at or s.kind = 'removed', '', concat('[', s.kind, ']'))),
            'at', s.end)),
        a -> concat(a.done, substring({text}, a.at + 1)))""")
    return (df.join(stage(found), F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_text_key")), "left")
            .withColumn(text, F.when(F.col("_spans").isNotNull(), cleaned).otherwise(F.col(text))).select(*df.columns))
