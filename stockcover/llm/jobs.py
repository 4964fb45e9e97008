"""The corpus jobs: each reads its tables from a folder and returns one result row per document, vector or query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.llm import bpe, language_model, near_texts, near_vectors as vectors, packed_ids, packing, passages, phrases, private_data, quality, top_vectors as search
from stockcover.sources.tables import load


# Permitted sequence lengths in tokens.  Attention makes a long sequence cost more than its share.
SEQUENCE_COSTS = {n: n * (1 + n / 65536) for n in (2048, 4096, 8192, 16384)}


def _ranks(folder: str | None = None) -> bytes:
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the training sequences, by the bytes of its text."""
    return packing.pack(load(spark, tables_dir, "documents"), SEQUENCE_COSTS)


def known_labels(labels: DataFrame) -> DataFrame:
    """One quality label for each document, but for the third that is held out to measure the classifier."""
    return labels.where("pmod(crc32(string(doc_id)), 3) <> 1").select("doc_id", "quality").dropDuplicates(["doc_id"])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, by a model fitted on labelled documents that are not held out."""
    documents = load(spark, tables_dir, "documents")
    model = quality.train(documents, known_labels(load(spark, tables_dir, "labels")))
    return quality.score(documents.select("doc_id", "text"), model).select(
        "doc_id", F.expr("pmod(crc32(string(doc_id)), 3) = 1").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the text that they decode to."""
    ranks = _ranks()
    encoded = bpe.encode(load(spark, tables_dir, "documents"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links to near-equal vectors of its label, and the group they form."""
    return vectors.near_vectors(load(spark, tables_dir, "embeddings"), threshold=0.93)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by the inner product of components scaled to whole numbers."""
    rows = (load(spark, tables_dir, "embeddings").where(vectors.usable())
            .select(F.col("vec_id").alias("id"), F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector")))
    return search.top_vectors(rows.where("id % 50 = 0"), rows, k=5)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's addresses and numbers, counted and with their places, and the words that reveal them."""
    found = private_data.personal_data(load(spark, tables_dir, "documents"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id", *[F.expr(f"bigint(size(filter(base, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in private_data.FORMS],
        F.expr(f"sha2({listed.format('base')}, 256)").alias("base_sha256"),
        F.expr(listed.format("array_sort(concat(transform(base, s -> named_struct('start', s.start, 'rank', s.rank, 'end', s.end, 'kind', s.kind)), "
                             "transform(revealing, s -> named_struct('start', s.start, 'rank', 9, 'end', s.end, 'kind', s.kind))))")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier one has, and how many words that took away."""
    documents = load(spark, tables_dir, "documents").select("doc_id", "text")
    return passages.without_repeats(documents, removed="removed_words").select("doc_id", "removed_words", "text")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-equal documents, by shingles of three words."""
    return near_texts.near_texts(load(spark, tables_dir, "documents"), percent=90, width=3)


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a language model of nine tenths of them."""
    documents = load(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.expr("pmod(crc32(string(doc_id)), 10) = 0")
    model = language_model.fit(documents.where(~held_out).select("text"))
    return language_model.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.words).cast("long").alias("train_tokens"), "base_score", "score")


def packed_token_ids(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place and checksum in files of packed token ids, read back from them."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        definition = file.read()
    files = packed_ids.write(load(spark, tables_dir, "documents"), definition, end_id=1)
    return packed_ids.read(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most."""
    return phrases.collocations(load(spark, tables_dir, "documents"), support=30, covered_percent=80, top=2000)
