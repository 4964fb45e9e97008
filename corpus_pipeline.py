"""From raw documents to training sequences: each stage reads what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.llm import jobs, near_texts, packing, passages, private_data, quality
from stockcover.llm.storage import stage
from stockcover.sources.tables import load


def _measured(documents: DataFrame) -> DataFrame:
    """The documents with their length in characters brought up to date, where they tell it."""
    return documents.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else documents


def good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the labelled ones."""
    model = quality.train(documents, jobs.known_labels(load(spark, tables_dir, "labels")))
    return quality.score(documents, model, column="_score").where("_score >= 0.5").drop("_score")


def distinct_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-equal ones.

    Rows that repeat an id are one document and stay or go together.
    """
    groups = near_texts.near_texts(documents, percent=80, width=5)
    kept = stage(groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("_kept")).distinct())
    return documents.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def fresh_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return _measured(passages.without_repeats(documents))


def anonymous_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace addresses and numbers of persons, and the words that reveal them."""
    return _measured(private_data.sanitised(documents))


def training_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its place in the training sequences, with the bytes of its text that stand there."""
    return packing.pack(documents, jobs.SEQUENCE_COSTS, content="cast(text as binary)")


STAGES = [
    ("good documents", good_documents),
    ("distinct documents", distinct_documents),
    ("fresh passages", fresh_passages),
    ("anonymous documents", anonymous_documents),
    ("training sequences", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each one's result written before the next reads it."""
    documents = load(spark, tables_dir, "documents")
    for name, function in STAGES[:-1]:
        documents = stage(function(spark, documents, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, tables_dir)
