"""Preparing a text corpus for language-model training.

STAGES lists the steps in order. Each takes ``(spark, docs, sf_dir)``, works on
all documents that the step before it kept, and returns the next documents; the
last returns the packed sequences. Models learn from the labelled tables in
``sf_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import language, packing, personal_data, similarity, tables, toxicity


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or without a clear language."""
    return language.keep_identified(docs, language.train_on(tables.read(spark, sf_dir, "documents")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that score as toxic."""
    known = tables.read(spark, sf_dir, "documents")
    return toxicity.drop_toxic(docs, toxicity.train_on(known, tables.read(spark, sf_dir, "labels")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return similarity.keep_one_of_each_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is stored before the next
    stage reads it, so a lost executor costs no earlier stage."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
