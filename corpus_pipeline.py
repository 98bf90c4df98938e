"""Prepare the ``documents`` table for training: clean, deduplicate, redact and pack.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, in
the columns of ``documents``; the last returns the packed pieces.  ``run`` applies
all stages, writing each result to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from spendlens.llm import line_cleaning, personal_data, repeated_passages, shingle_join, window_packing
from spendlens.llm.components import stored
from spendlens.llm.jobs import BYTE_BPE, table, tokenizer_file


def with_text(df: DataFrame, text: str) -> DataFrame:
    """The columns of ``documents`` with another text."""
    return df.withColumn("text", F.expr(text)).withColumn("n_chars", F.length("text").cast("long")).select(
        "doc_id", "text", "lang", "source", "n_chars")


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop rejected documents and the lines that failed in the others."""
    return with_text(line_cleaning.clean_documents(docs).where("cleaning.kept"), "cleaning.clean_text")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles."""
    groups = shingle_join.similar_documents(docs.select("doc_id", "text"))
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 bytes and more that an earlier document holds."""
    return with_text(repeated_passages.remove_repeated_passages(docs, whole_characters=True),
                     "CAST(kept_bytes AS STRING)")


def private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Redact personal data."""
    model = personal_data.fit_span_model(docs)
    return with_text(personal_data.redact_personal_data(docs, model), "personal.redacted")


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training windows."""
    return window_packing.pack_documents(docs, tokenizer_file(BYTE_BPE), end_id=1)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_text),
    ("personal data", private_data),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
