"""Entry points over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

Tokenizer files come from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spendlens.llm import (chat_examples, language_scoring, line_cleaning, minmax_hashing, personal_data, phrase_mining,
                           repeated_passages, sentence_pieces, shingle_join, token_rollup, vector_search, window_packing)
from spendlens.session import work_dir

BYTE_BPE, SENTENCE_PIECE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "documents").select("doc_id", "text")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 90 % of their three-word shingles."""
    return shingle_join.similar_documents(texts(spark, tables_dir), shingle_join.Similarity(3, 9, 10))


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every tokenized document lies in training windows of 2,048 tokens."""
    pieces = window_packing.pack_documents(texts(spark, tables_dir), tokenizer_file(BYTE_BPE), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("input_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def repeated_passage_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of what remains."""
    cut = repeated_passages.remove_repeated_passages(texts(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as training examples and digest what these hold when read back."""
    return chat_examples.conversation_digests(chat_examples.chat_examples(conversations))


def line_cleaning_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether line-first cleaning keeps it."""
    judged = line_cleaning.clean_documents(texts(spark, tables_dir))
    names = [n for n in line_cleaning.RESULT.names if n != "clean_text"]
    return judged.select("doc_id", *(f"cleaning.{n}" for n in names))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals by source, language and tokenizer after adding all documents and taking out toxic ones.

    Documents first count with their cleaned lines only; those that lost lines are then
    revised to their whole text.  The revision arrives twice and counts once.
    """
    store = work_dir(spark, "token-totals")
    documents = table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text")
    counts = token_rollup.with_cleaned_counts(documents, tokenizer_file(BYTE_BPE), "byte_bpe_50k")
    counts.write.parquet(f"{store}/counts")
    counts = spark.read.schema(counts.schema).parquet(f"{store}/counts")
    toxic = table(spark, tables_dir, "labels").where("toxic = 1").select("doc_id").distinct()
    first = counts.withColumn("n_tokens", F.col("n_cleaned"))
    revised = counts.where("n_tokens <> n_cleaned")
    changes = {"documents": token_rollup.inserts(first),
               "whole-texts": token_rollup.revisions(revised.withColumn("n_tokens", F.col("n_cleaned")), revised),
               "toxic": token_rollup.deletes(counts.join(toxic, "doc_id", "left_semi"))}
    for batch in [*changes, "whole-texts"]:
        token_rollup.commit(changes[batch], store, batch)
    return token_rollup.totals(spark, store, list(changes))


def sentence_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    coded = sentence_pieces.encode_and_decode(texts(spark, tables_dir), tokenizer_file(SENTENCE_PIECE))
    return coded.select("doc_id", "pieces.n_tokens", F.sha2("pieces.ids", 256).alias("ids_sha256"),
                        F.sha2("pieces.decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    vectors = table(spark, tables_dir, "embeddings")
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document, those of the exact rules counted by kind."""
    documents = texts(spark, tables_dir)
    found = personal_data.redact_personal_data(documents, personal_data.fit_span_model(documents))
    spans = F.col("personal.spans")
    exact = F.filter(spans, lambda s: s["kind"] != "other")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(exact), 256).alias("base_sha256"),
                        listed(spans).alias("spans"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document; one in ten, by the checksum of its id, is held out from learning."""
    return language_scoring.score_documents(texts(spark, tables_dir),
                                            F.crc32(F.col("doc_id").cast("string")) % 10 != 0)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best-scoring phrases of two to four words in every language."""
    return phrase_mining.collocations(table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles, and the one kept of each."""
    return minmax_hashing.near_duplicates(texts(spark, tables_dir), minmax_hashing.Similarity(4, 4, 5))
