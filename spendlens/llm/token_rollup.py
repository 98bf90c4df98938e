"""Token totals by source, language and tokenizer version, maintained by signed changes.

Totals are additive: an insert adds a document's tokens, a delete subtracts them
and a revised count is a delete of the old and an insert of the new one.  A batch
of changes is summed and written under its own name, so a repeated commit of the
same batch changes nothing.  Repeated rows of documents count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spendlens.llm.chunk_table import byte_bpe_chunks, local_file
from spendlens.llm.line_cleaning import LineRules, clean_lines
from spendlens.llm.text_arrays import as_texts, map_texts
from spendlens.sources.paths import exists

GROUP = ["source", "lang", "tokenizer"]
BATCH_SCHEMA = "source string, lang string, tokenizer string, n_documents long, n_tokens long"


def with_token_counts(df: DataFrame, ranks_file: str, version: str, text: str = "text") -> DataFrame:
    """Replace the text by ``n_tokens`` and add ``tokenizer``, the version counted with; a null text has none."""
    def counter():
        chunks = byte_bpe_chunks(local_file(ranks_file))
        return lambda texts: [chunks.counts(texts)]

    counted = map_texts(df, counter, "count", StructType([StructField("n_tokens", LongType())]), text)
    kept = [c for c in df.columns if c not in (text, "count", "n_tokens", "tokenizer")]
    return counted.select(*kept, "count.n_tokens", F.lit(version).alias("tokenizer"))


def with_cleaned_counts(df: DataFrame, ranks_file: str, version: str, text: str = "text") -> DataFrame:
    """Like ``with_token_counts``, and ``n_cleaned``: the tokens left once failed lines are removed."""
    def counter():
        chunks = byte_bpe_chunks(local_file(ranks_file))
        return lambda texts: [chunks.counts(texts), chunks.counts(as_texts(clean_lines(texts, LineRules())[-1]))]

    schema = StructType([StructField("n_tokens", LongType()), StructField("n_cleaned", LongType())])
    counted = map_texts(df, counter, "count", schema, text)
    kept = [c for c in df.columns if c not in (text, "count", "n_tokens", "n_cleaned", "tokenizer")]
    return counted.select(*kept, "count.*", F.lit(version).alias("tokenizer"))


def inserts(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, F.lit(1).alias("sign"), "n_tokens")


def deletes(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, F.lit(-1).alias("sign"), "n_tokens")


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes for documents counted anew: the old counts go, the new ones come."""
    return deletes(old).union(inserts(new))


def commit(changes: DataFrame, store: str, batch: str) -> bool:
    """Add a batch of changes to the store unless it is there already; tells whether it was added.

    An interrupted commit leaves no success marker; the next attempt replaces it.
    """
    folder = f"{store.rstrip('/')}/batch={batch}"
    if exists(changes.sparkSession, f"{folder}/_SUCCESS"):
        return False
    sums = changes.groupBy(*GROUP).agg(F.sum("sign").cast("long").alias("n_documents"),
                                       F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens"))
    sums.write.mode("overwrite").parquet(folder)
    return True


def totals(spark: SparkSession, store: str, batches: list[str]) -> DataFrame:
    """Current totals over the committed batches among those named; groups without documents drop out.

    A null source or language is a group of its own.
    """
    folders = [f"{store.rstrip('/')}/batch={b}" for b in batches]
    folders = [f for f in folders if exists(spark, f"{f}/_SUCCESS")]
    if not folders:
        return spark.createDataFrame([], BATCH_SCHEMA)
    sums = spark.read.schema(BATCH_SCHEMA).parquet(*folders).groupBy(*GROUP)
    return sums.agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")).where(
        "n_documents <> 0 OR n_tokens <> 0")
