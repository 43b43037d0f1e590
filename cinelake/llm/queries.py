"""Each operator applied to its whole table, with production settings.

Every function takes (spark, tables_dir), where tables_dir holds the inputs as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.collocations import collocations
from cinelake.llm.contamination import find_benchmark
from cinelake.llm.conversations import render_chats
from cinelake.llm.exact import exact_copies
from cinelake.llm.jaccard import similar_texts
from cinelake.llm.lines import dedup_lines
from cinelake.llm.mixing import mix_plan
from cinelake.llm.quality import quality_scores
from cinelake.llm.repeats import dedup_bytes
from cinelake.llm.sentences import dedup_passages
from cinelake.llm.sharding import assign_shards
from cinelake.llm.token_ids import document_index, write_token_ids


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training text of every logged conversation that no longer one contains as its beginning."""
    return render_chats(_table(spark, tables_dir, "conversations"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fold."""
    return quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and how many different texts are similar to it."""
    return similar_texts(_table(spark, tables_dir, "documents"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_copies(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with place and similarity."""
    return find_benchmark(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier line repeats but for one character."""
    return dedup_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document, with at most 64 MiB of text in a shard."""
    return assign_shards(_table(spark, tables_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier document or place."""
    return dedup_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in the packed token files, read back from them."""
    stored = write_token_ids(_table(spark, tables_dir, "documents"), tokenizer_file())
    return document_index(spark.read.parquet(stored))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of sources weighted 5, 2, 1 in turn takes of each document."""
    plan = mix_plan(_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the strings of 100 bytes that start earlier in the corpus."""
    kept = dedup_bytes(_table(spark, tables_dir, "documents"))
    return kept.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.coalesce(F.size("ranges") / 2, F.lit(0)).cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most beyond chance."""
    return collocations(_table(spark, tables_dir, "documents"))
