"""Training corpus from raw documents, in five stages that each store their result.

``run(spark, tables_dir)`` rejects low-quality documents, keeps one document of
each group of near-duplicates, drops documents that contain benchmark items,
mixes the sources to their weights and returns packed token ids. Every stage
is a function of (spark, docs, tables_dir) and works on all that the one before
it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.llm.contamination import without_benchmark
from cinelake.llm.jaccard import first_of_similar
from cinelake.llm.mixing import mixed
from cinelake.llm.quality import keep_good
from cinelake.llm.queries import tokenizer_file
from cinelake.llm.staging import staged
from cinelake.llm.token_ids import encode_blocks


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return first_of_similar(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def weighted_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or thinned out so that sources weigh 5, 2, 1 in turn."""
    return mixed(docs)


def packed_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in packed blocks, in ascending document order."""
    return encode_blocks(docs, tokenizer_file())


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each),
    ("decontamination", decontaminated),
    ("source mix", weighted_sources),
    ("token ids", packed_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage reads what the one before it stored."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
