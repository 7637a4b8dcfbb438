"""From raw documents to training batches: filter, deduplicate, remove secrets and pack.

Each stage takes the documents that the one before it left and returns those it keeps, with the same columns;
the last one returns them packed into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.byte_bpe import read_ranks
from offerlens.llm.line_dedup import drop_repeated_lines
from offerlens.llm.packing import pack_batches
from offerlens.llm.quality_rules import judge_quality
from offerlens.llm.secret_scan import mask_secrets, scan_secrets
from offerlens.llm.shingle_join import similar_texts
from offerlens.llm.token_rollup import token_count
from offerlens.session import table_path, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that neither the fixed nor the learned quality rules reject."""
    judged = judge_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.join(judged.where("NOT kept"), "doc_id", "left_anti").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat; one that has no text left goes."""
    kept = drop_repeated_lines(docs)
    return kept.where("n_dropped = 0 OR text RLIKE '[^ \\t\\n\\x0b\\f\\r]'").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    others = similar_texts(docs).where("doc_id != component_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with credentials masked."""
    return mask_secrets(docs, scan_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in batches of similar length in tokens; they are counted twice, which is cheaper than storing all texts."""
    counted = docs.withColumn("n_tokens", token_count(F.col("text"), spark, read_ranks()))
    return pack_batches(counted, F.col("n_tokens"))


STAGES = [("quality rules", keep_good), ("line dedup", drop_common_lines), ("n-gram Jaccard join", keep_one_of_similar),
          ("secret scan", remove_secrets), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written to the work folder and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
