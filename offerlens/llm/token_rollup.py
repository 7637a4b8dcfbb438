"""Running token totals by source, language and tokenizer version, kept current from batches of changes.

Every change is a signed amount: an inserted document adds its tokens, a deleted one takes them away, a revised
one adds the difference.  Amounts add up in any order, so a batch is reduced to one row per group before it is
stored, and totals are sums over the stored batches.
"""

from __future__ import annotations

import time
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.byte_bpe import encoder

GROUP = ["source", "lang", "tokenizer"]
SCHEMA = "batch_id string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"


def token_count(text: Column, spark: SparkSession, ranks: bytes) -> Column:
    """Tokens of a whole text under a vocabulary; 0 for NULL and empty texts."""
    shipped = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(shipped.value).encode_ordinary
        return texts.map(lambda t: len(encode(t)) if t else 0)

    return count(text)


def signed(changes: DataFrame) -> DataFrame:
    """Documents and tokens that each group of a batch gains or loses.

    ``changes`` has ``kind`` (insert, delete or revise), source, lang, tokenizer, ``n_tokens`` (the current
    count; unused for deletes) and ``old_tokens`` (the count so far; unused for inserts).  NULL counts are 0, NULL
    group values form groups of their own, and rows of any other kind change nothing.
    """
    new, old = (F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in ("n_tokens", "old_tokens"))
    kind = F.col("kind")
    documents = F.when(kind == "insert", 1).when(kind == "delete", -1).otherwise(0)
    tokens = F.when(kind == "insert", new).when(kind == "delete", -old).when(kind == "revise", new - old).otherwise(0)
    return changes.groupBy(*GROUP).agg(F.sum(documents).alias("documents"), F.sum(tokens).alias("tokens"))


def commit_batch(changes: DataFrame, store: str, batch_id: str) -> None:
    """Add a batch to the folder ``store``; committing the same batch again changes no total.

    Each commit adds one file, which appears whole or not at all, and never touches earlier ones.
    """
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    (signed(changes).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"), *GROUP, "documents", "tokens")
     .repartition(1).write.mode("append").parquet(store))


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens of every group over all batches; of a repeated batch only the first commit counts."""
    stored = spark.read.schema(SCHEMA).parquet(store)
    first = stored.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return (stored.join(first, ["batch_id", "attempt"], "left_semi")
            .groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")))
