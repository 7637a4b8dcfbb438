"""Deduplication: first offer per id during collection, one offer per fingerprint in curation.

Ties are always broken on a total order, so the winner never depends on how
the input is partitioned.  Rank-one filters are planned with a map-side
group limit (``WindowGroupLimit``): a hot key is reduced to one row per map
task before the shuffle, so a key holding a third of the rows cannot swamp
one reducer.  Counting aggregations use partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..vocab import SOURCE_FT


def first_by(df: DataFrame, keys, order) -> DataFrame:
    """Keep one row per ``keys``: the first in ``order`` (a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def source_priority(source="source"):
    """0 for FT, 1 for anything else: FT offers win fingerprint ties."""
    return F.when(F.col(source) == F.lit(SOURCE_FT), F.lit(0)).otherwise(F.lit(1))


def keep_best_per_fingerprint(df: DataFrame) -> DataFrame:
    """One curated row per (date_partition, dedup_key): FT first, then smallest job_id.

    The winner keeps all its own fields.  Rows still tied are exact copies.
    """
    return first_by(df, ["date_partition", "dedup_key"],
                    [source_priority().asc(), F.col("job_id").asc()])


def fingerprint_winners(df: DataFrame) -> DataFrame:
    """Per (date_partition, dedup_key): the winner's job_id and source, and candidates.

    ``candidates`` counts the distinct rows sharing the pair; within one
    landing (source, job_id) identifies a row.  A single aggregation.
    """
    best = F.min(F.struct(source_priority().alias("p"), F.col("job_id").alias("job_id"),
                          F.col("source").alias("source")))
    return (df.groupBy("date_partition", "dedup_key")
            .agg(best.alias("_best"), F.count_distinct("source", "job_id").alias("candidates"))
            .select("date_partition", "dedup_key", F.col("_best.job_id").alias("job_id"),
                    F.col("_best.source").alias("source"), "candidates"))


def first_seen_ids(items: DataFrame, id_col: str = "id") -> DataFrame:
    """Per (run_date, source, id): where it was first seen (smallest task, page, pos).

    NULL and empty ids are dropped; ids compare exactly.
    """
    first = F.min(F.struct("task_seq", "page", "pos"))
    return (items.where(F.col(id_col).isNotNull() & (F.col(id_col) != ""))
            .groupBy("run_date", "source", F.col(id_col).alias("id"))
            .agg(first.alias("_f"))
            .select("run_date", "source", "id", "_f.task_seq", "_f.page", "_f.pos"))


def first_offer_per_id(items: DataFrame, id_col: str) -> DataFrame:
    """Keep the first item per (run_date, id) by (task_seq, page, pos), with all fields."""
    kept = items.where(F.col(id_col).isNotNull() & (F.col(id_col) != ""))
    return first_by(kept, ["run_date", id_col], ["task_seq", "page", "pos"])
