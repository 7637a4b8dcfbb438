"""The daily run from captured search pages to the curated table, with its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path, work_dir
from ..sources import pages as PG
from ..sources.feeds import read_raw_days
from ..sources.snapshots import read_snapshots, register_snapshot_table
from ..vocab import SOURCE_FT, SOURCE_WTTJ
from .collection import land_days_job
from .curation import backfill_job


def collect_and_curate_job(spark: SparkSession, pages_path: str, root: str, table: str) -> None:
    """Land and curate every captured day below ``root`` and register the curated table as ``table``.

    ``reports/failed_searches`` lists the searches that failed, ``reports/stages`` the offers per day and stage.
    """
    raw = {source: f"{root}/raw/{source}" for source in (SOURCE_FT, SOURCE_WTTJ)}
    for source, folder in raw.items():
        land_days_job(spark, pages_path, folder, source)
    curated = f"{root}/curated"
    backfill_job(spark, raw[SOURCE_FT], raw[SOURCE_WTTJ], curated, fmt="json")
    register_snapshot_table(spark, table, curated)

    PG.collection_audit(PG.read_pages(spark, pages_path)).where("failed").write.mode("overwrite").parquet(
        f"{root}/reports/failed_searches")
    stages = read_snapshots(spark, curated).select(F.col("date_partition").alias("date"), F.lit("curated").alias("stage"))
    for source, folder in raw.items():
        stages = stages.unionByName(read_raw_days(spark, folder, source).select("date", F.lit(f"landed {source}").alias("stage")))
    stages.groupBy("date", "stage").agg(F.count(F.lit(1)).alias("offers")).write.mode("overwrite").parquet(f"{root}/reports/stages")


def collect_and_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated offers of every captured run day."""
    root = work_dir(spark, "daily")
    collect_and_curate_job(spark, table_path(data_dir, "api_pages"), root, "daily_offers_" + root.rsplit("-", 1)[-1])
    return read_snapshots(spark, f"{root}/curated")
