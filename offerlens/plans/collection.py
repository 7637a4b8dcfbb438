"""Collection jobs: captured search pages → landed raw feeds, with task audits.

``land_day_job`` is the daily entry point: it unpacks one run day's pages,
drops every offer of a failed task, keeps the first offer per id and
replaces that day's raw JSON folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import public_offer_url
from ..operators.dedup import first_offer_per_id, first_seen_ids
from ..schemas import FT_OFFER_FIELDS, WTTJ_HIT_FIELDS
from ..session import table_path, work_dir
from ..sources import pages as PG
from ..sources.feeds import read_raw_days, scan_raw_day, write_raw_days
from ..vocab import FT_PAGE_SIZE, SOURCE_FT, SOURCE_WTTJ

FT_RAW_COLUMNS = ["date"] + [f.name for f in FT_OFFER_FIELDS.fields]
WTTJ_RAW_COLUMNS = ["date"] + [f.name for f in WTTJ_HIT_FIELDS.fields] + ["url_publique"]


def has_french_office(offices="offices"):
    """At least one office with country_code exactly 'FR'."""
    return F.coalesce(F.exists(F.col(offices), lambda o: o.getField("country_code") == "FR"), F.lit(False))


def land_ft(pages: DataFrame, page_size: int = FT_PAGE_SIZE, one_run_day: bool = False) -> DataFrame:
    """Landed FT offers of every captured run day (failed tasks excluded, first offer per id)."""
    items = PG.unpack_pages(pages, SOURCE_FT, page_size, skip_failed_tasks=True, drop_copies=False,
                            one_run_day=one_run_day)
    return first_offer_per_id(items, "id").select(F.col("run_date").alias("date"), *FT_RAW_COLUMNS[1:])


def land_wttj(pages: DataFrame, one_run_day: bool = False) -> DataFrame:
    """Landed WTTJ hits: failed tasks excluded, French offices only, URL added, first per id."""
    items = (PG.unpack_pages(pages, SOURCE_WTTJ, skip_failed_tasks=True, drop_copies=False, one_run_day=one_run_day)
             .where(has_french_office()))
    return (first_offer_per_id(items, "objectID")
            .withColumn("url_publique", public_offer_url(F.col("organization.slug"), F.col("slug")))
            .select(F.col("run_date").alias("date"), *WTTJ_RAW_COLUMNS[1:]))


def land_day_job(spark: SparkSession, pages_path: str, raw_root: str, run_date: str,
                 source: str = SOURCE_FT) -> None:
    """Land one run day of one source; a rerun replaces only that day's folder."""
    pages = PG.read_pages(spark, pages_path).where(F.col("run_date") == F.lit(run_date))
    landed = land_ft(pages, one_run_day=True) if source == SOURCE_FT else land_wttj(pages, one_run_day=True)
    write_raw_days(landed, raw_root, days=[run_date])


def land_days_job(spark: SparkSession, pages_path: str, raw_root: str, source: str = SOURCE_FT,
                  days=None) -> None:
    """Land several run days in one job (all captured days by default)."""
    pages = PG.read_pages(spark, pages_path)
    if days:
        pages = pages.where(F.col("run_date").isin(*days))
    landed = land_ft(pages) if source == SOURCE_FT else land_wttj(pages)
    write_raw_days(landed, raw_root, days=days)


# Jobs over a data folder holding the api_pages table.

def _pages(spark, data_dir) -> DataFrame:
    return PG.read_pages(spark, table_path(data_dir, "api_pages"))


def unpack_offset_pages(spark, data_dir):
    """One row per FT offer on the captured pages up to each task's last page."""
    return PG.unpack_pages(_pages(spark, data_dir), SOURCE_FT)


def unpack_numbered_pages(spark, data_dir):
    """One row per WTTJ hit on the captured pages up to each task's last page."""
    return PG.unpack_pages(_pages(spark, data_dir), SOURCE_WTTJ)


def collection_audit(spark, data_dir):
    """Per collection task: query, region, pages captured, failed and offers brought."""
    return PG.collection_audit(_pages(spark, data_dir))


def dedup_by_id(spark, data_dir):
    """Where each non-empty offer id was first seen, per run day and source."""
    pages = _pages(spark, data_dir)
    # The first-seen aggregation is a minimum, so items of pages logged twice may stay.
    ft = PG.unpack_pages(pages, SOURCE_FT, drop_copies=False).select(
        "run_date", F.lit(SOURCE_FT).alias("source"), "task_seq", "page", "pos", "id")
    wttj = PG.unpack_pages(pages, SOURCE_WTTJ, drop_copies=False).select(
        "run_date", F.lit(SOURCE_WTTJ).alias("source"), "task_seq", "page", "pos", F.col("objectID").alias("id"))
    return first_seen_ids(ft.unionByName(wttj))


def filter_country(spark, data_dir):
    """WTTJ hits with at least one office in France, with the requested attributes."""
    return (PG.unpack_pages(_pages(spark, data_dir), SOURCE_WTTJ).where(has_french_office())
            .select("run_date", "task_seq", "page", "pos", "objectID", "name", "offices"))


def land_ft_feed(spark, data_dir):
    """Land every captured FT day into a raw folder and read it back."""
    root = work_dir(spark, "raw-ft")
    land_days_job(spark, table_path(data_dir, "api_pages"), root, SOURCE_FT)
    return read_raw_days(spark, root, SOURCE_FT).select(*FT_RAW_COLUMNS)


def land_wttj_feed(spark, data_dir):
    """Land every captured WTTJ day into a raw folder and read it back."""
    root = work_dir(spark, "raw-wttj")
    land_days_job(spark, table_path(data_dir, "api_pages"), root, SOURCE_WTTJ)
    return read_raw_days(spark, root, SOURCE_WTTJ).select(*WTTJ_RAW_COLUMNS)


def sink_raw_json(spark, data_dir, rerun_day: str = "2024-01-15"):
    """Land every FT day one at a time in run-day order, land one day again, read back."""
    root = work_dir(spark, "raw-ft")
    path = table_path(data_dir, "api_pages")
    days = sorted(r[0] for r in PG.read_pages(spark, path).where(F.col("source") == SOURCE_FT)
                  .select("run_date").distinct().collect())
    for d in days + [rerun_day]:
        land_day_job(spark, path, root, d, SOURCE_FT)
    return read_raw_days(spark, root, SOURCE_FT).select(*FT_RAW_COLUMNS)


def scan_raw_json(spark, data_dir, run_date: str = "2024-01-31"):
    """One run day of the landed FT feed, latest landing only."""
    return scan_raw_day(spark, table_path(data_dir, "ft_offers"), run_date, SOURCE_FT)


def collection_volume_by_search(spark, data_dir):
    """Per search (source, query, region): tasks, failures, offers and distinct ids, from one reading of the pages."""
    tasks = PG.task_outcomes(_pages(spark, data_dir), with_ids=True)
    rows = tasks.select("source", "query", "region", "failed", "offers", F.posexplode_outer("ids").alias("pos", "id"))
    once = F.coalesce("pos", F.lit(0)) == 0
    return rows.groupBy("source", "query", "region").agg(
        F.count_if(once).alias("tasks"), F.count_if(once & F.col("failed")).alias("failed_tasks"),
        F.coalesce(F.sum(F.when(once, F.col("offers"))), F.lit(0)).alias("offers"),
        F.count_distinct(F.when(F.col("id") != "", F.col("id"))).alias("distinct_ids"))
