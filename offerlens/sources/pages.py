"""Captured search-API pages: stop rules, task outcomes and unpacking into offers.

A collection task is one search (for FT one search in one region) within a
run day, identified by (run_date, source, task_seq), and reads pages from 0.
FT pages hold up to 150 offers and a task ends at an HTTP 204 or a short
page; WTTJ pages say how many pages exist (``nbPages``) and a task ends on
page ``nbPages - 1``.  Pages after a task's last page are ignored.

Plan: per-page facts (status, whether the body is a valid envelope, number
of items, whether the page ends its task) are narrow rows; they are reduced
to one row per task with a hash aggregation, which is immune to the very
skewed task sizes, and that task table (one row per search run, a few
hundred a day) is broadcast back to the pages after a check of its row
count, so pages are not shuffled by task.

Pages logged twice are identical rows.  The task facts (first ending page,
first bad page, distinct page numbers) do not change with copies, so they
are computed on the raw pages; only outputs that list every item remove the
copies, and the landing jobs need not, because their first-offer-per-id
step keeps one of identical rows anyway.  Bodies are parsed once per branch:
the item array is exploded with ``posexplode_outer`` so Spark infers no
extra filter that would parse the body a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import API_PAGES, FT_OFFER_FIELDS, FT_PAGE_BODY, WTTJ_HIT_FIELDS, WTTJ_PAGE_BODY
from ..vocab import FT_PAGE_SIZE, SOURCE_FT, SOURCE_WTTJ

TASK = ["run_date", "source", "task_seq"]

# Minimal envelopes used only to count items and read the page count: the JSON
# parser skips every other field without building it.
_FT_COUNT_BODY = T.StructType([T.StructField("resultats", T.ArrayType(T.StructType([T.StructField("id", T.StringType())])))])
_WTTJ_COUNT_BODY = T.StructType([
    T.StructField("hits", T.ArrayType(T.StructType([T.StructField("objectID", T.StringType())]))),
    T.StructField("nbPages", T.LongType()),
])


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read captured search pages with their explicit schema."""
    return spark.read.schema(API_PAGES).parquet(path)


def distinct_captures(pages: DataFrame) -> DataFrame:
    """Count pages logged twice once.

    Rows sharing a capture_id are whole copies, so a whole-row ``distinct``
    (a hash aggregation, partially applied in every task) removes them.
    """
    return pages.distinct()


def _items_field(source: str) -> str:
    return "resultats" if source == SOURCE_FT else "hits"


def page_facts(pages: DataFrame, source: str, page_size: int = FT_PAGE_SIZE, with_ids: bool = False) -> DataFrame:
    """One narrow row per captured page of ``source`` with its stop-rule facts, and the ``ids`` of its items if asked for.

    ``valid``: status 200-399 and a JSON object with the item array.
    ``bad``: the page makes its task fail (NULL status, status 400 or more,
    or an invalid body other than an FT 204).  ``ends``: the page ends its task.
    """
    p = pages.where(F.col("source") == F.lit(source))
    field = _items_field(source)
    env = F.from_json(F.col("body"), _FT_COUNT_BODY if source == SOURCE_FT else _WTTJ_COUNT_BODY)
    p = p.withColumn("_env", env)
    items = F.col("_env").getField(field)
    status = F.col("status")
    status_ok = status.isNotNull() & (status < 400)
    n = F.when(items.isNotNull(), F.size(items)).otherwise(F.lit(0))
    valid = status_ok & items.isNotNull()
    if source == SOURCE_FT:
        bad = ~status_ok | (~valid & (status != 204))
        ends = (status == 204) | (n < page_size)
    else:
        bad = ~valid
        ends = F.col("page") >= F.coalesce(F.col("_env").getField("nbPages"), F.lit(0)) - 1
    ids = [F.when(status_ok, items.getField("id" if source == SOURCE_FT else "objectID")).alias("ids")] if with_ids else []
    return p.select("capture_id", *TASK, "query", "region", "page", "status",
                    valid.alias("valid"), F.coalesce(bad, F.lit(True)).alias("bad"),
                    F.coalesce(ends, F.lit(True)).alias("ends"), n.alias("items"), *ids)


def task_bounds(facts: DataFrame, *more: Column) -> DataFrame:
    """One row per task: its last page, whether it failed, and ``more`` aggregates.

    A task fails when a bad page comes no later than its last page; a task
    with no ending page captured keeps all its pages.
    """
    last = F.min(F.when(F.col("ends"), F.col("page")))
    first_bad = F.min(F.when(F.col("bad"), F.col("page")))
    return (facts.groupBy(*TASK)
            .agg(F.first("query", ignorenulls=True).alias("query"),
                 F.first("region", ignorenulls=True).alias("region"),
                 F.countDistinct("page").cast("int").alias("pages"),
                 last.alias("last_page"), first_bad.alias("first_bad"), *more)
            .withColumn("last_page", F.coalesce("last_page", F.lit(2**31 - 1)))
            .withColumn("failed", F.coalesce(F.col("first_bad") <= F.col("last_page"), F.lit(False)))
            .drop("first_bad"))


def task_outcomes(pages: DataFrame, page_size: int = FT_PAGE_SIZE, with_ids: bool = False) -> DataFrame:
    """Per task: query, region, pages captured, failed, offers up to the last page, and their ``ids`` if asked for.

    Each body is parsed once.  A task's pages are gathered in one row, a few numbers each; a search has only so many pages.
    """
    ids = ["ids"] if with_ids else []
    facts = page_facts(pages, SOURCE_FT, page_size, with_ids).unionByName(page_facts(pages, SOURCE_WTTJ, page_size, with_ids))
    tasks = task_bounds(distinct_captures(facts), F.collect_list(F.struct("page", "items", *ids)).alias("_pages"))
    counted = F.when(F.col("failed"), F.slice("_pages", 1, 0)).otherwise(F.filter("_pages", lambda p: p["page"] <= F.col("last_page")))
    offers = F.aggregate("_pages", F.lit(0).cast("long"), lambda total, p: total + p["items"])
    return tasks.withColumn("_pages", counted).select(
        *TASK, "query", "region", "pages", "failed", offers.alias("offers"),
        *[F.flatten(F.filter(F.transform("_pages", lambda p: p["ids"]), lambda i: i.isNotNull())).alias("ids") for _ in ids])


def collection_audit(pages: DataFrame, page_size: int = FT_PAGE_SIZE) -> DataFrame:
    """Per task: query, region, pages captured, failed, offers up to the last page."""
    return task_outcomes(pages, page_size)


def unpack_pages(pages: DataFrame, source: str, page_size: int = FT_PAGE_SIZE,
                 skip_failed_tasks: bool = False, keep_task_fields: bool = False,
                 drop_copies: bool = True, one_run_day: bool = False) -> DataFrame:
    """One row per item on the pages up to each task's last page.

    Columns: run_date, task_seq, page, pos (0-based) and the item's fields.
    Pages that are not valid yield nothing.  With ``skip_failed_tasks`` a
    failed task contributes nothing at all, not even its earlier pages.
    ``drop_copies=False`` keeps the items of pages logged twice, for
    callers whose next step is insensitive to identical rows.  With
    ``one_run_day`` the pages hold a single run day, whose task table is
    bounded by the searches of one collection run and is broadcast without
    a size check.
    """
    facts = page_facts(pages, source, page_size)
    bounds = task_bounds(facts).select(*TASK, "last_page", "failed")
    if skip_failed_tasks:
        bounds = bounds.where(~F.col("failed"))
    bounds = F.broadcast(bounds) if one_run_day else bounds
    body = FT_PAGE_BODY if source == SOURCE_FT else WTTJ_PAGE_BODY
    fields = FT_OFFER_FIELDS if source == SOURCE_FT else WTTJ_HIT_FIELDS
    field = _items_field(source)
    status = F.col("status")
    p = pages.where((F.col("source") == F.lit(source)) & status.isNotNull() & (status < 400))
    if drop_copies:
        p = distinct_captures(p)
    p = (p.join(bounds, TASK)
         .where(F.col("page") <= F.col("last_page"))
         .withColumn("_items", F.from_json(F.col("body"), body).getField(field)))
    extra = ["query", "region"] if keep_task_fields else []
    return (p.select("run_date", "task_seq", "page", *extra, F.posexplode_outer("_items").alias("pos", "_item"))
            .where(F.col("pos").isNotNull())
            .select("run_date", "task_seq", "page", F.col("pos").cast("int").alias("pos"), *extra,
                    *[F.col("_item").getField(f.name).alias(f.name) for f in fields.fields]))
