"""Curation jobs: landed feeds → one curated row per fingerprint and run day.

Plan of a day: read both landed feeds with explicit schemas (only that day's
folder or row groups), keep the latest landing through a broadcast of one
row per day, normalise each feed in one code-generated projection, union by
name, and keep one row per (date_partition, dedup_key) with a rank-one
window whose map-side group limit makes it safe under hot fingerprints.
One shuffle in total; exact copies tie and collapse in the same step.

The daily write job also reports how many rows each stage held.  It uses
two aggregations instead (copies, then fingerprints) so that every count
is taken in the final stage, where an executor loss cannot count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import first_field, iso_calendar_date
from ..functions.text import fingerprint, is_blank
from ..operators.dedup import fingerprint_winners, keep_best_per_fingerprint, source_priority
from ..operators.normalize import TEXT_PARTS, finish_text, normalize_ft, normalize_wttj, union_feeds
from ..schemas import CURATED_COLUMNS
from ..session import table_path, work_dir
from ..sources.feeds import (
    day_rows,
    distinct_landed,
    latest_landing,
    read_ft_landed,
    read_wttj_landed,
)
from ..sources.snapshots import read_snapshots, write_snapshot_day, write_snapshots
from ..vocab import DEFAULT_SKILLS, SOURCE_FT, SOURCE_WTTJ

DEFAULT_RUN_DATE = "2024-01-31"


def _day(df: DataFrame, run_date: str | None) -> DataFrame:
    return df if run_date is None else df.where(F.col("date") == F.lit(run_date))


def normalized_union(ft: DataFrame, wttj: DataFrame, run_date: str | None = None,
                     skills=DEFAULT_SKILLS, drop_copies: bool = True) -> DataFrame:
    """Normalised rows of each day's latest landing of both feeds, unioned."""
    one = run_date is not None
    f = latest_landing(_day(ft, run_date), one)
    w = latest_landing(_day(wttj, run_date), one)
    if drop_copies:
        f, w = distinct_landed(f), distinct_landed(w)
    return union_feeds(normalize_ft(f, skills), normalize_wttj(w, skills))


def curate(ft: DataFrame, wttj: DataFrame, run_date: str | None = None, skills=DEFAULT_SKILLS) -> DataFrame:
    """The curated rows of one day (or of every landed day): the 21 columns.

    Descriptions and skills are computed after the winner is chosen, so only
    surviving offers pay for the text work, and it runs on the shuffle's
    partitions rather than on however few splits the landed files give.
    """
    one = run_date is not None
    f = normalize_ft(latest_landing(_day(ft, run_date), one), skills, keep_landed_at=False, defer_text=True)
    w = normalize_wttj(latest_landing(_day(wttj, run_date), one), skills, keep_landed_at=False, defer_text=True)
    winners = keep_best_per_fingerprint(union_feeds(f, w))
    return finish_text(winners, skills).select(*CURATED_COLUMNS)


def priority_winners(ft: DataFrame, wttj: DataFrame) -> DataFrame:
    """Per day and fingerprint: the surviving offer and the number of candidates."""
    return fingerprint_winners(normalized_union(ft, wttj, None, drop_copies=False))


def curate_with_counts(ft: DataFrame, wttj: DataFrame, skills=DEFAULT_SKILLS) -> tuple[DataFrame, list]:
    """Curated rows of the given latest landings, with per-group stage counts.

    Two aggregations, each with map-side partial aggregation: exact copies
    (equal whole rows) collapse first, counting their multiplicity; then each fingerprint keeps its best row, FT first
    and then the smallest id, and sums what it absorbed.  The counts come
    out of the last stage, whose task results Spark applies once even when
    an executor is lost and earlier stages are recomputed.
    """
    rows = union_feeds(normalize_ft(ft, skills, keep_landed_at=False, defer_text=True),
                       normalize_wttj(wttj, skills, keep_landed_at=False, defer_text=True))
    carried = CURATED_COLUMNS + TEXT_PARTS
    # Grouping on whole rows is a hash aggregation (only a count is kept).
    copies = (rows.groupBy(*carried).agg(F.count(F.lit(1)).alias("_copies"))
              .select("date_partition", "dedup_key", "source", "job_id",
                      F.struct(*carried).alias("_row"), "_copies"))
    is_ft = F.col("source") == F.lit(SOURCE_FT)
    best = F.min_by(F.col("_row"), F.struct(source_priority().alias("p"), F.col("job_id")))
    groups = copies.groupBy("date_partition", "dedup_key").agg(
        best.alias("_best"),
        F.sum(F.when(is_ft, F.col("_copies")).otherwise(F.lit(0))).alias("_raw_ft"),
        F.sum(F.when(is_ft, F.lit(0)).otherwise(F.col("_copies"))).alias("_raw_wttj"),
        F.count_if(is_ft).alias("_distinct_ft"),
        F.count_if(~is_ft).alias("_distinct_wttj"),
    )
    metrics = [F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in (
        ("_raw_ft", "raw_ft"), ("_raw_wttj", "raw_wttj"),
        ("_distinct_ft", "distinct_ft"), ("_distinct_wttj", "distinct_wttj"))] + \
        [F.count(F.lit(1)).alias("curated")]
    return groups, metrics


def curate_day_job(spark: SparkSession, ft_path: str, wttj_path: str, curated_root: str, run_date: str,
                   fmt: str = "parquet", skills=DEFAULT_SKILLS) -> dict[str, int]:
    """Curate one run day and replace its partition; returns the stage counts.

    Counts are gathered with ``observe`` while the partition is written, so
    the feeds are read once.  A day without rows leaves an empty partition.
    """
    ft = latest_landing(read_ft_landed(spark, ft_path, run_date, fmt), single_day=True)
    wttj = latest_landing(read_wttj_landed(spark, wttj_path, run_date, fmt), single_day=True)
    groups, metrics = curate_with_counts(ft, wttj, skills)
    seen = Observation("curation_stages")
    curated = finish_text(groups.observe(seen, *metrics).select("_best.*"), skills).select(*CURATED_COLUMNS)
    write_snapshot_day(curated, curated_root, run_date)
    got = seen.get
    counts = {k: int(got.get(k) or 0) for k in ("raw_ft", "raw_wttj", "distinct_ft", "distinct_wttj", "curated")}
    counts["unioned"] = counts["distinct_ft"] + counts["distinct_wttj"]
    return counts


def backfill_job(spark: SparkSession, ft_path: str, wttj_path: str, curated_root: str,
                 fmt: str = "parquet", skills=DEFAULT_SKILLS, days=None) -> None:
    """Rebuild the curated table from landed days in one batch.

    Without ``days`` the folder is fully replaced, so days that no longer
    exist disappear and a rerun gives the same table.  With ``days`` only
    those days are rebuilt and replaced (dynamic partition overwrite): a long
    history can be rebuilt a slice at a time.
    """
    ft = read_ft_landed(spark, ft_path, fmt=fmt)
    wttj = read_wttj_landed(spark, wttj_path, fmt=fmt)
    if days:
        ft, wttj = ft.where(F.col("date").isin(*days)), wttj.where(F.col("date").isin(*days))
        write_snapshots(curate(ft, wttj, None, skills), curated_root)
        return
    (curate(ft, wttj, None, skills).hint("rebalance", F.col("date_partition")).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("date_partition").parquet(curated_root))


def raw_feed_issues(ft: DataFrame, wttj: DataFrame, run_date: str | None = None) -> DataFrame:
    """Landed rows whose publication date is unreadable or whose key parts are all missing."""
    f = day_rows(ft, run_date).select(
        F.lit(SOURCE_FT).alias("source"), F.col("id").alias("job_id"), F.col("dateCreation").alias("_text"),
        F.col("intitule").alias("_t"), F.col("entreprise.nom").alias("_e"), F.col("lieuTravail.libelle").alias("_c"))
    w = day_rows(wttj, run_date).select(
        F.lit(SOURCE_WTTJ).alias("source"), F.col("objectID").alias("job_id"), F.col("published_at").alias("_text"),
        F.col("name").alias("_t"), F.col("organization.name").alias("_e"), first_field("offices", "city").alias("_c"))
    rows = f.unionByName(w)
    bad_date = F.col("_text").isNotNull() & (F.col("_text") != "") & iso_calendar_date("_text").isNull()
    no_parts = is_blank("_t") & is_blank("_e") & is_blank("_c")
    reasons = F.array_compact(F.array(F.when(bad_date, F.lit("bad_date")), F.when(no_parts, F.lit("no_key_parts"))))
    return (rows.select("source", "job_id", F.explode(reasons).alias("reason"))
            .dropDuplicates(["source", "job_id", "reason"]))


def quarantine_job(spark: SparkSession, ft_path: str, wttj_path: str, quarantine_root: str, run_date: str,
                   fmt: str = "parquet") -> None:
    """Write a run day's flagged rows to its quarantine folder; curation still keeps them."""
    issues = raw_feed_issues(read_ft_landed(spark, ft_path, run_date, fmt),
                             read_wttj_landed(spark, wttj_path, run_date, fmt))
    issues.write.mode("overwrite").parquet(f"{quarantine_root.rstrip('/')}/date={run_date}")


# Jobs over a data folder holding ft_offers and wttj_offers tables.

def _feeds(spark: SparkSession, data_dir: str, run_date: str | None = None):
    return (read_ft_landed(spark, table_path(data_dir, "ft_offers"), run_date),
            read_wttj_landed(spark, table_path(data_dir, "wttj_offers"), run_date))


def curate_offers(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Curate one run day into a curated folder and return that day's rows."""
    root = work_dir(spark, "curated")
    curate_day_job(spark, table_path(data_dir, "ft_offers"), table_path(data_dir, "wttj_offers"), root, run_date)
    return read_snapshots(spark, root).where(F.col("date_partition") == F.lit(run_date))


def stage_counts(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Row counts at each curation stage of one run day, observed during the write."""
    root = work_dir(spark, "curated")
    c = curate_day_job(spark, table_path(data_dir, "ft_offers"), table_path(data_dir, "wttj_offers"), root, run_date)
    order = ["raw_ft", "raw_wttj", "distinct_ft", "distinct_wttj", "unioned", "curated"]
    return spark.createDataFrame([(k, int(c[k])) for k in order], "stage string, rows bigint")


def backfill_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the curated table from every landed day and read it back."""
    root = work_dir(spark, "curated")
    backfill_job(spark, table_path(data_dir, "ft_offers"), table_path(data_dir, "wttj_offers"), root)
    return read_snapshots(spark, root)


def union_feeds_day(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Normalised FT and WTTJ rows of one run day, stacked (with landed_at)."""
    ft, wttj = _feeds(spark, data_dir, run_date)
    return normalized_union(ft, wttj, run_date)


def dedup_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run day and fingerprint: the surviving offer and how many competed."""
    ft, wttj = _feeds(spark, data_dir)
    return priority_winners(ft, wttj)


def raw_feed_validation(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Flag a run day's unreadable dates and keyless rows; also writes the quarantine folder."""
    root = work_dir(spark, "quarantine")
    quarantine_job(spark, table_path(data_dir, "ft_offers"), table_path(data_dir, "wttj_offers"), root, run_date)
    return spark.read.parquet(f"{root}/date={run_date}")


def cross_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed day: fingerprints of each source and how many both share."""
    ft, wttj = _feeds(spark, data_dir)
    return source_overlap(ft, wttj)


def source_overlap(ft: DataFrame, wttj: DataFrame) -> DataFrame:
    """Only the fingerprint parts are read: the description is never touched."""
    f = latest_landing(ft).select("date", F.lit(SOURCE_FT).alias("source"),
                                  fingerprint("intitule", F.col("entreprise.nom"), F.col("lieuTravail.libelle")).alias("k"))
    w = latest_landing(wttj).select("date", F.lit(SOURCE_WTTJ).alias("source"),
                                    fingerprint("name", F.col("organization.name"), first_field("offices", "city")).alias("k"))
    per_key = (f.unionByName(w).groupBy("date", "k")
               .agg(F.max(F.col("source") == SOURCE_FT).alias("in_ft"),
                    F.max(F.col("source") == SOURCE_WTTJ).alias("in_wttj")))
    return per_key.groupBy("date").agg(
        F.count_if("in_ft").alias("ft_keys"),
        F.count_if("in_wttj").alias("wttj_keys"),
        F.count_if(F.col("in_ft") & F.col("in_wttj")).alias("shared_keys"),
    )
