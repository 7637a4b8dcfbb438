"""Incremental curation over landing folders: late and repeated landings, restarts."""

import datetime
import os
import uuid

from pyspark.sql import functions as F

from compare import spark_rows
from offerlens.plans.collection import land_day_job
from offerlens.plans.curation import curate
from offerlens.schemas import FT_LANDED, WTTJ_LANDED
from offerlens.session import checkpoint_root
from offerlens.sources.feeds import read_landed
from offerlens.sources.pages import read_pages
from offerlens.sources.snapshots import read_snapshots
from offerlens.streaming.incremental import run_incremental_curation


def ts(day, hour):
    return datetime.datetime(2024, 1, day, hour, 0, 0)


def ft_rows(date, landed, offers):
    # Made-up FT offers for the test: (id, title, employer, city).
    return [(i, t, "Python et SQL", None, "CDI", "2 An(s)", None, None, (e,), (c,), ("Annuel de 40000 à 50000 EUR",),
             [], date, landed) for i, t, e, c in offers]


def wttj_rows(date, landed, offers):
    # Made-up WTTJ hits for the test: (objectID, title, employer, city).
    return [(i, t, "s", "full_time", "fulltime", 40000.0, 50000.0, "EUR", "yearly", 2.0, None, "<p>Spark</p>", [],
             (e, "org", 50), [(c, None, "FR")], [], None, date, landed) for i, t, e, c in offers]


def test_late_and_repeated_landings(spark):
    root = f"{checkpoint_root(spark)}/stream-{uuid.uuid4().hex[:8]}"
    ft_dir, wttj_dir, out, chk = f"{root}/ft", f"{root}/wttj", f"{root}/curated", f"{root}/chk"

    def land(rows, schema, path):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)

    def expected():
        ft = read_landed(spark, ft_dir, FT_LANDED)
        wttj = read_landed(spark, wttj_dir, WTTJ_LANDED)
        return spark_rows(curate(ft, wttj))

    land(ft_rows("2024-01-02", ts(2, 7), [("F1", "Data Engineer", "Acme", "75 - Paris"),
                                          ("F2", "Data Analyst", "Acme", "69 - Lyon")]), FT_LANDED, ft_dir)
    land(wttj_rows("2024-01-02", ts(2, 8), [("W1", "Data Engineer", "Acme", "75 - Paris"),
                                            ("W2", "DevOps", "Beta", "Nantes")]), WTTJ_LANDED, wttj_dir)
    run_incremental_curation(spark, ft_dir, wttj_dir, out, chk)
    first = spark_rows(read_snapshots(spark, out))
    assert first == expected()
    assert sum(first.values()) == 3  # W1 shares F1's fingerprint and loses to FT

    # A second FT landing of the same day (F2 withdrawn) and a new day arrive; the run restarts.
    land(ft_rows("2024-01-02", ts(3, 9), [("F1", "Data Engineer", "Acme", "75 - Paris")]), FT_LANDED, ft_dir)
    land(ft_rows("2024-01-03", ts(3, 7), [("F3", "QA", "Gamma", "Lille")]), FT_LANDED, ft_dir)
    run_incremental_curation(spark, ft_dir, wttj_dir, out, chk, max_files_per_trigger=1)
    second = read_snapshots(spark, out)
    assert spark_rows(second) == expected()
    day2 = {r.job_id for r in second.where("date_partition = '2024-01-02'").collect()}
    assert day2 == {"F1", "W2"}

    # A run with nothing new changes nothing.
    run_incremental_curation(spark, ft_dir, wttj_dir, out, chk)
    assert spark_rows(read_snapshots(spark, out)) == expected()


def test_incremental_over_raw_json_landings(spark, sf001):
    pages = os.path.join(sf001, "api_pages.parquet")
    days = sorted(r[0] for r in read_pages(spark, pages).select("run_date").distinct().collect())[:3]
    root = f"{checkpoint_root(spark)}/stream-json-{uuid.uuid4().hex[:8]}"
    ft_dir, wttj_dir, out, chk = f"{root}/ft", f"{root}/wttj", f"{root}/curated", f"{root}/chk"
    for d in days[:2]:
        land_day_job(spark, pages, ft_dir, d, "france-travail")
        land_day_job(spark, pages, wttj_dir, d, "wttj")
    run_incremental_curation(spark, ft_dir, wttj_dir, out, chk, fmt="json")
    # A third day lands and the first day is landed again; the next run picks both up.
    land_day_job(spark, pages, ft_dir, days[2], "france-travail")
    land_day_job(spark, pages, wttj_dir, days[0], "wttj")
    run_incremental_curation(spark, ft_dir, wttj_dir, out, chk, fmt="json")
    ft = read_landed(spark, ft_dir, FT_LANDED, "json")
    wttj = read_landed(spark, wttj_dir, WTTJ_LANDED, "json")
    got = read_snapshots(spark, out)
    assert sorted(r[0] for r in got.select("date_partition").distinct().collect()) == sorted(
        r[0] for r in ft.select("date").union(wttj.select("date")).where(F.col("date").isNotNull()).distinct().collect())
    assert spark_rows(got) == spark_rows(curate(ft, wttj))
