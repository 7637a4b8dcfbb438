"""Offer versions, matches across boards, pay estimates, archive import, alerts and the whole daily run.

All offers are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from offerlens.operators.matching import cross_board_duplicates
from offerlens.plans import collection as C
from offerlens.plans import curation as CU
from offerlens.plans.daily import collect_and_curate_job
from offerlens.plans.pay import estimate_error, with_estimate
from offerlens.plans.versions import STORED, offer_versions
from offerlens.session import table_path, work_dir
from offerlens.sources.archive import import_archive_job, imported_offers
from offerlens.sources.snapshots import read_snapshots
from offerlens.streaming.alerts import read_alerts, run_alerts


def test_versions_of_an_offer(spark):
    days = [("a", "Dev", 30, 1), ("a", "Dev", 30, 3), ("a", "Dev", None, 4), ("a", "Dev", 30, 6), ("b", None, None, 2), ("b", None, None, 5)]
    df = spark.createDataFrame([("s", o, t, None, pay, None, f"2024-01-0{d}") for o, t, pay, d in days], STORED)
    got = sorted((r["job_id"], r["version"], r["valid_from"][-1], r["valid_to"][-1], r["salaire_min"], r["is_latest"])
                 for r in offer_versions(df).collect())
    assert got == [("a", 1, "1", "3", 30, False), ("a", 2, "4", "4", None, False), ("a", 3, "6", "6", 30, True), ("b", 1, "2", "5", None, True)]


def test_duplicates_across_boards(spark):
    rows = [("f2", "france-travail", "Ingénieur Data (H/F)", "ACME-Conseil", "75 - PARIS"),
            ("f1", "france-travail", "INGENIEUR  data", "acme conseil", "Paris"),
            ("f3", "france-travail", "Data ingénieur", "acme conseil", "Paris"),
            ("f4", "france-travail", "Dev", None, "Lyon"), ("f5", "france-travail", "Dev", "B", "2A - Ajaccio"),
            ("f5", "france-travail", "Dev", "C", "Ajaccio"), ("f6", "france-travail", "Dev", "C", "Ajaccio"),
            ("w1", "wttj", "Ingénieur data F/H", "Acmé Conseil", "paris"), ("w2", "wttj", "Dev", None, "Lyon"),
            ("w3", "wttj", "dev", "b", "ajaccio"), ("w3", "wttj", "dev", "c", "ajaccio"), ("w4", "wttj", "H/F", "B", "Ajaccio")]
    df = spark.createDataFrame([("2024-01-01", s, j, t, e, v) for j, s, t, e, v in rows],
                               "date_partition string, source string, job_id string, titre string, entreprise string, ville string")
    assert sorted(tuple(r)[1:] for r in cross_board_duplicates(df).collect()) == [("w1", "f1", 2), ("w3", "f5", 2)]


def test_pay_is_estimated_from_role_and_experience(spark):
    pay = {("Data Engineer", 1): 40_000, ("Data Engineer", 8): 70_000, ("Data Analyst", 1): 30_000, ("Data Analyst", 8): 55_000}
    df = spark.createDataFrame([("s", f"{t}{y}{k}", t, y, p + k) for (t, y), p in pay.items() for k in range(101)],
                               "source string, job_id string, titre string, experience_annees int, salaire_min int")
    asked = spark.createDataFrame([("Data Engineer", 9), ("Data Analyst", None), (None, None)], "titre string, experience_annees int")
    got = [r["estimate"] for r in with_estimate(asked, df).collect()]
    assert got[0] == 70_050 and got[1] == pytest.approx(42_550, abs=12_500) and 30_000 <= got[2] <= 70_100
    assert [r["estimate"] for r in with_estimate(asked, df.limit(0)).collect()] == [None] * 3
    report = estimate_error(df).first()
    assert report["error"] < report["median_error"] / 2


def test_archive_import_keeps_texts_and_other_days(spark, tmp_path):
    def archive(name, source, day, offers):
        folder = tmp_path / name / source / f"date={day}"
        folder.mkdir(parents=True)
        (folder / "data.json").write_text(json.dumps(offers, indent=2, ensure_ascii=False), encoding="utf-8")

    odd = "é <b>x</b>\n\ty "
    archive("one", "france-travail", "2024-01-01", [{"id": "a", "description": odd, "intitule": ""}, {"id": "b", "lieuTravail": None}])
    archive("one", "france-travail", "2024-01-02", [{"id": "c"}])
    archive("one", "wttj", "2024-01-01", [])
    archive("two", "france-travail", "2024-01-02", [{"id": "d"}])
    archive("two", "wttj", "2024-01-03", [{"objectID": "w", "offices": [{"city": "Lyon"}]}])
    for name in ("one", "one", "two"):
        import_archive_job(spark, str(tmp_path / name), str(tmp_path / "raw"))
    got = {r["job_id"]: r for r in imported_offers(spark, str(tmp_path / "raw")).collect()}
    assert sorted(got) == ["a", "b", "d", "w"]
    assert (got["a"]["body"], got["a"]["titre"], got["b"]["titre"], got["w"]["ville"]) == (odd, "", None, "Lyon")


def test_alerts_are_sent_once(spark, tmp_path):
    def arrive(day, *offers):
        spark.createDataFrame([(day, "s", *o) for o in offers],
                              "date_partition string, source string, job_id string, titre string, ville string, dedup_key string"
                              ).withColumn("region", F.lit(None).cast("string")).write.mode("append").parquet(str(tmp_path / "in"))
        run_alerts(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state"))

    arrive("2024-01-01", ("2", "Senior DATA ENGINEER", "75 - Paris", "k1"), ("1", "Data Engineer DevOps", "Paris", "k1"), ("3", "Chef", "Paris", "k2"))
    arrive("2024-01-02", ("0", "Data Engineer", "Paris", "k1"), ("4", "Data Engineer", "Lyon", "k1"), ("5", "DevOps", None, "k3"))
    got = sorted(tuple(r)[:6] for r in read_alerts(spark, str(tmp_path / "out")).collect())
    assert got == [("Data Engineer", "Auvergne-Rhône-Alpes", "k1", "2024-01-02", "s", "4"),
                   ("Data Engineer", "Île-de-France", "k1", "2024-01-01", "s", "1"),
                   ("DevOps", "Île-de-France", "k1", "2024-01-01", "s", "1")]


def test_daily_run_curates_what_the_landings_hold(spark, sf001):
    root = work_dir(spark, "daily")
    collect_and_curate_job(spark, table_path(sf001, "api_pages"), root, "daily_offers_test")
    curated = read_snapshots(spark, f"{root}/curated")
    no_time = F.lit(None).cast("timestamp")
    landed = CU.curate(C.land_ft_feed(spark, sf001).withColumn("landed_at", no_time),
                       C.land_wttj_feed(spark, sf001).withColumn("landed_at", no_time), None)
    assert curated.exceptAll(landed.select(curated.columns)).count() == 0 and curated.count() == landed.count() > 0
    assert spark.table("daily_offers_test").count() == curated.count()
    stages = spark.read.parquet(f"{root}/reports/stages")
    assert stages.where("stage = 'curated'").agg(F.sum("offers")).first()[0] == curated.count()
    assert spark.read.parquet(f"{root}/reports/failed_searches").where("NOT failed").count() == 0
