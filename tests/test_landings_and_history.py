"""Landed JSON days in several files, listing positions, snapshot changes and other reports on hand-worked rows.

All offers are made up for the tests.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from offerlens.operators import history as H
from offerlens.operators import reports as R
from offerlens.operators.search import with_position
from offerlens.plans import curation as CU
from offerlens.plans import dashboard as D
from offerlens.plans import learning as ML
from offerlens.schemas import CURATED
from offerlens.session import table_path, work_dir
from offerlens.sources.feeds import scan_raw_day
from offerlens.sources.snapshots import read_snapshots, write_snapshots


@pytest.mark.parametrize("layout", ["json", "json-array"])
def test_a_day_landed_in_several_files_is_whole(spark, layout, tmp_path):
    day = tmp_path / "ft" / "date=2024-01-05"
    day.mkdir(parents=True)
    (tmp_path / "wttj" / "date=2024-01-05").mkdir(parents=True)
    for part in range(4):
        offers = [{"id": f"o{part}{k}", "intitule": f"Poste {part} {k}"} for k in range(5)]
        text = json.dumps(offers, indent=2) if layout == "json-array" else "\n".join(map(json.dumps, offers))
        (day / f"part-{part}.json").write_text(text)
        os.utime(day / f"part-{part}.json", (1_700_000_000 + part, 1_700_000_000 + part))
    ft, wttj = str(tmp_path / "ft"), str(tmp_path / "wttj")
    assert scan_raw_day(spark, ft, "2024-01-05", fmt=layout).count() == 20
    assert CU.curate_day_job(spark, ft, wttj, str(tmp_path / "day"), "2024-01-05", fmt=layout)["curated"] == 20
    CU.backfill_job(spark, ft, wttj, str(tmp_path / "all"), fmt=layout)
    assert read_snapshots(spark, str(tmp_path / "all")).count() == 20


def test_positions_of_many_wide_rows(spark):
    df = spark.range(300_000).select(
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 30).cast("int")).alias("date_publication"), F.lit("s").alias("source"),
        F.col("id").cast("string").alias("job_id"), F.sha2(F.col("id").cast("string"), 512).alias("dedup_key"),
        F.repeat(F.lit("text "), 30).alias("description"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = with_position(df).agg(F.count(F.lit(1)), F.count_distinct("position"), F.min("position"), F.max("position"),
                                    F.count_distinct("job_id")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (300_000, 300_000, 1, 300_000, 300_000)


def test_small_days_are_written_to_one_file(spark, sf001):
    root = work_dir(spark, "files")
    write_snapshots(read_snapshots(spark, table_path(sf001, "offer_snapshots")).repartition(64), root)
    files = spark.read.parquet(root).select(F.input_file_name()).distinct().count()
    assert files <= 2 * spark.read.parquet(root).select("date_partition").distinct().count()


def test_snapshot_changes_across_gaps(spark):
    seen = {"a": [1, 2, 5], "b": [2], "c": [1, 5], "d": [5]}
    df = spark.createDataFrame([(f"2024-01-0{d}", "s", o) for o, days in seen.items() for d in days] * 2,
                               "date_partition string, source string, job_id string")
    got = sorted((r["date_partition"][-1], r["job_id"], r["change"]) for r in H.snapshot_diff(df).collect())
    assert got == [("2", "b", "added"), ("2", "c", "removed"), ("5", "b", "removed"), ("5", "c", "added"), ("5", "d", "added")]


def test_days_until_offers_disappear(spark):
    rows = [("2024-01-01", "s", "a", "Data Engineer"), ("2024-01-04", "s", "a", "Data Engineer"), ("2024-01-02", "s", "b", "data engineer"),
            ("2024-01-09", "s", "c", "Data Engineer"), ("2024-01-09", "s", "d", None)]
    df = spark.createDataFrame(rows, "date_partition string, source string, job_id string, titre string")
    got = {r["role"]: tuple(r)[1:] for r in H.offer_time_to_fill(df).collect()}
    assert got["Data Engineer"] == ("s", 2, 1, pytest.approx(1.3), 1.75, 2.5, 3.25, pytest.approx(3.7))
    assert got["Autre"] == ("s", 0, 1, None, None, None, None, None)


def test_skills_named_together(spark):
    df = spark.createDataFrame([(["sql", "git", "sql"],), (["sql", "git", "", None],), (["sql"],), (None,)], "skills_nlp array<string>")
    assert [tuple(r) for r in R.skill_pairs(df).collect()] == [("git", "sql", 2, 1.0, pytest.approx(2 / 3), pytest.approx(4 / 3))]


def test_filtered_dashboard_and_listing(spark, sf001):
    full = {(r["report"], r["label"]): r["value"] for r in D.dashboard_snapshot(spark, sf001).collect()}
    same = {(r["report"], r["label"]): r["value"] for r in D.filtered_dashboard(spark, sf001, contracts=(), bands=()).collect()}
    assert same == full
    part = {(r["report"], r["label"]): r["value"] for r in D.filtered_dashboard(spark, sf001).collect()}
    kept = D.search_offers(spark, sf001, contracts=("CDI", "CDD"), bands=("Junior (0-2 ans)", "Confirmé (3-5 ans)")).count()
    assert part["kpi", "offers"] == kept == sum(v for (report, _), v in part.items() if report == "contract_mix")
    none = {(r["report"], r["label"]): r["value"] for r in D.filtered_dashboard(spark, sf001, roles=("no such title",)).collect()}
    assert none == {("kpi", "offers"): 0, ("kpi", "new_offers"): 0, ("kpi", "salary_disclosed_pct"): None, ("kpi", "median_salary"): None,
                    ("kpi", "full_remote_pct"): None, ("salary_coverage", "offers"): 0, ("salary_coverage", "percent"): None}

    found = [r["job_id"] for r in D.search_offers(spark, sf001, contracts=("CDI",)).orderBy("position").collect()]
    pages = -(-len(found) // 25)
    last = D.filtered_listing(spark, sf001, page=pages, contracts=("CDI",)).collect()
    assert [r["job_id"] for r in last] == found[25 * (pages - 1):] and {r["page_count"] for r in last} == {pages}
    assert D.filtered_listing(spark, sf001, page=pages + 1, contracts=("CDI",)).count() == 0


def test_learned_roles_reach_titles_that_the_rules_miss(spark, data_root):
    titles = ML.labelled_titles(D.snapshots(spark, os.path.join(data_root, "sf0.1")))
    new = ML.labelled_titles(spark.createDataFrame([("Engineer, Data",), ("Zzz",)], "titre string"))
    got = {r["titre"]: (r["rule_role"], r["role"]) for r in ML.predict_roles(ML.train_role_model(titles), new).collect()}
    assert got == {"Engineer, Data": ("Autre", "Data Engineer"), "Zzz": ("Autre", "Autre")}


def test_a_filtered_page_has_repeated_offers_and_those_without_id_once_each(spark):
    offer = {"job_id": "a", "source": "wttj", "titre": "made up", "type_contrat": "CDI", "date_partition": "2024-01-31"}
    rows = [offer, offer, {**offer, "job_id": None}, {**offer, "type_contrat": "Stage"}]
    folder = work_dir(spark, "listing")
    spark.createDataFrame([tuple(r.get(c) for c in CURATED.names) for r in rows], CURATED).write.parquet(f"{folder}/offer_snapshots.parquet")
    got = [(r["position"], r["job_id"], r["page_count"]) for r in D.filtered_listing(spark, folder).collect()]
    assert got == [(1, None, 1), (2, "a", 1), (3, "a", 1)]


def test_a_snapshot_is_stored_once_in_one_table(spark, sf001):
    before = {t.name for t in spark.catalog.listTables()}
    days = ["2024-01-20", None, "2024-01-20", "1999-01-01"]
    counts = [D.scan_curated_table(spark, sf001, day).count() for day in days]
    assert counts[0] == counts[2] > 0 and counts[1] > 0 and counts[3] == 0
    new = {t.name for t in spark.catalog.listTables()} - before
    assert len(new) <= 1
    partitions = spark.sql(f"SHOW PARTITIONS {new.pop()}").count() if new else 3
    assert partitions == 3
