"""Laws of the jobs: determinism, partition independence, conservation, reruns, stop rules."""

import json
import math
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import spark_rows
from offerlens.operators import history as H
from offerlens.operators import reports as R
from offerlens.operators.search import SearchSpec, apply_search, listing_order, with_position
from offerlens.plans import curation as CU
from offerlens.plans import dashboard as D
from offerlens.schemas import API_PAGES
from offerlens.session import checkpoint_root
from offerlens.sources import pages as PG
from offerlens.sources.feeds import read_ft_landed, read_raw_days, read_wttj_landed, write_raw_days
from offerlens.sources.snapshots import (read_snapshots, register_snapshot_table, scan_snapshot_table,
                                         write_snapshot_day, write_snapshots)


def scratch(spark, name):
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def feeds(spark, sf001):
    return (read_ft_landed(spark, os.path.join(sf001, "ft_offers.parquet")),
            read_wttj_landed(spark, os.path.join(sf001, "wttj_offers.parquet")))


def test_curation_does_not_depend_on_partitioning(feeds):
    ft, wttj = feeds
    a = spark_rows(CU.curate(ft.repartition(1), wttj.repartition(1)))
    b = spark_rows(CU.curate(ft.repartition(7, "landed_at"), wttj.repartition(5)))
    assert a == b


def test_curation_is_idempotent_and_prefers_ft(feeds):
    ft, wttj = feeds
    from offerlens.operators.dedup import keep_best_per_fingerprint
    winners = CU.priority_winners(ft, wttj)
    curated = CU.curate(ft, wttj)
    assert curated.groupBy("date_partition", "dedup_key").count().where("count > 1").count() == 0
    assert spark_rows(keep_best_per_fingerprint(curated)) == spark_rows(curated)
    rows = CU.normalized_union(ft, wttj, drop_copies=True)
    has_ft = rows.groupBy("date_partition", "dedup_key").agg(F.max(F.col("source") == "france-travail").alias("ft"))
    bad = winners.join(has_ft, ["date_partition", "dedup_key"]).where("ft AND source <> 'france-travail'").count()
    assert bad == 0
    assert winners.count() == curated.count()


def test_mixes_sum_to_offer_count(spark, sf001):
    offers = D.kpi_offer_count(spark, sf001).first()[0]
    for mix in (D.source_mix, D.contract_mix, D.remote_mix, D.experience_mix):
        assert mix(spark, sf001).agg(F.sum("offers")).first()[0] == offers
    assert D.employer_type_mix(spark, sf001).agg(F.sum("offers")).first()[0] == offers


def test_kpi_on_empty_input(spark):
    empty = spark.createDataFrame([], "salaire_min int, remote string, date_publication date")
    row = R.kpi_summary(empty).first()
    assert tuple(row) == (0, None, None, None, 0)
    assert R.source_mix(spark.createDataFrame([], "source string")).count() == 0


def test_whole_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (1, 0)], "a int, n int")
    got = [r[0] for r in df.select(R.whole_percent(F.col("a"), F.col("n"))).collect()]
    assert got == [12, 38, None]


def test_median_interpolates(spark):
    df = spark.createDataFrame([(40000,), (40001,)], "salaire_min int").withColumn("remote", F.lit(None)) \
        .withColumn("date_publication", F.lit(None).cast("date"))
    assert R.kpi_summary(df).first()["median_salary"] == 40000


@pytest.mark.parametrize("parts", [1, 3, 9])
def test_positions_equal_brute_force(spark, sf001, parts):
    snaps = D.snapshots(spark, sf001).repartition(parts)
    got = with_position(snaps).select("job_id", "source", "dedup_key", "date_partition", "position")
    brute = snaps.withColumn("position", F.row_number().over(Window.orderBy(*listing_order() + [
        F.asc("date_partition")])))
    positions = sorted(r[0] for r in got.select("position").collect())
    assert positions == list(range(1, snaps.count() + 1))
    # Rows equal on every ordering key may take either position; all others match exactly.
    keyed = got.join(brute.select("job_id", "source", "dedup_key", "date_partition",
                                  F.col("position").alias("p2")), ["job_id", "source", "dedup_key", "date_partition"])
    ties = snaps.groupBy("date_publication", "source", "job_id", "dedup_key").count().where("count > 1").count()
    if ties == 0:
        assert keyed.where("position <> p2").count() == 0


@pytest.mark.parametrize("n,pages", [(0, 1), (25, 1), (26, 2)])
def test_page_count(spark, n, pages):
    df = spark.createDataFrame([(f"id{i:03d}", "wttj", f"k{i}", None) for i in range(n)],
                               "job_id string, source string, dedup_key string, date_publication date")
    from offerlens.operators.search import paginate
    got = paginate(df, 1).collect()
    assert len(got) == min(n, 25)
    if n:
        assert {r["page_count"] for r in got} == {pages}
    assert paginate(df, 3).count() == 0
    assert paginate(df, 0).count() == 0


def test_snapshot_day_rewrite_keeps_other_days(spark, sf001):
    root = scratch(spark, "snap")
    snaps = D.snapshots(spark, sf001)
    write_snapshots(snaps, root)
    day = "2024-01-20"
    write_snapshots(snaps.where(F.col("date_partition") == day), root)
    assert spark_rows(read_snapshots(spark, root)) == spark_rows(snaps)
    write_snapshot_day(snaps.limit(0), root, day)
    back = read_snapshots(spark, root)
    assert back.where(F.col("date_partition") == day).count() == 0
    assert back.count() == snaps.where(F.col("date_partition") != day).count()
    assert dict(back.dtypes)["date_partition"] == "string"


def test_registered_table_discovers_new_days_and_prunes(spark, sf001):
    root = scratch(spark, "table")
    snaps = D.snapshots(spark, sf001)
    write_snapshots(snaps.where(F.col("date_partition") < "2024-01-31"), root)
    name = "offers_" + uuid.uuid4().hex[:8]
    register_snapshot_table(spark, name, root)
    assert scan_snapshot_table(spark, name).first()["date_partition"] == "2024-01-30"
    write_snapshots(snaps.where(F.col("date_partition") == "2024-01-31"), root)
    register_snapshot_table(spark, name, root)
    latest = scan_snapshot_table(spark, name)
    assert spark_rows(latest) == spark_rows(snaps.where(F.col("date_partition") == "2024-01-31"))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_partition" in plan and "2024-01-31" in plan


def test_raw_landing_rerun_replaces_only_that_day(spark):
    # Made-up landed offers for the test.
    root = scratch(spark, "raw")
    from offerlens.schemas import FT_RAW
    rows = [("a1", "Data Engineer", "2024-01-01"), ("a2", "Dév", "2024-01-01"), ("b1", "QA", "2024-01-02")]
    df = spark.createDataFrame([(i, t, None, None, None, None, None, None, None, None, None, [], d)
                                for i, t, d in rows], FT_RAW)
    write_raw_days(df, root)
    write_raw_days(df.where("id = 'a1'"), root, days=["2024-01-01"])
    back = read_raw_days(spark, root)
    assert sorted((r.id, r.date) for r in back.collect()) == [("a1", "2024-01-01"), ("b1", "2024-01-02")]
    assert back.where("id = 'a1'").first()["formations"] == []
    write_raw_days(df.where("id = 'zz'"), root, days=["2024-01-02"])
    assert sorted(r.id for r in read_raw_days(spark, root).collect()) == ["a1"]


def _ft_offer(i):
    return {"id": f"O{i:05d}", "intitule": "Data Engineer", "entreprise": {"nom": "Acme"}}


def _pages(spark, specs):
    """Made-up captured pages: (task_seq, page, status, n_offers or a raw body)."""
    rows, cid, k = [], 0, 0
    for task, page, status, content in specs:
        if isinstance(content, int):
            body = json.dumps({"resultats": [_ft_offer(k + j) for j in range(content)]})
            k += content
        else:
            body = content
        rows.append((cid, "2024-01-02", "france-travail", task, "Data Engineer", "11", page, status, body, None))
        cid += 1
    return spark.createDataFrame(rows, API_PAGES)


def test_offset_paging_stop_rules(spark):
    pages = _pages(spark, [
        (0, 0, 200, 150), (0, 1, 200, 150), (0, 2, 200, 3), (0, 3, 200, 150),   # short page ends the task
        (1, 0, 200, 150), (1, 1, 204, ""),                                      # 204 ends the task
        (2, 0, 200, 150), (2, 1, 500, None),                                    # failure after a full page
        (3, 0, 200, 150), (3, 1, 200, '{"resultats": [{"id": "x"'),             # body cut short
        (4, 0, None, None),                                                     # transport failure
    ])
    audit = {r.task_seq: (r.failed, r.offers, r.pages) for r in PG.collection_audit(pages).collect()}
    assert audit == {0: (False, 303, 4), 1: (False, 150, 2), 2: (True, 0, 2), 3: (True, 0, 2), 4: (True, 0, 1)}
    items = PG.unpack_pages(pages, "france-travail")
    per_task = Counter(r.task_seq for r in items.collect())
    assert per_task == {0: 303, 1: 150, 2: 150, 3: 150}
    landed = PG.unpack_pages(pages, "france-travail", skip_failed_tasks=True)
    assert Counter(r.task_seq for r in landed.collect()) == {0: 303, 1: 150}


def test_numbered_paging_stop_rules(spark):
    def hits(n, nb):
        body = {"hits": [{"objectID": f"H{n}-{j}", "offices": [{"country_code": "FR"}]} for j in range(n)]}
        if nb is not None:
            body["nbPages"] = nb
        return json.dumps(body)
    rows = [(0, 0, 200, hits(2, 3)), (0, 1, 200, hits(2, 3)), (0, 2, 200, hits(1, 3)), (0, 3, 200, hits(5, 3)),
            (1, 0, 200, hits(4, None)), (1, 1, 200, hits(4, None)),
            (2, 0, 200, hits(2, 2)), (2, 1, 429, None)]
    df = spark.createDataFrame([(i, "2024-01-02", "wttj", t, "q", None, p, s, b, None)
                                for i, (t, p, s, b) in enumerate(rows)], API_PAGES)
    audit = {r.task_seq: (r.failed, r.offers) for r in PG.collection_audit(df).collect()}
    assert audit == {0: (False, 5), 1: (False, 4), 2: (True, 0)}


@pytest.mark.parametrize("chain", [0, 40])
def test_identity_clusters_match_union_find(spark, chain):
    edges = [("ft", "1", "k1"), ("ft", "2", "k1"), ("ft", "2", "k2"), ("wttj", "3", "k2"), ("wttj", "3", "k3"),
             ("ft", "4", "k9"), ("ft", "5", "k5"), ("ft", "5", "k5")]
    # A long chain id c0 - key z00 - id c1 - key z01 - ... whose smallest key sits at the far end.
    edges += [("ft", f"c{i}", f"z{chain - i:02d}") for i in range(chain)]
    edges += [("ft", f"c{i + 1}", f"z{chain - i:02d}") for i in range(chain)]
    df = spark.createDataFrame(edges, "source string, job_id string, dedup_key string")
    got = {(r.source, r.job_id): (r.cluster_id, r.cluster_size) for r in H.identity_clusters(df, spark).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for s, j, k in edges:
        parent[find(("id", s, j))] = find(("key", k))
    groups = {}
    for s, j, k in edges:
        groups.setdefault(find(("id", s, j)), set()).add((s, j))
    keys = {}
    for s, j, k in edges:
        keys.setdefault(find(("id", s, j)), set()).add(k)
    expected = {m: (min(keys[root]), len(members)) for root, members in groups.items() for m in members}
    assert got == expected


def test_approx_quantiles_within_rank_bound(spark, data_root):
    snaps = D.snapshots(spark, os.path.join(data_root, "sf0.1"))
    got = H.approx_salary_quantiles(snaps).collect()
    from offerlens.functions import labels as L
    values = {}
    for r in snaps.where(L.plausible_salary()).select(L.role().alias("role"), "salaire_min").collect():
        values.setdefault(r.role, []).append(r.salaire_min)
    assert {r.role for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.role])
        n = len(xs)
        lo = sum(1 for x in xs if x < r.value) + 1
        hi = sum(1 for x in xs if x <= r.value)
        assert hi >= lo and r.value in xs
        slack = 0.01 * n + 1
        assert lo - slack <= r.q * n <= hi + slack


def test_approx_distinct_within_five_percent(spark, data_root):
    snaps = D.snapshots(spark, os.path.join(data_root, "sf0.1"))
    got = {r.date_partition: r.distinct_offers for r in H.approx_distinct_offers_daily(snaps).collect()}
    exact = {r.date_partition: r.n for r in snaps.groupBy("date_partition")
             .agg(F.count_distinct("dedup_key").alias("n")).collect()}
    exact["all"] = snaps.select("dedup_key").distinct().count()
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert math.isclose(got[k], v, rel_tol=0.05)


def test_no_python_workers_in_plans(spark, sf001):
    from offerlens.plans import collection as C
    from offerlens.plans import enrichment as E
    jobs = [C.unpack_offset_pages, C.collection_audit, E.normalize_ft, E.normalize_wttj, D.kpi_summary,
            D.search_offers, D.region_mix, D.snapshot_diff, CU.union_feeds_day, CU.dedup_by_priority]
    for job in jobs:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_curation_shuffles_offers_once(spark, feeds):
    ft, wttj = feeds
    df = CU.curate(ft, wttj, "2024-01-31")
    plan = df._jdf.queryExecution().executedPlan().toString()
    big = [line for line in plan.splitlines() if "Exchange hashpartitioning(date_partition" in line]
    assert len(big) == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan


def formatted_plan(df):
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_reach_the_parquet_scan(spark, sf001):
    spark.catalog.clearCache()  # a frame cached by another test would stand in for the scan
    plan = formatted_plan(apply_search(D.latest(spark, sf001), SearchSpec(source="wttj", days=7, contracts=("CDI",))))
    for pushed in ("EqualTo(source,wttj)", "GreaterThanOrEqual(date_publication,2024-01-24)",
                   "EqualTo(type_contrat,CDI)", "EqualTo(date_partition,ScalarSubquery"):
        assert pushed in plan, pushed
    day = CU.curate(*[read(spark, os.path.join(sf001, f"{t}.parquet"), "2024-01-31")
                      for read, t in ((read_ft_landed, "ft_offers"), (read_wttj_landed, "wttj_offers"))])
    assert "EqualTo(date,2024-01-31)" in formatted_plan(day)
    kpi_scans = [line for line in formatted_plan(R.kpi_summary(D.latest(spark, sf001))).splitlines()
                 if line.strip().startswith("ReadSchema")]
    assert kpi_scans and not any("description" in line for line in kpi_scans)


def test_backfill_in_slices_equals_full_backfill(spark, sf001):
    ft, wttj = (os.path.join(sf001, "ft_offers.parquet"), os.path.join(sf001, "wttj_offers.parquet"))
    full, sliced = scratch(spark, "full"), scratch(spark, "sliced")
    CU.backfill_job(spark, ft, wttj, full)
    days = sorted(r[0] for r in read_ft_landed(spark, ft).select("date").distinct().collect())
    for i in range(0, len(days), 10):
        CU.backfill_job(spark, ft, wttj, sliced, days=days[i:i + 10])
    CU.backfill_job(spark, ft, wttj, sliced, days=days[:3])
    assert spark_rows(read_snapshots(spark, sliced)) == spark_rows(read_snapshots(spark, full))


def test_pages_are_disjoint_and_complete(spark, data_root):
    from offerlens.operators.search import paginate
    snap = D.latest(spark, os.path.join(data_root, "sf0.1"))
    listing = {r.position: (r.job_id, r.source, r.dedup_key)
               for r in with_position(snap).select("position", "job_id", "source", "dedup_key").collect()}
    n = len(listing)
    pages = -(-n // 25)
    seen = {}
    for p in range(1, pages + 2):
        rows = paginate(snap, p).collect()
        assert len(rows) == (0 if p > pages else min(25, n - (p - 1) * 25))
        for r in rows:
            assert r.position not in seen and r.page_count == max(1, pages)
            seen[r.position] = (r.job_id, r.source, r.dedup_key)
    assert seen == listing


def test_land_then_curate_from_raw_json(spark, sf001):
    from offerlens.plans.collection import land_day_job, land_ft, land_wttj
    from offerlens.sources.pages import read_pages
    pages_path = os.path.join(sf001, "api_pages.parquet")
    day = sorted(r[0] for r in read_pages(spark, pages_path).select("run_date").distinct().collect())[-1]
    root = scratch(spark, "land")
    for source in ("france-travail", "wttj"):
        land_day_job(spark, pages_path, f"{root}/{source}", day, source)
    CU.curate_day_job(spark, f"{root}/france-travail", f"{root}/wttj", f"{root}/curated", day, fmt="json")
    got = read_snapshots(spark, f"{root}/curated")
    pages = read_pages(spark, pages_path).where(F.col("run_date") == day)
    stamp = F.lit("2024-01-01 00:00:00").cast("timestamp").alias("landed_at")
    expected = CU.curate(land_ft(pages).select("*", stamp), land_wttj(pages).select("*", stamp))
    assert got.count() > 0
    assert spark_rows(got) == spark_rows(expected)


def test_search_facets_edge_values(spark, sf001):
    everything = D.latest(spark, sf001).count()
    assert D.filter_region(spark, sf001, regions=["Atlantis"]).count() == 0
    assert D.filter_region(spark, sf001, regions=[]).count() == everything
    assert D.filter_source(spark, sf001, source="").count() == everything
    assert D.filter_title(spark, sf001, terms=[None]).count() == everything
    assert D.search_offers(spark, sf001).count() == everything
    from offerlens.operators.search import title_filter
    # Made-up titles for the test: '%' and '_' are plain characters, not wildcards.
    titles = spark.createDataFrame([("100% remote",), ("Data_Engineer",), ("Data Engineer",), (None,)], "titre string")
    assert [r.titre for r in titles.where(title_filter(["%"])).collect()] == ["100% remote"]
    assert [r.titre for r in titles.where(title_filter(["_"])).collect()] == ["Data_Engineer"]
    assert [r.titre for r in titles.where(title_filter(["DATA ENGINEER"])).collect()] == ["Data Engineer"]
