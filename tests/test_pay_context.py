"""Pay precedents and skill premiums against direct computations over all rows."""

import os
from collections import defaultdict

import pytest

from offerlens.functions import labels as L
from offerlens.operators.pay_context import pay_precedents, skill_pay_premium
from offerlens.plans.dashboard import snapshots


def plausible(row):
    return row["salaire_min"] is not None and 15000 < row["salaire_min"] < 200000


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"], scope="module")
def table(spark, data_root, request):
    df = snapshots(spark, os.path.join(data_root, request.param))
    return df, df.withColumn("role", L.role()).withColumn("band", L.experience_band()).drop("description_full").collect()


def test_precedents_equal_a_search_through_all_offers(table):
    df, rows = table
    priced = defaultdict(list)
    for r in rows:
        if plausible(r) and r["date_publication"]:
            priced[r["entreprise"], r["role"]].append(r)
    newest, expected = max(r["date_partition"] for r in rows), []
    for r in rows:
        if r["date_partition"] != newest or plausible(r):
            continue
        known = r["entreprise"] and r["date_publication"] and r["role"] != "Autre"
        near = [c for c in priced[r["entreprise"], r["role"]] if known and c["date_publication"] <= r["date_publication"]
                and (c["source"], c["job_id"]) != (r["source"], r["job_id"])]
        near.sort(key=lambda c: (c["source"], c["job_id"], c["salaire_min"]))
        near.sort(key=lambda c: (c["date_publication"], c["date_partition"]), reverse=True)
        found = [near[0][c] for c in ("source", "job_id", "date_publication", "salaire_min")] if near else [None] * 4
        expected.append((r["source"], r["job_id"], r["dedup_key"], *found))
    got = [tuple(r) for r in pay_precedents(df).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_premiums_equal_weighted_gaps(table):
    df, rows = table
    offers = {(r["source"], r["job_id"], r["role"], r["band"], r["salaire_min"], frozenset(s for s in r["skills_nlp"] if s))
              for r in rows if plausible(r)}
    groups = defaultdict(list)
    for *_, role, band, pay, skills in offers:
        groups[role, band].append((pay, skills))
    gaps = defaultdict(list)
    for members in groups.values():
        for skill in {s for _, skills in members for s in skills}:
            named, others = ([pay for pay, skills in members if (skill in skills) == wanted] for wanted in (True, False))
            if others:
                gaps[skill].append((len(named), len(others), sum(named) / len(named) - sum(others) / len(others)))
    expected = {s: (sum(a for a, _, _ in g), sum(b for _, b, _ in g), sum(a * b / (a + b) * gap for a, b, gap in g) / sum(a * b / (a + b) for a, b, _ in g))
                for s, g in gaps.items()}
    got = {r["skill"]: (r["offers_with"], r["offers_without"], r["premium"]) for r in skill_pay_premium(df).collect()}
    assert got == {skill: pytest.approx(value) for skill, value in expected.items()}
