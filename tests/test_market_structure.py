"""Demand periods, skill groups, employer spellings and raw fields against direct computations."""

import itertools
import json
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from offerlens.operators.demand import modular_groups, period_starts, skill_change_points, skill_communities
from offerlens.operators.employers import employer_entities, entity_quality
from offerlens.operators.reports import skill_pairs
from offerlens.plans.dashboard import latest, snapshots
from offerlens.sources.drift import raw_schema_drift


def cheapest_starts(demand):
    """The best periods among all possible ones."""
    n = len(demand)
    v = sum((a - b) ** 2 for a, b in zip(demand, demand[1:])) / (n - 1) / 2 if n > 1 else 0
    choices = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = [demand[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            cost = sum((x - sum(p) / len(p)) ** 2 for p in parts for x in p) + 5 * math.log(n) * v * k
            choices.append((round(cost, 10), k, [0, *cuts]))
    return min(choices)[2]


def test_periods_are_the_cheapest_of_all():
    draw = random.Random(4)
    for n in range(1, 12):
        for _ in range(6):
            demand = [draw.choice([0.1, 0.12, 0.5, 0.9]) if draw.random() < 0.3 else 0.1 + 0.4 * (k > n // 2) for k in range(n)]
            assert period_starts(np.array(demand)) == cheapest_starts(demand)
    assert period_starts(np.array([0.1] * 20 + [0.6] * 20)) == [0, 20]
    assert period_starts(np.full(300, 1 / 3)) == [0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_demand_is_the_share_of_new_offers(spark, data_root, folder):
    df = snapshots(spark, os.path.join(data_root, folder))
    rows = df.select("source", "job_id", "date_partition", "skills_nlp").collect()
    first = {}
    for r in rows:
        first[r[:2]] = min(first.get(r[:2], r[2]), r[2])
    offers, named = defaultdict(set), defaultdict(set)
    for source, job, day, skills in rows:
        if first[source, job] == day:
            offers[day].add((source, job))
            for skill in filter(None, skills):
                named[skill, day].add((source, job))
    days, expected = sorted(offers), []
    for skill in {s for s, _ in named}:
        demand = [len(named.get((skill, d), ())) / len(offers[d]) for d in days]
        starts = period_starts(np.array(demand))
        for a, b in zip(starts, [*starts[1:], len(days)]):
            expected.append((skill, days[a], days[b - 1], pytest.approx(sum(demand[a:b]) / (b - a))))
    assert sorted(map(tuple, skill_change_points(df).collect())) == sorted(expected, key=lambda r: r[:3])


def modularity(weights, group):
    total = weights.sum() / 2
    return sum(weights[np.ix_(group == g, group == g)].sum() / 2 / total - (weights[group == g].sum() / 2 / total) ** 2 for g in set(group))


def test_no_move_or_merge_raises_modularity():
    for seed in range(12):
        weights = np.triu(np.random.default_rng(seed).poisson(0.6, (14, 14)) * 5.0, 1)
        weights += weights.T
        group = modular_groups(weights)
        before = modularity(weights, group)
        changed = [np.where(np.arange(14) == item, target, group) for item in range(14) for target in range(15)]
        changed += [np.where(group == a, b, group) for a in set(group) for b in set(group)]
        assert max(modularity(weights, g) for g in changed) <= before + 1e-9


def test_skills_always_named_together_form_a_group(spark, data_root):
    offers = [["a", "b", "c"]] * 5000 + [["x", "y"]] + [["lone", ""], ["p", "q", None]] * 3 + [None]
    df = spark.createDataFrame([(o,) for o in offers], "skills_nlp array<string>")
    expected = {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "lone": "lone", "p": "p", "q": "p"}
    assert dict(map(tuple, skill_communities(df).collect())) == expected
    assert skill_communities(df.limit(0)).count() == 0
    df = latest(spark, os.path.join(data_root, "sf0.01"))
    groups = dict(map(tuple, skill_communities(df).collect()))
    assert groups == dict(map(tuple, skill_communities(df.repartition(7)).collect()))
    assert {s for r in skill_pairs(df).collect() for s in (r["skill_a"], r["skill_b"])} <= set(groups)


def test_spellings_of_one_employer_share_an_id(spark):
    same = [["Énergie & Co", "ENERGIE CO", "energie-co SAS", "Energie Co S.A.R.L.", "EnergieCo", "énergieco sasu"], ["Vi SA", "Visa", "Vi"],
            ["Groupe Martin 12"], ["Groupe Martin 13"], ["Groupe Martin 1"], ["SAS"], ["--"], ["!"], ["Abcd"], ["Abdc"]]
    df = spark.createDataFrame([(n,) for names in same for n in names * 2] + [(None,)], "entreprise string")
    assert dict(map(tuple, employer_entities(df).collect())) == {n: min(names) for names in same for n in names}
    assert employer_entities(df.limit(0)).count() == 0


def test_misspelt_employers_are_recognised(spark):
    """The names and their misspellings are made up for the test."""
    draw = random.Random(6)
    known = []
    for k in range(250):
        name = "".join(draw.choice("bcdfglmnprstv") + draw.choice("aeiou") for _ in range(draw.randint(5, 9))).capitalize()
        at = draw.randrange(1, len(name) - 1)
        known += [(n, k) for n in {name, name[:at] + name[at + 1:], name[:at] + name[at] + name[at:], name[:at] + name[at + 1] + name[at] + name[at + 2:]}]
    known = spark.createDataFrame(known, "entreprise string, employer int")
    quality = entity_quality(employer_entities(known), known).first()
    assert quality["recall"] >= 0.95 and quality["precision"] >= 0.95


def test_runs_of_days_with_a_field(spark):
    """The captured pages are made up for the test."""
    def page(day, *offers, source="wttj", status=200):
        return source, day, status, json.dumps({"hits" if source == "wttj" else "resultats": offers})

    pages = [page("1", {"a": 1, "b": [{"c": "x"}, {"c": True}, None]}), page("2", {"a": None}), page("3"), page("4", {"a": 2.5, "b": []}),
             page("5", {"a": "1"}, 7, status=206), page("5", {"a": 1}), page("6", {"z": 1}, status=500), page("1", {"a": {"d": [[1]]}}, source="france-travail"),
             ("wttj", "5", 200, "{cut"), ("wttj", "5", 204, None), ("wttj", "5", None, "[]"), ("wttj", "5", 200, "[]")]
    got = raw_schema_drift(spark.createDataFrame(pages * 2, "source string, run_date string, status int, body string")).collect()
    ft, wttj = "france-travail", "wttj"
    assert sorted(map(tuple, got)) == sorted([
        (wttj, "a", "number", "1", "1"), (wttj, "a", "number", "4", "5"), (wttj, "a", "string", "5", "5"), (wttj, "b", "array", "1", "1"),
        (wttj, "b", "array", "4", "4"), (wttj, "b[]", "object", "1", "1"), (wttj, "b[].c", "string", "1", "1"), (wttj, "b[].c", "boolean", "1", "1"),
        (ft, "a", "object", "1", "1"), (ft, "a.d", "array", "1", "1"), (ft, "a.d[]", "array", "1", "1"), (ft, "a.d[][]", "number", "1", "1")])
