"""The indicator cube and the ranked search against direct computations over the offers."""

import math
import os
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerlens.functions import labels as L
from offerlens.operators import reports as R
from offerlens.operators.cube import ALL, FACETS, indicator_cells, indicator_cube, indicators_for
from offerlens.operators.ranking import search_index, write_search_index
from offerlens.operators.search import SearchSpec, apply_search
from offerlens.plans.dashboard import latest
from offerlens.session import work_dir

COUNTS = ["offers", "salary_disclosed_pct", "full_remote_pct", "new_offers"]


def spec_of(choice):
    days = [int(d) for d in choice.get("days", [])]
    return SearchSpec(tuple(choice.get("role", [])), (choice.get("source") or [None])[0], tuple(choice.get("contract", [])),
                      max(days) if days else None, tuple(choice.get("band", [])), tuple(choice.get("region", [])))


def agrees(row, offers):
    exact = R.kpi_summary(offers).first()
    pays = sorted(r[0] for r in offers.where(L.plausible_salary()).select("salaire_min").collect())
    assert [row[c] for c in COUNTS] == [exact[c] for c in COUNTS]
    n = len(pays)
    near = [pay for place, pay in enumerate(pays, 1) if abs(place - n / 2) <= 0.01 * n + 1]
    assert (row["median_salary"] is None) if not n else near[0] <= row["median_salary"] <= near[-1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cube_rows_equal_indicators_of_the_filtered_offers(spark, data_root, folder):
    offers = latest(spark, os.path.join(data_root, folder)).cache()
    cube = {tuple(r[f] for f in FACETS): r for r in indicator_cube(indicator_cells(offers)).collect()}
    agrees(cube[(ALL,) * 6], offers)
    draw = random.Random(4)
    for key in draw.sample(sorted(cube), 12):
        agrees(cube[key], apply_search(offers, spec_of({f: [v] for f, v in zip(FACETS, key, strict=True) if v != ALL})))
    roles = indicator_cells(offers).select(F.explode("role").alias("role")).distinct().count()
    assert {k[0] for k in cube if k[1:] == (ALL,) * 5} and len({k[0] for k in cube}) == roles + 1
    offers.unpersist()


def test_several_values_count_an_offer_once(spark, sf001):
    offers = latest(spark, sf001).cache()
    cells = indicator_cells(offers).cache()
    for choice in ({"region": ["Normandie", "Hauts-de-France"], "contract": ["CDI", "CDD"]}, {"role": ["Data Engineer", "DevOps"], "days": ["7", "30"]},
                   {"role": []}, {"region": ["nowhere"]}):
        expected = offers.where("false") if choice == {"region": ["nowhere"]} else apply_search(offers, spec_of(choice))
        agrees(indicators_for(cells, **choice).first(), expected)
    assert indicator_cube(indicator_cells(offers.limit(0))).count() == 0
    with pytest.raises(ValueError):
        indicators_for(cells, city=["Paris"])
    cells.unpersist()
    offers.unpersist()


def words(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.category(c).startswith("M"))
    return re.findall(r"[^\W_]+", plain)


def best_matches(rows, search, best=25):
    counted = [Counter(words(" ".join(r[c] or "" for c in ("titre", "entreprise", "ville", "description_full")))) for r in rows]
    mean = sum(sum(c.values()) for c in counted) / len(rows)
    scores = []
    for row, count in zip(rows, counted, strict=True):
        score = 0.0
        for word in set(words(search)):
            n, f = sum(word in c for c in counted), count[word]
            score += math.log(1 + (len(rows) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * sum(count.values()) / mean)) if f else 0
        if any(count[word] for word in set(words(search))):
            scores.append((-round(score, 6), row["source"], row["job_id"], row["dedup_key"]))
    return sorted(scores)[:best]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_best_matches_equal_scores_of_all_offers(spark, data_root, folder):
    offers = latest(spark, os.path.join(data_root, folder))
    rows = offers.collect()
    root = work_dir(spark, "index")
    write_search_index(offers, root)
    searches = ["Data Engineer", "DÉVELOPPEUR  équipe de", "python sql, Paris!", "paris SQL python", "zzzz", "", "data data"]
    got = {}
    for r in search_index(spark, root, searches).orderBy("search", "position").collect():
        got.setdefault(r["search"], []).append((r["position"], -r["score"], r["source"], r["job_id"], r["dedup_key"]))
    for search in searches:
        found, expected = got.get(search, []), best_matches(rows, search)
        assert [(f[0], *f[2:]) for f in found] == [(i, *e[1:]) for i, e in enumerate(expected, 1)], search
        assert [f[1] for f in found] == pytest.approx([e[0] for e in expected], abs=2e-6)
    assert got.get("python sql, Paris!") == got.get("paris SQL python") and got["Data Engineer"]


def test_an_index_without_offers_finds_nothing(spark, sf001):
    root = work_dir(spark, "index")
    write_search_index(latest(spark, sf001).limit(0), root)
    assert search_index(spark, root, ["data"]).count() == 0
