"""Near-duplicate operators against comparison of all pairs on small made-up rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from offerlens.llm.components import connected_components
from offerlens.llm.embedding_dedup import near_vectors


def components(items, linked):
    root = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (100, 95), (7, 7), (None, 3), (200, 201)]
    got = {r["item"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90, 200: 200, 201: 200}


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} - {()}


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = np.repeat(draw.standard_normal((30, 24)), 5, axis=0)
    vectors = dict(enumerate((centres + 0.1 * draw.standard_normal(centres.shape)).tolist()))
    sound = {k: np.array(v) / np.linalg.norm(v) for k, v in vectors.items()}
    odd = {500: None, 501: [], 502: [0.0] * 24, 503: [None, *vectors[0][1:]], 504: [float("nan"), *vectors[0][1:]], 505: vectors[0][:9]}
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<double>"),
                                                recall=0.99999).collect()}
    linked = [(a, b) for a in sound for b in sound if a < b and sound[a] @ sound[b] >= 0.9]
    expected = components([*vectors, *odd], linked)
    assert {k: r["component_id"] for k, r in got.items()} == expected
    assert {k: r["n_links"] for k, r in got.items()} == {k: sum(k in pair for pair in linked) for k in got}
    assert all(r["kept"] == (k == expected[k]) for k, r in got.items())


def test_equal_vectors_count_as_links_without_being_compared(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(5, 20_005)] + [(2, [1.0, 2.0, 3.01]), (30_000, [2.0, 4.0, 6.0]), (1, [-1.0, 0.0, 0.0])]
    rows += [(k, v) for k in (40_000, 40_001) for v in [[0.0, 0.0, 0.0]]] + [(50_000, None), (50_001, None)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    near = {k for k, v in rows if v and v[0] > 0}
    assert got == {k: (len(near) - 1, 2) if k in near else (0, k) for k, _ in rows}
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_default_recall_of_pairs_just_above_the_limit(spark):
    draw = np.random.default_rng(8)
    first, other = draw.standard_normal((2, 2000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    second = 0.901 * first + (1 - 0.901 ** 2) ** 0.5 * other
    rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate([first, second]))]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("n_links > 0").count()
    assert found >= 0.93 * len(rows)
