"""Hard negatives against scores of all pairs on small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.llm.hard_negatives import hard_negatives, one_bit_codes, score_intervals


def expected(rows, anchors, positives=5, negatives=5, percent=80):
    whole = {k: (label, [math.floor(256 * x) for x in v]) for k, label, v in rows}
    found = set()
    for a in anchors:
        scores = sorted((-sum(x * y for x, y in zip(whole[a][1], v, strict=True)), k) for k, (_, v) in whole.items()
                        if k != a and len(v) == len(whole[a][1]))
        for p, positive in [(-s, k) for s, k in scores if whole[k][0] == whole[a][0]][:positives]:
            near = [(-s, k) for s, k in scores if whole[k][0] != whole[a][0] and percent * p <= -100 * s <= 100 * p][:negatives]
            found |= {(a, positive, rank, k, p, s) for rank, (s, k) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("size", [3, 64, 70])
def test_scores_lie_in_their_intervals(size):
    draw = np.random.default_rng(size)
    vectors = draw.integers(-200, 200, (500, size)) * draw.integers(0, 50, (500, 1))
    codes = one_bit_codes(vectors)
    for anchor in vectors[:20]:
        lower, upper = score_intervals(anchor, *codes)
        assert (lower <= vectors @ anchor).all() and (vectors @ anchor <= upper).all()
        assert (upper - lower).max() <= 0.6 * np.linalg.norm(anchor) * np.linalg.norm(vectors, axis=1).max() + 1


def test_negatives_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = np.repeat(draw.standard_normal((12, 20)), 30, axis=0)
    vectors = (centres + 0.7 * draw.standard_normal(centres.shape)).round(2)
    vectors[40:60] = vectors[0]  # ties
    rows = [(i, int(draw.integers(4)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, 1, [0.0] * 20), (1001, 1, [1.0, 2.0]), (1002, 1, [2.0, 1.0]), (1003, 2, [1.9, 1.0])]
    odd = [(2000, None, vectors[0].tolist()), (2001, 1, None), (2002, 1, []), (2003, 1, [None] * 20), (2004, 1, [float("nan")] * 20),
           (2005, 1, [float("inf")] * 20), (None, 1, vectors[0].tolist()), (2006, 1, [1e300] * 20), (1001, 1, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("rank", F.lit("old"))
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 20 == 0).collect()]
    anchors = [k for k, _, _ in rows if k % 20 == 0]
    assert len(got) == len(set(got)) and set(got) == expected(rows, anchors) and len(got) > 100
    few = hard_negatives(table, F.col("vec_id") == 1001, positives=2, negatives=1, percent=95).collect()
    assert {tuple(r) for r in few} == expected(rows, [1001], 2, 1, 95) != set()
    assert hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
