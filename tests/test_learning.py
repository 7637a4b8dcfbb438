"""The learned role classifier, judged by agreement on held-out titles."""

import os

from offerlens.plans import dashboard as D
from offerlens.plans import learning as ML


def test_held_out_agreement_with_rules(spark, data_root):
    titles = ML.labelled_titles(D.snapshots(spark, os.path.join(data_root, "sf0.1")))
    assert titles.count() > 100
    accuracy = ML.held_out_accuracy(titles)
    assert accuracy >= 0.8


def test_every_title_gets_one_known_role(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    out = ML.role_classifier_learned(spark, d)
    rows = out.collect()
    titles = ML.labelled_titles(D.snapshots(spark, d))
    assert len(rows) == titles.count() == len({r.titre for r in rows})
    known = {r.rule_role for r in titles.collect()}
    assert {r.role for r in rows} <= known
    assert all(0.0 < r.confidence <= 1.0 for r in rows)
