"""Closed and reopened offers against a direct pass over all days, for any split into batches."""

import datetime
import random

import pytest

from offerlens.schemas import CURATED
from offerlens.streaming.closures import follow_offers, read_closures, read_periods

FIRST = datetime.date(2024, 1, 1)


def periods(days, until, absent):
    found = []
    for day in sorted(set(days)):
        if found and (day - found[-1][1]).days <= absent:
            found[-1][1] = day
        else:
            found.append([day, day])
    closes = [end + datetime.timedelta(absent) for _, end in found]
    return [(i, str(start), str(end), str(c) if c <= until else None) for i, ((start, end), c) in enumerate(zip(found, closes, strict=True), 1)]


@pytest.mark.parametrize("days_a_run", [1, 4, 30])
def test_periods_do_not_depend_on_batches(spark, tmp_path, days_a_run):
    draw = random.Random(7)
    calendar = [FIRST + datetime.timedelta(d) for d in range(16) if d not in (5, 6)]
    seen = {("wttj", f"job{k}"): [d for d in calendar if draw.random() < 0.4] for k in range(30)}
    seen[("france-travail", "job1")] = calendar
    root = str(tmp_path)
    for at in range(0, len(calendar), days_a_run):
        rows = [{"source": s, "job_id": j, "date_partition": str(d)} for (s, j), days in seen.items() for d in days if d in calendar[at:at + days_a_run]]
        rows += rows[:2]  # repeated rows
        spark.createDataFrame([tuple(r.get(c) for c in CURATED.names) for r in rows], CURATED).write.mode("append").parquet(f"{root}/arrived")
        for _ in range(2):  # the second run has nothing to do
            follow_offers(spark, f"{root}/arrived", root, f"{root}/checkpoint", absent_days=2)
    expected = {(*offer, *p) for offer, days in seen.items() for p in periods(days, calendar[-1], 2)}
    got = [tuple(r) for r in read_periods(spark, root, absent_days=2).collect()]
    assert len(got) == len(expected) and set(got) == expected
    closures = [(r["source"], r["job_id"], r["period"], str(r["opened"]), str(r["last_seen"])) for r in read_closures(spark, root).collect()]
    assert sorted(closures) == sorted(p[:5] for p in expected if p[5])
