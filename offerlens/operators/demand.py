"""How employers' demand for skills moves, and which skills they ask for together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .reports import skill_pairs

TOLERANCE = 1e-12


def period_starts(demand: np.ndarray) -> list[int]:
    """Where the periods of steady demand begin, from 0.

    The periods have the least sum of squared differences from their means plus a penalty for each period after the
    first, which grows with the usual difference between neighbouring days.  Ties go to fewer periods, then earlier starts.
    """
    n = len(demand)
    penalty = 5 * np.log(n) * np.mean(np.diff(demand) ** 2) / 2 if n > 1 else 0.0
    centred = demand - demand.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    cost, periods, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        spread = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (ends - start)
        costs = np.maximum(spread, 0) + np.where(ends < n, penalty, 0) + cost[ends]
        best = ends[costs <= costs.min() + TOLERANCE]
        following[start] = best[periods[best].argmin()]
        cost[start], periods[start] = costs.min(), periods[following[start]] + 1
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def skill_change_points(snapshots: DataFrame) -> DataFrame:
    """Per skill and period of steady demand: its first and last day and the mean demand.

    A day's demand is the share of the offers first seen on it that name the skill.  A skill's days are one row, an
    array that grows with the calendar and not with the offers.
    """
    offer = ["source", "job_id"]
    first = F.rank().over(Window.partitionBy(*offer).orderBy("date_partition"))
    new = snapshots.select(*offer, "date_partition", "skills_nlp").withColumn("first", first).where("first = 1")
    days = new.select(*offer, "date_partition").distinct().groupBy("date_partition").agg(F.count(F.lit(1)).alias("offers"))
    calendar = days.agg(F.array_sort(F.collect_list(F.struct("date_partition", "offers"))).alias("days")).scalar()
    named = (new.select(*offer, "date_partition", F.explode("skills_nlp").alias("skill")).where("skill != ''").distinct()
             .groupBy("skill", "date_partition").agg(F.count(F.lit(1)).alias("n")))
    series = named.groupBy("skill").agg(F.map_from_entries(F.collect_list(F.struct("date_partition", "n"))).alias("named")).withColumn("days", calendar)
    demand = F.transform("days", lambda d: F.coalesce(F.col("named")[d["date_partition"]], F.lit(0)) / d["offers"])

    @F.pandas_udf("array<int>")
    def starts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(period_starts)

    periods = (series.select("skill", "days", demand.alias("demand")).withColumn("starts", starts("demand"))
               .select("*", F.posexplode("starts").alias("at", "start"))
               .withColumn("end", F.coalesce(F.get("starts", F.col("at") + 1), F.size("days"))))
    inside = F.slice("demand", F.col("start") + 1, F.col("end") - F.col("start"))
    return periods.select("skill", F.get("days", "start")["date_partition"].alias("valid_from"),
                          F.get("days", F.col("end") - 1)["date_partition"].alias("valid_to"),
                          (F.aggregate(inside, F.lit(0.0), lambda a, b: a + b) / F.size(inside)).alias("demand"))


def modular_groups(weights: np.ndarray) -> np.ndarray:
    """A group number for each row of a symmetric matrix of pair weights, such that modularity is high.

    From single items on, the merge of two groups or the move of one item that raises modularity most is made, until
    none raises it.  Ties go to the first in order, so equal matrices give equal groups.
    """
    n, degree, pairs = len(weights), weights.sum(1), weights.sum() / 2
    group = np.arange(n)
    while pairs:
        member = np.eye(n)[group]
        to_group, size = weights @ member, degree @ member
        merge = np.triu(member.T @ to_group - np.outer(size, size) / (2 * pairs), 1)
        own = to_group[np.arange(n), group]
        move = to_group - own[:, None] - degree[:, None] * (size[None, :] - (size[group] - degree)[:, None]) / (2 * pairs)
        move[np.arange(n), group] = 0
        least = 1e-12 * max(pairs, 1e3)
        if max(merge.max(), move.max()) <= least:
            break
        if merge.max() >= move.max():
            kept, gone = np.unravel_index(merge.argmax(), merge.shape)
            group[group == gone] = kept
        else:
            item, target = np.unravel_index(move.argmax(), move.shape)
            group[item] = target
    return group


def skill_communities(df: DataFrame) -> DataFrame:
    """Per skill: ``community``, the smallest skill of the group that employers ask for together.

    Spark counts the pairs over all offers.  What is grouped is one weight for each pair of tags: its size is that of the
    skill vocabulary, whatever the number of offers.
    """
    skills = sorted(r[0] for r in df.select(F.explode("skills_nlp").alias("skill")).where("skill != ''").distinct().collect())
    place = {skill: k for k, skill in enumerate(skills)}
    weights = np.zeros((len(skills), len(skills)))
    for a, b, offers in skill_pairs(df).select("skill_a", "skill_b", "offers").collect():
        weights[place[a], place[b]] = weights[place[b], place[a]] = offers
    group = modular_groups(weights)
    first = {g: skill for skill, g in reversed(list(zip(skills, group.tolist(), strict=True)))}
    return df.sparkSession.createDataFrame([(s, first[g]) for s, g in zip(skills, group.tolist(), strict=True)], "skill string, community string")
