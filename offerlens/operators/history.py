"""Reports across every stored snapshot: trends, lifecycles, changes, identities, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import labels as L
from .reports import kpi_columns, skill_mentions

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def daily_market_trend(df: DataFrame) -> DataFrame:
    """The five headline indicators per snapshot day, with as_of = that day."""
    return df.groupBy("date_partition").agg(*kpi_columns(F.col("date_partition")))


def skill_trend_daily(df: DataFrame) -> DataFrame:
    """Offers naming each skill per snapshot day (once per offer)."""
    return (skill_mentions(df, "date_partition").groupBy("date_partition", "skill")
            .agg(F.count(F.lit(1)).alias("offers")))


def skill_trend_by_role(df: DataFrame) -> DataFrame:
    """Offers naming each skill per role and snapshot day (once per offer)."""
    return (skill_mentions(df.withColumn("role", L.role()), "date_partition", "role")
            .groupBy("date_partition", "role", "skill").agg(F.count(F.lit(1)).alias("offers")))


def salary_trend_by_role(df: DataFrame) -> DataFrame:
    """Exact median plausible minimum salary and offers per role and snapshot day."""
    return (df.where(L.plausible_salary(as_filter=True)).groupBy("date_partition", L.role().alias("role"))
            .agg(F.median("salaire_min").alias("median_salary"), F.count(F.lit(1)).alias("offers")))


def region_trend_daily(df: DataFrame) -> DataFrame:
    """Offers per French region (keyword matching) for every snapshot day."""
    return (df.select("date_partition", F.explode(L.matched_regions()).alias("region"))
            .groupBy("date_partition", "region").agg(F.count(F.lit(1)).alias("offers")))


def employer_activity(df: DataFrame) -> DataFrame:
    """Per employer name (as written, NULL excluded): days seen, offers and latest presence."""
    newest = df.select(F.max("date_partition")).scalar()
    return (df.where(F.col("entreprise").isNotNull()).groupBy("entreprise")
            .agg(F.min("date_partition").alias("first_seen"),
                 F.max("date_partition").alias("last_seen"),
                 F.count_distinct("date_partition").cast("int").alias("days_seen"),
                 F.count(F.lit(1)).alias("offer_days"),
                 F.count_if(F.col("date_partition") == newest).alias("latest_offers")))


def offer_lifecycle(df: DataFrame) -> DataFrame:
    """First and last day, distinct days seen and whether online in the latest snapshot."""
    newest = df.select(F.max("date_partition")).scalar()
    return (df.groupBy("source", "job_id")
            .agg(F.min("date_partition").alias("first_seen"),
                 F.max("date_partition").alias("last_seen"),
                 F.count_distinct("date_partition").cast("int").alias("days_seen"))
            .withColumn("online_latest", F.coalesce(F.col("last_seen") == newest, F.lit(False))))


def offer_time_to_fill(df: DataFrame) -> DataFrame:
    """How many days offers stayed online, first to last day seen, per role and source.

    Offers of the newest snapshot are still online and only counted; quantiles are exact over the others.  An
    offer's role is that of its title on its last day.
    """
    newest = df.select(F.max("date_partition")).scalar()
    daily = df.groupBy("source", "job_id", "date_partition").agg(F.min("titre").alias("titre"))
    offers = (daily.groupBy("source", "job_id")
              .agg(F.min("date_partition").alias("first"), F.max(F.struct("date_partition", "titre")).alias("last"))
              .select("source", F.col("last.titre").alias("titre"), (F.col("last.date_partition") == newest).alias("online"),
                      (F.datediff(F.col("last.date_partition").cast("date"), F.col("first").cast("date")) + 1).alias("days")))
    gone = F.when(~F.col("online"), F.col("days"))
    names = ["p10_days", "p25_days", "median_days", "p75_days", "p90_days"]
    return (offers.groupBy(L.role().alias("role"), "source")
            .agg(F.count(gone).alias("gone"), F.count_if("online").alias("still_online"), F.percentile(gone, QUANTILES).alias("_q"))
            .select("role", "source", "gone", "still_online", *[F.get("_q", F.lit(i)).alias(n) for i, n in enumerate(names)]))


def stored_days(df: DataFrame) -> DataFrame:
    """Each stored day with its number (from 1) and the next stored day.

    One row per day: the numbering window holds as many rows as there are
    days, whatever the number of offers.
    """
    by_day = Window.orderBy("date_partition")
    return df.select("date_partition").distinct().select(
        "date_partition", F.row_number().over(by_day).alias("_n"), F.lead("date_partition").over(by_day).alias("_next_day"))


def snapshot_diff(df: DataFrame) -> DataFrame:
    """Offers added to or removed from each snapshot against the previous stored one.

    One window over each offer's own days finds both: an offer was added on a
    day if it was absent on the stored day before, and removed on the next
    stored day if it is absent there.
    """
    present = df.select("date_partition", "source", "job_id").distinct().join(F.broadcast(stored_days(df)), "date_partition")
    own_days = Window.partitionBy("source", "job_id").orderBy("_n")
    present = present.withColumns({"_before": F.lag("_n").over(own_days), "_after": F.lead("_n").over(own_days)})
    added = F.when((F.col("_n") > 1) & (F.coalesce("_before", F.lit(0)) < F.col("_n") - 1),
                   F.struct("date_partition", F.lit("added").alias("change")))
    removed = F.when(F.col("_next_day").isNotNull() & (F.coalesce("_after", F.lit(0)) != F.col("_n") + 1),
                     F.struct(F.col("_next_day").alias("date_partition"), F.lit("removed").alias("change")))
    return (present.select("source", "job_id", F.explode(F.array_compact(F.array(added, removed))).alias("_c"))
            .select("_c.date_partition", "source", "job_id", "_c.change"))


def approx_salary_quantiles(df: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of plausible minimum salaries per role over all history.

    ``percentile_approx`` keeps a bounded sketch per role (rank error at most
    1/accuracy of the role's rows) and merges sketches across tasks.
    """
    q = F.percentile_approx("salaire_min", list(quantiles), accuracy)
    agg = df.where(L.plausible_salary(as_filter=True)).groupBy(L.role().alias("role")).agg(q.alias("_v"))
    qs = F.array(*[F.lit(float(x)) for x in quantiles])
    return (agg.select("role", F.arrays_zip(qs.alias("q"), F.col("_v").alias("value")).alias("_z"))
            .select("role", F.explode("_z").alias("_p"))
            .select("role", F.col("_p.q").alias("q"), F.col("_p.value").cast("int").alias("value")))


def approx_distinct_offers_daily(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct fingerprints per day and over all days.

    One pass: ``rollup`` emits the per-day groups and the grand total, whose
    sketch is the merge of the per-task sketches.
    """
    return (df.rollup("date_partition")
            .agg(F.approx_count_distinct("dedup_key", rsd).cast("double").alias("distinct_offers"),
                 F.grouping("date_partition").alias("_g"))
            .select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("date_partition")).alias("date_partition"),
                    "distinct_offers"))


def identity_clusters(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Connected components of the bipartite graph offer id ↔ fingerprint.

    Every fingerprint starts labelled with itself.  Each round moves the
    smallest label from fingerprints to ids and back (joins and
    min-aggregations, with map-side partial aggregation so a hot fingerprint
    stays cheap), then jumps each fingerprint's label to its label's label,
    which halves long chains so they converge in logarithmically many
    rounds.  Labels are checkpointed every round to cut lineage, and the
    loop runs until no label changes, so the result is exact whatever the
    chain lengths.  Each id gets the smallest fingerprint of its component
    and the number of ids sharing it.
    """
    edges = df.select("source", "job_id", "dedup_key").distinct().checkpoint()
    keys = edges.select("dedup_key").distinct().withColumn("label", F.col("dedup_key"))
    while True:
        ids = edges.join(keys, "dedup_key").groupBy("source", "job_id").agg(F.min("label").alias("label"))
        spread = edges.join(ids, ["source", "job_id"]).groupBy("dedup_key").agg(F.min("label").alias("label"))
        hop = spread.select(F.col("dedup_key").alias("label"), F.col("label").alias("_hop"))
        jumped = (spread.join(hop, "label", "left")
                  .select("dedup_key", F.least("label", F.coalesce("_hop", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.join(keys.withColumnRenamed("label", "_old"), "dedup_key")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        keys = jumped
        if changed == 0:
            break
    ids = edges.join(keys, "dedup_key").groupBy("source", "job_id").agg(F.min("label").alias("label"))
    sizes = ids.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (ids.join(sizes, "label")
            .select("source", "job_id", F.col("label").alias("cluster_id"), "cluster_size"))
