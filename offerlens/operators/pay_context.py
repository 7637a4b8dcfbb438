"""What other offers say about pay: earlier offers of the same employer, and what a skill adds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import labels as L
from ..sources.snapshots import latest_snapshot
from ..vocab import OTHER_ROLE

OFFER = ["source", "job_id", "date_publication", "salaire_min"]


def pay_precedents(snapshots: DataFrame) -> DataFrame:
    """Per current offer without plausible pay: the last priced offer of its employer and role, published no later.

    The precedent is another offer: the one published last, then the one seen last, then the smallest source and id.  It is
    NULL if there is none, or if employer, publication day or role are unknown.

    Priced offers are first reduced to one row for all days online.  One pass over each employer and role in order of
    publication then carries along the last priced offer and the last one before it that is another offer, for rows whose
    own offer was priced earlier.
    """
    usable = F.coalesce((F.col("entreprise") != "") & F.col("date_publication").isNotNull() & (F.col("role") != OTHER_ROLE), F.lit(False))
    rows = snapshots.withColumn("role", L.role())
    key = ["entreprise", "role", "date_publication"]
    priced = (rows.where(L.plausible_salary(as_filter=True) & usable).groupBy(*key, "source", "job_id")
              .agg(F.max(F.struct("date_partition", (-F.col("salaire_min")).alias("pay"))).alias("seen"))
              .select(*key, "source", "job_id", F.lit(None).cast("string").alias("dedup_key"), F.lit(False).alias("current"),
                      "seen.date_partition", (-F.col("seen.pay")).alias("salaire_min")))
    unpriced = latest_snapshot(rows).where(~L.plausible_salary())
    current = unpriced.where(usable).select(*key, "source", "job_id", "dedup_key", F.lit(True).alias("current"),
                                            F.lit(None).cast("string").alias("date_partition"), F.lit(None).cast("int").alias("salaire_min"))
    order = Window.partitionBy("entreprise", "role").orderBy(
        "date_publication", "current", "date_partition", F.desc("source"), F.desc("job_id"), F.desc("salaire_min"))
    offer = F.when(~F.col("current"), F.struct(*OFFER))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    another = (F.col("last.source") != F.col("source")) | (F.col("last.job_id") != F.col("job_id"))
    found = (priced.unionByName(current).withColumn("last", F.last(offer, ignorenulls=True).over(before))
             .withColumn("other", F.last(F.when(~F.col("current") & another, F.col("last")), ignorenulls=True)
                         .over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .where("current").select("source", "job_id", "dedup_key", F.when(another, F.col("last")).otherwise(F.col("other")).alias("found")))
    none = unpriced.where(~usable).select("source", "job_id", "dedup_key", F.lit(None).cast(found.schema["found"].dataType).alias("found"))
    return found.unionByName(none).select(
        "source", "job_id", "dedup_key", F.col("found.source").alias("precedent_source"), F.col("found.job_id").alias("precedent_job_id"),
        F.col("found.date_publication").alias("precedent_date"), F.col("found.salaire_min").alias("precedent_salary"))


def skill_pay_premium(snapshots: DataFrame) -> DataFrame:
    """Per skill: how much more a year offers naming it pay than offers of the same role and experience band that don't.

    An offer counts once however long it is online.  Gaps of roles and bands weigh by how many offers they compare.
    """
    skills = F.sort_array(F.array_distinct(F.filter("skills_nlp", lambda s: s.isNotNull() & (s != ""))))
    offers = (snapshots.where(L.plausible_salary(as_filter=True))
              .select("source", "job_id", L.role().alias("role"), L.experience_band().alias("band"), "salaire_min", skills.alias("skills")).distinct())
    group = ["role", "band"]
    every = offers.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum("salaire_min").alias("total"))
    named = (offers.select(*group, "salaire_min", F.explode("skills").alias("skill")).groupBy("skill", *group)
             .agg(F.count(F.lit(1)).alias("a"), F.sum("salaire_min").alias("pay")))
    compared = named.join(every, group).withColumn("b", F.col("n") - F.col("a")).where("b > 0")
    weight = F.col("a") * F.col("b") / F.col("n")
    gap = F.col("pay") / F.col("a") - (F.col("total") - F.col("pay")) / F.col("b")
    return compared.groupBy("skill").agg(F.sum("a").alias("offers_with"), F.sum("b").alias("offers_without"),
                                         (F.sum(weight * gap) / F.sum(weight)).alias("premium"))
