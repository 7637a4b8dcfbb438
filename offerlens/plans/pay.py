"""Estimates of the pay that offers do not state.

The estimate is the median pay of offers with the same role and experience band; where too few state their pay, that
of the role, of the band, or of all offers.  There is one median per combination of labels, whatever the data's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels as L
from ..session import table_path
from ..sources.snapshots import latest_snapshot, read_snapshots

MIN_OFFERS = 20
HELD_OUT_SHARE = 5


def with_estimate(df: DataFrame, learn_from: DataFrame, min_offers: int = MIN_OFFERS) -> DataFrame:
    """``df`` with ``estimate`` and ``overall``, the median over all priced rows; NULL if there are none."""
    medians = (learn_from.where(L.plausible_salary(as_filter=True))
               .select(L.role().alias("role"), L.experience_band().alias("band"), "salaire_min")
               .cube("role", "band").agg(F.median("salaire_min").alias("pay"), F.count(F.lit(1)).alias("offers"))
               .where((F.col("offers") >= min_offers) | (F.col("role").isNull() & F.col("band").isNull())))

    def key(role, band):
        return F.concat(F.coalesce(role, F.lit("")), F.lit("|"), F.coalesce(band, F.lit("")))

    table = medians.agg(F.map_from_entries(F.collect_list(F.struct(key(F.col("role"), F.col("band")), "pay")))).scalar()
    none = F.lit(None).cast("string")
    levels = [(L.role(), L.experience_band()), (L.role(), none), (none, L.experience_band()), (none, none)]
    found = [F.try_element_at("_pay", key(*level)) for level in levels]
    return df.withColumn("_pay", table).withColumns({"estimate": F.coalesce(*found), "overall": found[-1]}).drop("_pay")


def salary_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated yearly minimum pay of current offers that state none, or no plausible one."""
    rows = read_snapshots(spark, table_path(data_dir, "offer_snapshots"))
    unpriced = latest_snapshot(rows).where(~L.plausible_salary())
    return with_estimate(unpriced, rows).select("source", "job_id", "dedup_key", "estimate")


def estimate_error(df: DataFrame) -> DataFrame:
    """Mean absolute error on a fifth of the priced offers, whose rows of all days are kept from learning.

    ``median_error`` is that of giving every offer the overall median.
    """
    held_out = F.pmod(F.xxhash64("source", "job_id"), F.lit(HELD_OUT_SHARE)) == 0
    judged = with_estimate(df.where(held_out & L.plausible_salary(as_filter=True)), df.where(~held_out))
    return judged.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(F.col("estimate") - F.col("salaire_min"))).alias("error"),
                      F.avg(F.abs(F.col("overall") - F.col("salaire_min"))).alias("median_error"))


def salary_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the pay estimates are off on offers not learned from, beside the overall median."""
    return estimate_error(read_snapshots(spark, table_path(data_dir, "offer_snapshots")))
