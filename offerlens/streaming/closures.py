"""Closed and reopened offers, followed as daily snapshots arrive.

An offer's life is a row of periods online.  A micro-batch joins the days on which it saw each offer to the offer's last
period, and starts a new one after a long absence.  It writes folders of its own: the last period of every offer, periods
that are over for good, and the closures that have become known.  A batch that is run again after a stop replaces them and
reads only those of the batch before, so no closure is lost or reported twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..schemas import CURATED

ABSENT_DAYS = 3
OFFER = ["source", "job_id"]
PERIOD = "source string, job_id string, period int, opened date, last_seen date"


def _read(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return spark.read.schema(f"{PERIOD}, batch long").option("basePath", f"{root}/{kind}").parquet(f"{root}/{kind}")


def join_periods(last: DataFrame, seen: DataFrame, absent_days: int = ABSENT_DAYS) -> DataFrame:
    """All periods of each offer from its last known one on: ``last`` (periods) joined with the days in ``seen``."""
    days = seen.select(*OFFER, F.lit(None).cast("int").alias("period"), F.col("date_partition").cast("date").alias("opened"))
    rows = last.select(*OFFER, "period", "opened", "last_seen").unionByName(days.distinct().withColumn("last_seen", F.col("opened")))
    offer = Window.partitionBy(*OFFER)
    order = offer.orderBy("opened", "last_seen")
    before = F.max("last_seen").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumns({"new": F.coalesce(F.datediff("opened", before) > absent_days, F.lit(False)).cast("int"),
                             "known": F.coalesce(F.max("period").over(offer), F.lit(1))})
    period = (F.col("known") + F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).cast("int")
    return rows.withColumn("period", period).groupBy(*OFFER, "period").agg(F.min("opened").alias("opened"), F.max("last_seen").alias("last_seen"))


def _closed_on(absent_days: int) -> Column:
    return F.date_add("last_seen", absent_days)


def follow_offers(spark: SparkSession, snapshots: str, root: str, checkpoint: str, absent_days: int = ABSENT_DAYS) -> None:
    """Bring the periods below ``root`` up to date with the days that arrived in ``snapshots``, then return.

    Days must arrive in order, each as a whole.
    """
    def each_batch(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        last = _read(session, root, "last").where(F.col("batch") == number - 1).drop("batch") if number else session.createDataFrame([], PERIOD)
        seen = batch.where("source IS NOT NULL AND job_id IS NOT NULL AND date_partition IS NOT NULL")
        known_until = last.agg(F.max("last_seen")).first()[0]
        periods = join_periods(last, seen, absent_days).withColumn("newest", F.max("period").over(Window.partitionBy(*OFFER)))
        periods.write.mode("overwrite").parquet(f"{root}/joined/batch={number}")
        periods = session.read.parquet(f"{root}/joined/batch={number}")
        until = periods.agg(F.max("last_seen")).first()[0]
        columns = [*OFFER, "period", "opened", "last_seen"]
        periods.where("period = newest").select(columns).write.mode("overwrite").parquet(f"{root}/last/batch={number}")
        periods.where("period < newest").select(columns).write.mode("overwrite").parquet(f"{root}/over/batch={number}")
        known = _closed_on(absent_days) <= F.lit(until)
        if known_until is not None:
            known &= _closed_on(absent_days) > F.lit(known_until)
        periods.where(known).select(columns).write.mode("overwrite").parquet(f"{root}/closures/batch={number}")

    (spark.readStream.schema(CURATED).parquet(snapshots).select(*OFFER, "date_partition").writeStream.foreachBatch(each_batch)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def read_closures(spark: SparkSession, root: str) -> DataFrame:
    """Every closure reported so far, with the number of the batch that reported it."""
    return _read(spark, root, "closures")


def read_periods(spark: SparkSession, root: str, absent_days: int = ABSENT_DAYS) -> DataFrame:
    """Every offer's periods online; ``closed_on`` is NULL while the offer is open."""
    last = _read(spark, root, "last")
    newest = last.agg(F.max("batch")).first()[0]
    periods = last.where(F.col("batch") == newest).unionByName(_read(spark, root, "over"))
    until = F.lit(last.agg(F.max("last_seen")).first()[0])
    text = lambda day: F.date_format(day, "yyyy-MM-dd")
    return periods.select(*OFFER, "period", text(F.col("opened")).alias("opened"), text(F.col("last_seen")).alias("last_seen"),
                          F.when(_closed_on(absent_days) <= until, text(_closed_on(absent_days))).alias("closed_on"))
