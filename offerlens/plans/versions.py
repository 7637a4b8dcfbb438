"""The history of each offer's advertised terms.

What an offer said on each landed day is stored in narrow rows, one folder per day.  A newly landed, late or
repeated day replaces only its own folder, and the versions are read off the stored days with one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.normalize import normalize_ft, normalize_wttj
from ..session import table_path, work_dir
from ..sources.feeds import latest_landing, read_ft_landed, read_wttj_landed

TERMS = ["titre", "type_contrat", "salaire_min", "salaire_max"]
STORED = "source string, job_id string, titre string, type_contrat string, salaire_min int, salaire_max int, date string"


def daily_terms(ft: DataFrame, wttj: DataFrame) -> DataFrame:
    """Source, id, terms and day of every offer in each day's latest landing."""
    columns = ["source", "job_id", *TERMS, F.col("date_partition").alias("date")]
    return (normalize_ft(latest_landing(ft)).select(*columns)
            .unionByName(normalize_wttj(latest_landing(wttj)).select(*columns)).distinct())


def offer_versions(terms: DataFrame) -> DataFrame:
    """One row per longest run of an offer's days with equal terms, numbered in day order.

    Days without the offer do not end a run; NULL equals NULL.
    """
    offer = Window.partitionBy("source", "job_id")
    now = F.struct(*TERMS)
    by_day = offer.orderBy("date", *TERMS)
    return (terms.withColumn("_new", (~now.eqNullSafe(F.lag(now).over(by_day))).cast("int"))
            .withColumn("version", F.sum("_new").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
            .groupBy("source", "job_id", "version")
            .agg(F.min("date").alias("valid_from"), F.max("date").alias("valid_to"), F.first(now).alias("_terms"))
            .select("source", "job_id", "version", "valid_from", "valid_to", "_terms.*",
                    F.lead("version").over(offer.orderBy("version")).isNull().alias("is_latest")))


def store_terms_job(spark: SparkSession, ft_path: str, wttj_path: str, root: str, run_date: str | None = None,
                    fmt: str = "parquet") -> None:
    """Store the terms of one landed day, replacing that day only, or of all days."""
    terms = daily_terms(read_ft_landed(spark, ft_path, run_date, fmt), read_wttj_landed(spark, wttj_path, run_date, fmt))
    if run_date is not None:
        terms.drop("date").write.mode("overwrite").parquet(f"{root.rstrip('/')}/date={run_date}")
    else:
        (terms.hint("rebalance", F.col("date")).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("date").parquet(root))


def write_history_job(spark: SparkSession, terms_root: str, history_path: str) -> None:
    """Write the versions of all stored days as a table."""
    offer_versions(spark.read.schema(STORED).parquet(terms_root)).write.mode("overwrite").parquet(history_path)


def offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each landed offer's title, contract and pay."""
    root = work_dir(spark, "history")
    store_terms_job(spark, table_path(data_dir, "ft_offers"), table_path(data_dir, "wttj_offers"), f"{root}/terms")
    write_history_job(spark, f"{root}/terms", f"{root}/versions")
    return spark.read.parquet(f"{root}/versions")
