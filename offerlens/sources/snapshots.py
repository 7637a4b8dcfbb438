"""The curated offer table: daily snapshots partitioned by ``date_partition``.

Writes replace only the days written, so history is kept.  Reads pass the
schema, so ``date_partition`` stays a ``yyyy-MM-dd`` string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import CURATED, CURATED_COLUMNS


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read a curated table (a Parquet table or a partitioned folder) with its schema."""
    return spark.read.schema(CURATED).parquet(path).select(*CURATED_COLUMNS)


def latest_snapshot(df: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Rows of one snapshot day, by default the greatest ``date_partition``.

    The default is a scalar subquery, evaluated once; on a partitioned folder
    Spark applies it as a partition filter at run time.
    """
    if snapshot is not None:
        return df.where(F.col("date_partition") == F.lit(snapshot))
    newest = df.select(F.max("date_partition")).scalar()
    return df.where(F.col("date_partition") == newest)


def write_snapshots(df: DataFrame, root: str) -> None:
    """Write curated rows partitioned by day, replacing only the days present.

    Rows are gathered by day first, large days over several tasks, so a small day is one file.
    """
    (df.select(*CURATED_COLUMNS).hint("rebalance", F.col("date_partition")).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("date_partition").parquet(root))


def write_snapshot_day(df: DataFrame, root: str, day: str) -> None:
    """Replace one day's partition with ``df``'s rows, even when there are none."""
    (df.where(F.col("date_partition") == F.lit(day)).select(*[c for c in CURATED_COLUMNS if c != "date_partition"])
       .write.mode("overwrite").parquet(f"{root.rstrip('/')}/date_partition={day}"))


def register_snapshot_table(spark: SparkSession, name: str, root: str) -> None:
    """Expose a curated folder as a catalog table partitioned by ``date_partition``.

    Partitions added since the last call are discovered by
    ``recoverPartitions``, so new days become visible without re-creating it.
    """
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CURATED.fields)
        spark.sql(f"CREATE TABLE `{name}` ({cols}) USING parquet PARTITIONED BY (date_partition) "
                  f"LOCATION '{root}'")
    spark.catalog.recoverPartitions(name)


def has_snapshot(spark: SparkSession, name: str, day: str) -> bool:
    """Whether the catalog has the curated table with a partition for the day."""
    return spark.catalog.tableExists(name) and not spark.sql(f"SHOW PARTITIONS `{name}`").where(F.col("partition") == F.lit(f"date_partition={day}")).isEmpty()


def scan_snapshot_table(spark: SparkSession, name: str, snapshot: str | None = None) -> DataFrame:
    """One snapshot of a registered curated table, read through its partitions only."""
    t = spark.table(name)
    if snapshot is None:
        snapshot = spark.sql(f"SHOW PARTITIONS `{name}`").select(
            F.max(F.regexp_extract("partition", r"date_partition=(.*)", 1))).first()[0]
        if snapshot is None:
            return t.limit(0)
    return t.where(F.col("date_partition") == F.lit(snapshot)).select(*CURATED_COLUMNS)
