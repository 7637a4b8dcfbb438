"""Landed raw feeds: read with explicit schemas, pick a day's latest landing, land days.

A run day may be landed more than once (a late or corrected collection); the
landing with the greatest ``landed_at`` replaces the earlier ones.  Rows that
agree on (date, offer id, landed_at) are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..schemas import FT_LANDED, FT_RAW, WTTJ_LANDED, WTTJ_RAW


def read_landed(spark: SparkSession, path: str, schema=FT_LANDED, fmt: str = "parquet",
                run_date: str | None = None) -> DataFrame:
    """Read a landed feed with an explicit schema; fields missing in files are NULL.

    ``path`` is a Parquet table or a folder partitioned as ``date=YYYY-MM-DD``;
    with ``run_date`` only that day is read (partition pruning on a folder,
    a pushed-down filter on a single table).  ``fmt`` is ``parquet``, ``json``
    (one offer per line) or ``json-array`` (each file one array of offers).

    Raw JSON folders hold no landing time.  A day's files are replaced as a
    whole, so they are one landing, whose time stays NULL.
    """
    reader = spark.read.schema(schema)
    if fmt == "json-array":
        reader, fmt = reader.option("multiLine", True), "json"
    df = reader.format(fmt).load(path)
    if run_date is not None:
        df = df.where(F.col("date") == F.lit(run_date))
    return df


def read_ft_landed(spark: SparkSession, path: str, run_date: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read the landed FT feed with its explicit schema."""
    return read_landed(spark, path, FT_LANDED, fmt, run_date)


def read_wttj_landed(spark: SparkSession, path: str, run_date: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read the landed WTTJ feed with its explicit schema."""
    return read_landed(spark, path, WTTJ_LANDED, fmt, run_date)


def latest_landing(df: DataFrame, single_day: bool = False) -> DataFrame:
    """Keep, for every run day, only the rows of its latest landing.

    The landing table is one row per run day, so its broadcast is bounded by
    the number of days in the input, whatever the volume of offers.  When
    ``df`` holds one run day only, the latest landing time is a scalar
    subquery instead, which the Parquet reader uses to skip row groups of
    earlier landings.  Rows without a landing time are one landing, older
    than any with a time.
    """
    if single_day:
        return df.where(F.col("landed_at").eqNullSafe(df.select(F.max("landed_at")).scalar()))
    latest = df.groupBy(F.col("date").alias("_day")).agg(F.max("landed_at").alias("_landed"))
    return df.join(F.broadcast(latest), (F.col("date") == F.col("_day")) & F.col("landed_at").eqNullSafe(F.col("_landed")),
                   "left_semi")


def distinct_landed(df: DataFrame) -> DataFrame:
    """Count exact repeated rows once.

    A whole-row ``distinct`` is a hash aggregation with map-side partial
    aggregation: even a row repeated millions of times leaves each task as
    one row.  Rows equal on (date, id, landed_at) are copies, so this keeps
    one row per landed offer.
    """
    return df.distinct()


def day_rows(df: DataFrame, run_date: str | None = None) -> DataFrame:
    """The distinct rows of each day's latest landing (or of one day)."""
    if run_date is not None:
        df = df.where(F.col("date") == F.lit(run_date))
    return distinct_landed(latest_landing(df, single_day=run_date is not None))


def scan_raw_day(spark: SparkSession, path: str, run_date: str, source: str = "france-travail",
                 fmt: str = "parquet") -> DataFrame:
    """One run day of a landed feed, latest landing only, without ``landed_at``."""
    schema = FT_LANDED if source == "france-travail" else WTTJ_LANDED
    df = read_landed(spark, path, schema, fmt, run_date)
    return latest_landing(df, single_day=True).select(*[f.name for f in schema.fields if f.name != "landed_at"])


def write_raw_days(df: DataFrame, root: str, days=None) -> None:
    """Land raw offers as JSON Lines, one folder per run day (``date=...``).

    Only the days present in ``df`` are replaced (dynamic partition
    overwrite).  Days listed in ``days`` with no rows are replaced by an empty
    folder, so rerunning a day that lost its offers leaves it empty.
    """
    out = df.hint("rebalance", F.col("date"))
    if days:
        # The days actually written are gathered during the write (one value
        # per day), so the landing plan is not run a second time.
        seen = Observation("landed_days")
        out = out.observe(seen, F.collect_set("date").alias("days"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("date").json(root))
    if days:
        present = set(seen.get.get("days") or [])
        empty = df.limit(0).drop("date")
        for d in sorted(set(days) - present):
            empty.write.mode("overwrite").json(f"{root.rstrip('/')}/date={d}")


def read_raw_days(spark: SparkSession, root: str, source: str = "france-travail") -> DataFrame:
    """Read a raw JSON landing folder back with the explicit raw schema."""
    schema = FT_RAW if source == "france-travail" else WTTJ_RAW
    return spark.read.schema(schema).option("basePath", root).json(root)
