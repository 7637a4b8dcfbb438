"""Incremental curation: keep the curated table current as landed files arrive.

Both landed feeds are read as file streams with explicit schemas.  Only the
run days of the new rows matter, so the two streams are reduced to their
``date`` column and unioned into one stream of touched days.  Each
micro-batch (``foreachBatch``) collects its distinct days (a few per batch,
bounded by the calendar), rereads both feeds for exactly those days in
batch mode, curates them as the daily job does, and replaces only those
days' partitions.  Rereading both feeds means a batch that holds only FT
files never erases the WTTJ rows of the same day, and a late or second
landing of a day simply recurates it.

The checkpoint records which files were processed; a batch interrupted by
a failure is replayed on restart, and replaying it is harmless because a
day's recuration is idempotent.  No state store or watermark is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.curation import curate
from ..schemas import FT_LANDED, WTTJ_LANDED
from ..sources.feeds import read_landed
from ..sources.snapshots import write_snapshots
from ..vocab import DEFAULT_SKILLS


def touched_days(spark: SparkSession, ft_landing: str, wttj_landing: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the run days of newly landed rows of either feed."""
    def stream(path, schema):
        reader = spark.readStream.schema(schema).option("multiLine", fmt == "json-array").format(fmt.removesuffix("-array"))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(path).select("date")
    return stream(ft_landing, FT_LANDED).unionByName(stream(wttj_landing, WTTJ_LANDED))


def recurate_days(spark: SparkSession, days: list[str], ft_landing: str, wttj_landing: str, curated_root: str,
                  fmt: str = "parquet", skills=DEFAULT_SKILLS) -> None:
    """Curate the given days from everything landed so far and replace their partitions."""
    if not days:
        return
    ft = read_landed(spark, ft_landing, FT_LANDED, fmt).where(F.col("date").isin(*days))
    wttj = read_landed(spark, wttj_landing, WTTJ_LANDED, fmt).where(F.col("date").isin(*days))
    write_snapshots(curate(ft, wttj, None, skills), curated_root)


def start_incremental_curation(spark: SparkSession, ft_landing: str, wttj_landing: str, curated_root: str,
                               checkpoint: str, fmt: str = "parquet", available_now: bool = True,
                               max_files_per_trigger: int | None = None,
                               skills=DEFAULT_SKILLS) -> StreamingQuery:
    """Start the incremental curation stream.

    With ``available_now`` the query processes every file landed so far (in
    as many batches as ``max_files_per_trigger`` makes) and stops, which
    suits a scheduled run; otherwise it keeps running as files arrive.
    """
    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        days = sorted(r[0] for r in batch.where(F.col("date").isNotNull()).distinct().collect())
        recurate_days(batch.sparkSession, days, ft_landing, wttj_landing, curated_root, fmt, skills)

    writer = (touched_days(spark, ft_landing, wttj_landing, fmt, max_files_per_trigger)
              .writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_incremental_curation(spark: SparkSession, ft_landing: str, wttj_landing: str, curated_root: str,
                             checkpoint: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
                             skills=DEFAULT_SKILLS) -> None:
    """Process every file landed so far, then return (a restartable scheduled run)."""
    q = start_incremental_curation(spark, ft_landing, wttj_landing, curated_root, checkpoint, fmt, True,
                                   max_files_per_trigger, skills)
    q.awaitTermination()
