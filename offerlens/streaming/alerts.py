"""Job alerts: tell every saved search once about each matching offer, as daily snapshots arrive.

Each micro-batch writes its new alerts to a folder of its own.  A batch that is run again after a stop replaces that
folder and looks only at earlier batches, so no alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels as L
from ..schemas import CURATED
from ..vocab import REGIONS, SEARCH_ROLES

ALERT = "search_role string, region string, dedup_key string, alert_date string, source string, job_id string"
KEY = ["search_role", "region", "dedup_key"]
SEARCHES = [(role, region) for role in SEARCH_ROLES for region in REGIONS]


def matches(offers: DataFrame, searches=SEARCHES) -> DataFrame:
    """The first matching row of each saved search (role, region) and fingerprint."""
    title = F.lower("titre")
    roles = F.array_compact(F.array(*[F.when(title.contains(r.lower()), F.lit(r)) for r in dict.fromkeys(r for r, _ in searches)]))
    wanted = F.array(*[F.lit(f"{role}|{region}") for role, region in searches])
    row = F.struct(F.col("date_partition").alias("alert_date"), "source", "job_id")
    return (offers.select(F.explode(roles).alias("search_role"), L.matched_regions().alias("_regions"), "dedup_key", row.alias("_row"))
            .select("search_role", F.explode("_regions").alias("region"), "dedup_key", "_row")
            .where(F.array_contains(wanted, F.concat_ws("|", "search_role", "region")))
            .groupBy(*KEY).agg(F.min("_row").alias("_row")).select(*KEY, "_row.*"))


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts written so far, with the number of their batch."""
    return spark.read.schema(f"{ALERT}, batch long").option("basePath", root).parquet(root)


def run_alerts(spark: SparkSession, snapshots: str, root: str, checkpoint: str, searches=SEARCHES) -> None:
    """Write the alerts of all snapshot days that arrived in ``snapshots`` since the last run, then return.

    Days must arrive in order, each as a whole.
    """
    def each_batch(batch: DataFrame, number: int) -> None:
        new = matches(batch, searches)
        if number:
            new = new.join(read_alerts(batch.sparkSession, root).where(F.col("batch") < number), KEY, "left_anti")
        new.write.mode("overwrite").parquet(f"{root}/batch={number}")

    (spark.readStream.schema(CURATED).parquet(snapshots).writeStream.foreachBatch(each_batch)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
