"""Import of raw archives that hold one JSON array of offers per source and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import first_field
from ..schemas import FT_LANDED, WTTJ_LANDED
from ..vocab import SOURCE_FT, SOURCE_WTTJ
from .feeds import read_landed, read_raw_days, write_raw_days

SCHEMAS = {SOURCE_FT: FT_LANDED, SOURCE_WTTJ: WTTJ_LANDED}


def import_archive_job(spark: SparkSession, archive_root: str, raw_root: str, days=None) -> None:
    """Land the offers of ``archive_root/<source>/date=<day>/*.json`` in ``raw_root/<source>``, all fields kept.

    Only imported days are replaced.  ``days`` limits the import; a day named there whose array is empty is emptied.
    """
    for source, schema in SCHEMAS.items():
        offers = read_landed(spark, f"{archive_root}/{source}", schema, "json-array").drop("landed_at")
        if days:
            offers = offers.where(F.col("date").isin(*days))
        write_raw_days(offers, f"{raw_root}/{source}", days)


def imported_offers(spark: SparkSession, raw_root: str) -> DataFrame:
    """The main fields of all imported offers of both sources, as written."""
    ft = read_raw_days(spark, f"{raw_root}/{SOURCE_FT}", SOURCE_FT).select(
        F.lit(SOURCE_FT).alias("source"), "date", F.col("id").alias("job_id"), F.col("intitule").alias("titre"),
        F.col("entreprise.nom").alias("entreprise"), F.col("lieuTravail.libelle").alias("ville"),
        F.col("description").alias("body"), F.col("dateCreation").alias("published"))
    wttj = read_raw_days(spark, f"{raw_root}/{SOURCE_WTTJ}", SOURCE_WTTJ).select(
        F.lit(SOURCE_WTTJ).alias("source"), "date", F.col("objectID").alias("job_id"), F.col("name").alias("titre"),
        F.col("organization.name").alias("entreprise"), first_field("offices", "city").alias("ville"),
        F.col("profile").alias("body"), F.col("published_at").alias("published"))
    return ft.unionByName(wttj)
