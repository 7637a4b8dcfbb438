"""Which fields the boards' raw offers carry from when to when, and with which types."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..vocab import SOURCE_FT, SOURCE_WTTJ

TYPES = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array"}
ITEMS = {SOURCE_FT: "resultats", SOURCE_WTTJ: "hits"}


def field_types(value: object, path: str = "") -> Iterator[tuple[str, str]]:
    """Path and type of every value below a JSON value; entries of an array share the path that ends in ``[]``."""
    below = value.items() if isinstance(value, dict) else (("[]", v) for v in value) if isinstance(value, list) else ()
    for key, inner in below:
        field = path + key if isinstance(value, list) or not path else f"{path}.{key}"
        if inner is not None:
            yield field, TYPES[type(inner)]
            yield from field_types(inner, field)


def _fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different fields of a batch's pages by source and day; a day with any offer also has a row without a field."""
    for batch in batches:
        found = set()
        for source, day, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            try:
                page = json.loads(body)
            except (ValueError, RecursionError):
                continue
            offers = page.get(ITEMS[source]) if isinstance(page, dict) else None
            for offer in offers if isinstance(offers, list) else ():
                if isinstance(offer, dict):
                    found.add((source, day, None, None))
                    found.update((source, day, *field) for field in field_types(offer))
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], pa.string()) for k in range(4)],
                                         ["source", "run_date", "field", "type"])


def raw_schema_drift(pages: DataFrame) -> DataFrame:
    """Per source, field, type and unbroken run of days with offers: ``valid_from`` and ``valid_to``.

    Fields are read from the captured texts themselves, so those that no schema knows count too.  Pages that failed or
    can't be parsed are left out, as are days without any offer.
    """
    sound = pages.where((F.col("status") < 400) & F.col("source").isin(*ITEMS) & F.col("body").isNotNull())
    found = (sound.select("source", "run_date", "body")
             .mapInArrow(_fields, "source string, run_date string, field string, type string").distinct())
    day = F.dense_rank().over(Window.partitionBy("source").orderBy("run_date"))
    days = found.where("field IS NULL").select("source", "run_date", day.alias("day"))
    place = F.row_number().over(Window.partitionBy("source", "field", "type").orderBy("run_date"))
    runs = found.where("field IS NOT NULL").join(days, ["source", "run_date"]).withColumn("run", F.col("day") - place)
    return (runs.groupBy("source", "field", "type", "run")
            .agg(F.min("run_date").alias("valid_from"), F.max("run_date").alias("valid_to")).drop("run"))
