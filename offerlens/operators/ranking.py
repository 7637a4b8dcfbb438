"""Free-text search over offers, best match first, through a stored index.

The index has one row per word and offer, sorted by word, so a search reads the words it names and no offer's text.
Scores are BM25: rare words count more than frequent ones, and words of short offers more than those of long ones.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEYS = ["source", "job_id", "dedup_key"]
TEXT = ["titre", "entreprise", "ville", "description_full"]
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _unaccented() -> dict[str, str]:
    """Each letter that is written as a base letter with marks, and that base letter."""
    parts = ((chr(code), unicodedata.normalize("NFD", chr(code))) for code in range(0xC0, sys.maxunicode) if not 0xD800 <= code < 0xE000)
    return {letter: base[0] for letter, base in parts if len(base) > 1 and all(map(unicodedata.combining, base[1:]))}


def search_words(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case and without accents."""
    table = _unaccented()
    plain = F.regexp_replace(F.translate(F.lower(text), "".join(table), "".join(table.values())), r"\p{M}+", "")
    return F.filter(F.split(plain, r"[^\p{L}\p{Nd}]+"), lambda word: word != "")


def _counted(words: Column) -> Column:
    """Each distinct word with its number of uses, from the words in order."""
    ordered = F.sort_array(words)

    def uses(ordered: Column) -> Column:
        first = F.filter(F.transform(ordered, lambda word, i: F.when((i == 0) | (word != F.get(ordered, i - 1)), i)), lambda i: i.isNotNull())
        ends = F.concat(F.slice(first, 2, F.greatest(F.size(first), F.lit(1))), F.array(F.size(ordered)))
        return F.transform(F.arrays_zip(first.alias("first"), ends.alias("end")), lambda run: F.struct(
            F.get(ordered, run["first"]).alias("word"), (run["end"] - run["first"]).alias("uses")))

    return F.get(F.transform(F.array(ordered), uses), F.lit(0))  # as a lambda's argument, the order is computed once


def write_search_index(offers: DataFrame, root: str) -> None:
    """Index the offers' texts below ``root``: one table of offers with their lengths, one of words.

    Words are spread over tasks together with offers, so that a word that most offers have is not in one task.
    """
    text = F.concat_ws(" ", *[F.coalesce(c, F.lit("")) for c in TEXT])
    words = offers.select(*KEYS, search_words(text).alias("words"))
    words.select(F.monotonically_increasing_id().alias("offer"), *KEYS, F.size("words").alias("length"), _counted(F.col("words")).alias("words")) \
        .write.mode("overwrite").parquet(f"{root}/offers")
    stored = offers.sparkSession.read.parquet(f"{root}/offers")
    (stored.select("offer", "length", F.inline("words")).repartitionByRange("word", "offer").sortWithinPartitions("word")
     .write.mode("overwrite").parquet(f"{root}/words"))


def search_index(spark: SparkSession, root: str, searches: list[str], best: int = 25) -> DataFrame:
    """The ``best`` offers of each search: search, ``position`` from 1, the offer's keys and its score.

    An offer needs one of the search's words.  Case, accents and the order of words don't matter; a search without words
    finds nothing.
    """
    offers = spark.read.parquet(f"{root}/offers").select("offer", "length", *KEYS)
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(search_words(F.col("search")))).alias("word"))
    terms = sorted({row["word"] for row in asked.collect()})
    found = spark.read.parquet(f"{root}/words").where(F.col("word").isin(terms))
    rarity = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    size = offers.agg(F.count(F.lit(1)).alias("offers"), F.avg("length").alias("length")).first()
    weight = F.log(1 + (size["offers"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    long = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / (size["length"] or 1.0)
    score = weight * (SATURATION + 1) * F.col("uses") / (F.col("uses") + SATURATION * long)
    scored = (found.join(F.broadcast(asked.join(rarity, "word")), "word").groupBy("search", "offer")
              .agg(F.round(F.sum(score), 6).alias("score")))
    by_score = Window.partitionBy("search").orderBy(F.desc("score"))
    near = scored.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= best).drop("rank")
    place = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), *KEYS))
    return (near.join(offers.drop("length"), "offer").withColumn("position", place).where(F.col("position") <= best)
            .select("search", "position", *KEYS, "score"))
