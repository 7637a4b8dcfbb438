"""Offers that both boards carry although their fingerprints differ."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..vocab import SOURCE_FT, SOURCE_WTTJ

KEYS = ["date_partition", "_titre", "_entreprise", "_ville"]


@lru_cache(maxsize=1)
def accented_letters() -> tuple[str, str]:
    """Every composed lower-case letter with accents, and the same letters without them."""
    found = []
    for letter in map(chr, range(0xC0, 0x2000)):
        parts = unicodedata.normalize("NFD", letter)
        if len(parts) > 1 and letter == letter.lower() and all(unicodedata.combining(p) for p in parts[1:]):
            found.append((letter, parts[0]))
    return "".join(a for a, _ in found), "".join(b for _, b in found)


def plain_words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased and without accents, joined by spaces; NULL if there are none."""
    bare = F.regexp_replace(F.translate(F.lower(text), *accented_letters()), r"\p{M}+", "")
    return F.nullif(F.trim(F.regexp_replace(bare, r"[^\p{L}\p{Nd}]+", " ")), F.lit(""))


def title_words(title: Column) -> Column:
    """The words of a title without the gender marks h and f."""
    words = F.filter(F.split(plain_words(title), " "), lambda w: ~w.isin("h", "f"))
    return F.nullif(F.array_join(words, " "), F.lit(""))


def city_words(city: Column) -> Column:
    """The words of a city without a department code in front, as in ``75 - Paris``."""
    return plain_words(F.regexp_replace(city, r"^[\s\p{Z}]*(?:[0-9]{2,3}|2[ABab])[\s\p{Z}]+-[\s\p{Z}]+", ""))


def cross_board_duplicates(df: DataFrame) -> DataFrame:
    """Per day and private-board offer: the smallest matching public-board id and how many match.

    Offers match if title, employer and city have the same words.  Each combination of words is counted before the
    join, so a very common one joins as one row; ids are joined only for offers listed with several combinations.
    """
    rows = df.select("date_partition", "source", "job_id", title_words(F.col("titre")).alias("_titre"),
                     plain_words(F.col("entreprise")).alias("_entreprise"), city_words(F.col("ville")).alias("_ville"))
    rows = rows.dropna(subset=[*KEYS, "job_id"]).distinct()
    public = rows.where(F.col("source") == SOURCE_FT).drop("source")
    private = rows.where(F.col("source") == SOURCE_WTTJ).select(*KEYS, F.col("job_id").alias("wttj_job_id"))
    counted = public.groupBy(*KEYS).agg(F.min("job_id").alias("_least"), F.count(F.lit(1)).alias("_n"))
    offer = ["date_partition", "wttj_job_id"]
    found = private.join(counted, KEYS).groupBy(*offer).agg(
        F.min("_least").alias("ft_job_id"), F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_combinations"))
    several = (found.where("_combinations > 1").select(*offer).join(private, offer).join(public, KEYS)
               .groupBy(*offer).agg(F.count_distinct("job_id").alias("_distinct")))
    return found.join(several, offer, "left").select(*offer, "ft_job_id", F.coalesce("_distinct", "_n").alias("ft_matches"))
