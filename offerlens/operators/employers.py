"""One id for all spellings of an employer's name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .history import identity_clusters
from .matching import plain_words

# Legal forms that may follow a name: SA, SAS, SASU, SARL and EURL, also written with dots.
LEGAL_FORMS = r"( (s ?a|s ?a ?s|s ?a ?s ?u|s ?a ?r ?l|e ?u ?r ?l))+$"
SHORTEST_MISSPELT = 8


def _joined(words: Column) -> Column:
    return F.nullif(F.replace(words, F.lit(" "), F.lit("")), F.lit(""))


def misspellings(key: Column) -> Column:
    """``key`` with each letter left out in turn, and with each two neighbours swapped; digits stay where they are."""
    def changed(at: Column) -> Column:
        before, first, second = F.substring(key, F.lit(1), at - 1), F.substring(key, at, F.lit(1)), F.substring(key, at + 1, F.lit(1))
        after = F.substring(key, at + 2, F.length(key))
        shorter = F.when(first.rlike(r"\D"), F.concat(before, second, after))
        return F.array(shorter, F.when(F.concat(first, second).rlike(r"^\D\D$"), F.concat(before, second, first, after)))

    return F.array_distinct(F.array_compact(F.flatten(F.transform(F.sequence(F.lit(1), F.length(key)), changed))))


def employer_entities(df: DataFrame) -> DataFrame:
    """Per different name of ``entreprise``: ``employer_id``, the smallest name taken for the same employer.

    Names are the same employer's if they differ only in case, accents, spacing, punctuation or a legal form at the end.
    In names of eight letters or more, one letter left out or added and two neighbours swapped are taken for misspellings,
    if the other spelling occurs too.  Digits must agree.  A name without letters and digits stands alone.

    Every name is looked up under its own misspellings, so names are joined by equality and never compared in pairs.
    """
    words = plain_words(F.col("entreprise"))
    names = (df.where(F.col("entreprise").isNotNull()).select("entreprise").distinct()
             .select("entreprise", _joined(words).alias("whole"), _joined(F.regexp_replace(words, LEGAL_FORMS, "")).alias("bare")))
    keys = names.select("entreprise", F.explode(F.array_compact(F.array_distinct(F.array("whole", "bare")))).alias("key"))
    long = names.select("entreprise", F.coalesce("bare", "whole").alias("key")).where(F.length("key") >= SHORTEST_MISSPELT)
    near = (long.select("entreprise", F.explode(misspellings(F.col("key"))).alias("key"))
            .join(long.select("key").distinct(), "key", "left_semi").select("entreprise", "key"))
    links = keys.unionByName(near).select(F.lit("").alias("source"), F.col("entreprise").alias("job_id"), F.col("key").alias("dedup_key"))
    clusters = identity_clusters(links, df.sparkSession).select(F.col("job_id").alias("entreprise"), "cluster_id")
    ids = clusters.groupBy("cluster_id").agg(F.min("entreprise").alias("employer_id"))
    return (names.select("entreprise").join(clusters.join(ids, "cluster_id").drop("cluster_id"), "entreprise", "left")
            .select("entreprise", F.coalesce("employer_id", "entreprise").alias("employer_id")))


def entity_quality(found: DataFrame, known: DataFrame) -> DataFrame:
    """How well ``found`` (entreprise, employer_id) agrees with ``known`` (entreprise, employer), in one row.

    ``recall`` is the share of pairs of one employer's names that share an id, ``precision`` the share of pairs sharing an id
    that are one employer's; NULL without such pairs.  Pairs are counted from group sizes.
    """
    both = found.join(known, "entreprise").groupBy("employer_id", "employer").agg(F.count(F.lit(1)).alias("n"))

    def pairs(df: DataFrame) -> Column:
        return df.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("pairs")).scalar()

    right, taken, true = (pairs(df) for df in (both, both.groupBy("employer_id").agg(F.sum("n").alias("n")),
                                               both.groupBy("employer").agg(F.sum("n").alias("n"))))
    return found.sparkSession.range(1).select(F.try_divide(right, true).alias("recall"), F.try_divide(right, taken).alias("precision"))
