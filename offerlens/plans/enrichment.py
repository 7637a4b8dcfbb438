"""Enrichment jobs over the landed feeds: each parser applied to the whole table.

Parsers that depend on one input value (salary labels, experience labels,
codes, dates) run on the distinct values, so each value is parsed once
however many offers carry it; the distinct step is a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..functions import text as X
from ..functions.skills import skill_text
from ..functions.skills import tag_skills as tag_skills_expr
from ..operators import normalize as N
from ..session import table_path
from ..sources.feeds import distinct_landed, read_ft_landed, read_wttj_landed
from ..vocab import DEFAULT_SKILLS, SOURCE_FT, SOURCE_WTTJ


def _ft(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ft_landed(spark, table_path(data_dir, "ft_offers"))


def _wttj(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_wttj_landed(spark, table_path(data_dir, "wttj_offers"))


def normalize_ft(spark, data_dir, skills=DEFAULT_SKILLS):
    """Every distinct landed FT row in the curated schema (with landed_at)."""
    return N.normalize_ft(distinct_landed(_ft(spark, data_dir)), skills)


def normalize_wttj(spark, data_dir, skills=DEFAULT_SKILLS):
    """Every distinct landed WTTJ row in the curated schema (with landed_at)."""
    return N.normalize_wttj(distinct_landed(_wttj(spark, data_dir)), skills)


def first_nested_values(spark, data_dir):
    """Education, city, state and sector from the first nested array elements."""
    return N.first_nested_values(distinct_landed(_ft(spark, data_dir)),
                                 distinct_landed(_wttj(spark, data_dir)))


def fingerprint_offers(spark, data_dir):
    """The fingerprint of every distinct (title, employer, city) of both feeds."""
    return N.fingerprints(_ft(spark, data_dir), _wttj(spark, data_dir))


def build_public_url(spark, data_dir):
    """The public WTTJ offer URL of every distinct pair of slugs."""
    return (_wttj(spark, data_dir).select(F.col("organization.slug").alias("org_slug"), "slug").distinct()
            .withColumn("url_publique", P.public_offer_url("org_slug", "slug")))


def stamp_dates(spark, data_dir):
    """The calendar date written in every distinct publication text."""
    ft = _ft(spark, data_dir).select(F.lit(SOURCE_FT).alias("source"), F.col("dateCreation").alias("text"))
    wttj = _wttj(spark, data_dir).select(F.lit(SOURCE_WTTJ).alias("source"), F.col("published_at").alias("text"))
    return ft.unionByName(wttj).distinct().withColumn("date_publication", P.iso_calendar_date("text"))


def clean_html(spark, data_dir):
    """The cleaned profile text of every distinct WTTJ row."""
    return distinct_landed(_wttj(spark, data_dir)).select(
        "objectID", "date", "landed_at", X.clean_html("profile").alias("profile_text"))


def build_description(spark, data_dir):
    """The description (missions, then cleaned profile) of every distinct WTTJ row."""
    return distinct_landed(_wttj(spark, data_dir)).select(
        "objectID", "date", "landed_at", X.build_description("key_missions", "profile").alias("description_full"))


def tag_skills(spark, data_dir, skills=DEFAULT_SKILLS):
    """The skills named in the description of every distinct FT row."""
    rows = distinct_landed(_ft(spark, data_dir)).withColumn("_text", skill_text("description"))
    return rows.select("id", "date", "landed_at", tag_skills_expr("_text", skills, lowered=True).alias("skills_nlp"))


def parse_salary_text(spark, data_dir):
    """Annual minimum, maximum and period of every distinct FT salary label."""
    labels = _ft(spark, data_dir).select(F.col("salaire.libelle").alias("libelle")).distinct()
    return P.with_salary(labels, "libelle", "_s").select("libelle", "_s.*")


def annualize_salary(spark, data_dir):
    """Annual salaries of every distinct WTTJ (minimum, maximum, period)."""
    rows = _wttj(spark, data_dir).select("salary_minimum", "salary_maximum", "salary_period").distinct()
    return rows.select("salary_minimum", "salary_maximum", "salary_period",
                       P.annualize("salary_minimum", "salary_period").alias("salaire_min"),
                       P.annualize("salary_maximum", "salary_period").alias("salaire_max"))


def parse_experience(spark, data_dir):
    """Required years of every distinct FT experience label."""
    return (_ft(spark, data_dir).select(F.col("experienceLibelle").alias("libelle")).distinct()
            .withColumn("experience_annees", P.experience_years("libelle")))


def normalize_contract(spark, data_dir):
    """The common contract label of every distinct (source, code)."""
    ft = _ft(spark, data_dir).select(F.lit(SOURCE_FT).alias("source"), F.col("typeContrat").alias("code"))
    wttj = _wttj(spark, data_dir).select(F.lit(SOURCE_WTTJ).alias("source"), F.col("contract_type").alias("code"))
    return ft.unionByName(wttj).distinct().withColumn("type_contrat", P.contract_label("code", "source"))


def normalize_remote(spark, data_dir):
    """The stored remote value of every distinct WTTJ remote code."""
    return (_wttj(spark, data_dir).select(F.col("remote").alias("code")).distinct()
            .withColumn("remote", P.remote_code("code")))
