"""Flatten the two landed feeds into the curated offer schema.

Both projections are single ``select``s of built-in expressions: parsing,
tagging and fingerprinting run inside the scan's code-generated stage, with
no Python worker and no shuffle.  Curation normalises with ``defer_text``
and calls ``finish_text`` after deduplication, so descriptions are built and
skills tagged only for the offers that survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..functions import text as X
from ..functions.skills import skill_text, tag_skills
from ..schemas import CURATED_COLUMNS
from ..vocab import DEFAULT_SKILLS, SOURCE_FT, SOURCE_WTTJ

def null_string() -> Column:
    """A NULL string literal."""
    return F.lit(None).cast("string")


TEXT_PARTS = ["_missions", "_profile"]


def normalize_ft(df: DataFrame, skills=DEFAULT_SKILLS, keep_landed_at: bool = True,
                 defer_text: bool = False) -> DataFrame:
    """FT landed rows as curated rows (salary, experience, contract, skills, key).

    With ``defer_text`` the skills are left out and the raw text parts kept
    (see ``finish_text``), so deduplication can run before the costly text work.
    """
    salary = "_salary"
    out = P.with_salary(df, F.col("salaire.libelle"), salary)
    if not defer_text:
        out = out.withColumn("_skill_text", skill_text("description"))
    titre, entreprise, ville = F.col("intitule"), F.col("entreprise.nom"), F.col("lieuTravail.libelle")
    cols = [
        F.col("id").alias("job_id"),
        F.lit(SOURCE_FT).alias("source"),
        titre.alias("titre"),
        entreprise.alias("entreprise"),
        ville.alias("ville"),
        ville.alias("region"),
        P.contract_label(F.col("typeContrat"), F.lit(SOURCE_FT)).alias("type_contrat"),
        null_string().alias("remote"),
        P.experience_years("experienceLibelle").alias("experience_annees"),
        F.col(f"{salary}.salaire_min").alias("salaire_min"),
        F.col(f"{salary}.salaire_max").alias("salaire_max"),
        F.col(f"{salary}.salaire_periode").alias("salaire_periode"),
        F.col("secteurActiviteLibelle").alias("secteur"),
        F.col("trancheEffectifEtab").alias("taille_entreprise"),
        P.first_field("formations", "niveauLibelle").alias("niveau_etudes"),
        F.col("description").alias("description_full"),
        P.iso_calendar_date("dateCreation").alias("date_publication"),
        null_string().alias("url_publique"),
        F.col("date").alias("date_partition"),
        (F.array().cast("array<string>") if defer_text
         else tag_skills("_skill_text", skills, lowered=True)).alias("skills_nlp"),
        X.fingerprint(titre, entreprise, ville).alias("dedup_key"),
    ]
    if keep_landed_at and "landed_at" in df.columns:
        cols.append(F.col("landed_at"))
    if defer_text:
        cols += [F.lit(None).cast("array<string>").alias("_missions"), null_string().alias("_profile")]
    return out.select(*cols)


def normalize_wttj(df: DataFrame, skills=DEFAULT_SKILLS, keep_landed_at: bool = True,
                   defer_text: bool = False) -> DataFrame:
    """WTTJ landed rows as curated rows (annual salaries, remote, description, key).

    With ``defer_text`` the description and skills are left out and the raw
    missions and profile kept (see ``finish_text``).
    """
    desc = "_description"
    out = df
    if not defer_text:
        out = (out.withColumn(desc, X.build_description("key_missions", "profile"))
               .withColumn("_skill_text", skill_text(desc)))
    titre, entreprise = F.col("name"), F.col("organization.name")
    ville = P.first_field("offices", "city")
    cols = [
        F.col("objectID").alias("job_id"),
        F.lit(SOURCE_WTTJ).alias("source"),
        titre.alias("titre"),
        entreprise.alias("entreprise"),
        ville.alias("ville"),
        P.first_field("offices", "state").alias("region"),
        P.contract_label(F.col("contract_type"), F.lit(SOURCE_WTTJ)).alias("type_contrat"),
        P.remote_code("remote").alias("remote"),
        P.truncate_to_int("experience_level_minimum").alias("experience_annees"),
        P.annualize("salary_minimum", "salary_period").alias("salaire_min"),
        P.annualize("salary_maximum", "salary_period").alias("salaire_max"),
        F.lit("annuel").alias("salaire_periode"),
        P.first_field("sectors", "parent_name").alias("secteur"),
        F.col("organization.nb_employees").try_cast("int").cast("string").alias("taille_entreprise"),
        null_string().alias("niveau_etudes"),
        (null_string() if defer_text else F.col(desc)).alias("description_full"),
        P.iso_calendar_date("published_at").alias("date_publication"),
        F.col("url_publique"),
        F.col("date").alias("date_partition"),
        (F.array().cast("array<string>") if defer_text
         else tag_skills("_skill_text", skills, lowered=True)).alias("skills_nlp"),
        X.fingerprint(titre, entreprise, ville).alias("dedup_key"),
    ]
    if keep_landed_at and "landed_at" in df.columns:
        cols.append(F.col("landed_at"))
    if defer_text:
        cols += [F.col("key_missions").alias("_missions"), F.col("profile").alias("_profile")]
    return out.select(*cols)


def finish_text(df: DataFrame, skills=DEFAULT_SKILLS) -> DataFrame:
    """Build WTTJ descriptions and tag skills on rows normalised with ``defer_text``.

    Run after deduplication, the text work covers only surviving offers and
    is spread over the shuffle's partitions instead of the scan's.
    """
    desc = (F.when(F.col("source") == F.lit(SOURCE_WTTJ), X.build_description("_missions", "_profile"))
            .otherwise(F.col("description_full")))
    out = (df.withColumn("description_full", desc)
           .withColumn("_skill_text", skill_text("description_full")))
    return (out.withColumn("skills_nlp", tag_skills("_skill_text", skills, lowered=True))
            .drop("_skill_text", *TEXT_PARTS))


def union_feeds(ft: DataFrame, wttj: DataFrame) -> DataFrame:
    """Bag union of normalised rows by column name; nothing is deduplicated."""
    return ft.unionByName(wttj)


def first_nested_values(ft: DataFrame, wttj: DataFrame) -> DataFrame:
    """Education (FT) and city, state, sector (WTTJ) from first array elements."""
    f = ft.select(F.lit(SOURCE_FT).alias("source"), F.col("id").alias("job_id"), "date", "landed_at",
                  P.first_field("formations", "niveauLibelle").alias("niveau_etudes"),
                  null_string().alias("ville"), null_string().alias("region"), null_string().alias("secteur"))
    w = wttj.select(F.lit(SOURCE_WTTJ).alias("source"), F.col("objectID").alias("job_id"), "date", "landed_at",
                    null_string().alias("niveau_etudes"),
                    P.first_field("offices", "city").alias("ville"),
                    P.first_field("offices", "state").alias("region"),
                    P.first_field("sectors", "parent_name").alias("secteur"))
    return f.unionByName(w)


def fingerprint_parts(ft: DataFrame, wttj: DataFrame) -> DataFrame:
    """(titre, entreprise, ville) of every landed row of both feeds, raw."""
    f = ft.select(F.col("intitule").alias("titre"), F.col("entreprise.nom").alias("entreprise"),
                  F.col("lieuTravail.libelle").alias("ville"))
    w = wttj.select(F.col("name").alias("titre"), F.col("organization.name").alias("entreprise"),
                    P.first_field("offices", "city").alias("ville"))
    return f.unionByName(w)


def fingerprints(ft: DataFrame, wttj: DataFrame) -> DataFrame:
    """The fingerprint of every distinct (title, employer, city) of both feeds."""
    return (fingerprint_parts(ft, wttj).distinct()
            .withColumn("dedup_key", X.fingerprint("titre", "entreprise", "ville")))


def curated_columns(df: DataFrame) -> DataFrame:
    """The 21 curated columns, in order."""
    return df.select(*CURATED_COLUMNS)
