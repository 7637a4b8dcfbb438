"""Explicit schemas of every table the engine reads or writes.

No job infers a schema: a landed day with missing fields reads them as NULL,
and an empty day still has every column.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

FT_OFFER_FIELDS = T.StructType([
    T.StructField("id", S),
    T.StructField("intitule", S),
    T.StructField("description", S),
    T.StructField("dateCreation", S),
    T.StructField("typeContrat", S),
    T.StructField("experienceLibelle", S),
    T.StructField("secteurActiviteLibelle", S),
    T.StructField("trancheEffectifEtab", S),
    T.StructField("entreprise", T.StructType([T.StructField("nom", S)])),
    T.StructField("lieuTravail", T.StructType([T.StructField("libelle", S)])),
    T.StructField("salaire", T.StructType([T.StructField("libelle", S)])),
    T.StructField("formations", T.ArrayType(T.StructType([T.StructField("niveauLibelle", S)]))),
])

WTTJ_HIT_FIELDS = T.StructType([
    T.StructField("objectID", S),
    T.StructField("name", S),
    T.StructField("slug", S),
    T.StructField("contract_type", S),
    T.StructField("remote", S),
    T.StructField("salary_minimum", T.DoubleType()),
    T.StructField("salary_maximum", T.DoubleType()),
    T.StructField("salary_currency", S),
    T.StructField("salary_period", S),
    T.StructField("experience_level_minimum", T.DoubleType()),
    T.StructField("published_at", S),
    T.StructField("profile", S),
    T.StructField("key_missions", T.ArrayType(S)),
    T.StructField("organization", T.StructType([
        T.StructField("name", S),
        T.StructField("slug", S),
        T.StructField("nb_employees", T.LongType()),
    ])),
    T.StructField("offices", T.ArrayType(T.StructType([
        T.StructField("city", S),
        T.StructField("state", S),
        T.StructField("country_code", S),
    ]))),
    T.StructField("sectors", T.ArrayType(T.StructType([T.StructField("parent_name", S)]))),
])

LANDING_FIELDS = [T.StructField("date", S), T.StructField("landed_at", T.TimestampType())]

# Landed raw feeds: the offer as the API gave it, the run day and the landing time.
FT_LANDED = T.StructType(FT_OFFER_FIELDS.fields + LANDING_FIELDS)
WTTJ_LANDED = T.StructType(WTTJ_HIT_FIELDS.fields + [T.StructField("url_publique", S)] + LANDING_FIELDS)

# Raw JSON folders written by the collection jobs: one folder per run day.
FT_RAW = T.StructType(FT_OFFER_FIELDS.fields + [T.StructField("date", S)])
WTTJ_RAW = T.StructType(WTTJ_HIT_FIELDS.fields + [T.StructField("url_publique", S), T.StructField("date", S)])

# Page envelopes of the two search APIs.
FT_PAGE_BODY = T.StructType([T.StructField("resultats", T.ArrayType(FT_OFFER_FIELDS))])
WTTJ_PAGE_BODY = T.StructType([
    T.StructField("hits", T.ArrayType(WTTJ_HIT_FIELDS)),
    T.StructField("page", T.LongType()),
    T.StructField("nbPages", T.LongType()),
])

API_PAGES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("run_date", S),
    T.StructField("source", S),
    T.StructField("task_seq", T.IntegerType()),
    T.StructField("query", S),
    T.StructField("region", S),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", S),
    T.StructField("captured_at", T.TimestampType()),
])

# The curated offer table: one row per fingerprint and run day.
CURATED = T.StructType([
    T.StructField("job_id", S),
    T.StructField("source", S),
    T.StructField("titre", S),
    T.StructField("entreprise", S),
    T.StructField("ville", S),
    T.StructField("region", S),
    T.StructField("type_contrat", S),
    T.StructField("remote", S),
    T.StructField("experience_annees", T.IntegerType()),
    T.StructField("salaire_min", T.IntegerType()),
    T.StructField("salaire_max", T.IntegerType()),
    T.StructField("salaire_periode", S),
    T.StructField("secteur", S),
    T.StructField("taille_entreprise", S),
    T.StructField("niveau_etudes", S),
    T.StructField("description_full", S),
    T.StructField("date_publication", T.DateType()),
    T.StructField("url_publique", S),
    T.StructField("date_partition", S),
    T.StructField("skills_nlp", T.ArrayType(S)),
    T.StructField("dedup_key", S),
])
CURATED_COLUMNS = [f.name for f in CURATED.fields]
