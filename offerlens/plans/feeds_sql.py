"""DuckDB statements stating what is returned by the enrichment and curation jobs, used to test them.

The statements restate each rule independently of the Spark expressions:
DuckDB's regex engine has no lookarounds and its ``\\s`` misses no-break
spaces, so white space is the explicit class below and whole words are
found with non-word neighbours or the text's ends.
"""

from __future__ import annotations

from ..vocab import DEFAULT_SKILLS

# White space: ASCII, Unicode separators, VT, NEL and U+001C-U+001F.
WS = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"
NON_WORD = r"[^\p{L}\p{N}_]"
ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"


def collapse(x: str) -> str:
    return f"trim(regexp_replace({x}, '{WS}+', ' ', 'g'))"


def key_part(x: str) -> str:
    return collapse(f"lower(coalesce({x}, ''))")


def fingerprint(t: str, e: str, c: str) -> str:
    return f"md5({key_part(t)} || '|' || {key_part(e)} || '|' || {key_part(c)})"


def iso_date(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{ISO_RE}') THEN TRY_CAST(left({x}, 10) AS DATE) END"


def html_text(x: str) -> str:
    inner = f"regexp_replace(regexp_replace(coalesce({x}, ''), '<[^>]+>', ' ', 'g'), '&[a-zA-Z]+;', ' ', 'g')"
    return collapse(inner)


def description(missions: str, profile: str) -> str:
    return f"coalesce(array_to_string(list_filter({missions}, lambda m: m IS NOT NULL), ' '), '') || ' ' || {html_text(profile)}"


def skills_of(text: str) -> str:
    """Sorted skills occurring as whole words in the text (one constant pattern per skill)."""
    low = f"lower(coalesce({text}, ''))"
    hits = ", ".join(f"CASE WHEN regexp_matches({low}, '(^|{NON_WORD}){s}($|{NON_WORD})') THEN '{s}' END"
                     for s in DEFAULT_SKILLS)
    return f"list_sort(list_filter([{hits}], lambda x: x IS NOT NULL))"


def _numbers(label: str) -> str:
    return f"regexp_extract_all(replace({label}, ' ', ''), '[0-9]+(?:[.,][0-9]+)?')"


def _factor(label: str) -> str:
    low = f"lower({label})"
    return (f"CASE WHEN contains({low}, 'an') THEN 1 WHEN contains({low}, 'mensuel') OR contains({low}, 'mois') THEN 12 "
            f"WHEN contains({low}, 'horaire') OR contains({low}, 'heure') THEN 1820 ELSE 1 END")


def _period(label: str) -> str:
    low = f"lower({label})"
    return (f"CASE WHEN contains({low}, 'an') THEN 'annuel' WHEN contains({low}, 'mensuel') OR contains({low}, 'mois') "
            f"THEN 'mensuel' WHEN contains({low}, 'horaire') OR contains({low}, 'heure') THEN 'horaire' ELSE 'annuel' END")


def salary_part(label: str, i: int) -> str:
    ok = f"({label} IS NOT NULL AND {label} <> '' AND len({_numbers(label)}) >= 2)"
    amount = f"TRY_CAST(replace({_numbers(label)}[{i}], ',', '.') AS DOUBLE) * {_factor(label)}"
    return f"CASE WHEN {ok} THEN TRY_CAST(trunc({amount}) AS INTEGER) END"


def salary_period(label: str) -> str:
    ok = f"({label} IS NOT NULL AND {label} <> '' AND len({_numbers(label)}) >= 2)"
    return f"CASE WHEN {ok} THEN {_period(label)} END"


def experience(label: str) -> str:
    return (f"CASE WHEN {label} IS NULL OR {label} = '' THEN NULL WHEN contains(lower({label}), 'débutant') THEN 0 "
            f"ELSE TRY_CAST(regexp_extract({label}, '[0-9]+') AS INTEGER) END")


def ft_contract(code: str) -> str:
    k = f"left(lower({code}), 3)"
    return (f"CASE WHEN {code} IS NULL OR {code} = '' THEN NULL WHEN {k} = 'cdi' THEN 'CDI' WHEN {k} = 'cdd' THEN 'CDD' "
            f"WHEN {k} = 'mis' THEN 'Intérim' WHEN {k} = 'fre' THEN 'Freelance' WHEN {k} = 'sta' THEN 'Stage' "
            f"WHEN {k} = 'alt' THEN 'Alternance' ELSE {code} END")


def wttj_contract(code: str) -> str:
    k = f"lower({code})"
    return (f"CASE WHEN {code} IS NULL OR {code} = '' THEN NULL WHEN {k} = 'full_time' THEN 'CDI' "
            f"WHEN {k} = 'part_time' THEN 'CDD' WHEN {k} = 'temporary' THEN 'Intérim' WHEN {k} = 'freelance' "
            f"THEN 'Freelance' WHEN {k} = 'internship' THEN 'Stage' WHEN {k} = 'apprenticeship' THEN 'Alternance' "
            f"ELSE {code} END")


def wttj_remote(code: str) -> str:
    return (f"CASE {code} WHEN 'fulltime' THEN 'fulltime' WHEN 'partial' THEN 'hybrid' WHEN 'punctual' THEN 'punctual' "
            f"WHEN 'no' THEN 'no' END")


def annual(amount: str, period: str) -> str:
    factor = f"CASE {period} WHEN 'daily' THEN 220 WHEN 'monthly' THEN 12 ELSE 1 END"
    return f"TRY_CAST(trunc({amount} * {factor}) AS INTEGER)"


FT_CURATED = f"""SELECT id AS job_id, 'france-travail' AS source, intitule AS titre, entreprise.nom AS entreprise,
  lieuTravail.libelle AS ville, lieuTravail.libelle AS region, {ft_contract('typeContrat')} AS type_contrat,
  CAST(NULL AS VARCHAR) AS remote, {experience('experienceLibelle')} AS experience_annees,
  {salary_part('salaire.libelle', 1)} AS salaire_min, {salary_part('salaire.libelle', 2)} AS salaire_max,
  {salary_period('salaire.libelle')} AS salaire_periode, secteurActiviteLibelle AS secteur,
  trancheEffectifEtab AS taille_entreprise, formations[1].niveauLibelle AS niveau_etudes,
  description AS description_full, {iso_date('dateCreation')} AS date_publication,
  CAST(NULL AS VARCHAR) AS url_publique, date AS date_partition, {skills_of('description')} AS skills_nlp,
  {fingerprint('intitule', 'entreprise.nom', 'lieuTravail.libelle')} AS dedup_key, landed_at"""

WTTJ_CURATED = f"""SELECT objectID AS job_id, 'wttj' AS source, name AS titre, organization.name AS entreprise,
  offices[1].city AS ville, offices[1].state AS region, {wttj_contract('contract_type')} AS type_contrat,
  {wttj_remote('remote')} AS remote, TRY_CAST(trunc(experience_level_minimum) AS INTEGER) AS experience_annees,
  {annual('salary_minimum', 'salary_period')} AS salaire_min, {annual('salary_maximum', 'salary_period')} AS salaire_max,
  'annuel' AS salaire_periode, sectors[1].parent_name AS secteur,
  CAST(TRY_CAST(organization.nb_employees AS INTEGER) AS VARCHAR) AS taille_entreprise,
  CAST(NULL AS VARCHAR) AS niveau_etudes, _desc AS description_full,
  {iso_date('published_at')} AS date_publication, url_publique, date AS date_partition,
  {skills_of('_desc')} AS skills_nlp,
  {fingerprint('name', 'organization.name', 'offices[1].city')} AS dedup_key, landed_at"""

CURATED_COLS = ("job_id, source, titre, entreprise, ville, region, type_contrat, remote, experience_annees, salaire_min, "
                "salaire_max, salaire_periode, secteur, taille_entreprise, niveau_etudes, description_full, "
                "date_publication, url_publique, date_partition, skills_nlp, dedup_key")

NORMALIZE_FT_SQL = f"{FT_CURATED} FROM (SELECT DISTINCT * FROM ft_offers)"
def with_description(source: str) -> str:
    return f"(SELECT *, {description('key_missions', 'profile')} AS _desc FROM {source})"


NORMALIZE_WTTJ_SQL = f"{WTTJ_CURATED} FROM {with_description('(SELECT DISTINCT * FROM wttj_offers)')}"


def _latest(table: str, run_date: str | None) -> str:
    day = f"WHERE date = '{run_date}'" if run_date else ""
    return (f"(SELECT DISTINCT * FROM {table} t {day} QUALIFY landed_at = max(landed_at) OVER (PARTITION BY date))")


def union_sql(run_date: str | None) -> str:
    return (f"{FT_CURATED} FROM {_latest('ft_offers', run_date)} UNION ALL "
            f"{WTTJ_CURATED} FROM {with_description(_latest('wttj_offers', run_date))}")


UNION_FEEDS_SQL = f"{union_sql('2024-01-31')}"


def curate_sql(run_date: str | None) -> str:
    return (f"WITH u AS ({union_sql(run_date)}) SELECT {CURATED_COLS} FROM u "
            f"QUALIFY row_number() OVER (PARTITION BY date_partition, dedup_key "
            f"ORDER BY CASE WHEN source = 'france-travail' THEN 0 ELSE 1 END, job_id) = 1")


CURATE_OFFERS_SQL = curate_sql("2024-01-31")
BACKFILL_CURATION_SQL = curate_sql(None)

DEDUP_BY_PRIORITY_SQL = f"""WITH u AS ({union_sql(None)}),
r AS (SELECT date_partition, dedup_key, job_id, source,
        row_number() OVER (PARTITION BY date_partition, dedup_key
                           ORDER BY CASE WHEN source = 'france-travail' THEN 0 ELSE 1 END, job_id) AS rn,
        count(*) OVER (PARTITION BY date_partition, dedup_key) AS candidates FROM u)
SELECT date_partition, dedup_key, job_id, source, candidates FROM r WHERE rn = 1"""

STAGE_COUNTS_SQL = f"""WITH ft AS (SELECT * FROM ft_offers WHERE date = '2024-01-31'
                  QUALIFY landed_at = max(landed_at) OVER ()),
w AS (SELECT * FROM wttj_offers WHERE date = '2024-01-31' QUALIFY landed_at = max(landed_at) OVER ()),
c AS (SELECT count(*) AS n FROM ({CURATE_OFFERS_SQL}))
SELECT 'raw_ft' AS stage, (SELECT count(*) FROM ft) AS rows
UNION ALL SELECT 'raw_wttj', (SELECT count(*) FROM w)
UNION ALL SELECT 'distinct_ft', (SELECT count(*) FROM (SELECT DISTINCT * FROM ft))
UNION ALL SELECT 'distinct_wttj', (SELECT count(*) FROM (SELECT DISTINCT * FROM w))
UNION ALL SELECT 'unioned', (SELECT count(*) FROM (SELECT DISTINCT * FROM ft)) + (SELECT count(*) FROM (SELECT DISTINCT * FROM w))
UNION ALL SELECT 'curated', (SELECT n FROM c)"""

CROSS_SOURCE_OVERLAP_SQL = f"""WITH f AS (SELECT DISTINCT date, {fingerprint('intitule', 'entreprise.nom', 'lieuTravail.libelle')} AS k
           FROM {_latest('ft_offers', None)}),
w AS (SELECT DISTINCT date, {fingerprint('name', 'organization.name', 'offices[1].city')} AS k
      FROM {_latest('wttj_offers', None)}),
d AS (SELECT date FROM f UNION SELECT date FROM w)
SELECT d.date,
  (SELECT count(*) FROM f WHERE f.date = d.date) AS ft_keys,
  (SELECT count(*) FROM w WHERE w.date = d.date) AS wttj_keys,
  (SELECT count(*) FROM f JOIN w ON f.k = w.k AND f.date = w.date WHERE f.date = d.date) AS shared_keys
FROM d"""

SCAN_RAW_JSON_SQL = """SELECT id, intitule, description, dateCreation, typeContrat, experienceLibelle,
  secteurActiviteLibelle, trancheEffectifEtab, entreprise, lieuTravail, salaire, formations, date
FROM ft_offers WHERE date = '2024-01-31' AND landed_at = (SELECT max(landed_at) FROM ft_offers WHERE date = '2024-01-31')"""

FIRST_NESTED_VALUES_SQL = """SELECT DISTINCT 'france-travail' AS source, id AS job_id, date, landed_at,
  formations[1].niveauLibelle AS niveau_etudes, CAST(NULL AS VARCHAR) AS ville, CAST(NULL AS VARCHAR) AS region,
  CAST(NULL AS VARCHAR) AS secteur FROM ft_offers
UNION ALL
SELECT DISTINCT 'wttj', objectID, date, landed_at, CAST(NULL AS VARCHAR), offices[1].city, offices[1].state,
  sectors[1].parent_name FROM wttj_offers"""

FINGERPRINT_OFFERS_SQL = f"""WITH t AS (
  SELECT intitule AS titre, entreprise.nom AS entreprise, lieuTravail.libelle AS ville FROM ft_offers
  UNION SELECT name, organization.name, offices[1].city FROM wttj_offers)
SELECT titre, entreprise, ville, {fingerprint('titre', 'entreprise', 'ville')} AS dedup_key FROM t"""

BUILD_PUBLIC_URL_SQL = """SELECT DISTINCT organization.slug AS org_slug, slug,
  CASE WHEN organization.slug <> '' AND slug <> ''
       THEN 'https://www.welcometothejungle.com/fr/companies/' || organization.slug || '/jobs/' || slug END AS url_publique
FROM wttj_offers"""

STAMP_DATES_SQL = f"""WITH t AS (SELECT 'france-travail' AS source, dateCreation AS text FROM ft_offers
  UNION SELECT 'wttj', published_at FROM wttj_offers)
SELECT source, text, {iso_date('text')} AS date_publication FROM t"""

CLEAN_HTML_SQL = f"SELECT DISTINCT objectID, date, landed_at, {html_text('profile')} AS profile_text FROM wttj_offers"

BUILD_DESCRIPTION_SQL = f"""SELECT objectID, date, landed_at, {description('key_missions', 'profile')} AS description_full
FROM (SELECT DISTINCT * FROM wttj_offers)"""

TAG_SKILLS_SQL = f"""SELECT id, date, landed_at, {skills_of('description')} AS skills_nlp FROM (SELECT DISTINCT * FROM ft_offers)"""

PARSE_SALARY_TEXT_SQL = f"""SELECT libelle, {salary_part('libelle', 1)} AS salaire_min, {salary_part('libelle', 2)} AS salaire_max,
  {salary_period('libelle')} AS salaire_periode FROM (SELECT DISTINCT salaire.libelle AS libelle FROM ft_offers)"""

ANNUALIZE_SALARY_SQL = f"""SELECT salary_minimum, salary_maximum, salary_period,
  {annual('salary_minimum', 'salary_period')} AS salaire_min, {annual('salary_maximum', 'salary_period')} AS salaire_max
FROM (SELECT DISTINCT salary_minimum, salary_maximum, salary_period FROM wttj_offers)"""

PARSE_EXPERIENCE_SQL = f"""SELECT libelle, {experience('libelle')} AS experience_annees
FROM (SELECT DISTINCT experienceLibelle AS libelle FROM ft_offers)"""

NORMALIZE_CONTRACT_SQL = f"""SELECT DISTINCT 'france-travail' AS source, typeContrat AS code, {ft_contract('typeContrat')} AS type_contrat
FROM ft_offers
UNION ALL
SELECT DISTINCT 'wttj', contract_type, {wttj_contract('contract_type')} FROM wttj_offers"""

NORMALIZE_REMOTE_SQL = f"SELECT DISTINCT remote AS code, {wttj_remote('remote')} AS remote FROM wttj_offers"

RAW_FEED_VALIDATION_SQL = f"""WITH f AS (SELECT DISTINCT 'france-travail' AS source, id AS job_id, dateCreation AS text,
         intitule AS t, entreprise.nom AS e, lieuTravail.libelle AS c
       FROM {_latest('ft_offers', '2024-01-31')}),
w AS (SELECT DISTINCT 'wttj' AS source, objectID AS job_id, published_at AS text, name AS t,
        organization.name AS e, offices[1].city AS c FROM {_latest('wttj_offers', '2024-01-31')}),
u AS (SELECT * FROM f UNION ALL SELECT * FROM w)
SELECT DISTINCT source, job_id, 'bad_date' AS reason FROM u
WHERE text IS NOT NULL AND text <> '' AND {iso_date('text')} IS NULL
UNION
SELECT DISTINCT source, job_id, 'no_key_parts' FROM u
WHERE coalesce(regexp_replace(t, '{WS}', '', 'g'), '') = '' AND coalesce(regexp_replace(e, '{WS}', '', 'g'), '') = ''
  AND coalesce(regexp_replace(c, '{WS}', '', 'g'), '') = ''"""
