"""DuckDB statements stating what is returned by the dashboard jobs, used to test them.

Each constant states what one job returns over the tables registered as
views under their own names.  DuckDB differs from Spark on rounding,
integer casts and regex classes, so the statements use ``round_even``,
``trunc`` and explicit character classes.
"""

from __future__ import annotations

from ..vocab import CONSULTANCY_NAMES, REGIONS, ROLE_RULES


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


LATEST = """latest AS (
  SELECT * FROM offer_snapshots
  WHERE date_partition = (SELECT max(date_partition) FROM offer_snapshots)
)"""

PLAUSIBLE = "(salaire_min > 15000 AND salaire_min < 200000)"

BAND = """CASE WHEN experience_annees IS NULL THEN 'Non renseigné'
  WHEN experience_annees <= 2 THEN 'Junior (0-2 ans)'
  WHEN experience_annees <= 5 THEN 'Confirmé (3-5 ans)'
  ELSE 'Senior (5+ ans)' END"""

CONTRACT_GROUP = """CASE WHEN type_contrat IN ('CDI', 'CDD', 'Intérim', 'Freelance', 'Stage', 'Alternance')
  THEN type_contrat ELSE 'Autre' END"""

REMOTE_MIX_LABEL = """CASE remote WHEN 'fulltime' THEN 'Full remote' WHEN 'hybrid' THEN 'Hybride'
  WHEN 'punctual' THEN 'Occasionnel' WHEN 'no' THEN 'Présentiel' ELSE 'Non renseigné' END"""

ROLE = "CASE " + " ".join(
    "WHEN " + " OR ".join(f"contains(lower(titre), {_sql_str(n)})" for n in needles) + f" THEN {_sql_str(name)}"
    for name, needles in ROLE_RULES) + " ELSE 'Autre' END"

_ESN = " OR ".join(f"contains(lower(coalesce(entreprise, '')), {_sql_str(n)})" for n in CONSULTANCY_NAMES)
EMPLOYER_TYPE = f"""CASE WHEN {_ESN} THEN 'ESN'
  WHEN taille_entreprise IS NULL THEN 'Startup'
  WHEN NOT regexp_matches(taille_entreprise, '^\\s*[+-]?[0-9]+\\s*$') THEN 'Autre'
  WHEN CAST(trim(taille_entreprise) AS DOUBLE) > 5000 THEN 'Grand groupe'
  WHEN CAST(trim(taille_entreprise) AS DOUBLE) < 200 THEN 'Startup'
  ELSE 'Autre' END"""

REGION_KEYWORDS = "region_kw(region_name, kw) AS (VALUES " + ", ".join(
    f"({_sql_str(r)}, {_sql_str(k)})" for r, kws in REGIONS.items() for k in kws) + ")"



def pct(part: str, total: str) -> str:
    return f"CAST(round_even(CAST({part} AS DOUBLE) / nullif({total}, 0) * 100, 0) AS INTEGER)"


KPI_SUMMARY_SQL = f"""WITH {LATEST}
SELECT count(*) AS offers,
  {pct("count(salaire_min)", "count(*)")} AS salary_disclosed_pct,
  CAST(trunc(quantile_cont(salaire_min, 0.5) FILTER (WHERE {PLAUSIBLE})) AS INTEGER) AS median_salary,
  {pct("count(*) FILTER (WHERE remote = 'fulltime')", "count(*)")} AS full_remote_pct,
  count(*) FILTER (WHERE date_publication >= DATE '2024-01-31' - INTERVAL 2 DAY) AS new_offers
FROM latest"""

KPI_OFFER_COUNT_SQL = f"SELECT offers FROM ({KPI_SUMMARY_SQL})"
KPI_SALARY_DISCLOSED_SQL = f"SELECT salary_disclosed_pct FROM ({KPI_SUMMARY_SQL})"
KPI_MEDIAN_SALARY_SQL = f"SELECT median_salary FROM ({KPI_SUMMARY_SQL})"
KPI_FULL_REMOTE_SQL = f"SELECT full_remote_pct FROM ({KPI_SUMMARY_SQL})"
KPI_NEW_OFFERS_SQL = f"SELECT new_offers FROM ({KPI_SUMMARY_SQL})"

SOURCE_MIX_SQL = f"WITH {LATEST} SELECT source AS label, count(*) AS offers FROM latest GROUP BY 1"
CONTRACT_MIX_SQL = f"WITH {LATEST} SELECT {CONTRACT_GROUP} AS label, count(*) AS offers FROM latest GROUP BY 1"
REMOTE_MIX_SQL = f"WITH {LATEST} SELECT {REMOTE_MIX_LABEL} AS label, count(*) AS offers FROM latest GROUP BY 1"
EXPERIENCE_MIX_SQL = f"WITH {LATEST} SELECT {BAND} AS label, count(*) AS offers FROM latest GROUP BY 1"
EMPLOYER_TYPE_MIX_SQL = f"WITH {LATEST} SELECT {EMPLOYER_TYPE} AS employer_type, count(*) AS offers FROM latest GROUP BY 1"

REGION_MIX_SQL = f"""WITH {LATEST}, {REGION_KEYWORDS},
p AS (SELECT row_number() OVER () AS rid, * FROM latest),
hits AS (SELECT DISTINCT p.rid, r.region_name FROM p JOIN region_kw r
         ON contains(lower(coalesce(p.ville, '') || ' ' || coalesce(p.region, '')), r.kw))
SELECT region_name AS region, count(*) AS offers FROM hits GROUP BY 1"""

TOP_EMPLOYERS_SQL = f"""WITH {LATEST},
c AS (SELECT entreprise, count(*) AS offers FROM latest WHERE entreprise IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY offers DESC, entreprise) AS INTEGER) AS rank, entreprise, offers
FROM c ORDER BY offers DESC, entreprise LIMIT 10"""

TOP_SKILLS_SQL = f"""WITH {LATEST},
e AS (SELECT unnest(skills_nlp) AS skill FROM latest),
c AS (SELECT skill, count(*) AS offers FROM e WHERE skill IS NOT NULL AND skill <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY offers DESC, skill) AS INTEGER) AS rank, skill, offers
FROM c ORDER BY offers DESC, skill LIMIT 15"""

SALARY_COVERAGE_SQL = f"""WITH {LATEST}
SELECT count(*) FILTER (WHERE {PLAUSIBLE}) AS plausible_offers,
  {pct(f"count(*) FILTER (WHERE {PLAUSIBLE})", "count(*)")} AS plausible_pct
FROM latest"""

SALARY_BY_ROLE_SQL = f"""WITH {LATEST}
SELECT {ROLE} AS role, quantile_cont(salaire_min, 0.5) AS median_salary, count(*) AS offers
FROM latest WHERE {PLAUSIBLE} GROUP BY 1"""

SALARY_BY_EMPLOYER_TYPE_SQL = f"""WITH {LATEST}
SELECT {EMPLOYER_TYPE} AS employer_type, quantile_cont(salaire_min, 0.5) AS median_salary,
  min(salaire_min) AS min_salary, max(salaire_min) AS max_salary, count(*) AS offers
FROM latest WHERE {PLAUSIBLE} GROUP BY 1"""

SALARY_BY_REGION_SQL = f"""WITH {LATEST}, {REGION_KEYWORDS},
p AS (SELECT row_number() OVER () AS rid, * FROM latest WHERE {PLAUSIBLE}),
hits AS (SELECT DISTINCT p.rid, p.salaire_min, r.region_name FROM p JOIN region_kw r
         ON contains(lower(coalesce(p.ville, '') || ' ' || coalesce(p.region, '')), r.kw))
SELECT region_name AS region, quantile_cont(salaire_min, 0.5) AS median_salary, count(*) AS offers
FROM hits GROUP BY 1"""

SALARY_EXPERIENCE_POINTS_SQL = f"""WITH {LATEST}
SELECT job_id, source, {BAND} AS band, salaire_min FROM latest
WHERE {PLAUSIBLE} AND experience_annees IS NOT NULL"""

SALARY_BY_EXPERIENCE_BAND_SQL = f"""WITH {LATEST}
SELECT {BAND} AS band, source, quantile_cont(salaire_min, 0.5) AS median_salary, count(*) AS offers
FROM latest WHERE {PLAUSIBLE} AND experience_annees IS NOT NULL GROUP BY 1, 2"""

SKILLS_BY_ROLE_SQL = f"""WITH {LATEST},
r AS (SELECT row_number() OVER () AS rid, {ROLE} AS role, skills_nlp FROM latest),
m AS (SELECT DISTINCT rid, role, unnest(skills_nlp) AS skill FROM r),
c AS (SELECT role, skill, count(*) AS offers FROM m WHERE skill IS NOT NULL AND skill <> '' GROUP BY 1, 2)
SELECT role, skill, offers,
  CAST(row_number() OVER (PARTITION BY role ORDER BY offers DESC, skill) AS INTEGER) AS rank FROM c"""

SKILL_SHARE_BY_CONTRACT_SQL = f"""WITH {LATEST},
g AS (SELECT row_number() OVER () AS rid, {CONTRACT_GROUP} AS contract_group, skills_nlp FROM latest),
t AS (SELECT contract_group, count(*) AS n FROM g GROUP BY 1),
m AS (SELECT DISTINCT rid, contract_group, unnest(skills_nlp) AS skill FROM g),
c AS (SELECT contract_group, skill, count(*) AS offers FROM m WHERE skill IS NOT NULL AND skill <> '' GROUP BY 1, 2)
SELECT c.contract_group, skill, offers, CAST(offers AS DOUBLE) / t.n AS share
FROM c JOIN t USING (contract_group)"""

EXPERIENCE_BAND_SQL = f"SELECT DISTINCT experience_annees, {BAND} AS band FROM offer_snapshots"
CONTRACT_GROUP_SQL = f"SELECT DISTINCT type_contrat, {CONTRACT_GROUP} AS contract_group FROM offer_snapshots"
REMOTE_LABEL_SQL = f"""SELECT DISTINCT remote, {REMOTE_MIX_LABEL} AS label_mix,
  CASE WHEN {REMOTE_MIX_LABEL} = 'Non renseigné' THEN 'N/R' ELSE {REMOTE_MIX_LABEL} END AS label_listing
FROM offer_snapshots"""
CLASSIFY_EMPLOYER_SQL = f"""SELECT DISTINCT entreprise, taille_entreprise, {EMPLOYER_TYPE} AS employer_type
FROM offer_snapshots"""
CLASSIFY_ROLE_SQL = f"SELECT DISTINCT titre, {ROLE} AS role FROM offer_snapshots"

FLAG_NEW_SQL = f"""WITH {LATEST}
SELECT job_id, source, dedup_key,
  coalesce(date_publication >= DATE '2024-01-31' - INTERVAL 2 DAY, false) AS is_new,
  CASE WHEN coalesce(date_publication >= DATE '2024-01-31' - INTERVAL 2 DAY, false) THEN 'NEW' ELSE '' END AS badge
FROM latest"""

FORMAT_SALARY_SQL = f"""WITH {LATEST}
SELECT job_id, source, dedup_key,
  CASE WHEN salaire_min IS NULL OR salaire_min = 0 THEN 'N/R'
       WHEN salaire_max IS NULL OR salaire_max = 0 THEN format('{{:,}}', salaire_min) || ' €'
       ELSE format('{{:,}}', salaire_min) || '-' || format('{{:,}}', salaire_max) || ' €' END AS salary_text
FROM latest"""

FORMAT_SKILLS_DATE_SQL = f"""WITH {LATEST}
SELECT job_id, source, dedup_key,
  CASE WHEN len(skills_nlp) = 0 THEN 'N/R' ELSE array_to_string(skills_nlp[1:4], ', ') END AS skills_text,
  strftime(date_publication, '%d/%m/%Y') AS date_text
FROM latest"""

_HTML = "replace(replace(replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;'), '''', '&#39;')"
_ENC = "replace(replace(replace(url_encode(coalesce({x}, '')), '%20', '+'), '%2A', '*'), '~', '%7E')"
_LINK = ("CASE WHEN source = 'wttj' AND url_publique IS NOT NULL THEN url_publique ELSE "
         "'https://www.google.com/search?q=' || " + _ENC.format(x="titre") + " || '+' || "
         + _ENC.format(x="entreprise") + " || '+site:' || "
         "CASE WHEN source = 'wttj' THEN 'welcometothejungle.com' ELSE 'francetravail.fr' END END")
OFFER_LINK_SQL = f"""WITH {LATEST}
SELECT job_id, source, dedup_key, {_LINK} AS link_url,
  '<a href="' || {_HTML.format(x=_LINK)} || '" target="_blank">' || {_HTML.format(x="coalesce(titre, '')")} || '</a>' AS anchor
FROM latest"""

FILTER_TITLE_SQL = f"""WITH {LATEST}
SELECT job_id, source, dedup_key FROM latest
WHERE contains(lower(titre), 'data engineer') OR contains(lower(titre), 'analyste')"""
FILTER_SOURCE_SQL = f"WITH {LATEST} SELECT job_id, source, dedup_key FROM latest WHERE source = 'wttj'"
FILTER_CONTRACT_SQL = f"""WITH {LATEST} SELECT job_id, source, dedup_key FROM latest
WHERE type_contrat IN ('CDI', 'Freelance')"""
FILTER_RECENT_SQL = f"""WITH {LATEST} SELECT job_id, source, dedup_key FROM latest
WHERE date_publication >= DATE '2024-01-31' - INTERVAL 7 DAY"""
FILTER_EXPERIENCE_SQL = f"""WITH {LATEST} SELECT job_id, source, dedup_key FROM latest
WHERE {BAND} IN ('Junior (0-2 ans)', 'Non renseigné')"""
FILTER_REGION_SQL = f"""WITH {LATEST}, {REGION_KEYWORDS}
SELECT job_id, source, dedup_key FROM latest l
WHERE EXISTS (SELECT 1 FROM region_kw r WHERE r.region_name IN ('Normandie', 'Hauts-de-France')
  AND contains(lower(coalesce(l.ville, '') || ' ' || coalesce(l.region, '')), r.kw))"""
FILTER_PLAUSIBLE_SALARY_SQL = f"WITH {LATEST} SELECT job_id, source, dedup_key FROM latest WHERE {PLAUSIBLE}"

_ORDER = "date_publication DESC NULLS LAST, source, job_id, dedup_key"
LATEST_OFFERS_SQL = f"""WITH {LATEST}
SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS position, job_id, source, dedup_key, date_publication
FROM latest"""
PAGINATE_OFFERS_SQL = f"""WITH {LATEST},
n AS (SELECT CAST(greatest(1, ceil(count(*) / 25.0)) AS INTEGER) AS page_count FROM latest),
p AS (SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS position, job_id, source, dedup_key FROM latest)
SELECT position, job_id, source, dedup_key, page_count FROM p, n WHERE position BETWEEN 26 AND 50"""
SEARCH_OFFERS_SQL = f"""WITH {LATEST}
SELECT *, CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS position FROM latest"""

DAILY_MARKET_TREND_SQL = f"""SELECT date_partition, count(*) AS offers,
  {pct("count(salaire_min)", "count(*)")} AS salary_disclosed_pct,
  CAST(trunc(quantile_cont(salaire_min, 0.5) FILTER (WHERE {PLAUSIBLE})) AS INTEGER) AS median_salary,
  {pct("count(*) FILTER (WHERE remote = 'fulltime')", "count(*)")} AS full_remote_pct,
  count(*) FILTER (WHERE date_publication >= CAST(date_partition AS DATE) - INTERVAL 2 DAY) AS new_offers
FROM offer_snapshots GROUP BY date_partition"""

SKILL_TREND_DAILY_SQL = """WITH r AS (SELECT row_number() OVER () AS rid, date_partition, skills_nlp FROM offer_snapshots),
m AS (SELECT DISTINCT rid, date_partition, unnest(skills_nlp) AS skill FROM r)
SELECT date_partition, skill, count(*) AS offers FROM m WHERE skill IS NOT NULL AND skill <> '' GROUP BY 1, 2"""

OFFER_LIFECYCLE_SQL = """SELECT source, job_id, min(date_partition) AS first_seen, max(date_partition) AS last_seen,
  CAST(count(DISTINCT date_partition) AS INTEGER) AS days_seen,
  max(date_partition) = (SELECT max(date_partition) FROM offer_snapshots) AS online_latest
FROM offer_snapshots GROUP BY source, job_id"""

SNAPSHOT_DIFF_SQL = """WITH days AS (SELECT date_partition AS d, lag(date_partition) OVER (ORDER BY date_partition) AS p
              FROM (SELECT DISTINCT date_partition FROM offer_snapshots)),
pres AS (SELECT DISTINCT date_partition, source, job_id FROM offer_snapshots)
SELECT days.d AS date_partition, a.source, a.job_id, 'added' AS change
FROM days JOIN pres a ON a.date_partition = days.d
WHERE days.p IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM pres b WHERE b.date_partition = days.p AND b.source = a.source AND b.job_id = a.job_id)
UNION ALL
SELECT days.d, a.source, a.job_id, 'removed'
FROM days JOIN pres a ON a.date_partition = days.p
WHERE NOT EXISTS (
  SELECT 1 FROM pres b WHERE b.date_partition = days.d AND b.source = a.source AND b.job_id = a.job_id)"""

OFFER_IDENTITY_CLUSTERS_SQL = """WITH RECURSIVE e AS (SELECT DISTINCT source, job_id, dedup_key FROM offer_snapshots),
walk(source, job_id, dedup_key) AS (
  SELECT source, job_id, dedup_key FROM e
  UNION
  SELECT w.source, w.job_id, e2.dedup_key
  FROM walk w JOIN e e1 ON e1.dedup_key = w.dedup_key JOIN e e2 ON e2.source = e1.source AND e2.job_id = e1.job_id
),
lab AS (SELECT source, job_id, min(dedup_key) AS cluster_id FROM walk GROUP BY 1, 2)
SELECT source, job_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab"""

SINK_CURATED_PARQUET_SQL = "SELECT * FROM offer_snapshots"

SCAN_CURATED_TABLE_SQL = f"WITH {LATEST} SELECT * FROM latest"

DASHBOARD_SNAPSHOT_SQL = f"""WITH k AS ({KPI_SUMMARY_SQL}),
cov AS ({SALARY_COVERAGE_SQL}),
emp AS ({SALARY_BY_EMPLOYER_TYPE_SQL})
SELECT 'kpi' AS report, 'offers' AS label, CAST(offers AS DOUBLE) AS value FROM k
UNION ALL SELECT 'kpi', 'salary_disclosed_pct', salary_disclosed_pct FROM k
UNION ALL SELECT 'kpi', 'median_salary', median_salary FROM k
UNION ALL SELECT 'kpi', 'full_remote_pct', full_remote_pct FROM k
UNION ALL SELECT 'kpi', 'new_offers', new_offers FROM k
UNION ALL SELECT 'source_mix', label, offers FROM ({SOURCE_MIX_SQL})
UNION ALL SELECT 'contract_mix', label, offers FROM ({CONTRACT_MIX_SQL})
UNION ALL SELECT 'remote_mix', label, offers FROM ({REMOTE_MIX_SQL})
UNION ALL SELECT 'experience_mix', label, offers FROM ({EXPERIENCE_MIX_SQL})
UNION ALL SELECT 'top_employers', entreprise, offers FROM ({TOP_EMPLOYERS_SQL})
UNION ALL SELECT 'top_skills', skill, offers FROM ({TOP_SKILLS_SQL})
UNION ALL SELECT 'salary_coverage', 'offers', plausible_offers FROM cov
UNION ALL SELECT 'salary_coverage', 'percent', plausible_pct FROM cov
UNION ALL SELECT 'salary_by_role', role, median_salary FROM ({SALARY_BY_ROLE_SQL})
UNION ALL SELECT 'salary_by_employer_type', employer_type || ':median', median_salary FROM emp
UNION ALL SELECT 'salary_by_employer_type', employer_type || ':min', min_salary FROM emp
UNION ALL SELECT 'salary_by_employer_type', employer_type || ':max', max_salary FROM emp
UNION ALL SELECT 'salary_by_employer_type', employer_type || ':count', offers FROM emp"""

OFFER_LISTING_SQL = f"""WITH {LATEST}
SELECT job_id, source, dedup_key,
  CASE WHEN coalesce(date_publication >= DATE '2024-01-31' - INTERVAL 2 DAY, false) THEN 'NEW' ELSE '' END AS badge,
  '<a href="' || {_HTML.format(x=_LINK)} || '" target="_blank">' || {_HTML.format(x="coalesce(titre, '')")} || '</a>' AS anchor,
  strftime(date_publication, '%d/%m/%Y') AS date_text, entreprise, ville, {CONTRACT_GROUP} AS contract_group,
  CASE WHEN salaire_min IS NULL OR salaire_min = 0 THEN 'N/R'
       WHEN salaire_max IS NULL OR salaire_max = 0 THEN format('{{:,}}', salaire_min) || ' €'
       ELSE format('{{:,}}', salaire_min) || '-' || format('{{:,}}', salaire_max) || ' €' END AS salary_text,
  CASE WHEN {REMOTE_MIX_LABEL} = 'Non renseigné' THEN 'N/R' ELSE {REMOTE_MIX_LABEL} END AS remote_label,
  {BAND} AS band,
  CASE WHEN len(skills_nlp) = 0 THEN 'N/R' ELSE array_to_string(skills_nlp[1:4], ', ') END AS skills_text
FROM latest"""

SALARY_TREND_BY_ROLE_SQL = f"""SELECT date_partition, {ROLE} AS role, quantile_cont(salaire_min, 0.5) AS median_salary,
  count(*) AS offers
FROM offer_snapshots WHERE {PLAUSIBLE} GROUP BY 1, 2"""

EMPLOYER_ACTIVITY_SQL = """SELECT entreprise, min(date_partition) AS first_seen, max(date_partition) AS last_seen,
  CAST(count(DISTINCT date_partition) AS INTEGER) AS days_seen, count(*) AS offer_days,
  count(*) FILTER (WHERE date_partition = (SELECT max(date_partition) FROM offer_snapshots)) AS latest_offers
FROM offer_snapshots WHERE entreprise IS NOT NULL GROUP BY entreprise"""

REGION_TREND_DAILY_SQL = f"""WITH {REGION_KEYWORDS},
p AS (SELECT row_number() OVER () AS rid, * FROM offer_snapshots),
hits AS (SELECT DISTINCT p.rid, p.date_partition, r.region_name FROM p JOIN region_kw r
         ON contains(lower(coalesce(p.ville, '') || ' ' || coalesce(p.region, '')), r.kw))
SELECT date_partition, region_name AS region, count(*) AS offers FROM hits GROUP BY 1, 2"""

CONTRACT_MIX_BY_ROLE_SQL = f"""WITH {LATEST}
SELECT {ROLE} AS role, {CONTRACT_GROUP} AS contract_group, count(*) AS offers FROM latest GROUP BY 1, 2"""

SKILL_TREND_BY_ROLE_SQL = f"""WITH r AS (SELECT row_number() OVER () AS rid, date_partition, {ROLE} AS role, skills_nlp
           FROM offer_snapshots),
m AS (SELECT DISTINCT rid, date_partition, role, unnest(skills_nlp) AS skill FROM r)
SELECT date_partition, role, skill, count(*) AS offers FROM m WHERE skill IS NOT NULL AND skill <> '' GROUP BY 1, 2, 3"""
