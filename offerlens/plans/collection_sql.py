"""DuckDB statements stating what is returned by the collection jobs over captured pages, used to test them."""

from __future__ import annotations

FT_ITEM = ('[{"id":"VARCHAR","intitule":"VARCHAR","description":"VARCHAR","dateCreation":"VARCHAR",'
           '"typeContrat":"VARCHAR","experienceLibelle":"VARCHAR","secteurActiviteLibelle":"VARCHAR",'
           '"trancheEffectifEtab":"VARCHAR","entreprise":{"nom":"VARCHAR"},"lieuTravail":{"libelle":"VARCHAR"},'
           '"salaire":{"libelle":"VARCHAR"},"formations":[{"niveauLibelle":"VARCHAR"}]}]')
WTTJ_ITEM = ('[{"objectID":"VARCHAR","name":"VARCHAR","slug":"VARCHAR","contract_type":"VARCHAR","remote":"VARCHAR",'
             '"salary_minimum":"DOUBLE","salary_maximum":"DOUBLE","salary_currency":"VARCHAR","salary_period":"VARCHAR",'
             '"experience_level_minimum":"DOUBLE","published_at":"VARCHAR","profile":"VARCHAR","key_missions":["VARCHAR"],'
             '"organization":{"name":"VARCHAR","slug":"VARCHAR","nb_employees":"BIGINT"},'
             '"offices":[{"city":"VARCHAR","state":"VARCHAR","country_code":"VARCHAR"}],'
             '"sectors":[{"parent_name":"VARCHAR"}]}]')

FT_FIELDS = ("id, intitule, description, dateCreation, typeContrat, experienceLibelle, secteurActiviteLibelle, "
             "trancheEffectifEtab, entreprise, lieuTravail, salaire, formations")
WTTJ_FIELDS = ("objectID, name, slug, contract_type, remote, salary_minimum, salary_maximum, salary_currency, "
               "salary_period, experience_level_minimum, published_at, profile, key_missions, organization, offices, "
               "sectors")


def _facts(source: str) -> str:
    """Captured pages of one source (copies once) with their stop-rule facts."""
    arr = "resultats" if source == "france-travail" else "hits"
    env = (f"coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' "
           f"AND json_type(json_extract(body, '$.{arr}')) = 'ARRAY' END, false)")
    if source == "france-travail":
        ends = "(status = 204 OR n < 150)"
        bad = "(status IS NULL OR status >= 400 OR (NOT envelope AND status <> 204))"
    else:
        ends = ("(page >= coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' "
                "THEN TRY_CAST(json_extract(body, '$.nbPages') AS BIGINT) END, 0) - 1)")
        bad = "(status IS NULL OR status >= 400 OR NOT envelope)"
    return f"""pages AS (SELECT DISTINCT * FROM api_pages WHERE source = '{source}'),
env AS (SELECT *, {env} AS envelope FROM pages),
facts AS (SELECT *, CASE WHEN envelope THEN json_array_length(json_extract(body, '$.{arr}')) ELSE 0 END AS n FROM env),
facts2 AS (SELECT *, coalesce({ends}, true) AS ends, coalesce({bad}, true) AS bad,
                  coalesce(status IS NOT NULL AND status < 400 AND envelope, false) AS valid FROM facts),
tasks AS (SELECT run_date, source, task_seq, any_value(query) AS query, any_value(region) AS region,
                 CAST(count(DISTINCT page) AS INTEGER) AS pages,
                 coalesce(min(page) FILTER (WHERE ends), 2147483647) AS last_page,
                 min(page) FILTER (WHERE bad) AS first_bad
          FROM facts2 GROUP BY ALL),
tasks2 AS (SELECT *, coalesce(first_bad <= last_page, false) AS failed FROM tasks)"""


def _items(source: str, skip_failed: bool) -> str:
    arr = "resultats" if source == "france-travail" else "hits"
    item = FT_ITEM if source == "france-travail" else WTTJ_ITEM
    fields = FT_FIELDS if source == "france-travail" else WTTJ_FIELDS
    cols = ", ".join(f"it.{f.strip()}" for f in fields.split(","))
    failed = "AND NOT t.failed" if skip_failed else ""
    return f"""kept AS (SELECT f.* , t.query AS task_query, t.region AS task_region FROM facts2 f
          JOIN tasks2 t USING (run_date, source, task_seq)
          WHERE f.valid AND f.page <= t.last_page {failed}),
exploded AS (SELECT run_date, source, task_seq, page, query, region,
                    unnest(generate_series(0, CAST(n AS BIGINT) - 1)) AS pos,
                    unnest(from_json(json_extract(body, '$.{arr}'), '{item}')) AS it FROM kept),
items AS (SELECT run_date, source, task_seq, page, query, region, CAST(pos AS INTEGER) AS pos, {cols} FROM exploded)"""


UNPACK_OFFSET_PAGES_SQL = (f"WITH {_facts('france-travail')}, {_items('france-travail', False)} "
                           f"SELECT run_date, task_seq, page, pos, {FT_FIELDS} FROM items")

UNPACK_NUMBERED_PAGES_SQL = (f"WITH {_facts('wttj')}, {_items('wttj', False)} "
                             f"SELECT run_date, task_seq, page, pos, {WTTJ_FIELDS} FROM items")

FILTER_COUNTRY_SQL = (f"WITH {_facts('wttj')}, {_items('wttj', False)} "
                      f"SELECT run_date, task_seq, page, pos, objectID, name, offices FROM items "
                      f"WHERE len(list_filter(offices, lambda o: o.country_code = 'FR')) > 0")


def _audit(source: str) -> str:
    return (f"(WITH {_facts(source)}, "
            f"off AS (SELECT f.run_date, f.source, f.task_seq, sum(f.n) AS n FROM facts2 f "
            f"JOIN tasks2 t USING (run_date, source, task_seq) WHERE f.page <= t.last_page GROUP BY ALL) "
            f"SELECT t.run_date, t.source, t.task_seq, t.query, t.region, t.pages, t.failed, "
            f"CAST(CASE WHEN t.failed THEN 0 ELSE coalesce(off.n, 0) END AS BIGINT) AS offers "
            f"FROM tasks2 t LEFT JOIN off USING (run_date, source, task_seq))")


COLLECTION_AUDIT_SQL = f"SELECT * FROM {_audit('france-travail')} UNION ALL SELECT * FROM {_audit('wttj')}"

DEDUP_BY_ID_SQL = f"""WITH u AS (
  SELECT * FROM (WITH {_facts('france-travail')}, {_items('france-travail', False)}
                 SELECT run_date, source, task_seq, page, pos, id FROM items)
  UNION ALL
  SELECT * FROM (WITH {_facts('wttj')}, {_items('wttj', False)}
                 SELECT run_date, source, task_seq, page, pos, objectID AS id FROM items))
SELECT run_date, source, id, task_seq, page, pos FROM u WHERE id IS NOT NULL AND id <> ''
QUALIFY row_number() OVER (PARTITION BY run_date, source, id ORDER BY task_seq, page, pos) = 1"""

LAND_FT_FEED_SQL = f"""WITH {_facts('france-travail')}, {_items('france-travail', True)}
SELECT run_date AS date, {FT_FIELDS} FROM items WHERE id IS NOT NULL AND id <> ''
QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY task_seq, page, pos) = 1"""

SINK_RAW_JSON_SQL = LAND_FT_FEED_SQL

LAND_WTTJ_FEED_SQL = f"""WITH {_facts('wttj')}, {_items('wttj', True)}
SELECT run_date AS date, {WTTJ_FIELDS},
  CASE WHEN organization.slug <> '' AND slug <> ''
       THEN 'https://www.welcometothejungle.com/fr/companies/' || organization.slug || '/jobs/' || slug END AS url_publique
FROM items WHERE objectID IS NOT NULL AND objectID <> ''
  AND len(list_filter(offices, lambda o: o.country_code = 'FR')) > 0
QUALIFY row_number() OVER (PARTITION BY run_date, objectID ORDER BY task_seq, page, pos) = 1"""


def _ids(source: str, id_col: str) -> str:
    return (f"(WITH {_facts(source)}, {_items(source, True)} "
            f"SELECT source, query, region, {id_col} AS id FROM items)")


COLLECTION_VOLUME_BY_SEARCH_SQL = f"""WITH a AS ({COLLECTION_AUDIT_SQL}),
v AS (SELECT source, query, region, count(*) AS tasks, count(*) FILTER (WHERE failed) AS failed_tasks,
             CAST(sum(offers) AS BIGINT) AS offers FROM a GROUP BY ALL),
i AS (SELECT * FROM {_ids('france-travail', 'id')} UNION ALL SELECT * FROM {_ids('wttj', 'objectID')}),
d AS (SELECT source, query, region, count(DISTINCT id) AS distinct_ids FROM i
      WHERE id IS NOT NULL AND id <> '' GROUP BY ALL)
SELECT v.source, v.query, v.region, tasks, failed_tasks, offers, coalesce(distinct_ids, 0) AS distinct_ids
FROM v LEFT JOIN d ON v.source = d.source AND v.query IS NOT DISTINCT FROM d.query
  AND v.region IS NOT DISTINCT FROM d.region"""
