"""Enrichment and curation jobs against their DuckDB statements."""

import os

import pytest

from compare import assert_same, duck
from offerlens.plans import collection as C
from offerlens.plans import curation as CU
from offerlens.plans import enrichment as E
from offerlens.plans import feeds_sql as Q

CASES = {
    "normalize_ft": (E.normalize_ft, Q.NORMALIZE_FT_SQL),
    "normalize_wttj": (E.normalize_wttj, Q.NORMALIZE_WTTJ_SQL),
    "first_nested_values": (E.first_nested_values, Q.FIRST_NESTED_VALUES_SQL),
    "fingerprint_offers": (E.fingerprint_offers, Q.FINGERPRINT_OFFERS_SQL),
    "build_public_url": (E.build_public_url, Q.BUILD_PUBLIC_URL_SQL),
    "stamp_dates": (E.stamp_dates, Q.STAMP_DATES_SQL),
    "clean_html": (E.clean_html, Q.CLEAN_HTML_SQL),
    "build_description": (E.build_description, Q.BUILD_DESCRIPTION_SQL),
    "tag_skills": (E.tag_skills, Q.TAG_SKILLS_SQL),
    "parse_salary_text": (E.parse_salary_text, Q.PARSE_SALARY_TEXT_SQL),
    "annualize_salary": (E.annualize_salary, Q.ANNUALIZE_SALARY_SQL),
    "parse_experience": (E.parse_experience, Q.PARSE_EXPERIENCE_SQL),
    "normalize_contract": (E.normalize_contract, Q.NORMALIZE_CONTRACT_SQL),
    "normalize_remote": (E.normalize_remote, Q.NORMALIZE_REMOTE_SQL),
    "union_feeds": (CU.union_feeds_day, Q.UNION_FEEDS_SQL),
    "curate_offers": (CU.curate_offers, Q.CURATE_OFFERS_SQL),
    "backfill_curation": (CU.backfill_curation, Q.BACKFILL_CURATION_SQL),
    "dedup_by_priority": (CU.dedup_by_priority, Q.DEDUP_BY_PRIORITY_SQL),
    "stage_counts": (CU.stage_counts, Q.STAGE_COUNTS_SQL),
    "cross_source_overlap": (CU.cross_source_overlap, Q.CROSS_SOURCE_OVERLAP_SQL),
    "raw_feed_validation": (CU.raw_feed_validation, Q.RAW_FEED_VALIDATION_SQL),
    "scan_raw_json": (C.scan_raw_json, Q.SCAN_RAW_JSON_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, sf001, con, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), con, sql)


@pytest.mark.parametrize("name", ["normalize_ft", "normalize_wttj", "curate_offers", "dedup_by_priority",
                                  "raw_feed_validation", "parse_salary_text", "stamp_dates"])
def test_matches_duckdb_statement_odd_tables(spark, data_root, name):
    d = os.path.join(data_root, "odd")
    job, sql = CASES[name]
    assert_same(job(spark, d), duck(d), sql)
