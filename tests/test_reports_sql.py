"""Dashboard jobs against their DuckDB statements on the sf0.01 tables."""

import pytest

from compare import assert_same, duck
from offerlens.plans import dashboard as D
from offerlens.plans import dashboard_sql as Q

CASES = {
    "kpi_summary": (D.kpi_summary, Q.KPI_SUMMARY_SQL),
    "kpi_offer_count": (D.kpi_offer_count, Q.KPI_OFFER_COUNT_SQL),
    "kpi_salary_disclosed": (D.kpi_salary_disclosed, Q.KPI_SALARY_DISCLOSED_SQL),
    "kpi_median_salary": (D.kpi_median_salary, Q.KPI_MEDIAN_SALARY_SQL),
    "kpi_full_remote": (D.kpi_full_remote, Q.KPI_FULL_REMOTE_SQL),
    "kpi_new_offers": (D.kpi_new_offers, Q.KPI_NEW_OFFERS_SQL),
    "source_mix": (D.source_mix, Q.SOURCE_MIX_SQL),
    "contract_mix": (D.contract_mix, Q.CONTRACT_MIX_SQL),
    "remote_mix": (D.remote_mix, Q.REMOTE_MIX_SQL),
    "experience_mix": (D.experience_mix, Q.EXPERIENCE_MIX_SQL),
    "employer_type_mix": (D.employer_type_mix, Q.EMPLOYER_TYPE_MIX_SQL),
    "region_mix": (D.region_mix, Q.REGION_MIX_SQL),
    "top_employers": (D.top_employers, Q.TOP_EMPLOYERS_SQL),
    "top_skills": (D.top_skills, Q.TOP_SKILLS_SQL),
    "salary_coverage": (D.salary_coverage, Q.SALARY_COVERAGE_SQL),
    "salary_by_role": (D.salary_by_role, Q.SALARY_BY_ROLE_SQL),
    "salary_by_employer_type": (D.salary_by_employer_type, Q.SALARY_BY_EMPLOYER_TYPE_SQL),
    "salary_by_region": (D.salary_by_region, Q.SALARY_BY_REGION_SQL),
    "salary_experience_points": (D.salary_experience_points, Q.SALARY_EXPERIENCE_POINTS_SQL),
    "salary_by_experience_band": (D.salary_by_experience_band, Q.SALARY_BY_EXPERIENCE_BAND_SQL),
    "skills_by_role": (D.skills_by_role, Q.SKILLS_BY_ROLE_SQL),
    "skill_share_by_contract": (D.skill_share_by_contract, Q.SKILL_SHARE_BY_CONTRACT_SQL),
    "experience_band": (D.experience_band, Q.EXPERIENCE_BAND_SQL),
    "contract_group": (D.contract_group, Q.CONTRACT_GROUP_SQL),
    "remote_label": (D.remote_label, Q.REMOTE_LABEL_SQL),
    "classify_employer": (D.classify_employer, Q.CLASSIFY_EMPLOYER_SQL),
    "classify_role": (D.classify_role, Q.CLASSIFY_ROLE_SQL),
    "flag_new": (D.flag_new, Q.FLAG_NEW_SQL),
    "format_salary": (D.format_salary, Q.FORMAT_SALARY_SQL),
    "format_skills_date": (D.format_skills_date, Q.FORMAT_SKILLS_DATE_SQL),
    "offer_link": (D.offer_link, Q.OFFER_LINK_SQL),
    "filter_title": (D.filter_title, Q.FILTER_TITLE_SQL),
    "filter_source": (D.filter_source, Q.FILTER_SOURCE_SQL),
    "filter_contract": (D.filter_contract, Q.FILTER_CONTRACT_SQL),
    "filter_recent": (D.filter_recent, Q.FILTER_RECENT_SQL),
    "filter_experience": (D.filter_experience, Q.FILTER_EXPERIENCE_SQL),
    "filter_region": (D.filter_region, Q.FILTER_REGION_SQL),
    "filter_plausible_salary": (D.filter_plausible_salary, Q.FILTER_PLAUSIBLE_SALARY_SQL),
    "latest_offers": (D.latest_offers, Q.LATEST_OFFERS_SQL),
    "paginate_offers": (D.paginate_offers, Q.PAGINATE_OFFERS_SQL),
    "search_offers": (D.search_offers, Q.SEARCH_OFFERS_SQL),
    "daily_market_trend": (D.daily_market_trend, Q.DAILY_MARKET_TREND_SQL),
    "skill_trend_daily": (D.skill_trend_daily, Q.SKILL_TREND_DAILY_SQL),
    "offer_lifecycle": (D.offer_lifecycle, Q.OFFER_LIFECYCLE_SQL),
    "snapshot_diff": (D.snapshot_diff, Q.SNAPSHOT_DIFF_SQL),
    "offer_identity_clusters": (D.offer_identity_clusters, Q.OFFER_IDENTITY_CLUSTERS_SQL),
    "sink_curated_parquet": (D.sink_curated_parquet, Q.SINK_CURATED_PARQUET_SQL),
    "scan_curated_table": (D.scan_curated_table, Q.SCAN_CURATED_TABLE_SQL),
    "dashboard_snapshot": (D.dashboard_snapshot, Q.DASHBOARD_SNAPSHOT_SQL),
    "offer_listing": (D.offer_listing, Q.OFFER_LISTING_SQL),
    "salary_trend_by_role": (D.salary_trend_by_role, Q.SALARY_TREND_BY_ROLE_SQL),
    "employer_activity": (D.employer_activity, Q.EMPLOYER_ACTIVITY_SQL),
    "region_trend_daily": (D.region_trend_daily, Q.REGION_TREND_DAILY_SQL),
    "contract_mix_by_role": (D.contract_mix_by_role, Q.CONTRACT_MIX_BY_ROLE_SQL),
    "skill_trend_by_role": (D.skill_trend_by_role, Q.SKILL_TREND_BY_ROLE_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, sf001, con, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), con, sql)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", ["kpi_summary", "region_mix", "salary_by_region", "skills_by_role",
                                  "classify_employer", "offer_link", "format_salary", "latest_offers", "offer_listing",
                                  "snapshot_diff", "offer_identity_clusters", "daily_market_trend"])
def test_matches_duckdb_statement_other_tables(spark, data_root, name, scale):
    import os
    d = os.path.join(data_root, scale)
    job, sql = CASES[name]
    assert_same(job(spark, d), duck(d), sql)
