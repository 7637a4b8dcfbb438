"""Collection jobs over captured pages against their DuckDB statements."""

import os

import pytest

from compare import assert_same, duck
from offerlens.plans import collection as C
from offerlens.plans import collection_sql as Q

CASES = {
    "unpack_offset_pages": (C.unpack_offset_pages, Q.UNPACK_OFFSET_PAGES_SQL),
    "unpack_numbered_pages": (C.unpack_numbered_pages, Q.UNPACK_NUMBERED_PAGES_SQL),
    "filter_country": (C.filter_country, Q.FILTER_COUNTRY_SQL),
    "collection_audit": (C.collection_audit, Q.COLLECTION_AUDIT_SQL),
    "dedup_by_id": (C.dedup_by_id, Q.DEDUP_BY_ID_SQL),
    "land_ft_feed": (C.land_ft_feed, Q.LAND_FT_FEED_SQL),
    "land_wttj_feed": (C.land_wttj_feed, Q.LAND_WTTJ_FEED_SQL),
    "sink_raw_json": (C.sink_raw_json, Q.SINK_RAW_JSON_SQL),
    "collection_volume_by_search": (C.collection_volume_by_search, Q.COLLECTION_VOLUME_BY_SEARCH_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, data_root, name, scale):
    d = os.path.join(data_root, scale)
    job, sql = CASES[name]
    assert_same(job(spark, d), duck(d), sql)
