"""Answers for users of the dashboard that the stored snapshots and captured pages give."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.cube import indicator_cells, indicator_cube
from ..operators import demand, employers
from ..operators.pay_context import pay_precedents as precedents
from ..operators.pay_context import skill_pay_premium as premium
from ..operators.ranking import search_index, write_search_index
from ..session import checkpoint_root, table_path, work_dir
from ..sources import drift
from ..sources.pages import read_pages
from ..vocab import DEFAULT_AS_OF, SEARCH_ROLES
from .dashboard import latest, snapshots


def dashboard_cube(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The headline indicators of the latest snapshot for every combination of filters, from stored cells."""
    root = work_dir(spark, "indicator-cells")
    indicator_cells(latest(spark, data_dir), as_of).write.parquet(root)
    return indicator_cube(spark.read.parquet(root))


def ranked_search(spark: SparkSession, data_dir: str, searches: list[str] | None = None) -> DataFrame:
    """The best 25 current offers for each search in free words; by default the searches that offers are collected by."""
    root = work_dir(spark, "search-index")
    write_search_index(latest(spark, data_dir), root)
    return search_index(spark, root, SEARCH_ROLES if searches is None else searches)


def pay_precedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For current offers without pay, what their employer last advertised for the same role."""
    return precedents(snapshots(spark, data_dir))


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each skill adds to the pay of comparable offers."""
    return premium(snapshots(spark, data_dir))


def skill_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which demand for each skill was steady."""
    return demand.skill_change_points(snapshots(spark, data_dir))


def skill_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stack that each skill of the current offers belongs to."""
    return demand.skill_communities(latest(spark, data_dir))


def employer_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One id for all spellings of each employer."""
    checkpoint_root(spark)
    return employers.employer_entities(snapshots(spark, data_dir))


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when the raw offers carried each field, and with which type."""
    return drift.raw_schema_drift(read_pages(spark, table_path(data_dir, "api_pages")))
