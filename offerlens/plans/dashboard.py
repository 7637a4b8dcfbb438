"""Dashboard jobs over a data folder holding the curated ``offer_snapshots`` table.

Each function takes (spark, data_dir) plus the dashboard's parameters and
returns a lazy DataFrame; reports read the latest snapshot unless told
otherwise, so an offer online for many days counts once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import display as D
from ..functions import labels as L
from ..operators import history as H
from ..operators import matching as M
from ..operators import reports as R
from ..operators.search import SearchSpec, apply_search, listing_columns, paginate, with_position
from ..schemas import CURATED_COLUMNS
from ..session import checkpoint_root, table_path, work_dir
from ..sources.snapshots import (has_snapshot, latest_snapshot, read_snapshots, register_snapshot_table, scan_snapshot_table,
                                 write_snapshot_day, write_snapshots)
from ..vocab import DEFAULT_AS_OF


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored snapshot of the curated table."""
    return read_snapshots(spark, table_path(data_dir, "offer_snapshots"))


def latest(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    """One snapshot of the curated table, the latest by default."""
    return latest_snapshot(snapshots(spark, data_dir), snapshot)


def _ids(df: DataFrame) -> DataFrame:
    return df.select("job_id", "source", "dedup_key")


# Storage of the curated table.

def sink_curated_parquet(spark: SparkSession, data_dir: str, rewrite_day: str = "2024-01-20") -> DataFrame:
    """Write every snapshot partitioned by day, rewrite one day, read the folder back."""
    root = work_dir(spark, "snapshots")
    rows = snapshots(spark, data_dir)
    write_snapshots(rows, root)
    write_snapshots(rows.where(F.col("date_partition") == F.lit(rewrite_day)), root)
    return read_snapshots(spark, root)


def scan_curated_table(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    """One snapshot, read through a table partitioned by day.

    The table and its folder belong to ``data_dir`` and stay between calls.  Only a day that the table does not have yet
    is written; the others are neither read nor rewritten.
    """
    rows = snapshots(spark, data_dir)
    day = snapshot or rows.agg(F.max("date_partition")).first()[0]
    root = f"{checkpoint_root(spark).rstrip('/')}/curated-{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}"
    name = "offers_" + hashlib.sha256(root.encode()).hexdigest()[:12]
    if day is None:
        return rows
    if not has_snapshot(spark, name, day):
        write_snapshot_day(rows, root, day)
        register_snapshot_table(spark, name, root)
    return scan_snapshot_table(spark, name, day)


# Column classifications, one row per distinct input value.

def experience_band(spark, data_dir):
    """The experience band of every distinct number of years."""
    return snapshots(spark, data_dir).select("experience_annees").distinct() \
        .withColumn("band", L.experience_band())


def contract_group(spark, data_dir):
    """The dashboard contract group of every distinct contract label."""
    return snapshots(spark, data_dir).select("type_contrat").distinct() \
        .withColumn("contract_group", L.contract_group())


def remote_label(spark, data_dir):
    """Both display labels of every distinct stored remote value."""
    return snapshots(spark, data_dir).select("remote").distinct() \
        .select("remote", L.remote_label().alias("label_mix"), L.remote_label_listing().alias("label_listing"))


def classify_employer(spark, data_dir):
    """The employer type of every distinct (employer, size)."""
    return snapshots(spark, data_dir).select("entreprise", "taille_entreprise").distinct() \
        .withColumn("employer_type", L.employer_type())


def classify_role(spark, data_dir):
    """The rule-based role of every distinct title."""
    return snapshots(spark, data_dir).select("titre").distinct().withColumn("role", L.role())


# Listing columns of the latest snapshot.

def flag_new(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    """The NEW flag and badge of each latest-snapshot offer."""
    new = L.is_new(as_of)
    return latest(spark, data_dir).select("job_id", "source", "dedup_key", new.alias("is_new"),
                                          F.when(new, F.lit("NEW")).otherwise(F.lit("")).alias("badge"))


def offer_link(spark, data_dir):
    """The link and safe HTML anchor of each latest-snapshot offer."""
    link = D.offer_url()
    return latest(spark, data_dir).select("job_id", "source", "dedup_key", link.alias("link_url"),
                                          D.offer_anchor(link).alias("anchor"))


def format_salary(spark, data_dir):
    """The salary range text of each latest-snapshot offer."""
    return latest(spark, data_dir).select("job_id", "source", "dedup_key", D.salary_text().alias("salary_text"))


def format_skills_date(spark, data_dir):
    """The first four skills and the dd/MM/yyyy date of each latest-snapshot offer."""
    return latest(spark, data_dir).select("job_id", "source", "dedup_key", D.skills_text().alias("skills_text"),
                                          D.date_text().alias("date_text"))


def offer_listing(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    """The display columns of the offer listing for each latest-snapshot offer."""
    return listing_columns(latest(spark, data_dir), as_of)


# Filters of the latest snapshot.

def _filtered(spark, data_dir, spec: SearchSpec) -> DataFrame:
    return _ids(apply_search(latest(spark, data_dir), spec))


def filter_title(spark, data_dir, terms=("Data Engineer", "Analyste")):
    """Latest-snapshot offers whose title contains any of the role terms."""
    return _filtered(spark, data_dir, SearchSpec(roles=tuple(terms or ())))


def filter_source(spark, data_dir, source="wttj"):
    """Latest-snapshot offers of one source."""
    return _filtered(spark, data_dir, SearchSpec(source=source))


def filter_contract(spark, data_dir, contracts=("CDI", "Freelance")):
    """Latest-snapshot offers whose contract label is in the list."""
    return _filtered(spark, data_dir, SearchSpec(contracts=tuple(contracts or ())))


def filter_recent(spark, data_dir, days=7, as_of: str = DEFAULT_AS_OF):
    """Latest-snapshot offers published on or after as_of minus the given days."""
    return _filtered(spark, data_dir, SearchSpec(days=days, as_of=as_of))


def filter_experience(spark, data_dir, bands=("Junior (0-2 ans)", "Non renseigné")):
    """Latest-snapshot offers whose experience band is in the list."""
    return _filtered(spark, data_dir, SearchSpec(bands=tuple(bands or ())))


def filter_region(spark, data_dir, regions=("Normandie", "Hauts-de-France")):
    """Latest-snapshot offers whose location names a keyword of the chosen regions."""
    return _filtered(spark, data_dir, SearchSpec(regions=tuple(regions or ())))


def filter_plausible_salary(spark, data_dir):
    """Latest-snapshot offers with a minimum salary strictly between 15,000 and 200,000."""
    return _ids(R.plausible(latest(spark, data_dir)))


def search_offers(spark, data_dir, roles=(), source=None, contracts=(), days=None, bands=(), regions=(),
                  as_of: str = DEFAULT_AS_OF):
    """Offers of the latest snapshot matching every given facet, newest first."""
    spec = SearchSpec(tuple(roles or ()), source, tuple(contracts or ()), days, tuple(bands or ()),
                      tuple(regions or ()), as_of)
    return with_position(apply_search(latest(spark, data_dir), spec)).select(*CURATED_COLUMNS, "position")


def filtered_listing(spark, data_dir, page: int = 1, roles=(), source=None, contracts=("CDI", "CDD"), days=None, bands=(),
                     regions=(), as_of: str = DEFAULT_AS_OF):
    """One 25-row page of the offers that match the facets, newest first, in display form with the page count."""
    spec = SearchSpec(tuple(roles or ()), source, tuple(contracts or ()), days, tuple(bands or ()),
                      tuple(regions or ()), as_of)
    rows = paginate(apply_search(latest(spark, data_dir), spec), page)
    return listing_columns(rows, as_of, first=("position", "page_count")).orderBy("position")


def latest_offers(spark, data_dir):
    """Every latest-snapshot offer with its position in the newest-first order."""
    return with_position(latest(spark, data_dir)).select("position", "job_id", "source", "dedup_key",
                                                         "date_publication")


def paginate_offers(spark, data_dir, page: int = 2):
    """One 25-row page of the newest-first listing, with the page count."""
    return paginate(latest(spark, data_dir), page).select("position", "job_id", "source", "dedup_key", "page_count")


# Headline indicators and mixes.

def kpi_summary(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    """The five headline indicators of the latest snapshot in one row."""
    return R.kpi_summary(latest(spark, data_dir), as_of)


def kpi_offer_count(spark, data_dir):
    """The number of latest-snapshot offers."""
    return kpi_summary(spark, data_dir).select("offers")


def kpi_salary_disclosed(spark, data_dir):
    """The whole percentage of latest-snapshot offers stating a minimum salary."""
    return kpi_summary(spark, data_dir).select("salary_disclosed_pct")


def kpi_median_salary(spark, data_dir):
    """The truncated median plausible minimum salary of the latest snapshot."""
    return kpi_summary(spark, data_dir).select("median_salary")


def kpi_full_remote(spark, data_dir):
    """The whole percentage of fully remote latest-snapshot offers."""
    return kpi_summary(spark, data_dir).select("full_remote_pct")


def kpi_new_offers(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    """The number of latest-snapshot offers published in the two days before as_of."""
    return kpi_summary(spark, data_dir, as_of).select("new_offers")


def source_mix(spark, data_dir):
    """Latest-snapshot offers per source."""
    return R.source_mix(latest(spark, data_dir))


def contract_mix(spark, data_dir):
    """Latest-snapshot offers per contract group."""
    return R.contract_mix(latest(spark, data_dir))


def remote_mix(spark, data_dir):
    """Latest-snapshot offers per remote-work label."""
    return R.remote_mix(latest(spark, data_dir))


def experience_mix(spark, data_dir):
    """Latest-snapshot offers per experience band."""
    return R.experience_mix(latest(spark, data_dir))


def employer_type_mix(spark, data_dir):
    """Latest-snapshot offers per employer type."""
    return R.employer_type_mix(latest(spark, data_dir))


def region_mix(spark, data_dir):
    """Latest-snapshot offers per French region they name."""
    return R.region_mix(latest(spark, data_dir))


def top_employers(spark, data_dir):
    """The ten employer names with the most latest-snapshot offers."""
    return R.top_employers(latest(spark, data_dir))


def skill_pairs(spark, data_dir):
    """Skills that latest-snapshot offers name together, with their shares and lift."""
    return R.skill_pairs(latest(spark, data_dir))


def top_skills(spark, data_dir):
    """The fifteen skills named most often in the latest snapshot."""
    return R.top_skills(latest(spark, data_dir))


def skills_by_role(spark, data_dir):
    """Offers naming each skill per role, ranked within the role."""
    return R.skills_by_role(latest(spark, data_dir))


def contract_mix_by_role(spark, data_dir):
    """Latest-snapshot offers per role and contract group."""
    return R.contract_mix_by_role(latest(spark, data_dir))


def skill_share_by_contract(spark, data_dir):
    """Share of each contract group's offers naming each skill."""
    return R.skill_share_by_contract(latest(spark, data_dir))


# Salary benchmarks.

def salary_coverage(spark, data_dir):
    """Latest-snapshot offers with a plausible salary and their whole percentage."""
    return R.salary_coverage(latest(spark, data_dir))


def salary_by_role(spark, data_dir):
    """Median plausible minimum salary per role."""
    return R.salary_by_role(latest(spark, data_dir))


def salary_by_employer_type(spark, data_dir):
    """Median, minimum, maximum and count of plausible salaries per employer type."""
    return R.salary_by_employer_type(latest(spark, data_dir))


def salary_by_region(spark, data_dir):
    """Median plausible minimum salary per French region."""
    return R.salary_by_region(latest(spark, data_dir))


def salary_by_experience_band(spark, data_dir):
    """Median plausible minimum salary per experience band and source."""
    return R.salary_by_experience_band(latest(spark, data_dir))


def salary_experience_points(spark, data_dir):
    """(band, salary, source) points for plausible salaries with known experience."""
    return R.salary_experience_points(latest(spark, data_dir))


# History across snapshots.

def daily_market_trend(spark, data_dir):
    """The headline indicators of every stored snapshot day."""
    return H.daily_market_trend(snapshots(spark, data_dir))


def skill_trend_daily(spark, data_dir):
    """Offers naming each skill per snapshot day."""
    return H.skill_trend_daily(snapshots(spark, data_dir))


def skill_trend_by_role(spark, data_dir):
    """Offers naming each skill per role and snapshot day."""
    return H.skill_trend_by_role(snapshots(spark, data_dir))


def salary_trend_by_role(spark, data_dir):
    """Median plausible minimum salary per role and snapshot day."""
    return H.salary_trend_by_role(snapshots(spark, data_dir))


def region_trend_daily(spark, data_dir):
    """Offers per French region for every snapshot day."""
    return H.region_trend_daily(snapshots(spark, data_dir))


def employer_activity(spark, data_dir):
    """Per employer name: days seen, offer-days and offers in the latest snapshot."""
    return H.employer_activity(snapshots(spark, data_dir))


def offer_lifecycle(spark, data_dir):
    """How long each offer stayed online across the snapshots."""
    return H.offer_lifecycle(snapshots(spark, data_dir))


def offer_time_to_fill(spark, data_dir):
    """Days that offers stay online before they disappear, per role and source."""
    return H.offer_time_to_fill(snapshots(spark, data_dir))


def snapshot_diff(spark, data_dir):
    """Offers added to or removed from each snapshot against the previous one."""
    return H.snapshot_diff(snapshots(spark, data_dir))


def approx_salary_quantiles(spark, data_dir):
    """Approximate salary deciles and quartiles per role over all snapshots."""
    return H.approx_salary_quantiles(snapshots(spark, data_dir))


def approx_distinct_offers_daily(spark, data_dir):
    """Estimated distinct fingerprints per snapshot day and over all days."""
    return H.approx_distinct_offers_daily(snapshots(spark, data_dir))


def offer_identity_clusters(spark, data_dir):
    """Offer ids linked through shared fingerprints, with their cluster and its size."""
    checkpoint_root(spark)
    return H.identity_clusters(snapshots(spark, data_dir), spark)


# The precomputed default view.

DASHBOARD_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


# What the reports of the default view read.
DASHBOARD_COLUMNS = ["job_id", "source", "titre", "entreprise", "type_contrat", "remote", "experience_annees",
                     "salaire_min", "taille_entreprise", "date_publication", "skills_nlp"]


def dashboard_rows(df: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every report of the default view in long form (report, label, value)."""
    def long(frame: DataFrame, report: str, label, value) -> DataFrame:
        return frame.select(F.lit(report).alias("report"), F.col(label).cast("string").alias("label")
                            if isinstance(label, str) else label.alias("label"),
                            F.col(value).cast("double").alias("value"))

    kpi = R.kpi_summary(df, as_of)
    kpi_cols = ["offers", "salary_disclosed_pct", "median_salary", "full_remote_pct", "new_offers"]
    stacked = kpi.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for c in kpi_cols
    ])).alias("_s")).select(F.lit("kpi").alias("report"), "_s.label", "_s.value")
    cov = R.salary_coverage(df).select(F.explode(F.array(
        F.struct(F.lit("offers").alias("label"), F.col("plausible_offers").cast("double").alias("value")),
        F.struct(F.lit("percent").alias("label"), F.col("plausible_pct").cast("double").alias("value")),
    )).alias("_s")).select(F.lit("salary_coverage").alias("report"), "_s.label", "_s.value")
    emp = R.salary_by_employer_type(df)
    emp_long = emp.select(F.explode(F.array(*[
        F.struct(F.concat(F.col("employer_type"), F.lit(":" + k)).alias("label"), F.col(c).cast("double").alias("value"))
        for k, c in (("median", "median_salary"), ("min", "min_salary"), ("max", "max_salary"), ("count", "offers"))
    ])).alias("_s")).select(F.lit("salary_by_employer_type").alias("report"), "_s.label", "_s.value")
    parts = [
        stacked,
        long(R.source_mix(df), "source_mix", "label", "offers"),
        long(R.contract_mix(df), "contract_mix", "label", "offers"),
        long(R.remote_mix(df), "remote_mix", "label", "offers"),
        long(R.experience_mix(df), "experience_mix", "label", "offers"),
        long(R.top_employers(df), "top_employers", "entreprise", "offers"),
        long(R.top_skills(df), "top_skills", "skill", "offers"),
        cov,
        long(R.salary_by_role(df), "salary_by_role", "role", "median_salary"),
        emp_long,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def filtered_dashboard(spark, data_dir, roles=(), source=None, contracts=("CDI", "CDD"), days=None,
                       bands=("Junior (0-2 ans)", "Confirmé (3-5 ans)"), regions=(), as_of: str = DEFAULT_AS_OF):
    """Every report of the default view, computed over the latest-snapshot offers that match the facets.

    The matching offers are written once, with the columns that the reports need, so the snapshot is read once.
    """
    spec = SearchSpec(tuple(roles or ()), source, tuple(contracts or ()), days, tuple(bands or ()),
                      tuple(regions or ()), as_of)
    root = work_dir(spark, "filtered-offers")
    apply_search(latest(spark, data_dir), spec).select(*DASHBOARD_COLUMNS).write.parquet(root)
    return dashboard_rows(spark.read.parquet(root), as_of)


def dashboard_job(spark: SparkSession, snapshots_path: str, out_root: str, as_of: str = DEFAULT_AS_OF,
                  snapshot: str | None = None) -> str:
    """Compute the default view of a snapshot once and write it under its date.

    The snapshot is read and cached once for the ten reports, then released.
    """
    snap = latest_snapshot(read_snapshots(spark, snapshots_path), snapshot)
    snap = snap.select(*DASHBOARD_COLUMNS, "date_partition").persist()
    try:
        day = snapshot or snap.select(F.max("date_partition")).first()[0]
        path = f"{out_root.rstrip('/')}/date_partition={day}"
        dashboard_rows(snap.drop("date_partition"), as_of).write.mode("overwrite").parquet(path)
    finally:
        snap.unpersist()
    return path


def dashboard_snapshot(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    """The default market view of the latest snapshot, written once and read back."""
    path = dashboard_job(spark, table_path(data_dir, "offer_snapshots"), work_dir(spark, "dashboard"), as_of)
    return spark.read.schema(DASHBOARD_SCHEMA).parquet(path)


def cross_board_duplicates(spark, data_dir):
    """Private-board offers that the public board carries too, written differently."""
    return M.cross_board_duplicates(snapshots(spark, data_dir))
