"""Faceted search over curated offers and the newest-first listing.

Filters are plain Column predicates combined into one ``where``, so they
commute, sit in the scan's code-generated stage, and the simple ones
(source, contract, recency) are pushed down to the Parquet reader.  They
are left NULL where a value is missing, since ``where`` drops NULL just as
it drops false and a wrapping ``coalesce`` would stop the pushdown.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import display as D
from ..functions import labels as L
from ..session import checkpoint_root
from ..vocab import DEFAULT_AS_OF, LISTING_PAGE_SIZE, REGIONS


def title_filter(terms) -> Column | None:
    """Lower-cased title contains any lower-cased term (plain text, accents count)."""
    terms = [t for t in (terms or []) if t is not None]
    if not terms:
        return None
    low = F.lower(F.col("titre"))
    cond = None
    for t in terms:
        hit = low.contains(F.lit(t.lower()))
        cond = hit if cond is None else cond | hit
    return cond


def source_filter(source) -> Column | None:
    """Source equals the given one (case-sensitive); None for no filter."""
    return None if not source else F.col("source") == F.lit(source)


def contract_filter(contracts) -> Column | None:
    """Contract label is one of the list; None for no filter."""
    contracts = [c for c in (contracts or []) if c is not None]
    return None if not contracts else F.col("type_contrat").isin(*contracts)


def recent_filter(days, as_of: str = DEFAULT_AS_OF) -> Column | None:
    """Published on or after as_of minus days; None for no filter."""
    return None if days is None or days == "" else L.published_since(as_of, int(days), as_filter=True)


def experience_filter(bands) -> Column | None:
    """Experience band is one of the list; None for no filter."""
    bands = [b for b in (bands or []) if b is not None]
    return None if not bands else L.experience_band().isin(*bands)


def region_filter(names, regions=REGIONS) -> Column | None:
    """Location text names a keyword of any chosen region; None for no filter.

    Names that are not regions have no keywords and match nothing.
    """
    names = [n for n in (names or []) if n is not None]
    if not names:
        return None
    keywords = [k for n in names for k in regions.get(n, [])]
    if not keywords:
        return F.lit(False)
    text = L.location_text()
    cond = None
    for k in keywords:
        hit = text.contains(k)
        cond = hit if cond is None else cond | hit
    return cond


@dataclass(frozen=True)
class SearchSpec:
    """A faceted search; an absent or empty facet means no filter."""

    roles: tuple = ()
    source: str | None = None
    contracts: tuple = ()
    days: int | None = None
    bands: tuple = ()
    regions: tuple = ()
    as_of: str = DEFAULT_AS_OF
    region_keywords: dict = field(default_factory=lambda: REGIONS)

    def predicate(self) -> Column | None:
        parts = [p for p in (
            title_filter(self.roles), source_filter(self.source), contract_filter(self.contracts),
            recent_filter(self.days, self.as_of), experience_filter(self.bands),
            region_filter(self.regions, self.region_keywords),
        ) if p is not None]
        if not parts:
            return None
        cond = parts[0]
        for p in parts[1:]:
            cond = cond & p
        return cond


def apply_search(df: DataFrame, spec: SearchSpec) -> DataFrame:
    """Keep the rows passing every facet of the search."""
    cond = spec.predicate()
    return df if cond is None else df.where(cond)


def listing_order() -> list[Column]:
    """Newest first, then a total order on the row's identity."""
    return [F.desc_nulls_last("date_publication"), F.asc("source"), F.asc("job_id"), F.asc("dedup_key")]


def with_position(df: DataFrame, order=None, name: str = "position") -> DataFrame:
    """Number rows 1..n in a global order without moving them to one task.

    The rows are sorted once and checkpointed, so that counting them and
    numbering them see the same partitions.  Each partition's row count (one
    row per partition) gives the offset of its first row, and positions are
    the offset plus the row's index inside its partition.
    """
    order = order or listing_order()
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).checkpoint().withColumn("_part", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    return (sorted_df.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int"))
            .drop("_part", "_mid", "_offset", "_first"))


def page_count(n: Column, size: int = LISTING_PAGE_SIZE) -> Column:
    """Number of listing pages for n rows: at least one."""
    return F.greatest(F.lit(1), F.ceil(n / F.lit(size))).cast("int")


def paginate(df: DataFrame, page: int, size: int = LISTING_PAGE_SIZE) -> DataFrame:
    """Rows of page ``page`` (from 1) of the newest-first listing, with the page count.

    ``orderBy().offset().limit()`` keeps only page × size rows per task.
    """
    start = max(page - 1, 0) * size
    rows = df.orderBy(*listing_order()).offset(start).limit(size if page >= 1 else 0)
    numbered = rows.withColumn("position", (F.row_number().over(Window.orderBy(*listing_order())) + start).cast("int"))
    total = df.select(page_count(F.count(F.lit(1))).alias("page_count")).scalar()
    return numbered.withColumn("page_count", total)


def listing_columns(df: DataFrame, as_of: str = DEFAULT_AS_OF, first: tuple[str, ...] = ()) -> DataFrame:
    """Display columns of the offer listing (badge, link, salary, skills, date), after the columns named in ``first``."""
    link = D.offer_url()
    return df.select(
        *first,
        "job_id", "source", "dedup_key",
        F.when(L.is_new(as_of), F.lit("NEW")).otherwise(F.lit("")).alias("badge"),
        D.offer_anchor(link).alias("anchor"),
        D.date_text().alias("date_text"),
        "entreprise", "ville",
        L.contract_group().alias("contract_group"),
        D.salary_text().alias("salary_text"),
        L.remote_label_listing().alias("remote_label"),
        L.experience_band().alias("band"),
        D.skills_text().alias("skills_text"),
    )
