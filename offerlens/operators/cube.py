"""The dashboard's headline indicators for every choice of filters, from stored cells.

A cell holds the offers that match the same values of all filters: additive counts and a mergeable sketch of their pay.
An offer that matches several roles or regions is in one cell, which keeps all of them.  So any choice is answered by
adding up cells, counts each offer once, and reads no offers.  The number of cells depends on the filters' values and
hardly grows with the number of offers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import labels as L
from ..vocab import CONTRACT_LABELS, DEFAULT_AS_OF, NEW_OFFER_DAYS, SEARCH_ROLES, SOURCE_FT, SOURCE_WTTJ
from .reports import whole_percent
from .search import title_filter

ALL = "all"
FACETS = ["role", "source", "contract", "band", "region", "days"]
DAYS = (1, 3, 7, 30, 90)
SKETCH_SIZE = 1024  # rank error of the median below half a percent


def _matching(values: dict[str, Column]) -> Column:
    """The names whose condition holds."""
    return F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in values.items()]))


def indicator_cells(offers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per cell: for each filter the matching values (an array), the counts and the sketch of plausible pay."""
    facets = {
        "role": _matching({role: title_filter([role]) for role in SEARCH_ROLES}),
        "source": _matching({s: F.col("source") == s for s in (SOURCE_FT, SOURCE_WTTJ)}),
        "contract": _matching({c: F.col("type_contrat") == c for c in CONTRACT_LABELS}),
        "band": F.array(L.experience_band()),
        "region": L.matched_regions(),
        "days": _matching({str(n): L.published_since(as_of, n) for n in DAYS}),
    }
    pay = F.when(L.plausible_salary(), F.col("salaire_min").cast("long"))
    return offers.groupBy(*[values.alias(name) for name, values in facets.items()]).agg(
        F.count(F.lit(1)).alias("offers"), F.count("salaire_min").alias("disclosed"),
        F.count_if(F.coalesce(F.col("remote") == "fulltime", F.lit(False))).alias("full_remote"),
        F.count_if(L.published_since(as_of, NEW_OFFER_DAYS)).alias("new_offers"), F.count(pay).alias("priced"),
        F.kll_sketch_agg_bigint(pay, F.lit(SKETCH_SIZE)).alias("pay"))


def _indicators() -> list[Column]:
    offers = F.sum("offers")
    median = F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint(F.when(F.col("priced") > 0, F.col("pay"))), F.lit(0.5))
    return [F.coalesce(offers, F.lit(0)).alias("offers"), whole_percent(F.sum("disclosed"), offers).alias("salary_disclosed_pct"),
            F.when(F.sum("priced") > 0, median).cast("int").alias("median_salary"),
            whole_percent(F.sum("full_remote"), offers).alias("full_remote_pct"), F.coalesce(F.sum("new_offers"), F.lit(0)).alias("new_offers")]


def indicators_for(cells: DataFrame, **choice: list[str]) -> DataFrame:
    """The indicators, in one row, of the offers that match any chosen value of every filter named.

    A filter without values, or left out, chooses all offers.
    """
    for facet, values in choice.items():
        if facet not in FACETS:
            raise ValueError(f"no such filter: {facet}")
        if values:
            cells = cells.where(F.arrays_overlap(facet, F.array(*[F.lit(value) for value in values])))
    return cells.agg(*_indicators())


def indicator_cube(cells: DataFrame) -> DataFrame:
    """The indicators of every combination of one value or 'all' per filter that any offer matches."""
    for facet in FACETS:
        cells = cells.withColumn(facet, F.explode(F.array_append(facet, F.lit(ALL))))
    return cells.groupBy(*FACETS).agg(*_indicators())
