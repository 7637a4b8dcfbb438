"""Dashboard reports over a set of curated offers (usually the latest snapshot).

Every report is one aggregation with partial (map-side) aggregation, so a
hot group (one employer, one source) is pre-reduced in each task before the
shuffle.  Medians are exact (``median`` keeps a value→count map whose size
is bounded by the distinct plausible salaries, at most 185,000 values).
Percentages divide first, multiply by 100 and round half to even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import labels as L
from ..vocab import DEFAULT_AS_OF, NEW_OFFER_DAYS, REGIONS, TOP_EMPLOYERS, TOP_SKILLS


def whole_percent(part: Column, total: Column) -> Column:
    """round_half_even(part / total × 100) as int; NULL when total is 0."""
    return F.bround(F.try_divide(part.cast("double"), total.cast("double")) * 100, 0).cast("int")


def _offers() -> Column:
    return F.count(F.lit(1)).alias("offers")


def kpi_columns(as_of: Column | str = DEFAULT_AS_OF) -> list[Column]:
    """The five headline indicators as aggregate expressions."""
    as_of_date = F.lit(as_of).cast("date") if isinstance(as_of, str) else as_of.cast("date")
    n = F.count(F.lit(1))
    new = F.coalesce(F.col("date_publication") >= F.date_sub(as_of_date, NEW_OFFER_DAYS), F.lit(False))
    return [
        n.alias("offers"),
        whole_percent(F.count("salaire_min"), n).alias("salary_disclosed_pct"),
        F.median(F.when(L.plausible_salary(), F.col("salaire_min"))).cast("int").alias("median_salary"),
        whole_percent(F.count_if(F.coalesce(F.col("remote") == "fulltime", F.lit(False))), n).alias("full_remote_pct"),
        F.count_if(new).alias("new_offers"),
    ]


def kpi_summary(df: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row, even for no input: offers, disclosed %, median, full remote %, new offers."""
    return df.agg(*kpi_columns(as_of))


def mix(df: DataFrame, label: Column) -> DataFrame:
    """Offers per label; groups without rows are absent."""
    return df.groupBy(label.alias("label")).agg(_offers())


def source_mix(df: DataFrame) -> DataFrame:
    """Offers per source."""
    return mix(df, F.col("source"))


def contract_mix(df: DataFrame) -> DataFrame:
    """Offers per contract group."""
    return mix(df, L.contract_group())


def remote_mix(df: DataFrame) -> DataFrame:
    """Offers per remote-work label, unknown as Non renseigné."""
    return mix(df, L.remote_label())


def experience_mix(df: DataFrame) -> DataFrame:
    """Offers per experience band."""
    return mix(df, L.experience_band())


def employer_type_mix(df: DataFrame) -> DataFrame:
    """Offers per employer type."""
    return df.groupBy(L.employer_type().alias("employer_type")).agg(_offers())


def region_mix(df: DataFrame, regions=REGIONS) -> DataFrame:
    """Offers per region; an offer counts in every region it names."""
    return (df.select(F.explode(L.matched_regions(regions=regions)).alias("region"))
            .groupBy("region").agg(_offers()))


def top_k(counts: DataFrame, count_col: str, name_col: str, k: int) -> DataFrame:
    """The k largest counts, ties by name ascending, numbered from 1.

    ``orderBy().limit()`` plans a per-task top-k (``TakeOrderedAndProject``):
    only k rows per task reach the final merge, and the numbering window
    runs over those k rows only.
    """
    top = counts.orderBy(F.desc(count_col), F.asc(name_col)).limit(k)
    w = Window.orderBy(F.desc(count_col), F.asc(name_col))
    return top.withColumn("rank", F.row_number().over(w))


def top_employers(df: DataFrame, k: int = TOP_EMPLOYERS) -> DataFrame:
    """The k employer names (as written, NULL excluded) with the most offers."""
    counts = df.where(F.col("entreprise").isNotNull()).groupBy("entreprise").agg(_offers())
    return top_k(counts, "offers", "entreprise", k).select("rank", "entreprise", "offers")


def skill_elements(df: DataFrame, *keep: str) -> DataFrame:
    """One row per non-empty skill element."""
    return (df.select(*keep, F.explode("skills_nlp").alias("skill"))
            .where(F.col("skill").isNotNull() & (F.col("skill") != "")))


def skill_mentions(df: DataFrame, *keep: str) -> DataFrame:
    """One row per offer and distinct non-empty skill it names."""
    s = F.array_distinct(F.filter("skills_nlp", lambda x: x.isNotNull() & (x != "")))
    return df.select(*keep, F.explode(s).alias("skill"))


def top_skills(df: DataFrame, k: int = TOP_SKILLS) -> DataFrame:
    """The k skills named most often (elements counted), ties by skill."""
    counts = skill_elements(df).groupBy("skill").agg(_offers())
    return top_k(counts, "offers", "skill", k).select("rank", "skill", "offers")


def salary_coverage(df: DataFrame) -> DataFrame:
    """Offers with a plausible minimum salary and their whole percentage."""
    n = F.count(F.lit(1))
    p = F.count_if(L.plausible_salary())
    return df.agg(p.alias("plausible_offers"), whole_percent(p, n).alias("plausible_pct"))


def plausible(df: DataFrame) -> DataFrame:
    """Offers with a plausible minimum salary (bounds pushed down to the scan)."""
    return df.where(L.plausible_salary(as_filter=True))


def salary_by_role(df: DataFrame) -> DataFrame:
    """Exact interpolated median of plausible minimum salaries per role."""
    return (plausible(df).groupBy(L.role().alias("role"))
            .agg(F.median("salaire_min").alias("median_salary"), _offers()))


def salary_by_employer_type(df: DataFrame) -> DataFrame:
    """Median, minimum, maximum and count of plausible salaries per employer type."""
    return (plausible(df).groupBy(L.employer_type().alias("employer_type"))
            .agg(F.median("salaire_min").alias("median_salary"),
                 F.min("salaire_min").alias("min_salary"),
                 F.max("salaire_min").alias("max_salary"), _offers()))


def salary_by_region(df: DataFrame, regions=REGIONS) -> DataFrame:
    """Median plausible salary per region; an offer counts in every region it names."""
    return (plausible(df).select("salaire_min", F.explode(L.matched_regions(regions=regions)).alias("region"))
            .groupBy("region").agg(F.median("salaire_min").alias("median_salary"), _offers()))


def salary_experience_points(df: DataFrame) -> DataFrame:
    """(job_id, source, band, salaire_min) for plausible salaries with known experience."""
    return (plausible(df).where(F.col("experience_annees").isNotNull())
            .select("job_id", "source", L.experience_band().alias("band"), "salaire_min"))


def salary_by_experience_band(df: DataFrame) -> DataFrame:
    """Median plausible salary per experience band and source."""
    return (salary_experience_points(df).groupBy("band", "source")
            .agg(F.median("salaire_min").alias("median_salary"), _offers()))


def skills_by_role(df: DataFrame) -> DataFrame:
    """Offers naming each skill per role, ranked within the role."""
    counts = (skill_mentions(df.withColumn("role", L.role()), "role")
              .groupBy("role", "skill").agg(_offers()))
    w = Window.partitionBy("role").orderBy(F.desc("offers"), F.asc("skill"))
    return counts.withColumn("rank", F.row_number().over(w))


def contract_mix_by_role(df: DataFrame) -> DataFrame:
    """Offers per role and contract group."""
    return df.groupBy(L.role().alias("role"), L.contract_group().alias("contract_group")).agg(_offers())


def skill_share_by_contract(df: DataFrame) -> DataFrame:
    """Share of each contract group's offers that name each skill."""
    g = df.withColumn("contract_group", L.contract_group())
    totals = g.groupBy("contract_group").agg(F.count(F.lit(1)).alias("_rows"))
    counts = skill_mentions(g, "contract_group").groupBy("contract_group", "skill").agg(_offers())
    # One row per contract group (seven at most): a bounded broadcast.
    return (counts.join(F.broadcast(totals), "contract_group")
            .select("contract_group", "skill", "offers", (F.col("offers") / F.col("_rows")).alias("share")))


def skill_pairs(df: DataFrame) -> DataFrame:
    """Pairs of skills that offers name together: offers with both, share of each skill's offers, and lift.

    Lift compares the pair with chance: above 1, the two are asked for together more often than apart.  A pair
    is built inside its offer's row, so the pairs grow with the offers and not with the square of a skill's offers.
    """
    named = df.select(F.array_sort(F.array_distinct(F.filter("skills_nlp", lambda s: s.isNotNull() & (s != "")))).alias("skills"))
    total = df.agg(F.count(F.lit(1)).alias("n"))
    single = named.select(F.explode("skills").alias("skill")).groupBy("skill").agg(_offers())
    pairs = (named.select("skills", F.posexplode("skills").alias("at", "skill_a"))
             .select("skill_a", F.explode(F.slice("skills", F.col("at") + 2, F.size("skills"))).alias("skill_b"))
             .groupBy("skill_a", "skill_b").agg(_offers()))
    with_a, with_b = (single.select(F.col("skill").alias(f"skill_{x}"), F.col("offers").alias(f"with_{x}")) for x in "ab")
    pairs = pairs.join(with_a, "skill_a").join(with_b, "skill_b")
    return pairs.select("skill_a", "skill_b", "offers", (F.col("offers") / F.col("with_a")).alias("share_a"),
                        (F.col("offers") / F.col("with_b")).alias("share_b"),
                        (F.col("offers") * total.scalar() / (F.col("with_a") * F.col("with_b"))).alias("lift"))
