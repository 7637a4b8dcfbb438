"""Dashboard classifications of curated offers: bands, groups, types, roles, regions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..vocab import (
    BAND_CONFIRMED,
    BAND_JUNIOR,
    BAND_SENIOR,
    BAND_UNKNOWN,
    CONSULTANCY_NAMES,
    CONTRACT_LABELS,
    EMPLOYER_ESN,
    EMPLOYER_LARGE,
    EMPLOYER_OTHER,
    EMPLOYER_STARTUP,
    NEW_OFFER_DAYS,
    OTHER_CONTRACT,
    OTHER_ROLE,
    PLAUSIBLE_SALARY_HIGH,
    PLAUSIBLE_SALARY_LOW,
    REGIONS,
    REMOTE_LABELS,
    REMOTE_UNKNOWN_LISTING,
    REMOTE_UNKNOWN_MIX,
    ROLE_RULES,
)
from .text import WS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _any_contains(text: Column, needles) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | text.contains(n)
    return cond


def experience_band(years="experience_annees") -> Column:
    """NULL → unknown; ≤2 Junior; 3-5 Confirmé (five included); above 5 Senior."""
    y = _col(years)
    return (
        F.when(y.isNull(), F.lit(BAND_UNKNOWN))
        .when(y <= 2, F.lit(BAND_JUNIOR))
        .when(y <= 5, F.lit(BAND_CONFIRMED))
        .otherwise(F.lit(BAND_SENIOR))
    )


def contract_group(label="type_contrat") -> Column:
    """The six known labels (case-sensitive) as themselves, anything else Autre."""
    c = _col(label)
    return F.when(c.isin(*CONTRACT_LABELS), c).otherwise(F.lit(OTHER_CONTRACT))


def remote_label(remote="remote", fallback: str = REMOTE_UNKNOWN_MIX) -> Column:
    """Display label of a stored remote value; unknown values get the fallback."""
    r = _col(remote)
    expr = None
    for k, v in REMOTE_LABELS.items():
        expr = F.when(r == k, F.lit(v)) if expr is None else expr.when(r == k, F.lit(v))
    return expr.otherwise(F.lit(fallback))


def remote_label_listing(remote="remote") -> Column:
    """Display label of a stored remote value in the listing (unknown as N/R)."""
    return remote_label(remote, REMOTE_UNKNOWN_LISTING)


def employer_type(name="entreprise", size="taille_entreprise", consultancies=CONSULTANCY_NAMES) -> Column:
    """ESN when the lower-cased name contains a consultancy fragment, else by size.

    A NULL size counts as 0 (Startup); text that is not a signed integer is
    Autre; above 5000 is Grand groupe, below 200 Startup, 200-5000 Autre.
    """
    low = F.lower(F.coalesce(_col(name), F.lit("")))
    s = _col(size)
    numeric = s.rlike(f"^{WS}*[+-]?[0-9]+{WS}*$")
    number = F.regexp_replace(s, WS, "").try_cast("double")
    return (
        F.when(_any_contains(low, consultancies), F.lit(EMPLOYER_ESN))
        .when(s.isNull(), F.lit(EMPLOYER_STARTUP))
        .when(~numeric, F.lit(EMPLOYER_OTHER))
        .when(number > 5000, F.lit(EMPLOYER_LARGE))
        .when(number < 200, F.lit(EMPLOYER_STARTUP))
        .otherwise(F.lit(EMPLOYER_OTHER))
    )


def role(title="titre", rules=ROLE_RULES) -> Column:
    """First role whose fragment the lower-cased title contains, else Autre."""
    low = F.lower(_col(title))
    expr = None
    for name, needles in rules:
        cond = F.coalesce(_any_contains(low, needles), F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_ROLE))


def location_text(city="ville", region="region") -> Column:
    """Lower-cased city and region joined by one space, NULL as ''."""
    return F.lower(F.concat(F.coalesce(_col(city), F.lit("")), F.lit(" "), F.coalesce(_col(region), F.lit(""))))


def matched_regions(city="ville", region="region", regions=REGIONS) -> Column:
    """Array of every region whose keyword occurs in the location text."""
    text = location_text(city, region)
    return F.array_compact(F.array(*[
        F.when(_any_contains(text, kws), F.lit(name)) for name, kws in regions.items()
    ]))


def plausible_salary(salary="salaire_min", as_filter: bool = False) -> Column:
    """15,000 < salary < 200,000, both bounds strict; NULL is not plausible.

    ``as_filter`` leaves NULL as NULL, which ``where`` drops anyway: the bare
    comparisons are then pushed down to the Parquet reader.
    """
    s = _col(salary)
    cond = (s > PLAUSIBLE_SALARY_LOW) & (s < PLAUSIBLE_SALARY_HIGH)
    return cond if as_filter else F.coalesce(cond, F.lit(False))


def published_since(as_of: str, days: int, date="date_publication", as_filter: bool = False) -> Column:
    """Published on or after as_of minus days; no upper bound; NULL is false (or NULL as a filter)."""
    cond = _col(date) >= F.date_sub(F.lit(as_of).cast("date"), int(days))
    return cond if as_filter else F.coalesce(cond, F.lit(False))


def is_new(as_of: str, date="date_publication") -> Column:
    """Published within the two days before as_of (no upper bound)."""
    return published_since(as_of, NEW_OFFER_DAYS, date)
