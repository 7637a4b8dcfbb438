"""Parsers that turn the feeds' free text and codes into typed values.

Each is a Column expression, safe with ANSI mode on or off: bad input gives
NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..vocab import (
    FT_CONTRACT_CODES,
    SOURCE_FT,
    SOURCE_WTTJ,
    WTTJ_CONTRACT_CODES,
    WTTJ_OFFER_URL_PREFIX,
    WTTJ_REMOTE_CODES,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


SALARY_NUMBER = r"[0-9]+(?:[.,][0-9]+)?"


def salary_numbers(label) -> Column:
    """Every number of the label once ASCII spaces are deleted (comma or dot decimals)."""
    return F.regexp_extract_all(F.replace(_col(label), F.lit(" "), F.lit("")), F.lit(SALARY_NUMBER), 0)


def salary_struct(label, low, nums) -> Column:
    """The salary struct from the label, its lower-cased form and its numbers.

    Taking the two derived columns as inputs lets a caller project them once
    (see ``with_salary``) instead of once per branch.
    """
    lab, low, nums = _col(label), _col(low), _col(nums)
    monthly = low.contains("mensuel") | low.contains("mois")
    hourly = low.contains("horaire") | low.contains("heure")
    period = (
        F.when(low.contains("an"), F.lit("annuel"))
        .when(monthly, F.lit("mensuel"))
        .when(hourly, F.lit("horaire"))
        .otherwise(F.lit("annuel"))
    )
    factor = (
        F.when(low.contains("an"), F.lit(1.0))
        .when(monthly, F.lit(12.0))
        .when(hourly, F.lit(1820.0))
        .otherwise(F.lit(1.0))
    )

    def amount(i: int) -> Column:
        return (F.replace(F.get(nums, i), F.lit(","), F.lit(".")).try_cast("double") * factor).try_cast("int")

    ok = ~_empty(lab) & (F.size(nums) >= 2)
    return F.when(ok, F.struct(
        amount(0).alias("salaire_min"),
        amount(1).alias("salaire_max"),
        period.alias("salaire_periode"),
    )).otherwise(F.struct(
        F.lit(None).cast("int").alias("salaire_min"),
        F.lit(None).cast("int").alias("salaire_max"),
        F.lit(None).cast("string").alias("salaire_periode"),
    ))


def salary_from_text(label) -> Column:
    """Annual min, annual max and period from an FT salary label, as a struct.

    ASCII spaces are deleted, then every ``[0-9]+([.,][0-9]+)?`` is read
    (comma as decimal point).  Fewer than two numbers give three NULLs; the
    first is the minimum and the second the maximum, never reordered.  The
    period comes from the lower-cased label, first rule winning: 'an' →
    annual ×1, 'mensuel'/'mois' → monthly ×12, 'horaire'/'heure' → hourly
    ×1820, else annual ×1.  Products are truncated; beyond int range → NULL.
    """
    return salary_struct(label, F.lower(_col(label)), salary_numbers(label))


def with_salary(df, label, out: str = "_salary"):
    """Add the salary struct as ``out``, lower-casing and scanning the label once per row."""
    return (df.withColumn("_salary_low", F.lower(_col(label)))
            .withColumn("_salary_nums", salary_numbers(label))
            .withColumn(out, salary_struct(label, "_salary_low", "_salary_nums"))
            .drop("_salary_low", "_salary_nums"))


def annualize(amount, period) -> Column:
    """Structured amount to an annual int: daily ×220, monthly ×12, else ×1.

    The period match is case-sensitive; the product is truncated and NULL
    beyond the int range.
    """
    p = _col(period)
    factor = F.when(p == "daily", F.lit(220.0)).when(p == "monthly", F.lit(12.0)).otherwise(F.lit(1.0))
    return (_col(amount).cast("double") * factor).try_cast("int")


def experience_years(label) -> Column:
    """Years from an FT experience label.

    NULL or '' → NULL; contains 'débutant' (any case) → 0; else the first
    run of ASCII digits whatever its unit, NULL without digits.
    """
    lab = _col(label)
    return (
        F.when(_empty(lab), F.lit(None).cast("int"))
        .when(F.lower(lab).contains("débutant"), F.lit(0))
        .otherwise(F.regexp_extract(lab, r"[0-9]+", 0).try_cast("int"))
    )


def truncate_to_int(x) -> Column:
    """A double truncated toward zero to int; NULL if NULL or out of range."""
    return _col(x).try_cast("int")


def _lookup(key: Column, mapping: dict[str, str], default: Column) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = (F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v)))
    return expr.otherwise(default)


def contract_label(code, source) -> Column:
    """One of six contract labels, or the code unchanged when unknown.

    FT keys are the first three letters of the lower-cased code, WTTJ keys
    the whole lower-cased code.  NULL or '' gives NULL.
    """
    c, s = _col(code), _col(source)
    low = F.lower(c)
    return (
        F.when(_empty(c), F.lit(None).cast("string"))
        .when(s == SOURCE_FT, _lookup(F.substring(low, 1, 3), FT_CONTRACT_CODES, c))
        .when(s == SOURCE_WTTJ, _lookup(low, WTTJ_CONTRACT_CODES, c))
        .otherwise(c)
    )


def remote_code(code, source=None) -> Column:
    """Stored remote value of a WTTJ code (case-sensitive), else NULL.

    FT offers carry no remote code: pass their source to get NULL.
    """
    value = _lookup(_col(code), WTTJ_REMOTE_CODES, F.lit(None).cast("string"))
    if source is None:
        return value
    return F.when(_col(source) == SOURCE_WTTJ, value).otherwise(F.lit(None).cast("string"))


# ISO 8601 date or date-time: yyyy-MM-dd, optionally a time, fraction and zone.
ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)


def iso_calendar_date(text) -> Column:
    """The calendar date written at the start of an ISO 8601 text.

    The zone is ignored (no shift), so '2024-03-01T00:30:00+02:00' is March 1.
    NULL, empty, non-ISO text and impossible dates such as 2024-02-30 give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_TIME), F.substring(t, 1, 10).try_cast("date"))


def public_offer_url(org_slug, slug) -> Column:
    """Public WTTJ offer URL; NULL unless both slugs are non-empty."""
    o, s = _col(org_slug), _col(slug)
    return F.when(~_empty(o) & ~_empty(s), F.concat(F.lit(WTTJ_OFFER_URL_PREFIX), o, F.lit("/jobs/"), s))


def first_field(array, field: str) -> Column:
    """A field of an array's first element; NULL for a NULL or empty array."""
    return F.get(_col(array), 0).getField(field)
