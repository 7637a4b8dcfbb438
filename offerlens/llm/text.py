"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, whatever the locale."""
    return F.translate(text, UPPER, LOWER)


def trimmed(text: Column) -> Column:
    """Text without blanks at both ends; NULL reads as empty."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))


def words(text: Column) -> Column:
    """Words between runs of blanks, in order; an array without elements if there are none."""
    plain = trimmed(text)
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, r"[\x20\x09-\x0D]+"))


def lines(text: Column) -> Column:
    """Lines between newlines; NULL and empty text are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)
