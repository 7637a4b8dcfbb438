"""Text cleaning expressions: whitespace, HTML, descriptions and fingerprints.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class of Unicode white space (no-break spaces included) plus the
# four information separators U+001C-U+001F, which Python's \s also accepts.
WS = r"(?U)[\s\x{1C}-\x{1F}]"
WS_RUN = WS + "+"
# A word character: Unicode letter, digit or underscore.
WORD = r"[\p{L}\p{N}_]"
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_ws(c) -> Column:
    """Collapse every white-space run to one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), WS_RUN, " "))


def clean_html(c) -> Column:
    """Strip tags and named entities, then normalise spacing; NULL gives ''.

    Tags become one space, named entities such as ``&amp;`` become one space
    (they are removed, not decoded), numeric entities and the text of script
    or style elements stay.
    """
    text = F.coalesce(_col(c), F.lit(""))
    text = F.regexp_replace(text, r"<[^>]+>", " ")
    text = F.regexp_replace(text, r"&[a-zA-Z]+;", " ")
    return collapse_ws(text)


def build_description(missions, profile) -> Column:
    """Missions joined by spaces, one space, then the cleaned profile.

    Not trimmed: no missions and no profile give a single space.
    """
    m = F.coalesce(F.array_join(_col(missions), " "), F.lit(""))
    return F.concat(m, F.lit(" "), clean_html(profile))


def fingerprint_part(c) -> Column:
    """One fingerprint part: NULL as '', lower case, spacing collapsed."""
    return collapse_ws(F.lower(F.coalesce(_col(c), F.lit(""))))


def fingerprint(title, employer, city) -> Column:
    """Hex MD5 of the normalised title, employer and city joined by '|'."""
    return F.md5(F.concat_ws("|", fingerprint_part(title), fingerprint_part(employer), fingerprint_part(city)))


def is_blank(c) -> Column:
    """True when the text is NULL, empty or only white space."""
    return F.coalesce(F.regexp_replace(_col(c), WS_RUN, "") == "", F.lit(True))
