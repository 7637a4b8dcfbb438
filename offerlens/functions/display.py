"""Display columns of the offer listing: links, anchors, salary and skill text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..vocab import SEARCH_URL_PREFIX, SITE_FT, SITE_WTTJ, SOURCE_WTTJ


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def html_escape(c) -> Column:
    """Escape & < > " ' for safe use in HTML text and attributes."""
    x = _col(c)
    for raw, esc in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        x = F.replace(x, F.lit(raw), F.lit(esc))
    return x


def offer_url(source="source", url="url_publique", title="titre", employer="entreprise") -> Column:
    """The public URL of a WTTJ offer, else a site-restricted web search URL.

    Search terms are form-encoded as UTF-8 (space as '+'), NULL as ''.
    """
    s = _col(source)
    site = F.when(s == SOURCE_WTTJ, F.lit(SITE_WTTJ)).otherwise(F.lit(SITE_FT))
    search = F.concat(
        F.lit(SEARCH_URL_PREFIX),
        F.url_encode(F.coalesce(_col(title), F.lit(""))),
        F.lit("+"),
        F.url_encode(F.coalesce(_col(employer), F.lit(""))),
        F.lit("+site:"),
        site,
    )
    return F.when((s == SOURCE_WTTJ) & _col(url).isNotNull(), _col(url)).otherwise(search)


def offer_anchor(link, title="titre") -> Column:
    """An HTML anchor opening the link in a new tab, title as its text."""
    return F.concat(
        F.lit('<a href="'), html_escape(link), F.lit('" target="_blank">'),
        html_escape(F.coalesce(_col(title), F.lit(""))), F.lit("</a>"),
    )


def salary_text(low="salaire_min", high="salaire_max") -> Column:
    """'N/R', '40,000 €' or '40,000-50,000 €' (min and max not reordered)."""
    lo, hi = _col(low), _col(high)
    return (
        F.when(lo.isNull() | (lo == 0), F.lit("N/R"))
        .when(hi.isNull() | (hi == 0), F.concat(F.format_number(lo, 0), F.lit(" €")))
        .otherwise(F.concat(F.format_number(lo, 0), F.lit("-"), F.format_number(hi, 0), F.lit(" €")))
    )


def skills_text(skills="skills_nlp", n: int = 4) -> Column:
    """The first n skills in stored order joined by ', ', or 'N/R' when none."""
    a = _col(skills)
    return F.when(F.coalesce(F.size(a), F.lit(0)) <= 0, F.lit("N/R")).otherwise(F.array_join(F.slice(a, 1, n), ", "))


def date_text(date="date_publication") -> Column:
    """The date as dd/MM/yyyy."""
    return F.date_format(_col(date), "dd/MM/yyyy")
