"""Whole-word skill tagging of free text.

A skill matches when it occurs literally in the lower-cased text and the
characters on both sides are not word characters (or are the text's ends).
Skills are tested independently, so overlapping matches all count:
"azure synapse" yields "azure", "synapse" and "azure synapse".

Plan: skills made only of word characters are found by splitting the text
once on non-word runs and keeping the tokens found in the vocabulary (a
hash-set membership test per token, independent of the vocabulary size).
Only the few skills that hold spaces or punctuation ("ci/cd", "power bi")
need a regex, and only in texts that hold each of their words as a token.
One alternation regex would be wrong: it cannot report overlapping matches.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..vocab import DEFAULT_SKILLS
from .text import NON_WORD_RUN, WORD

_PLAIN_WORD = re.compile(r"^\w+$")


def _java_quote(s: str) -> str:
    return r"\Q" + s.replace(r"\E", r"\E\\E\Q") + r"\E"


def split_vocabulary(skills) -> tuple[list[str], list[str]]:
    """Split a vocabulary into single-word skills and phrase skills."""
    words, phrases = [], []
    for s in dict.fromkeys(x.lower() for x in skills):
        (words if _PLAIN_WORD.match(s) else phrases).append(s)
    return words, phrases


def skill_text(text) -> Column:
    """The text skills are searched in: lower-cased, NULL as ''."""
    return F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def tag_skills(text, skills=DEFAULT_SKILLS, lowered: bool = False) -> Column:
    """Distinct matched skills, ascending by code point; [] for NULL or ''.

    With ``lowered`` the input is already ``skill_text``; projecting it once
    in its own column lets every pattern read it without lower-casing again.
    """
    src = (F.col(text) if isinstance(text, str) else text) if lowered else skill_text(text)
    words, phrases = split_vocabulary(skills)
    parts = {p: re.findall(r"\w+", p) for p in phrases}
    known = sorted({*words, *(w for p in phrases for w in parts[p])})
    tokens = F.filter(F.split(src, NON_WORD_RUN), lambda tok: tok.isin(*known)) if known \
        else F.array().cast("array<string>")

    def matched(seen: Column) -> Column:
        hits = []
        for p in phrases:
            # The literal comes first: the regex engine then skips ahead to it.
            hit = src.rlike(f"{_java_quote(p)}(?<!{WORD}{_java_quote(p)})(?!{WORD})")
            for w in reversed(parts[p]):
                hit = F.array_contains(seen, w) & hit
            hits.append(F.when(hit, F.lit(p)))
        found = F.filter(seen, lambda tok: tok.isin(*sorted(words))) if words else F.array().cast("array<string>")
        return F.concat(found, F.array_compact(F.array(*hits))) if hits else found

    # The one-element array names the tokens, so that the text is split once.
    return F.array_sort(F.array_distinct(F.flatten(F.transform(F.array(tokens), matched))))
