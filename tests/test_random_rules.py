"""Text rules on random odd strings, against a direct Python statement of each rule.

All strings are made up by a seeded generator: accents, no-break and other
Unicode spaces, information separators, tags, entities, digits with comma or
dot decimals, and fragments of skill names glued to letters or punctuation.
"""

import hashlib
import random
import re

import regex

from offerlens.functions import parsing as P
from offerlens.functions import text as X
from offerlens.functions.skills import tag_skills

PIECES = [
    "python", "Python3", "SQL", "nosql", "r", "R&D", "ci/cd", "CI/CD", "power bi", "power  bi", "powerbi",
    "scikit-learn", "scikit", "azure synapse", "Azure", "pyspark", "spark", "k8s", "pub/sub", "google cloud",
    "rémunération", "équipe", "données", "Débutant", "ancienneté", "mois", "Mensuel", "Annuel", "Horaire",
    "heure", "an", "sur 12 mois", "EUR", "€", "k€", "à", "de", "40 000", "3000", "11,65", "12.35", "2500.0",
    "<p>", "</p>", "<br/>", "<b>", "&amp;", "&nbsp;", "&#39;", "&eacute;", "<", ">", "&",
    " ", "  ", "\u00a0", "\u202f", "\u2009", "\t", "\n", "\x1c", "\x1f", "\u3000", "\u2028",
    ",", ".", ";", ":", "/", "-", "_", "(", ")", "'", "\"", "1", "42", "x", "é", "ß", "ü",
]


def strings(seed, n=400, max_pieces=12):
    rnd = random.Random(seed)
    out = ["", None, " ", "\u00a0"]
    while len(out) < n:
        out.append("".join(rnd.choice(PIECES) for _ in range(rnd.randint(1, max_pieces))))
    return out


def spark_values(spark, expr, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r[1] for r in df.select("i", expr.alias("r")).orderBy("i").collect()]


WS_RUN = re.compile(r"[\s\x1c-\x1f]+")


def py_collapse(s):
    return WS_RUN.sub(" ", s).strip(" ")


def py_fingerprint(t, e, c):
    return hashlib.md5("|".join(py_collapse((x or "").lower()) for x in (t, e, c)).encode("utf-8")).hexdigest()


def test_fingerprint_matches_python_rule(spark):
    a, b, c = strings(2, 300), strings(3, 300), strings(4, 300)
    df = spark.createDataFrame(list(zip(range(300), a, b, c)), "i int, t string, e string, c string")
    got = [r[0] for r in df.orderBy("i").select(X.fingerprint("t", "e", "c")).collect()]
    for t, e, cc, g in zip(a, b, c, got):
        assert g == py_fingerprint(t, e, cc), repr((t, e, cc))


def test_cleaned_html_has_no_tags_entities_or_double_spaces(spark):
    got = spark_values(spark, X.clean_html("x"), strings(5))
    for text in got:
        assert not re.search(r"&[a-zA-Z]+;|\s\s|^\s|\s$", text), repr(text)
    plain = [" ".join(random.Random(i).choices(["données", "SQL", "a-b", "42"], k=5)) for i in range(50)]
    assert spark_values(spark, X.clean_html("x"), plain) == plain
    assert spark_values(spark, X.clean_html("x"), [f"<li>{t}</li><br>" for t in plain]) == plain


def test_salary_scales_with_its_period(spark):
    rnd = random.Random(6)
    pairs = [(rnd.randint(1, 9000), rnd.randint(1, 9000)) for _ in range(60)]
    for word, period, factor in (("Annuel", "annuel", 1), ("Mensuel", "mensuel", 12), ("Horaire", "horaire", 1820)):
        got = spark_values(spark, P.salary_from_text("x"), [f"{word} : {a} / {b}" for a, b in pairs])
        assert [tuple(g) for g in got] == [(a * factor, b * factor, period) for a, b in pairs]


def test_years_are_the_first_number_whatever_surrounds_it(spark):
    values = {f"{before}{n}{after}": n for n in (1, 7, 12) for before in ("", "Au moins ", "(") for after in ("", " ans", " à 20 ans", "+")}
    assert spark_values(spark, P.experience_years("x"), list(values)) == list(values.values())


ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?")


def py_iso_date(text):
    import datetime
    if text is None or not ISO.fullmatch(text):
        return None
    try:
        return datetime.date.fromisoformat(text[:10])
    except ValueError:
        return None


def test_iso_dates_match_python_rule(spark):
    rnd = random.Random(8)

    def text():
        y, m, d = rnd.choice(["2024", "2023", "0001", "24"]), rnd.choice(["01", "02", "13", "1", "00"]), \
            rnd.choice(["01", "29", "30", "31", "00", "7"])
        tail = rnd.choice(["", "T00:30:00Z", "T23:59:59.180Z", "T10:00:00+02:00", "T10:00", " 10:00:00",
                           "T10:00:00+0200", "Z", "T25", "x", "T10:00:00.5-05"])
        return f"{y}-{m}-{d}{tail}"
    values = ["", None, "13/01/2024"] + [text() for _ in range(400)]
    got = spark_values(spark, P.iso_calendar_date("x"), values)
    for v, g in zip(values, got):
        assert g == py_iso_date(v), repr(v)
