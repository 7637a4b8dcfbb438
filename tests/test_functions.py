"""Column expressions on small hand-built rows, including odd and boundary values.

Every title, employer, label and page below is made up for the tests.
"""

import datetime
import hashlib

import pytest
from pyspark.sql import functions as F

from offerlens.functions import display as D
from offerlens.functions import labels as L
from offerlens.functions import parsing as P
from offerlens.functions import text as X
from offerlens.functions.skills import tag_skills

NBSP = "\u00a0"


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def col_values(spark, expr, values, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r["r"] for r in df.select(expr.alias("r")).collect()]


@pytest.mark.parametrize("label,expected", [
    ("31000 puis 33000 par an", (31000, 33000, "annuel")),
    ("entre 1900 et 2100 par mois", (22800, 25200, "mensuel")),
    ("13 ou 14 l'heure", (23660, 25480, "horaire")),
    ("", (None, None, None)),
    (None, (None, None, None)),
    ("Rémunération à convenir", (None, None, None)),
    ("Annuel de 40 000,00 Euros à 50 000,00 Euros sur 12 mois", (40000, 50000, "annuel")),
    ("Annuel de 45000 EUR", (None, None, None)),
    ("Annuel de 45000 Euros sur 12 mois", (45000, 12, "annuel")),
    ("Mensuel de 2500.0 Euros sur 12.0 mois", (30000, 144, "mensuel")),
    ("Mensuel de 3000 à 3500 EUR selon ancienneté", (3000, 3500, "annuel")),
    ("Horaire de 12 à 15 Euros sur 12 mois", (144, 180, "mensuel")),
    ("Horaire de 11,65 à 12,35 EUR", (21203, 22477, "horaire")),
    (f"De 40{NBSP}000 à 50{NBSP}000 EUR", (40, 0, "annuel")),
    ("Mensuel de 3000 3500", (None, None, None)),
    ("Mensuel de 9999999999 à 1", (None, 12, "mensuel")),
])
def test_salary_text(spark, label, expected):
    r = one(spark, P.salary_from_text(F.col("x")), label)
    assert (r["salaire_min"], r["salaire_max"], r["salaire_periode"]) == expected


def test_annualize(spark):
    df = spark.createDataFrame([(500.0, "daily"), (3000.0, "monthly"), (20.0, "hourly"), (3000.0, "Monthly"),
                                (None, "daily"), (1e12, "yearly"), (45000.9, None)], "a double, p string")
    got = [r[0] for r in df.select(P.annualize("a", "p")).collect()]
    assert got == [110000, 36000, 20, 3000, None, None, 45000]


@pytest.mark.parametrize("label,years", [
    ("Débutant accepté", 0), ("DÉBUTANT ACCEPTÉ", 0), ("3 An(s)", 3), ("6 mois", 6), ("Expérience exigée", None),
    ("Expérience exigée de 10 An(s)", 10), ("", None), (None, None), ("Debutant accepté", None),
    ("99999999999 An(s)", None),
])
def test_experience(spark, label, years):
    assert one(spark, P.experience_years("x"), label) == years


@pytest.mark.parametrize("source,code,label", [
    ("france-travail", "CDI", "CDI"), ("france-travail", "MIS", "Intérim"), ("france-travail", "STA", "Stage"),
    ("france-travail", "cdi intérimaire", "CDI"), ("france-travail", "Lib", "Lib"), ("france-travail", "", None),
    ("france-travail", None, None), ("wttj", "full_time", "CDI"), ("wttj", "internship", "Stage"),
    ("wttj", "apprenticeship", "Alternance"), ("wttj", "Full_Time", "CDI"), ("wttj", "VIE", "VIE"),
    ("other", "cdi", "cdi"),
])
def test_contract(spark, source, code, label):
    df = spark.createDataFrame([(code, source)], "c string, s string")
    assert df.select(P.contract_label("c", "s")).first()[0] == label


def test_remote(spark):
    got = col_values(spark, P.remote_code("x"), ["fulltime", "partial", "punctual", "no", "Partial", "unknown", "", None])
    assert got == ["fulltime", "hybrid", "punctual", "no", None, None, None, None]


@pytest.mark.parametrize("text,date", [
    ("2024-03-01T00:30:00+02:00", datetime.date(2024, 3, 1)),
    ("2024-01-13T22:23:59.180Z", datetime.date(2024, 1, 13)),
    ("2024-01-13", datetime.date(2024, 1, 13)),
    ("2024-02-30T10:00:00Z", None),
    ("", None), (None, None), ("13/01/2024", None), ("2024-1-3", None),
])
def test_iso_date(spark, text, date):
    assert one(spark, P.iso_calendar_date("x"), text) == date


def test_public_url(spark):
    df = spark.createDataFrame([("acme", "job-1"), ("acme", ""), (None, "job-1"), ("a b", "j%")], "o string, s string")
    got = [r[0] for r in df.select(P.public_offer_url("o", "s")).collect()]
    base = "https://www.welcometothejungle.com/fr/companies/"
    assert got == [base + "acme/jobs/job-1", None, None, base + "a b/jobs/j%"]


@pytest.mark.parametrize("html,text", [
    ("<p>R&amp;D&nbsp;SQL</p>", "R D SQL"),
    ("l&#39;API", "l&#39;API"),
    (None, ""), ("", ""),
    ("<script>var a = 1;</script>  x\n\ty", "var a = 1; x y"),
    (f"a{NBSP}{NBSP}b c\x1fd", "a b c d"),
])
def test_clean_html(spark, html, text):
    assert one(spark, X.clean_html("x"), html) == text


def test_description(spark):
    df = spark.createDataFrame([(["Build", None, "Run"], "<b>Profil</b>"), (None, None), ([], "x")],
                               "m array<string>, p string")
    got = [r[0] for r in df.select(X.build_description("m", "p")).collect()]
    assert got == ["Build Run Profil", " ", " x"]


def _key(spark, t, e, v):
    df = spark.createDataFrame([(t, e, v)], "t string, e string, v string")
    return df.select(X.fingerprint("t", "e", "v")).first()[0]


def test_fingerprint(spark):
    base = _key(spark, "Soudeur naval", "Chantier Bleu", "Brest")
    assert base == hashlib.md5(b"soudeur naval|chantier bleu|brest").hexdigest()
    assert _key(spark, "SOUDEUR Naval", "chantier bleu", "BREST") == base
    assert _key(spark, "\tSoudeur   naval", "Chantier Bleu ", f"{NBSP}Brest") == base
    assert _key(spark, "Soudeur naval", "Brest", "Chantier Bleu") != base
    assert _key(spark, "Soudeur naval", "Chantier Blèu", "Brest") != base
    assert _key(spark, None, None, None) == hashlib.md5(b"||").hexdigest()


@pytest.mark.parametrize("text,has,lacks", [
    ("Vous codez en PYTHON ; un peu de sql aide.", ["python", "sql"], []),
    ("(docker)/aws", ["aws", "docker"], []),
    ("mysqldump, newsql", [], ["sql"]),
    ("git+dbt\nairflow|spark, ci/cd.", ["airflow", "ci/cd", "dbt", "git", "spark"], []),
    ("rémunération", [], ["r"]),
    ("R&D", ["r"], []),
    ("python3", [], ["python"]),
    ("pyspark", ["pyspark"], ["spark"]),
    ("Azure Synapse, scikit-learn", ["azure", "azure synapse", "scikit", "scikit-learn", "synapse"], ["sklearn"]),
    ("power_bi and powerbi", ["powerbi"], ["power bi"]),
    ("the power of BI", [], ["power bi", "power"]),
    ("xpower bi, bi power; Power BI", ["power bi"], []),
])
def test_skills(spark, text, has, lacks):
    got = one(spark, tag_skills("x"), text)
    assert got == sorted(got)
    assert set(has) <= set(got)
    assert not set(lacks) & set(got)


def test_skills_exact_sets(spark):
    assert one(spark, tag_skills("x"), None) == []
    assert one(spark, tag_skills("x"), "") == []
    assert one(spark, tag_skills("x"), "Azure Synapse, scikit-learn") == [
        "azure", "azure synapse", "scikit", "scikit-learn", "synapse"]
    assert one(spark, tag_skills("x", ["c++", "go"]), "C++ and Go, not golang") == ["c++", "go"]


def test_experience_band(spark):
    got = col_values(spark, L.experience_band("x"), [2, 3, 5, 6, None, -1, 0], "x int")
    assert got == ["Junior (0-2 ans)", "Confirmé (3-5 ans)", "Confirmé (3-5 ans)", "Senior (5+ ans)",
                   "Non renseigné", "Junior (0-2 ans)", "Junior (0-2 ans)"]


def test_contract_group(spark):
    got = col_values(spark, L.contract_group("x"), ["CDI", "cdi", "Intérim", "VIE", None])
    assert got == ["CDI", "Autre", "Intérim", "Autre", "Autre"]


def test_employer_type(spark):
    rows = [("Acme", None), ("Acme", "199"), ("Acme", "200"), ("Acme", "5000"), ("Acme", "5001"),
            ("Acme", "6 à 9 salariés"), ("Catalane Data", "10"), ("Santalane Conseil", None),
            ("Acme", " +6000 "), ("Acme", "-3"), ("Acme", ""), (None, "20000"), ("CAPGEMINI", "50")]
    df = spark.createDataFrame(rows, "e string, t string")
    got = [r[0] for r in df.select(L.employer_type("e", "t")).collect()]
    assert got == ["Startup", "Startup", "Autre", "Autre", "Grand groupe", "Autre", "ESN", "ESN",
                   "Grand groupe", "Startup", "Autre", "Grand groupe", "ESN"]


def test_role(spark):
    titles = ["Business Analyste", "Cloud Security Engineer", "Ingénieur sécurité", "Senior Data Engineer",
              "QA Tester", None, "Développeur Fullstack", "MLOps", "Product Owner Data"]
    got = col_values(spark, L.role("x"), titles)
    assert got == ["Data Analyst", "Cloud Engineer", "Autre", "Data Engineer", "QA Engineer", "Autre",
                   "Dev Full Stack", "MLOps", "Product Owner"]


def test_regions(spark):
    df = spark.createDataFrame([("76 - Lillebonne", None), ("974 - Saint-Denis", None), ("Lyon", "Rhône"),
                                (None, None), ("Orleans", None)], "ville string, region string")
    got = [sorted(r[0]) for r in df.select(L.matched_regions()).collect()]
    assert got == [["Hauts-de-France", "Normandie"], ["Auvergne-Rhône-Alpes"], ["Auvergne-Rhône-Alpes"], [], []]


def test_plausible_salary(spark):
    got = col_values(spark, L.plausible_salary("x"), [15000, 15001, 199999, 200000, None], "x int")
    assert got == [False, True, True, False, False]


def test_recency(spark):
    d = datetime.date
    got = col_values(spark, L.is_new("2024-01-31", "x"),
                     [d(2024, 1, 29), d(2024, 1, 28), d(2024, 2, 1), None], "x date")
    assert got == [True, False, True, False]


def test_salary_display(spark):
    df = spark.createDataFrame([(40000, 50000), (40000, None), (40000, 0), (None, 5), (0, 5), (1234567, -5)],
                               "a int, b int")
    got = [r[0] for r in df.select(D.salary_text("a", "b")).collect()]
    assert got == ["40,000-50,000 €", "40,000 €", "40,000 €", "N/R", "N/R", "1,234,567--5 €"]


def test_skills_text_and_date(spark):
    df = spark.createDataFrame([(["a", "b", "c", "d", "e"], datetime.date(2024, 1, 5)), ([], None)],
                               "s array<string>, d date")
    got = df.select(D.skills_text("s"), D.date_text("d")).collect()
    assert [tuple(r) for r in got] == [("a, b, c, d", "05/01/2024"), ("N/R", None)]


def test_link_and_anchor(spark):
    # Made-up offers for the test.
    df = spark.createDataFrame([
        ("wttj", "https://x/y", "Dev <Senior>", "A&B"),
        ("wttj", None, "Data Engineer", None),
        ("france-travail", "https://ignored", "Ingé \"Data\"", "Société ~ X*"),
    ], "source string, url_publique string, titre string, entreprise string")
    link = D.offer_url()
    rows = df.select(link.alias("u"), D.offer_anchor(link).alias("a")).collect()
    assert rows[0]["u"] == "https://x/y"
    assert rows[0]["a"] == '<a href="https://x/y" target="_blank">Dev &lt;Senior&gt;</a>'
    assert rows[1]["u"] == "https://www.google.com/search?q=Data+Engineer++site:welcometothejungle.com"
    assert rows[2]["u"] == ("https://www.google.com/search?q=Ing%C3%A9+%22Data%22+Soci%C3%A9t%C3%A9+%7E+X*"
                            "+site:francetravail.fr")
    assert "&quot;Data&quot;" in rows[2]["a"]
