"""Allow or block web pages by address: written rules first, a learned judgement for the rest.

Host names run words together, so they are first split into words: the split whose words are likeliest in the
pages' own text (unigram Viterbi).  Multinomial naive Bayes then scores the words of host and path.  It learns
from the addresses that a written rule decides.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.text import ascii_lower
from offerlens.session import table_path

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
LONGEST_WORD = 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is NULL or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1, F.length(rest) + 1), r"^[^?#]*", 0)
    return ascii_lower(host), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host, then start of the path) that fits; it holds for subdomains too.  NULL if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def split_names(names: DataFrame, texts: DataFrame) -> DataFrame:
    """Per distinct ``name`` (letters only) its likeliest words as an array, by the word counts of ``texts`` (text).

    Only parts of names are looked up among the words, so the vocabulary stays distributed.  A part that no text
    has as a word is possible, but a tenth as likely with each letter more.
    """
    names = names.where("name != ''").distinct()
    counted = (texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
               .where(F.length("word") <= LONGEST_WORD).groupBy("word").count())
    total = counted.agg(F.sum("count")).first()[0] or 1
    parts = (names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
             .select("name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1)))
                     .alias("size"))
             .withColumn("word", F.substr("name", "start", "size")))
    known = parts.join(counted, "word").groupBy("name").agg(F.collect_list(F.struct("word", "count")).alias("known"))

    @F.pandas_udf("array<string>")
    def likeliest(name: pd.Series, known: pd.Series) -> pd.Series:
        def split(name: str, known: list | None) -> list[str]:
            count = {k["word"]: k["count"] for k in (known if known is not None else [])}
            best: list[tuple[float, int]] = [(0.0, 0)]
            for end in range(1, len(name) + 1):
                best.append(max((best[start][0] + math.log(count.get(name[start:end], 10.0 ** (start - end)) / total), start)
                                for start in range(max(0, end - LONGEST_WORD), end)))
            words, end = [], len(name)
            while end:
                words.append(name[best[end][1]:end])
                end = best[end][1]
            return words[::-1]
        return pd.Series([split(n, k) for n, k in zip(name, known, strict=True)], dtype=object)

    return names.join(known, "name", "left").select("name", likeliest("name", "known").alias("words"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Per page: page_id, host, path, ``rule`` (NULL if none fits), ``verdict`` and ``block_score``.

    The verdict is the rule's, else block if the address's words are likelier among blocked addresses
    (``block_score``, a log ratio, above 0), else allow.  If the rules decide no page, or only one way, every score is 0 and
    other pages are allowed.  NULL and malformed addresses have an empty host and path.  Equal addresses are scored once.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(said)).otherwise(verdict)
    addresses = urls.groupBy("host", "path", "rule").agg(F.count(F.lit(1)).alias("pages")).withColumn("said", verdict)

    letters = F.regexp_extract_all("host", F.lit("[a-z]+"), F.lit(0))
    named = addresses.select("host").distinct().select("host", F.posexplode(letters).alias("at", "name"))
    texts = pages.select(F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("text"))
    split = split_names(named.select("name"), texts)
    hosts = named.join(split, "name").select("host", F.explode("words").alias("word")).select(
        "host", F.concat(F.lit("host:"), "word").alias("word"))
    steps = F.filter(F.split(F.lower("path"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    paths = addresses.select("host", "path", "rule", "said", "pages", F.explode(steps).alias("word")).withColumn(
        "word", F.concat(F.lit("path:"), F.regexp_replace("word", r"^\d+$", "number")))
    tokens = paths.unionByName(addresses.join(hosts, "host").select(paths.columns))

    blocked, allowed = (F.sum(F.when(F.col("said") == said, F.col("pages")).otherwise(0)) for said in ("block", "allow"))
    counts = tokens.where("said IS NOT NULL").groupBy("word").agg(blocked.alias("blocked"), allowed.alias("allowed"))
    words = counts.agg(F.sum("blocked"), F.sum("allowed"), F.count(F.lit(1))).first()
    given = addresses.agg(blocked, allowed).first()
    scored = addresses.select("host", "path", F.lit(0.0).alias("block_score"))
    if words[0] and words[1]:
        ratio = F.log((F.col("blocked") + 1) / (words[0] + words[2])) - F.log((F.col("allowed") + 1) / (words[1] + words[2]))
        sums = tokens.join(counts.select("word", ratio.alias("ratio")), "word").groupBy("host", "path").agg(F.sum("ratio").alias("ratio"))
        scored = addresses.select("host", "path").join(sums, ["host", "path"], "left").select(
            "host", "path", (F.coalesce("ratio", F.lit(0.0)) + math.log(given[0] / given[1])).alias("block_score"))
    learned = F.when(F.col("block_score") > 0, "block").otherwise("allow")
    return urls.join(scored, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce(verdict, learned).alias("verdict"), "block_score")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")))
