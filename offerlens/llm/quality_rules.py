"""Quality filter: two fixed rules, then an ordered list of threshold rules learned from labelled documents.

The list is learned by sequential covering.  Each rule is a conjunction of thresholds on a document's
statistics that picks out bad documents; it grows by information gain on two thirds of the labelled rows, is
pruned on the last third, and the rows it covers are set aside before the next rule.  The learner reads only
counts per cell of binned statistics, so its input does not grow with the corpus.  The learned list is one
conditional expression: the first rule that fits rejects the document.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.text import BLANKS, lines, trimmed, words
from offerlens.llm.stored import stored
from offerlens.session import table_path

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
MIN_PRECISION = 0.9
MIN_COVERED = 10
MAX_RULES = 8
MAX_CONDITIONS = 3


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, all counted over the whole text.

    ``n_repeat_words`` counts the words inside three-word windows that occur twice or more.  Each window's hash
    carries its position in the low bits; after one sort of numbers, equal windows are neighbours, so no text is
    shuffled.  NULL and blank texts have zero words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    filled = F.filter(lines(text), lambda line: trimmed(line) != "")
    df = (docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
          .select("doc_id", "text", words(F.col("text")).alias("words"), filled.alias("filled"))
          .select("doc_id", F.size("words").alias("n"),
                  F.length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
                  (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                  (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
                  F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
          .withColumn("low", F.expr("shiftleft(1L, cast(ceil(log2(n + 2)) as int)) - 1")))
    windows = F.when(F.col("n") >= 3, F.transform(
        F.sequence(F.lit(0), F.col("n") - 3),
        lambda i: F.xxhash64(F.get("hashes", i), F.get("hashes", i + 1), F.get("hashes", i + 2))
        .bitwiseAND(F.bitwise_not("low")).bitwiseOR(i.cast("long")))).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn("sorted", F.sort_array(windows))

    def twin(x: Column, i: Column) -> Column:
        other = F.get("sorted", i)
        return F.coalesce(other.bitwiseXOR(x) <= F.col("low"), F.lit(False)) & F.coalesce(
            other.bitwiseXOR(x) >= 0, F.lit(False))

    df = df.withColumn("repeats", F.sort_array(F.transform(
        F.filter("sorted", lambda x, i: twin(x, i - 1) | twin(x, i + 1)), lambda x: x.bitwiseAND(F.col("low")))))
    start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("covered"))
    covered = F.aggregate("repeats", start, lambda acc, p: F.struct(
        p.alias("last"), (acc["covered"] + F.least(F.lit(3), p - acc["last"])).alias("covered")),
        lambda acc: acc["covered"])
    return df.select("doc_id", F.col("n").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
                     covered.alias("n_repeat_words"))


def features() -> dict[str, Column]:
    """What learned rules may test, each between comparable bounds whatever the document's length."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {"n_words": F.col("n_words").cast("double"), "word_length": F.col("word_chars") / n,
            "symbols": F.col("n_symbols") / n, "repeated_lines": F.col("n_dup_lines") / n,
            "repeated_words": F.col("n_repeat_words") / n}


@dataclass(frozen=True)
class Condition:
    """One threshold test on a feature: above it, or at most it."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


def learn_rules(labelled: DataFrame, min_precision: float = MIN_PRECISION, min_covered: int = MIN_COVERED,
                max_rules: int = MAX_RULES, max_conditions: int = MAX_CONDITIONS) -> list[list[Condition]]:
    """Ordered rules for bad documents from rows of document statistics with a boolean column ``good``.

    Rows whose ``good`` is NULL teach nothing.  Without bad rows, or if no rule is precise enough on the rows
    held back for pruning, the list is empty and nothing is rejected.  The driver sees counts per cell only.
    """
    named = labelled.where(F.col("good").isNotNull()).select(
        "good", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"), *[v.alias(k) for k, v in features().items()])
    names = list(features())
    cuts: dict[str, list[float]] = {name: [] for name in names}
    for row in named.groupBy("good").agg(*[F.percentile_approx(c, list(QUANTILES), 1000).alias(c) for c in names]).collect():
        cuts = {name: sorted({*cuts[name], *row[name]}) for name in names}
    cell = [sum([(F.col(c) > t).cast("int") for t in cuts[c]], F.lit(0)).alias(c) for c in names]
    cells = [(row["good"], row["held"], tuple(row[c] for c in names), row["count"])
             for row in named.select("good", "held", *cell).groupBy("good", "held", *names).count().collect()]
    tests = [(k, above, j) for k, name in enumerate(names) for j in range(len(cuts[name])) for above in (True, False)]

    def fits(at: tuple, rule: list) -> bool:
        return all((at[k] > j) == above for k, above, j in rule)

    def tally(rows: list, held: bool, rule: list) -> tuple[int, int]:
        counts = [0, 0]
        for good, part, at, n in rows:
            if part == held and fits(at, rule):
                counts[good] += n
        return counts[0], counts[1]

    def precision(bad: int, good: int) -> float:
        return bad / (bad + good) if bad else 0.0

    learned = []
    while len(learned) < max_rules:
        rule: list = []
        bad, good = tally(cells, False, rule)
        while bad and good and len(rule) < max_conditions:
            def gain(test: tuple, bad: int = bad, good: int = good, rule: list = rule) -> float:
                b, g = tally(cells, False, [*rule, test])
                return b * (log2(precision(b, g)) - log2(precision(bad, good))) if b >= min_covered else 0.0
            best = max(tests, key=gain)
            if gain(best) <= 0:
                break
            rule = [*rule, best]
            bad, good = tally(cells, False, rule)
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        worth = [(precision(*tally(cells, True, r)), -len(r), r) for r in shorter]
        if not worth or max(worth)[0] < min_precision:
            break
        rule = max(worth)[2]
        learned.append([Condition(names[k], above, cuts[names[k]][j]) for k, above, j in rule])
        cells = [c for c in cells if not fits(c[2], rule)]
    return learned


def rejected_by(rules: list[list[Condition]]) -> Column:
    """Number (from 1) of the first rule that fits a row of document statistics, NULL if none does."""
    first = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        fits = F.lit(True)
        for condition in rule:
            fits = fits & condition.column()
        first = F.when(fits, F.lit(i)).otherwise(first)
    return first


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document with ``base_failed``, ``rule`` (first learned rule that fits) and ``kept``.

    ``labels`` has doc_id and quality (0 is bad); documents without a label are judged all the same.  Documents
    with fewer than 50 words, or more than half of their words in repeated windows, fail whatever is learned.
    """
    stats = stored(document_statistics(docs), "statistics")
    good = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    rules = learn_rules(stats.join(good, "doc_id"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (stats.withColumn("base_failed", base_failed).withColumn("rule", rejected_by(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document, with rules learned from the labelled ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "quality")
    return judge_quality(docs, labels)
