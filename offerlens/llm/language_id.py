"""Language identification with interpolated Kneser-Ney character models.

Each language has a model over runs of up to five characters.  All letters keep their own code point, and every other
run of characters is one gap.  Counts and probabilities are Spark tables that grow with the corpus.  To judge texts,
the probability of each different run in them is looked up once, backing off to shorter runs where a language does not
know it.  The results are dealt to blocks of bounded size; a block goes to the tasks as one sorted array of hashes, with
a log-probability for each language.  A text gets the language with the lowest cross-entropy per character.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.llm.stored import stored
from offerlens.session import table_path

ORDER = 5
GAP = 32
DISCOUNT = 0.75
CALIBRATION_ROWS = 500
REJECT_BELOW = 0.5
CHUNK = 1 << 20
HELD_RUNS = 1 << 20
BLOCK_RUNS = 1 << 21
FACTORS = np.random.default_rng(5).integers(1 << 62, 1 << 63, ORDER, np.uint64) | np.uint64(1)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For every code point: 2 for a letter, 1 for a mark that belongs to one, 0 for anything else."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(p))[0], 0) for p in range(sys.maxunicode + 1)], np.uint8)


def character_runs(text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of a text, a piece at a time, and the hash of the run of five that ends at each.

    The points begin with four gaps, so that every character has a whole run.  A piece without letters is left out.
    """
    for at in range(0, len(text or ""), CHUNK):
        points = np.frombuffer(text[at:at + CHUNK].lower().encode("utf-32-le", "surrogatepass"), "<u4")
        kinds = _kinds()[points]
        if kinds.max() < 2:
            continue
        points = np.concatenate([[GAP], np.where(kinds > 0, points, GAP), [GAP]])
        points = points[1:][(points[1:] != GAP) | (points[:-1] != GAP)]
        points = np.concatenate([np.full(ORDER - 1, GAP), points]).astype(np.uint64)
        size = len(points) - ORDER + 1
        yield points, sum(points[k:k + size] * FACTORS[k] for k in range(ORDER)).view(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of a task's texts by language, with their hashes and counts; a run may come several times."""
    held: dict[str | None, list] = {}
    sizes: dict[str | None, int] = {}

    def emptied(lang: str | None) -> pa.RecordBatch:
        pieces = held.pop(lang)
        sizes[lang] = 0
        points, hashes = (np.concatenate(x) for x in zip(*pieces, strict=True))
        order = np.argsort(hashes)
        ranked = hashes[order]
        starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        before = np.repeat(np.arange(len(pieces)) * (ORDER - 1), [len(h) for _, h in pieces])
        at = order[starts]
        runs = points[(at + before[at])[:, None] + np.arange(ORDER)].astype("<u4").view(f"<U{ORDER}").ravel()
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(runs.tolist(), pa.string()),
                                           pa.array(ranked[starts]), pa.array(np.diff(starts, append=len(ranked)))], ["lang", "run", "hash", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for points, hashes in character_runs(text):
                held.setdefault(lang, []).append((points, hashes))
                sizes[lang] = sizes.get(lang, 0) + len(hashes)
                if sizes[lang] > HELD_RUNS:
                    yield emptied(lang)
    for lang in list(held):
        yield emptied(lang)


def count_runs(texts: DataFrame) -> DataFrame:
    """How often each run of five characters occurs in ``texts`` (lang, text): lang, run, hash and n."""
    return (texts.select("lang", "text").mapInArrow(_counted, "lang string, run string, hash long, n long")
            .groupBy("lang", "run", "hash").agg(F.sum("n").alias("n")))


def kneser_ney(counts: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """Interpolated probabilities from ``counts`` (lang, run, n) of runs of five characters.

    Per lang and run of up to five characters: ``p``, the probability of its last character after the others, NULL if
    the run is only a context, and ``backoff``, the weight of the shorter context after this run, NULL if nothing
    follows it.  Shorter runs count in how many different contexts they occur.  The shortest are mixed with the uniform
    distribution over all characters known and one unknown, so no probability is zero.
    """
    levels = [counts.select("lang", "run", "n")]
    for _ in range(ORDER - 1):
        levels.append(levels[-1].groupBy("lang", F.expr("substring(run, 2)").alias("run")).agg(F.count(F.lit(1)).alias("n")))
        levels[-1] = stored(levels[-1], "runs")
    characters = levels[-1].select("run").distinct().count() + 1
    lower, rows = None, []
    for size, level in enumerate(reversed(levels), 1):
        context = F.substring("run", 1, size - 1).alias("context")
        after = level.groupBy("lang", context).agg(F.sum("n").alias("total"), (discount * F.count(F.lit(1)) / F.sum("n")).alias("backoff"))
        level = level.select("*", context, F.expr("substring(run, 2)").alias("shorter")).join(after, ["lang", "context"])
        if lower is None:
            level = level.withColumn("lower", F.lit(1 / characters))
        else:
            level = level.join(lower.select("lang", F.col("run").alias("shorter"), F.col("p").alias("lower")), ["lang", "shorter"])
        p = F.greatest(F.col("n") - discount, F.lit(0.0)) / F.col("total") + F.col("backoff") * F.col("lower")
        lower = stored(level.select("lang", "run", p.alias("p")), "probabilities")
        rows += [lower.withColumn("backoff", F.lit(None).cast("double")),
                 after.select("lang", F.col("context").alias("run"), F.lit(None).cast("double").alias("p"), "backoff")]
    every = reduce(DataFrame.unionByName, rows).groupBy("lang", "run").agg(F.max("p").alias("p"), F.max("backoff").alias("backoff"))
    return every.withColumn("characters", F.lit(characters))


@dataclass
class LanguageModels:
    """The languages, their probabilities by run, texts of known language to fit the scores on, and the runs trained on."""

    languages: list[str]
    runs: DataFrame
    characters: int
    sample: DataFrame | None = None
    counted: DataFrame | None = None


def _models(counts: DataFrame) -> LanguageModels:
    """Models with one row for each run: ``p`` and ``backoff`` are arrays over the languages."""
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    table = stored(kneser_ney(counts), "models")
    one = table.first()
    by_lang = F.map_from_entries(F.collect_list(F.struct("lang", F.struct("p", "backoff"))))
    arrays = [F.array(*[F.col("of")[lang][part] for lang in languages]).alias(part) for part in ("p", "backoff")] if languages else [
        F.array().cast("array<double>").alias(part) for part in ("p", "backoff")]
    runs = stored(table.groupBy("run").agg(by_lang.alias("of")).select("run", *arrays), "models")
    return LanguageModels(languages, runs, one["characters"] if one else 1)


def run_probabilities(runs: DataFrame, models: LanguageModels) -> DataFrame:
    """``p`` under each language, for each of the different ``runs`` (run, hash) of five characters."""
    found = None
    for size in range(1, ORDER + 1):
        level = runs.select(F.expr(f"right(run, {size})").alias("run"), *(["hash"] if size == ORDER else [])).distinct()
        level = level.select("*", F.substring("run", 1, size - 1).alias("context"), F.expr("substring(run, 2)").alias("shorter"))
        level = (level.join(models.runs.select("run", "p"), "run", "left")
                 .join(models.runs.select(F.col("run").alias("context"), "backoff"), "context", "left"))
        if found is None:
            level = level.withColumn("lower", F.array_repeat(F.lit(1 / models.characters), len(models.languages)))
        else:
            level = level.join(found.select(F.col("run").alias("shorter"), F.col("p").alias("lower")), "shorter")
        p = F.transform("lower", lambda low, k: F.coalesce(F.get("p", k), F.coalesce(F.get("backoff", k), F.lit(1.0)) * low))
        found = stored(level.select("run", p.alias("p"), *(["hash"] if size == ORDER else [])), "found")
    return found


def hash_index(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted hashes with a last one that ends every search, and where those with the same upper bits begin."""
    bits = len(hashes).bit_length() + 1
    starts = np.searchsorted(hashes, np.arange(-1 << (bits - 1), 1 << (bits - 1), dtype=np.int64) << (64 - bits)).astype(np.int32)
    return np.append(hashes, np.iinfo(np.int64).max), starts, bits


def find_hashes(found: np.ndarray, hashes: np.ndarray, starts: np.ndarray, bits: int) -> np.ndarray:
    """The place of each one of ``found`` in an index; that of the last hash if it is not there."""
    at = starts[(found >> (64 - bits)) + (1 << (bits - 1))]
    later = np.flatnonzero(hashes[at] < found)
    while len(later):
        at[later] += 1
        later = later[hashes[at[later]] < found[later]]
    return np.where(hashes[at] == found, at, len(hashes) - 1)


def cross_entropies(docs: DataFrame, models: LanguageModels, block_runs: int = BLOCK_RUNS) -> DataFrame:
    """Per id and text of ``docs``: doc_id, lang and ``entropies``, one per language; NULL for a text without letters.

    Rows with ``trained``, if there is such a column, are texts whose runs the models have counted; they are not counted again.
    The texts are read once for each block of at most about ``block_runs`` different runs, which bounds what is sent to tasks.
    """
    spark, size = docs.sparkSession, len(models.languages)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text")
    new = docs if models.counted is None or "trained" not in docs.columns else docs.where(~F.coalesce("trained", F.lit(False)))
    different = count_runs(new.select(F.lit(None).cast("string").alias("lang"), "text")).select("run", "hash")
    if new is not docs:
        different = different.unionByName(models.counted).distinct()
    known = run_probabilities(stored(different, "runs"), models)
    blocks = max(1, -(-known.count() // block_runs))
    sums = [f"s{k}" for k in range(size)]

    def measured(block: int) -> DataFrame:
        rows = known.where(F.pmod("hash", F.lit(blocks)) == block).select("hash", F.transform("p", lambda p: F.log(p)).alias("p")).toArrow()
        hashes = rows["hash"].to_numpy()
        order = np.argsort(hashes)
        logs = rows["p"].combine_chunks().flatten().to_numpy().reshape(len(hashes), size)[order].astype(np.float32)
        shipped = spark.sparkContext.broadcast((hash_index(hashes[order]), np.concatenate([logs, np.zeros((1, size), np.float32)])))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, logs = shipped.value
            for batch in batches:
                n, total = np.zeros(len(batch), np.int64), np.zeros((len(batch), size))
                for row, text in enumerate(batch.column(3).to_pylist()):
                    for _, found in character_runs(text):
                        n[row] += len(found)
                        total[row] += logs[find_hashes(found, *index)].sum(0, dtype=np.float64)
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(n), *[pa.array(c) for c in total.T]],
                                                 ["doc_id", "lang", "text_hash", "n", *sums])

        return texts.select("doc_id", "lang", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
            measure, ", ".join(["doc_id long, lang string, text_hash long, n long", *[f"{s} double" for s in sums]]))

    parts = reduce(DataFrame.unionByName, [measured(block) for block in range(blocks)])
    each = [-F.avg(s) * blocks / F.max("n") for s in sums]
    entropies = F.when(F.max("n") > 0, F.array(*each)) if sums else F.lit(None).cast("array<double>")
    return parts.groupBy("doc_id", "lang", "text_hash").agg(F.max("n").alias("n"), entropies.alias("entropies")).select("doc_id", "lang", "entropies")


def fitted_temperature(entropies: np.ndarray, right: np.ndarray) -> float:
    """The temperature under which the right languages of a sample (one row each) are likeliest."""
    def worth(temperature: float) -> float:
        weight = np.exp(temperature * (entropies.min(1, keepdims=True) - entropies))
        return np.log(weight[np.arange(len(right)), right] / weight.sum(1) + 1e-9).sum()

    return float(max(2.0 ** np.arange(-1, 8), key=worth))


def train_languages(docs: DataFrame, calibration_rows: int = CALIBRATION_ROWS) -> LanguageModels:
    """Models from all rows of ``docs`` (doc_id, lang, text) with a language and a text.

    At most ``calibration_rows`` rows of each language, and no more than about a tenth of them, chosen by a hash of the
    id, are kept out of the models; the scores are fitted on them.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0).select("doc_id", "lang").withColumn("place", place)
    chosen = stored(chosen.where(F.col("place") <= calibration_rows).select("doc_id").distinct(), "calibration")
    counts = stored(count_runs(known.join(F.broadcast(chosen), "doc_id", "left_anti")), "counts")
    models = _models(counts)
    models.counted = counts.select("run", "hash")
    models.sample = stored(known.join(F.broadcast(chosen), "doc_id", "left_semi"), "calibration")
    return models


def predict_languages(docs: DataFrame, models: LanguageModels, reject_below: float = REJECT_BELOW,
                      trained: Column | None = None) -> DataFrame:
    """Per id and text: doc_id, lang_pred, score (probability from 0 to 1) and ``accepted`` (score not below the limit).

    A NULL text, a text without letters, and any text if there are no models, is ``und`` with score 0 and not
    accepted.  Ties go to the language first in the alphabet.  Rows repeated with id and text give one row; other
    columns are left out.  ``trained`` may tell which rows of ``docs`` were given to ``train_languages`` with a language, which
    saves counting their runs again.
    """
    judged = docs.select("doc_id", F.lit(None).cast("string").alias("lang"), "text", (F.lit(False) if trained is None else trained).alias("trained"))
    judged = judged if models.sample is None else judged.unionByName(models.sample.withColumn("trained", F.lit(False)))
    judged = stored(cross_entropies(judged, models), "entropies")
    sample = [r for r in judged.where("lang IS NOT NULL AND entropies IS NOT NULL").collect() if r["lang"] in models.languages]
    temperature = fitted_temperature(np.array([r["entropies"] for r in sample]),
                                     np.array([models.languages.index(r["lang"]) for r in sample])) if sample else 1.0
    least = F.array_min("entropies")
    weights: Column = F.aggregate("entropies", F.lit(0.0), lambda total, e: total + F.exp(temperature * (least - e)))
    names = F.array(*map(F.lit, models.languages)).cast("array<string>")
    lang = F.coalesce(F.get(names, F.array_position("entropies", least).cast("int") - 1), F.lit("und"))
    return (judged.where("lang IS NULL").select("doc_id", lang.alias("lang_pred"), F.coalesce(1 / weights, F.lit(0.0)).alias("score"))
            .withColumn("accepted", (F.col("lang_pred") != "und") & (F.col("score") >= reject_below)))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them, by a hash of the id, is held out of training."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predicted = predict_languages(docs, train_languages(docs.where(~held_out)), trained=~held_out & F.col("lang").isNotNull())
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
