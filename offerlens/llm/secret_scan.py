"""Find credentials in texts and tell them from harmless long strings.

Every value assigned to a credential's name is a candidate, whatever its length and signs, and so is every long run
of letters, digits and a few signs.  A random forest judges it by its length, its characters and the changes between
them, the share of it that dictionary words cover, whether it stands in a path or address, and the words before it.
The forest learns from labelled findings and then judges every candidate.  Without any, it learns from candidates that
leave little doubt and judges the others.  "secret", "token" and the like are ordinary words too, so a bare word after
them is no secret by itself, and neither is a call such as ``token = next(items)``.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.text import trimmed, words
from offerlens.llm.stored import stored
from offerlens.session import table_path

MIN_CHARS = 16
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"
NAME = "(?:passwo?r?d|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth)"
NAMES = NAME + r"\W*$"
FIRM_NAMES = r"(?:passwo?r?d|pwd|api.?key|access.?key|private.?key)\W*$"
CALL = r"^[A-Za-z_][\w.]*\("
DICTIONARY_USES = 3
TRAINING_ROWS = 20_000
THRESHOLD = 0.5
MASK = "[secret]"
LEAD = rf"(?i:{NAME})[\"'`\])]{{0,3}}[ \t]{{0,9}}(?::=|=>|[=:]{{1,3}})[ \t]{{0,9}}[\"'`]?[ \t]{{0,9}}"
QUOTED = "|".join(rf"(?<={q}[ \t]{{0,9}})[^{q}\s].*?(?<!\\)(?={q}|\z)" for q in "\"'`")
ASSIGNED = rf"({LEAD})(?!\[secret\])({QUOTED}|(?![\"'`])\S*[^\s\"'`,;.)\]}}>])"
FEATURES = ["length", "digits", "capitals", "kinds", "changes", "covered", "in_path", "named", "firm", "assigned", "quoted", "call"]


def assigned_values(text: Column) -> Column:
    """The values assigned to credentials' names: ``position`` of the first word, ``last`` word, value and text before it.

    A quoted value reaches to its closing quote, another one to the next blank, without closing signs at its end.
    """
    gaps = lambda part: F.size(F.split(part, r"[\x20\x09-\x0D]+")) - 1
    parts = F.regexp_extract_all(trimmed(text), F.lit(rf"\G(?s:.*?){ASSIGNED}"), F.lit(0))
    found = F.transform(parts, lambda part: F.struct(
        gaps(part).alias("gaps"), F.regexp_extract(part, ASSIGNED, 2).alias("value"), F.regexp_extract(part, ASSIGNED, 1).alias("before")))

    def placed(found: Column) -> Column:
        last = lambda i: F.aggregate(F.slice(found, 1, i + 1), F.lit(0), lambda total, part: total + part["gaps"])
        return F.transform(found, lambda part, i: F.struct(
            (last(i) - gaps(part["value"])).alias("position"), last(i).alias("last"), part["value"].alias("value"),
            F.lower(part["before"]).alias("before")))

    return F.get(F.transform(F.array(found), placed), F.lit(0))  # as a lambda's argument, found is computed once a text


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per candidate: doc_id, ``position`` of its word in the text, ``value`` and the text just before it.

    Long runs inside an assigned value are part of it and no candidates of their own.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.explode(assigned_values(F.col(text_col))).alias("found"))
    named = named.select("doc_id", "found.position", "found.value", F.col("found.value").alias("word"), "found.before")
    return long_runs(docs, id_col, text_col).unionByName(named)


def long_runs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The candidates that are long runs outside assigned values."""
    df = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("words"), assigned_values(F.col(text_col)).alias("named"))
    long = F.filter(F.transform("words", lambda w, i: F.when(F.length(w) >= MIN_CHARS, i)), lambda i: i.isNotNull())
    df = df.select("doc_id", "words", "named", F.explode(long).alias("position"))
    df = df.select("doc_id", "position", "named", F.get("words", F.col("position")).alias("word"),
                   F.concat_ws(" ", F.get("words", F.col("position") - 2), F.get("words", F.col("position") - 1)).alias("before"))
    df = df.select("*", F.explode(F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0))).alias("value"))
    df = df.where(~F.exists("named", lambda found: F.col("position").between(found["position"], found["last"])
                            & F.contains(found["value"], F.col("value"))))
    lead = F.substr("word", F.lit(1), F.instr("word", F.col("value")) - 1)
    return df.select("doc_id", "position", "value", "word", F.lower(F.concat_ws(" ", "before", lead)).alias("before"))


def dictionary(docs: DataFrame, text_col: str = "text", uses: int = DICTIONARY_USES) -> DataFrame:
    """The words of four letters or more that the corpus has at least ``uses`` times."""
    word = F.lower(F.regexp_extract("word", r"^\p{L}{4,}", 0))
    return (docs.select(F.explode(words(F.col(text_col))).alias("word")).where(F.length("word") >= 4)
            .select(word.alias("word")).where("word != ''").groupBy("word").count().where(F.col("count") >= uses).select("word"))


def with_features(found: DataFrame, known_words: DataFrame) -> DataFrame:
    """The candidates with one column for each feature of the forest."""
    value, n = F.col("value"), F.length("value")
    runs = (found.select("value").distinct()
            .select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{4,}"), F.lit(0))).alias("word")))
    covered = runs.join(known_words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("letters"))
    share = lambda pattern: F.length(F.regexp_replace(value, pattern, "")) / n
    changes = F.size(F.split(value, r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])")) - 1
    features = {"length": n, "digits": share("[^0-9]"), "capitals": share("[^A-Z]"),
                "kinds": F.size(F.array_distinct(F.split(value, ""))) / n, "changes": changes / n,
                "covered": F.coalesce("letters", F.lit(0)) / n, "in_path": F.col("word").rlike(r"[/\\@].*[./\\]"),
                "named": F.col("before").rlike(NAMES), "firm": F.col("before").rlike(FIRM_NAMES),
                "assigned": F.col("before").rlike(r"[=:]\W*$"), "quoted": F.col("before").rlike("[\"'`][ \t]*$"), "call": value.rlike(CALL)}
    return found.join(covered, "value", "left").select(
        "doc_id", "position", "value", *[feature.cast("double").alias(name) for name, feature in features.items()])


def credential() -> Column:
    """Whether a candidate is assigned to a credential's name."""
    return (F.col("named") == 1) & (F.col("assigned") == 1)


def plain_cases() -> Column:
    """Label (1 secret, 0 not) of candidates that leave little doubt; NULL for the others."""
    mixed = (F.col("digits") > 0) & (F.col("digits") < 1)
    stated = mixed | (F.col("quoted") == 1) | (F.col("firm") == 1)
    return F.when(credential() & (F.col("call") == 1), F.when(F.col("digits") == 0, 0.0)).when(
        credential(), stated.cast("double")).when(~mixed, 0.0)


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = THRESHOLD,
                 training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Per candidate: doc_id, position, value, ``probability`` of being a secret and ``is_secret``.

    ``labelled`` holds known findings: value and ``label`` (1 or 0).  The forest is fitted on at most ``training_rows``
    labelled candidates, half of them secrets if there are as many, chosen by a hash; every text is scanned whole.  If only
    one kind of label occurs, candidates in doubt count as secrets if they are assigned to a credential's name.  Texts that
    are NULL, empty or without candidates give no rows; repeated rows give their findings again.
    """
    found = stored(with_features(candidates(docs), dictionary(docs)), "candidates").withColumn("plain", plain_cases())
    if labelled is None:
        known = found.withColumn("label", F.col("plain"))
    else:
        known = found.join(labelled.groupBy("value").agg(F.max("label").cast("double").alias("label")), "value")
    drawn = [known.where(F.col("label") == label).orderBy(F.xxhash64("value", "doc_id", "position")).limit(training_rows // 2)
             for label in (0.0, 1.0)]
    known = stored(drawn[0].unionByName(drawn[1]).select("label", *FEATURES), "labelled")
    if known.select("label").distinct().count() < 2:
        judged = found.withColumn("probability", F.coalesce("plain", credential().cast("double")))
    else:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7, featureSubsetStrategy="sqrt").fit(assembler.transform(known))
        judged = forest.transform(assembler.transform(found)).withColumn("probability", F.get(vector_to_array("probability"), F.lit(1)))
        if labelled is None:
            judged = judged.withColumn("probability", F.coalesce("plain", "probability"))
    return judged.select("doc_id", "position", "value", "probability", (F.col("probability") >= threshold).alias("is_secret"))


def masked_value(text: Column, secret: Column) -> Column:
    """The text without one secret (its size and value)."""
    literal = F.concat(F.lit(r"\Q"), F.replace(secret["value"], F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    place = F.concat(F.lit(f"({LEAD})"), literal, F.lit(r"(?=[\s\"'`,;.)\]}>]|\z)"))
    return F.when(secret["size"] >= MIN_CHARS, F.replace(text, secret["value"], F.lit(MASK))).otherwise(
        F.regexp_replace(text, place, F.lit("$1" + MASK)))


def mask_secrets(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns, with every secret found in them replaced by a mask.

    A long value is masked wherever it stands, a short one, which may be a common word, only where it is assigned.
    """
    secrets = findings.where("is_secret").groupBy(F.col("doc_id").alias("found_in")).agg(F.sort_array(
        F.collect_set(F.struct(F.length("value").alias("size"), "value")), asc=False).alias("secrets"))
    rows = docs.select(F.col(id_col).alias("doc"), F.struct(*docs.columns).alias("row"))
    rows = rows.join(secrets, F.col("doc").eqNullSafe(F.col("found_in")), "left")
    masked = F.when(F.col("secrets").isNull(), F.col("row")[text_col]).otherwise(F.aggregate(
        "secrets", F.col("row")[text_col], masked_value))
    return rows.select(*[masked.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate in the documents with the forest's judgement; values are shown by a digest and their first signs."""
    found = scan_secrets(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", "position", F.substring("value", 1, 4).alias("starts"), F.length("value").alias("length"),
                        F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret")
