"""A learned role classifier for offer titles (Spark ML).

The ordered substring rules miss titles that name a role in other words.
This job trains a multinomial logistic regression on hashed word and
word-pair features of the titles, labelled by the rules, and assigns every
distinct title its most probable role.  Training and scoring are
distributed Spark ML stages; no title list passes through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels as L
from ..session import table_path
from ..sources.snapshots import read_snapshots

NO_ROLE = "Autre"
# Chosen so that titles without any known word of a role stay unassigned.
MIN_CONFIDENCE = 0.3


def role_model_stages(num_features: int = 1 << 12, max_iter: int = 30, reg: float = 0.01) -> Pipeline:
    """Words and word pairs, whatever their order in the title → TF-IDF → logistic regression."""
    tok = RegexTokenizer(inputCol="titre_text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    ordered = SQLTransformer(statement="SELECT *, array_sort(array_distinct(words)) AS ordered FROM __THIS__")
    pairs = NGram(n=2, inputCol="ordered", outputCol="pairs")
    tf_w = HashingTF(inputCol="words", outputCol="tf_w", numFeatures=num_features)
    tf_p = HashingTF(inputCol="pairs", outputCol="tf_p", numFeatures=num_features)
    vec = VectorAssembler(inputCols=["tf_w", "tf_p"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=1)
    index = StringIndexer(inputCol="rule_role", outputCol="label", handleInvalid="keep")
    lr = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[tok, ordered, pairs, tf_w, tf_p, vec, idf, index, lr])


def labelled_titles(snapshots: DataFrame) -> DataFrame:
    """Distinct non-empty titles with their rule-based role."""
    return (snapshots.select("titre").where(F.col("titre").isNotNull() & (F.trim("titre") != ""))
            .distinct()
            .select("titre", F.col("titre").alias("titre_text"), L.role().alias("rule_role")))


def train_role_model(titles: DataFrame, **params) -> PipelineModel:
    """Fit the stages on titles that the rules give a role.

    Titles the rules miss have no known role, so they teach nothing.  The
    titles are cached for the optimiser's passes, then released.
    """
    titles = titles.where(F.col("rule_role") != NO_ROLE).persist()
    try:
        return role_model_stages(**params).fit(titles)
    finally:
        titles.unpersist()


def predict_roles(model: PipelineModel, titles: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Most probable role and its probability for each title; ``Autre`` if the probability is below the limit."""
    index = model.stages[-2]
    to_role = IndexToString(inputCol="prediction", outputCol="role", labels=index.labels)
    scored = to_role.transform(model.transform(titles))
    confidence = F.array_max(vector_to_array("probability"))
    return scored.select("titre", F.when(confidence < min_confidence, F.lit(NO_ROLE)).otherwise(F.col("role")).alias("role"),
                         "rule_role", confidence.alias("confidence"))


def held_out_accuracy(titles: DataFrame, train_share: float = 0.8, seed: int = 7, **params) -> float:
    """Share of held-out titles whose predicted role equals the rule's role."""
    train, test = titles.where(F.col("rule_role") != NO_ROLE).randomSplit([train_share, 1 - train_share], seed)
    model = train_role_model(train, **params)
    pred = predict_roles(model, test)
    row = pred.agg(F.avg((F.col("role") == F.col("rule_role")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else float("nan")


def role_classifier_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on every distinct curated title and assign each its learned role."""
    titles = labelled_titles(read_snapshots(spark, table_path(data_dir, "offer_snapshots")))
    return predict_roles(train_role_model(titles), titles)
