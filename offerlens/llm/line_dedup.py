"""Drop lines that many documents repeat, such as navigation bars, notices and boilerplate.

Lines are compared by a normalised key: blanks stripped at both ends, A-Z lower-cased.  A line whose key is
long enough and occurs in enough different documents stays only in the document with the largest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.text import ascii_lower, lines, trimmed
from offerlens.llm.stored import stored
from offerlens.session import table_path

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def line_key(line: Column) -> Column:
    """128 bits of hash of a line's normalised form."""
    key = ascii_lower(trimmed(line))
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeated lines removed from their text, plus ``n_lines`` and ``n_dropped``.

    Every other column passes through; columns already named n_lines or n_dropped are replaced.  NULL or
    empty text is one empty line and comes back as an empty text.  Rows that share an id count as one document.
    A row without an id keeps all its lines and does not count as a document.  An empty table gives no rows.

    Only hashes of long lines are shuffled to count documents; texts move once, to meet their dropped lines.
    The repeated lines are written out before they meet the documents, so that Spark knows their size and can spread
    a line that very many documents share.
    """
    found = (docs.select(F.col(id_col).alias("doc"), F.explode(lines(F.col(text_col))).alias("line"))
             .where(F.col("doc").isNotNull() & (F.length(trimmed(F.col("line"))) >= min_chars))
             .select("doc", line_key(F.col("line")).alias("key")))
    repeated = stored(found.groupBy("key").agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("keeper"))
                      .where(F.col("n") >= min_documents).select("key", "keeper"), "repeated-lines")
    dropped = (found.join(repeated, "key").where(F.col("doc") != F.col("keeper"))
               .groupBy("doc").agg(F.collect_set("key").alias("keys")))

    rows = docs.select(F.col(id_col).alias("doc"), F.struct(*docs.columns).alias("row"))
    rows = rows.join(dropped, "doc", "left").withColumn("all", lines(F.col(f"row.{text_col}")))
    kept = F.when(F.col("keys").isNull(), F.col("all")).otherwise(F.filter("all", lambda line: (
        F.length(trimmed(line)) < min_chars) | ~F.array_contains(F.col("keys"), line_key(line))))
    rows = rows.withColumn("kept", kept)
    values = {c: F.col("row")[c] for c in docs.columns}
    values |= {text_col: F.array_join("kept", "\n"), "n_lines": F.size("all").cast("long"),
               "n_dropped": (F.size("all") - F.size("kept")).cast("long")}
    return rows.select(*[value.alias(name) for name, value in values.items()])


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and a digest of the text that is left."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
