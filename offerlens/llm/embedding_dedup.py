"""Near-duplicate vectors by cosine similarity.

Random hyperplanes give every vector one bit each; a table joins several bits to a bucket number.  Two vectors
that share a bucket in any of the tables are compared exactly.  A pair is counted in the first table that joins
it only, so nothing has to be deduplicated and no pair leaves the task that compares it.  Equal vectors are compared
as one that counts for all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.components import connected_components
from offerlens.llm.runs import run_starts, smallest_linked, whole_runs
from offerlens.llm.stored import stored
from offerlens.session import table_path

COSINE = 0.9
RECALL = 0.96
BUCKET_ROWS = 16
CHUNK = 1024
SMALL = 24
BATCH_ROWS = 20_000
SEED = 7
KEY = ["size", "table", "bucket", "low", "high"]


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows of a matrix at length one, in double precision; NaN where a row has no direction."""
    rows = rows.astype(np.float64)
    with np.errstate(all="ignore"):
        rows = rows / np.abs(rows).max(1, keepdims=True)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def tables_for(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits per table that leave some rows a bucket, and tables that find a pair at ``cosine`` with ``recall``."""
    bits = min(30, max(4, math.ceil(math.log2(max(rows, 2) / BUCKET_ROWS))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - together)), bits


def bucket_numbers(unit: np.ndarray, tables: int, bits: int, seed: int = SEED) -> np.ndarray:
    """Bucket of each unit vector in each table, from the signs of its products with random directions."""
    planes = np.random.default_rng([seed, unit.shape[1]]).standard_normal((unit.shape[1], tables * bits))
    signs = (unit @ planes > 0).reshape(len(unit), tables, bits)
    return (signs @ (1 << np.arange(bits))).astype(np.int32)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _buckets(batches: Iterator[pa.RecordBatch], tables: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Each vector that has a direction, with its buckets."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("vector")).to_numpy()
        for size in np.unique(sizes):
            same = batch.filter(pa.array(sizes == size))
            unit = unit_rows(_matrix(same.column("vector")))
            sound = np.isfinite(unit).all(1)
            same = same.filter(pa.array(sound))
            codes = bucket_numbers(unit[sound], tables, bits)
            yield pa.RecordBatch.from_arrays([*same.columns, pa.array(list(codes), pa.list_(pa.int32()))],
                                             ["vec_id", "vector", "copies", "buckets"])


def _pairs(unit: np.ndarray, starts: np.ndarray, ends: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions a < b of rows of one run (from starts to ends) that are near each other.

    Rows of small runs are compared with their next, second next and so on, all runs at once.
    """
    left, right = [], []
    end_of = np.repeat(ends, ends - starts)
    small = np.repeat(ends - starts <= SMALL, ends - starts)
    for step in range(1, SMALL):
        a = np.flatnonzero(small & (np.arange(len(unit)) + step < end_of))
        a = a[np.einsum("ij,ij->i", unit[a], unit[a + step]) >= cosine]
        left.append(a)
        right.append(a + step)
    for start, end in zip(starts, ends, strict=True):
        if end - start > SMALL:
            a, b = np.nonzero(np.triu(unit[start:end] @ unit[start:end].T >= cosine, 1))
            left.append(a + start)
            right.append(b + start)
    return np.concatenate(left), np.concatenate(right)


def _compared(rows: pa.Table, cosine: float) -> pa.RecordBatch:
    """Links of each row to others of its bucket, and the smallest id among the rows they lead to."""
    rows = rows.combine_chunks()
    starts = run_starts(rows, KEY)
    a, b = _pairs(unit_rows(_matrix(rows["vector"].chunk(0))), starts, np.append(starts[1:], len(rows)), cosine)
    ids, own, codes = rows["vec_id"].to_numpy(), rows["own"].to_numpy(), _matrix(rows["buckets"].chunk(0))
    low, high, table = (rows[c].to_numpy() for c in ("low", "high", "table"))
    first = (codes[a] == codes[b]).argmax(1) == table[a]
    first &= (low[a] == high[a]) | (own[a] != own[b])
    a, b, copies = a[first], b[first], rows["copies"].to_numpy()
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    some = links > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(ids[smallest_linked(len(ids), a, b)][some])],
                                      ["vec_id", "n_links", "nearest"])


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    for rows in whole_runs(batches, KEY, BATCH_ROWS):
        for part in _of_one_size(rows):
            yield _compared(part, cosine)


def _of_one_size(rows: pa.Table) -> Iterator[pa.Table]:
    for size in pc.unique(rows["size"]):
        yield rows.filter(pc.equal(rows["size"], size))


def near_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row: vec_id, ``n_links`` (other vectors found at the cosine or above), ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the row that has it.  Vectors that
    are NULL, empty, zero or hold NULL or non-finite components, and vectors of different lengths, do not link.
    ``recall`` is the chance to find a pair right at the cosine; nearer pairs are found more surely, and no pair
    below it is linked.  Ids are unique; a row without an id is left out.  Other columns are left out.

    Bits and tables follow from the number of rows.  A bucket with many rows is cut into chunks that are compared
    two by two in different tasks.  Equal vectors are found by a 128-bit hash first; only the one with the smallest
    id is compared, however many there are.
    """
    items = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")).where("vec_id IS NOT NULL")
    clean = (items.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))
             .withColumns({"high_hash": F.xxhash64("vector"), "low_hash": F.xxhash64(F.lit(SEED), F.reverse("vector"))}))
    same = ["high_hash", "low_hash"]
    classes = stored(clean.groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "classes")
    tables, bits = tables_for(classes.count(), cosine, recall)
    kind = dict(clean.dtypes)["vector"]
    first = clean.select("vec_id", "vector").join(classes.select(F.col("first_id").alias("vec_id"), "copies"), "vec_id")
    found = stored(first.mapInArrow(lambda batches: _buckets(batches, tables, bits),
                                    f"vec_id long, vector {kind}, copies long, buckets array<int>"), "buckets")
    placed = found.select("vec_id", F.size("vector").alias("size"), F.posexplode("buckets").alias("table", "bucket"))
    chunks = (placed.groupBy("size", "table", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .withColumn("chunks", F.ceil(F.col("n") / CHUNK).cast("int")).drop("n"))
    pairs = (placed.join(chunks, ["size", "table", "bucket"])
             .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("vec_id", "size", "table", "bucket", "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    links = stored(pairs.join(found, "vec_id").repartition(*KEY).sortWithinPartitions(*KEY)
                   .mapInArrow(lambda batches: _compare(batches, cosine), "vec_id long, n_links long, nearest long"), "links")
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("nearest").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    judged = (found.select("vec_id", "copies").join(counts, "vec_id", "left")
              .join(components.withColumnRenamed("item", "vec_id"), "vec_id", "left")
              .select(F.col("vec_id").alias("first_id"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component")))
    linked = clean.select("vec_id", *same).join(classes.join(judged, "first_id"), same).select("vec_id", "n_links", "component")
    component = F.coalesce("component", "vec_id")
    return (items.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and keeper of every embedding."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
