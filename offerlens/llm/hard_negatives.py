"""Hard negatives for contrastive training: rows of another label that score almost as high as an anchor's positives.

Every anchor is matched with all rows, in blocks.  Most rows are ruled out without their components: a vector is
turned by a fixed rotation and replaced by the signs of its components, one bit each, and by how far it reaches along
that sign vector (its alignment).  What is left over is coded again in the same way, a few times.  Counting equal bits
gives an estimate of the inner product, and by the Cauchy-Schwarz inequality the estimate is wrong by no more than the
length of the last remainder times that of the anchor.  Only rows whose interval may hold one of the best scores are
scored, in whole numbers, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.llm.stored import stored

SCALE = 256
CODES = 4
QUERY_BITS = 8
CELL_VALUES = 4_000_000
CELL_ROWS = 1024
TOP = 1 << 56
BEST = "anchor_id long, high long, other_id long, score long"


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng([1, size]).standard_normal((size, size)))[0]


def _bits(up: np.ndarray) -> np.ndarray:
    """Rows of booleans as 64-bit numbers."""
    packed = np.packbits(up, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def one_bit_codes(vectors: np.ndarray, codes: int = CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row: the bits of each code, the reach along each code's signs, and the length of what they leave."""
    rest, bits, reach = vectors.astype(np.float64), [], []
    for _ in range(codes):
        rest = rest @ rotation(vectors.shape[1])
        up, step = rest > 0, np.abs(rest).mean(1)
        rest -= np.where(up, step[:, None], -step[:, None])
        bits.append(_bits(up))
        reach.append(step)
    return np.stack(bits, 1), np.stack(reach, 1), np.linalg.norm(rest, axis=1)


def score_intervals(anchor: np.ndarray, bits: np.ndarray, reach: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the anchor's inner products with coded rows.

    The turned anchor is rounded to 8 bits, so that its product with a sign vector is a sum of bit counts; what the
    rounding can change is added to the interval.
    """
    turned, size = anchor.astype(np.float64)[None], len(anchor)
    middle = np.zeros(len(rest))
    wide = rest * np.linalg.norm(turned)
    half = (1 << (QUERY_BITS - 1)) - 1
    for code in range(bits.shape[1]):
        turned = turned @ rotation(size)
        unit = max(np.abs(turned).max(), 1e-9) / half
        whole = np.rint(turned / unit).astype(np.int64) + half
        counts = np.zeros(len(rest), np.int64)
        for bit in range(QUERY_BITS):
            counts += np.bitwise_count(bits[:, code] & _bits(whole >> bit & 1 > 0)).sum(1, dtype=np.int64) << bit
        counts -= half * np.bitwise_count(bits[:, code]).sum(1, dtype=np.int64)
        middle += reach[:, code] * unit * (2 * counts - (whole - half).sum())
        wide += reach[:, code] * np.abs(turned - unit * (whole - half)).sum()
    wide += 1e-9 * (wide + np.abs(middle)) + 1e-6
    return middle - wide, middle + wide


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind, copy=False)


def _coded(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Rows with their components as whole numbers and their codes; rows that have no such numbers go."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("vector")).to_numpy()
        for size in np.unique(sizes):
            same = batch.filter(pa.array(sizes == size))
            with np.errstate(all="ignore"):
                whole = np.floor(scale * _matrix(same.column("vector"), np.float64))
                sound = (np.abs(whole) <= math.isqrt(TOP // int(size))).all(1)
            same, whole = same.filter(pa.array(sound)), whole[sound].astype(np.int64)
            bits, reach, rest = one_bit_codes(whole)
            yield pa.RecordBatch.from_arrays(
                [*(same.column(c) for c in ("vec_id", "label", "anchor")), pa.array([size] * len(same), pa.int32()),
                 pa.array(list(whole), pa.list_(pa.int64())), pa.array(list(bits.reshape(len(same), -1).view(np.int64)), pa.list_(pa.int64())),
                 pa.array(list(reach), pa.list_(pa.float64())), pa.array(rest)],
                ["vec_id", "label", "anchor", "size", "vector", "bits", "reach", "rest"])


def _chosen(low: int, high: int, lower: np.ndarray, upper: np.ndarray, wanted: int) -> np.ndarray:
    """Which rows may be among the ``wanted`` best that score from low to high."""
    sure = lower[(lower >= low) & (upper <= high)]
    if len(sure) >= wanted:
        low = max(low, np.partition(sure, len(sure) - wanted)[len(sure) - wanted])
    return (upper >= low) & (lower <= high)


def _best(anchors: pa.Table, rows: pa.Table, same_label: bool, wanted: int) -> pa.Table:
    """For each window of each anchor, the best rows of one block, by score and then by id."""
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 4]
    if len(anchors) and len(rows):
        ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], np.int64)
        reach, rest = _matrix(rows["reach"], np.float64), rows["rest"].to_numpy()
        bits = _matrix(rows["bits"], np.int64).view(np.uint64).reshape(len(rows), reach.shape[1], -1)
        for own, label, vector, windows in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(),
                                               _matrix(anchors["vector"], np.int64), anchors["windows"].to_pylist(), strict=True):
            fit = np.flatnonzero(((labels == label) == same_label) & (ids != own))
            lower, upper = score_intervals(vector, bits[fit], reach[fit], rest[fit])
            for window in windows:
                low, high = window["low"], window["high"]
                near = fit[_chosen(low, high, lower, upper, wanted)]
                score = vectors[near] @ vector
                near, score = near[(score >= low) & (score <= high)], score[(score >= low) & (score <= high)]
                order = np.lexsort((ids[near], -score))[:wanted]
                found.append((np.full(len(order), own), np.full(len(order), high), ids[near][order], score[order]))
    return pa.table(dict(zip(("anchor_id", "high", "other_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def _best_of_all(anchors: DataFrame, rows: DataFrame, blocks: int, chunks: int, same_label: bool, wanted: int) -> DataFrame:
    """For each window of each anchor, its best rows of all, with their ``rank`` from 1.

    Each block of anchors meets each chunk of rows in one task, which passes on no more than ``wanted`` rows a window.
    """
    def spread(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    cell = ["size", "block", "chunk"]
    pairs = (spread(anchors, "block", blocks, "chunk", chunks).groupBy(*cell)
             .cogroup(spread(rows, "chunk", chunks, "block", blocks).groupBy(*cell))
             .applyInArrow(lambda some, others: _best(some, others, same_label, wanted), BEST))
    order = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "other_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = SCALE,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Per anchor, positive and hard negative: anchor_id, positive_id, ``rank``, negative_id, positive_score and negative_score.

    ``anchors`` says which rows are anchors.  A score is the inner product of components times ``scale``, rounded down.
    An anchor's positives are the ``positives`` best other rows of its label, and the hard negatives of a positive the
    ``negatives`` best rows of other labels that score no more than it and at least ``percent`` of it.  Of equal scores
    the smaller id comes first.

    Rows take no part if id, label or vector is NULL, if the vector is empty or has NULL or non-finite components, or if
    its components are so large that scores would not fit 56 bits.  Vectors of different lengths are not compared.  Rows
    that share an id count as one, the one with the smallest label and vector.  An anchor without positives or without
    negatives in reach gives no rows, as does an empty table.  Labels are whole numbers.  Other columns are left out.
    """
    vector = F.col(vector_col)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"),
                          F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*")
    coded = stored(rows.mapInArrow(lambda batches: _coded(batches, scale), "vec_id long, label long, anchor boolean, size int, "
                                   "vector array<long>, bits array<long>, reach array<double>, rest double"), "coded")
    total = coded.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors"), F.coalesce(F.max("size"), F.lit(1)).alias("size")).first()
    most = max(1, CELL_VALUES // total["size"])
    busy = min(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total["rows"] // CELL_ROWS))
    blocks, chunks = max(1, -(-total["anchors"] // most)), max(1, busy, -(-total["rows"] // most))

    columns = ["vec_id", "label", "size", "vector"]
    some = coded.where("anchor").select(columns).toDF(*columns)  # columns of their own, apart from those of ``others``
    others = coded.drop("anchor")
    whole = F.array(F.struct(F.lit(-TOP).alias("low"), F.lit(TOP).alias("high")))
    best = stored(_best_of_all(some.withColumn("windows", whole), others, blocks, chunks, True, positives)
                  .select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    least = F.expr(f"({percent} * positive_score + 99) DIV 100")
    windows = (best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.collect_set(F.struct(least.alias("low"), F.col("positive_score").alias("high"))).alias("windows")))
    near = _best_of_all(some.join(windows, "vec_id"), others, blocks, chunks, False, negatives)
    near = near.select("anchor_id", F.col("high").alias("positive_score"), "rank", F.col("other_id").alias("negative_id"),
                       F.col("score").alias("negative_score"))
    return best.join(near, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
