"""Batches of texts of similar length for training, with as little padding as possible.

A batch is padded to the upper bound of its length bucket.  Bucket bounds come from dynamic programming over the
histogram of all lengths, which finds the bounds with the least padding in total.  Inside a bucket, as many
documents as fit the token budget at that bound form a batch.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.llm.byte_bpe import read_ranks
from offerlens.llm.stored import stored
from offerlens.llm.token_rollup import token_count
from offerlens.session import table_path

BUCKETS = 16
TOKEN_BUDGET = 65_536
SLICE_BITS = 10


def _one_more_bucket(best: list[int], longest: list[int], below: list[int]) -> tuple[list[int], list[int]]:
    """The least padded size of the texts up to each length with one more bucket, and where the last bucket starts.

    A bucket that starts at ``k`` costs ``before[k] + (below[i + 1] - below[k]) * longest[i]``, a line in ``longest[i]``
    that falls faster the larger ``k`` is.  Only the lines of the lower envelope are kept, so each is looked at twice.
    """
    before, lines, first, sizes, starts = [0, *best], [], 0, [], []
    for i, top in enumerate(longest):
        while len(lines) - first > 1:
            k, j = lines[-2:]
            if (before[i] - before[k]) * (below[j] - below[k]) > (before[j] - before[k]) * (below[i] - below[k]):
                break
            lines.pop()
        lines.append(i)
        while len(lines) - first > 1 and before[lines[first + 1]] - below[lines[first + 1]] * top < before[lines[first]] - below[lines[first]] * top:
            first += 1
        start = lines[first]
        starts.append(start)
        sizes.append(before[start] + (below[i + 1] - below[start]) * top)
    return sizes, starts


def length_bounds(longest: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding.

    ``longest`` holds the different lengths, ascending, ``counts`` the texts of each.
    """
    if not longest:
        return []
    n, below = len(longest), [0, *accumulate(counts)]
    best, cuts = [held * top for held, top in zip(below[1:], longest, strict=True)], [[0] * n]
    for _ in range(min(buckets, n) - 1):
        best, start = _one_more_bucket(best, longest, below)
        cuts.append(start)
    bounds, last = [], n - 1
    for start in reversed(cuts):
        bounds.append(longest[last])
        last = int(start[last]) - 1
        if last < 0:
            break
    return sorted(bounds)


def pack_batches(docs: DataFrame, length: Column, id_col: str = "doc_id", buckets: int = BUCKETS,
                 token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """The rows of ``docs`` with ``n_tokens``, ``padded_to``, ``batch_id`` and ``slot`` (place in the batch, from 0).

    ``length`` gives a row's tokens; NULL and 0 take one token's room.  A text longer than the budget has a
    batch of its own.  Columns with one of the four names are replaced.  An empty table gives no rows.

    The padding is the least that so many buckets allow.  Spark's driver gets one number for each different length; there are
    fewer of them than the square root of twice all tokens.  A bucket's rows stand in one order, by a hash of the id, and
    each batch takes the next ones, so only the last batch of a bucket may not be full.  The order is cut into slices that are ranked
    apart, each from the number of rows before it, so no bucket is ranked in one task.  ``batch_id`` is the bound, 0 and the batch's number.
    """
    tokens = F.greatest(F.coalesce(length.cast("long"), F.lit(0)), F.lit(1).cast("long"))
    place = F.xxhash64(F.lit(1), F.col(id_col))
    part = F.shiftright(place, 64 - SLICE_BITS)
    lengths = stored(docs.select(tokens.alias("n"), part.alias("slice")).groupBy("n", "slice").agg(F.count(F.lit(1)).alias("count")), "lengths")
    histogram = sorted(lengths.groupBy("n").agg(F.sum("count").alias("count")).collect())
    bounds = length_bounds([r["n"] for r in histogram], [r["count"] for r in histogram], buckets)
    bound = capacity = F.lit(1).cast("long")
    for high in reversed(bounds):
        bound = F.when(F.col("n") <= high, F.lit(high).cast("long")).otherwise(bound)
        capacity = F.when(F.col("n") <= high, F.lit(max(1, token_budget // high)).cast("long")).otherwise(capacity)
    earlier = Window.partitionBy("bound").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (lengths.groupBy(bound.alias("bound"), "slice").agg(F.sum("count").alias("count"))
              .select("bound", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    rows = (docs.select(F.struct(*docs.columns).alias("row"), tokens.alias("n"), place.alias("place"), part.alias("slice"))
            .withColumns({"bound": bound, "capacity": capacity}).join(F.broadcast(before), ["bound", "slice"]))
    rank = F.row_number().over(Window.partitionBy("bound", "slice").orderBy("place", F.col("row")[id_col]))
    rows = rows.withColumn("at", F.col("before") + rank - 1)
    values = {c: F.col("row")[c] for c in docs.columns}
    values |= {"n_tokens": F.col("n"), "padded_to": F.col("bound"),
               "batch_id": F.concat_ws("-", "bound", F.lit(0), F.floor(F.col("at") / F.col("capacity"))),
               "slot": (F.col("at") % F.col("capacity")).cast("int")}
    return rows.select(*[value.alias(name) for name, value in values.items()])


def packing(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """The batch of every document by its tokens; ``ranks_path`` is that of ``read_ranks``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    counted = docs.select("doc_id", token_count(F.col("text"), spark, read_ranks(ranks_path)).alias("n_tokens"))
    return pack_batches(stored(counted, "token-counts"), F.col("n_tokens"))
