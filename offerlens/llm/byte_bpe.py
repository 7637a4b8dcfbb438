"""Byte-level BPE encoding and decoding of whole corpora with a given vocabulary of ranked byte strings.

Most words of a corpus repeat, so each distinct word is encoded once for all documents:

1. Documents are cut into words with positions, in blocks of rows.  A block's texts become positions into the
   block's own word list, which takes about two bytes a word.
2. The word lists are dealt out by word.  Every distinct word of a share is encoded once, and its ids return to
   each block that asked.
3. A block's positions and ids meet, and each text's ids are put together by position.

Words start at a blank, so the vocabulary's finer split pattern, which runs inside each word, gives the same
pieces as on the whole text.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import blake2b
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.session import table_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]")
BLOCK_CHARS = 16_000_000


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file: lines of base64-coded bytes and their rank.

    ``path`` defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def _token_table(ranks: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in _vocabulary(ranks).items()}


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, without special tokens."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_vocabulary(ranks), special_tokens={})


def _pack(parts: list[bytes]) -> bytes:
    sizes = np.fromiter(map(len, parts), "<u4", len(parts))
    return zlib.compress(np.uint32(len(parts)).tobytes() + sizes.tobytes() + b"".join(parts), 1)


def _unpack(packed: bytes) -> list[bytes]:
    raw = zlib.decompress(packed)
    n = int(np.frombuffer(raw, "<u4", 1)[0])
    ends = 4 + 4 * n + np.cumsum(np.frombuffer(raw, "<u4", n, 4), dtype=np.int64)
    starts = [4 + 4 * n, *ends[:-1].tolist()] if n else []
    return [raw[a:b] for a, b in zip(starts, ends.tolist(), strict=True)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, list[str]]]:
    """Blocks of rows in order of arrival: a key that depends on their content, the ids and the texts."""
    ids, texts, size = [], [], 0

    def block() -> tuple[int, list, list[str]]:
        digest = blake2b(repr(ids[:1]).encode(), digest_size=8)
        for text in texts:
            digest.update(text.encode())
            digest.update(b"\xff")
        return int.from_bytes(digest.digest(), "little", signed=True), ids, texts

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids.append(doc)
            texts.append(text or "")
            size += len(texts[-1])
            if size >= BLOCK_CHARS:
                yield block()
                ids, texts, size = [], [], 0
    if ids:
        yield block()


def _share(word: bytes, shares: int) -> int:
    return zlib.crc32(word) % shares


def _word_lists(batches: Iterator[pa.RecordBatch], shares: int) -> Iterator[pa.RecordBatch]:
    """The distinct words of each block, in order of first use within each share."""
    for key, _, texts in _blocks(batches):
        lists: dict[int, list[bytes]] = defaultdict(list)
        for word in dict.fromkeys(chain.from_iterable(map(WORD.findall, texts))):
            raw = word.encode()
            lists[_share(raw, shares)].append(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array([key] * len(lists), pa.int64()), pa.array(list(lists), pa.int32()),
             pa.array(map(_pack, lists.values()), pa.binary())], ["block", "share", "words"])


def _coded_texts(batches: Iterator[pa.RecordBatch], shares: int) -> Iterator[pa.RecordBatch]:
    """Each text as numbers of its words, which count through the block's word lists share by share."""
    for key, ids, texts in _blocks(batches):
        numbers: dict[str, int] = defaultdict(count().__next__)
        coded = [np.fromiter(map(numbers.__getitem__, WORD.findall(text)), "<u4") for text in texts]
        share = np.fromiter((_share(word.encode(), shares) for word in numbers), "<u4", len(numbers))
        place = np.empty(len(numbers), "<u4")
        place[np.argsort(share, kind="stable")] = np.arange(len(numbers))
        for at in range(0, len(ids), 2000):
            part = slice(at, at + 2000)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(ids[part]), pa.int64()), pa.array(ids[part], pa.int64()),
                 pa.array((zlib.compress(place[code].tobytes(), 1) for code in coded[part]), pa.binary())],
                ["block", "doc_id", "coded"])


def _put_together(texts: pa.Table, lists: pa.Table) -> pa.Table:
    """The ids of each text of a block."""
    packed = dict(zip(lists["share"].to_pylist(), lists["ids"].to_pylist(), strict=True))
    words = [word for share in sorted(packed) for word in _unpack(packed[share])]
    sizes = np.fromiter(map(len, words), np.int64, len(words)) // 4
    flat, starts = np.frombuffer(b"".join(words), "<i4"), np.cumsum(sizes) - sizes
    ids = []
    for coded in texts["coded"]:
        code = np.frombuffer(zlib.decompress(coded.as_buffer()), "<u4")
        if len(code) and code.max() >= len(words):
            raise ValueError("the documents came in another order on second reading; write them out first")
        size = sizes[code]
        before = np.cumsum(size) - size
        ids.append(flat[np.repeat(starts[code] - before, size) + np.arange(size.sum())])
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    together = np.concatenate(ids) if ids else flat[:0]
    return pa.table({"doc_id": texts["doc_id"].combine_chunks(), "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(together))})


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: doc_id and ``ids``, the token ids of its whole text without special tokens.

    NULL and empty texts have no ids.  Repeated rows and NULL ids are kept as they are; other columns are left
    out.  ``docs`` is read twice and must give the same rows in the same order both times, as a table of files
    does; write out a result of joins first.  If the order did change, a block finds no ids and the job fails
    instead of mixing words up.  Word lists are dealt to four times as many shares as there are shuffle partitions.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(ranks)
    shares = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def encode_share(group: pd.DataFrame) -> pd.DataFrame:
        encode = encoder(shipped.value).encode_ordinary
        known: dict[bytes, bytes] = {}
        ids = []
        for packed in group["words"]:
            asked = _unpack(packed)
            for word in asked:
                if word not in known:
                    known[word] = np.array(encode(word.decode()), "<u4").tobytes()
            ids.append(_pack([known[word] for word in asked]))
        return pd.DataFrame({"block": group["block"], "share": group["share"], "ids": ids})

    lists = rows.mapInArrow(partial(_word_lists, shares=shares), "block long, share int, words binary")
    encoded = lists.groupBy("share").applyInPandas(encode_share, "block long, share int, ids binary")
    coded = rows.mapInArrow(partial(_coded_texts, shares=shares), "block long, doc_id long, coded binary")
    return coded.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(
        _put_together, "doc_id long, ids array<int>")


def decoded(ids: Column, spark: SparkSession, ranks: bytes) -> Column:
    """The bytes that token ids stand for, by the vocabulary's table of tokens; NULL for NULL."""
    shipped = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        table = _token_table(shipped.value)
        return column.map(lambda row: None if row is None else b"".join(map(table.__getitem__, row.tolist())))

    return decode(ids)


def byte_bpe(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document.

    ``ranks_path`` is that of ``read_ranks``.
    """
    ranks = read_ranks(ranks_path)
    tokens = encode_documents(spark.read.parquet(table_path(data_dir, "documents")), ranks)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), spark, ranks), 256).alias("decoded_sha256"))
