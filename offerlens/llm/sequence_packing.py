"""Training sequences of a fixed room, filled with whole documents' tokens as tightly as possible.

Only documents longer than the room are cut.  The pieces are packed by best two-fit: a sequence takes the largest
piece that fits until none does; then its smallest piece gives way to the two unpacked pieces that fill the gap
better, if there are any.

Which pieces fit depends on their lengths alone, so the lengths are packed, not the pieces: a sequence's pattern of
lengths is repeated as often as the counts allow.  The counts are one number for each length up to the room, however
large the corpus, and the patterns are few.  Pieces then take their places in the patterns by their number among the
pieces of their length.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from offerlens.llm.stored import stored
from offerlens.session import table_path

ROOM = 2048
END = 0
SLICE_BYTES = 4_000_000
SLICE = re.compile(rb"(?s).{1,%d}[^\x20\x09-\x0D]*" % SLICE_BYTES)
KNOWN_BYTES = 16_000_000
AFTER_LATIN = "\u0250"  # letters before it have the same small letter wherever they stand


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file; ``path`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def tokenizer(content: str) -> Tokenizer:
    """The tokenizer, which reads the names of special tokens as ordinary text."""
    made = Tokenizer.from_str(content)
    made.encode_special_tokens = True
    return made


class WordTokens:
    """Token ids of texts by a byte-level tokenizer that lower-cases, splits at blanks and drops them.

    So each distinct word is encoded once.  Most words are letters with at most one sign after them.  The tokenizer would
    not split the letters, so they go to its merging step at once.
    """

    def __init__(self, content: str) -> None:
        self.tokenizer = tokenizer(content)
        self.merges, self.as_bytes = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
        self.signs: dict[str, list[int]] = {}
        self._forget()

    def _word(self, word: str) -> list[int]:
        letters, sign = word.lower(), ""
        if not letters.isalpha() and letters[-1].isascii():
            letters, sign = letters[:-1], letters[-1]
        if letters.isalpha() and max(letters) < AFTER_LATIN:
            if not letters.isascii():
                letters = self.as_bytes.pre_tokenize_str(letters)[0][0]
            ids = [token.id for token in self.merges.tokenize(letters)]
            if sign and sign not in self.signs:
                self.signs[sign] = self._whole(sign)
            return ids + self.signs[sign] if sign else ids
        return self._whole(word)

    def _whole(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.ids, self.starts = np.zeros(0, "<u4"), np.zeros(1, np.int64)
        self.size = 0

    def _looked_up(self, parts: list[list[bytes]]) -> Iterator[np.ndarray]:
        """The ids of each list of words; words that are not known yet get the next numbers and are encoded."""
        if self.size > KNOWN_BYTES:
            self._forget()
        known = len(self.numbers)
        codes = [np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)) for words in parts]
        new = list(islice(self.numbers, known, None))
        ids = [self._word(word.decode()) for word in new]
        self.size += sum(map(len, new))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), "<u4")])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(list(map(len, ids)), dtype=np.int64)])
        for code in codes:
            size = self.starts[code + 1] - self.starts[code]
            before = np.cumsum(size) - size
            yield self.ids[np.repeat(self.starts[code] - before, size) + np.arange(size.sum())]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each whole text; none for NULL.  Words are looked up some megabytes of text at a time."""
        found: list[list[np.ndarray]] = [[np.zeros(0, "<u4")] for _ in texts]
        parts, owners, size = [], [], 0
        for owner, text in enumerate(texts):
            for part in SLICE.findall((text or "").encode()):
                parts.append(part.lower().split())
                owners.append(owner)
                size += len(part)
                if size >= SLICE_BYTES:
                    for ids, number in zip(self._looked_up(parts), owners, strict=True):
                        found[number].append(ids)
                    parts, owners, size = [], [], 0
        for ids, number in zip(self._looked_up(parts), owners, strict=True):
            found[number].append(ids)
        return [np.concatenate(ids) for ids in found]


def token_pieces(docs: DataFrame, content: str, room: int = ROOM, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per piece of a document: doc_id, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (32 bits each, lowest byte first).

    A document's tokens are those of its whole text and one that marks the end, so a NULL or empty text has one token.
    A document longer than ``room`` is cut into pieces of that length; the last one may be shorter.  Repeated rows and
    NULL ids stay as they are; other columns are left out.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(content)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(shipped.value)
        for batch in batches:
            for at in range(0, len(batch), 2000):
                some = batch.slice(at, 2000)
                rows = [(doc, start // room, start, ids[start:start + room]) for doc, ids in zip(
                    some.column(0).to_pylist(), (np.append(ids, np.uint32(END)) for ids in words.encode(some.column(1).to_pylist())), strict=True)
                    for start in range(0, len(ids), room)]
                docs, pieces, starts, parts = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(map(len, parts), pa.int64()), pa.array((ids.astype("<u4").tobytes() for ids in parts), pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def fullest_pattern(counts: np.ndarray, room: int) -> tuple[list[int], list[int]]:
    """Lengths of the pieces that best two-fit puts into the next sequence, and of the one it put back, if any.

    ``counts`` has the pieces left of each length.
    """
    left, gap, chosen, back = counts.copy(), room, [], []
    while len(fitting := np.flatnonzero(left[:gap + 1])):
        longest = int(fitting[-1])
        copies = min(int(left[longest]), gap // longest)
        chosen += [longest] * copies
        left[longest] -= copies
        gap -= copies * longest
    if gap and len(chosen) > 1:
        gap += chosen[-1]
        longest_up_to = np.maximum.accumulate(np.where(left > 0, np.arange(room + 1), 0))
        first = np.flatnonzero(left[:gap])
        second = longest_up_to[np.minimum(first, gap - first)]
        second = np.where((second == first) & (left[first] == 1), longest_up_to[first - 1], second)
        both = np.where(second > 0, first + second, 0)
        if len(both) and both.max() > chosen[-1]:
            best = int(both.argmax())
            back = [chosen.pop()]
            chosen += [int(first[best]), int(second[best])]
    return chosen, back


def packed_patterns(counts: np.ndarray, room: int) -> Iterator[tuple[list[int], int]]:
    """The patterns of lengths that use up all pieces, each with the number of sequences that have it.

    While there are enough pieces to make the same choices, best two-fit would make them again.  After that a length has
    fewer pieces left than the choices took, which happens to each at most ``room`` / length + 1 times.
    """
    left = counts.copy()
    while left.any():
        pattern, back = fullest_pattern(left, room)
        used = np.bincount(pattern, minlength=len(left))
        spare = left - used - np.bincount(back, minlength=len(left))
        repeats = 1 + int((spare[used > 0] // used[used > 0]).min())
        left -= repeats * used
        yield pattern, repeats


def _places(counts: np.ndarray, room: int) -> dict[str, np.ndarray]:
    """For each length and pattern: the first of its pieces there, copies a sequence, first sequence and offset."""
    rows, taken, sequence = [], np.zeros(room + 1, np.int64), 0
    for pattern, repeats in packed_patterns(counts, room):
        lengths, copies = np.unique(pattern, return_counts=True)
        offset = 0
        for length, copy in zip(lengths[::-1].tolist(), copies[::-1].tolist(), strict=True):
            rows.append((length, int(taken[length]), copy, sequence, offset))
            taken[length] += copy * repeats
            offset += copy * length
        sequence += repeats
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "number", "copies", "sequence", "offset"), table.T, strict=True))


def pack_pieces(pieces: DataFrame, room: int = ROOM) -> DataFrame:
    """The rows of ``pieces`` with ``sequence_id`` and ``offset``, the place of the piece in its sequence.

    ``pieces`` has doc_id, piece and ``length``, from 1 to ``room``, and any other columns; it is read twice, so store it
    first if it is costly.  Each sequence is filled from 0 on without gaps.  An empty table gives no rows.

    Pieces of equal length are numbered in as many parts as there are shuffle partitions, so no length is numbered in one
    task.
    """
    counts = np.zeros(room + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[row["length"]] = row["count"]
    places = pieces.sparkSession.sparkContext.broadcast(_places(counts, room))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        table, length, number = places.value, length.to_numpy(), number.to_numpy()
        most = int(number.max(initial=0)) + int(table["number"].max(initial=0)) + 1
        row = np.searchsorted(table["length"] * most + table["number"], length * most + number, "right") - 1
        within = number - table["number"][row]
        return pd.DataFrame({"sequence_id": table["sequence"][row] + within // table["copies"][row],
                             "offset": table["offset"][row] + within % table["copies"][row] * length})

    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).alias("part")
    rows = pieces.select(F.struct(*pieces.columns).alias("row"), "doc_id", "piece", "length", part)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = (pieces.select("length", part).groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("length", "part", F.coalesce(before, F.lit(0)).alias("start")))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    rows = rows.withColumn("number", number).join(starts, ["length", "part"])
    rows = rows.withColumn("place", placed("length", F.col("start") + F.col("number")))
    return rows.select(*[F.col("row")[c].alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")], "place.*")


def sequence_packing(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The place of every document's tokens in sequences of 2,048; ``tokenizer_path`` is that of ``read_tokenizer``."""
    pieces = stored(token_pieces(spark.read.parquet(table_path(data_dir, "documents")), read_tokenizer(tokenizer_path)), "pieces")
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
