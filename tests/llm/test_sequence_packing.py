"""Sequence packing against the tokenizer on whole texts and against packing one sequence at a time."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.llm import sequence_packing
from offerlens.llm.sequence_packing import WordTokens, fullest_pattern, pack_pieces, packed_patterns, read_tokenizer, token_pieces, tokenizer


@pytest.fixture(scope="module")
def content():
    return read_tokenizer()


def made_up_texts(n):
    draw = random.Random(n)
    signs = ["a", "The", " ", "  ", "\n", "\t", "'s", "'", "1", "23", "É", "é", " ́", "　", "\x1c", "\x85", "漢字", "😀", "!?", "'ll ",
             "ΑΣ", "İ", "<|endoftext|>", " ", "word ", "\x0b"]
    return [None, "", " ", "\n\n x", *["".join(draw.choices(signs, k=draw.randrange(60))) for _ in range(n)]]


def test_words_give_the_ids_of_the_whole_text(content, monkeypatch):
    texts = made_up_texts(800)
    expected = [tokenizer(content).encode(t or "", add_special_tokens=False).ids for t in texts]
    words = WordTokens(content)
    assert [ids.tolist() for ids in words.encode(texts)] == expected
    monkeypatch.setattr(sequence_packing, "KNOWN_BYTES", 50)
    monkeypatch.setattr(sequence_packing, "SLICE_BYTES", 100)
    assert [ids.tolist() for ids in words.encode(texts)] == expected


def test_repeated_patterns_equal_packing_one_sequence_at_a_time():
    draw = np.random.default_rng(5)
    for room in (7, 20, 64, 100):
        for _ in range(25):
            counts = np.bincount(draw.integers(1, room + 1, draw.integers(1, 300)) // draw.integers(1, 4) + 1, minlength=room + 2)[:room + 1]
            single, left = [], counts.copy()
            while left.any():
                single.append(fullest_pattern(left, room)[0])
                left -= np.bincount(single[-1], minlength=room + 1)
            assert single == [pattern for pattern, repeats in packed_patterns(counts, room) for _ in range(repeats)]
            assert all(sum(pattern) <= room for pattern in single)


def test_two_pieces_replace_the_smallest_if_they_fill_more():
    def packed(lengths, room):
        return list(packed_patterns(np.bincount(lengths, minlength=room + 1), room))

    assert packed([60, 30, 25, 15], 100) == [([60, 25, 15], 1), ([30], 1)]
    assert packed([50, 30, 25, 25, 25, 25], 100) == [([50, 25, 25], 1), ([30, 25, 25], 1)]
    assert packed([60, 30], 100) == [([60, 30], 1)]
    assert packed([100, 100, 99], 100) == [([100], 2), ([99], 1)]


def test_every_token_has_its_place(spark, content):
    texts = [*made_up_texts(400), "word " * 1000, "x y " * 32, "x y " * 31 + "z"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id"), (7, "same id")], "doc_id long, text string").withColumn("piece", F.lit("old"))
    room = 64
    pieces = token_pieces(docs, content, room)
    rows = pack_pieces(pieces.withColumn("offset", F.lit("old")), room).collect()
    found, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and r["start"] == room * r["piece"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], len(ids)))
        if r["doc_id"] not in (None, 7):
            found.setdefault(r["doc_id"], {})[r["piece"]] = ids
    assert {k: sum((v[p] for p in sorted(v)), []) for k, v in found.items()} == {
        i: [*tokenizer(content).encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts) if i != 7}
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)]).tolist()]
        assert ends[:-1] == sorted(start for start, _ in places) and ends[-1] <= room
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= 1.02 * total / room + 1
    assert pack_pieces(token_pieces(docs.limit(0), content, room), room).count() == 0


def test_checksums_of_ids(spark):
    row = spark.createDataFrame([(np.array([1, 70000], "<u4").tobytes(),)], "ids binary").select(F.crc32("ids")).first()
    assert row[0] == zlib.crc32(b"\x01\0\0\0\x70\x11\x01\0")
