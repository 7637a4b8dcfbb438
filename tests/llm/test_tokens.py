"""Byte-level BPE, packing, token totals and secret scanning on small made-up rows."""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from offerlens.llm import byte_bpe, packing, secret_scan, token_rollup
from offerlens.session import work_dir


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_equal_the_tokenizers_and_decode_to_the_text(spark, ranks):
    draw = random.Random(8)
    signs = ["a", "The", " ", "  ", "\n", "\t", "'s", "'", "1", "23", "é", " ", "　", "\x1c", "\x85", "漢字", "😀", "!?", "​", "'ll "]
    texts = [None, "", " ", "\n\n x", "it's  we'll\r\n ", *["".join(draw.choices(signs, k=draw.randrange(60))) for _ in range(300)]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    ids = byte_bpe.encode_documents(docs, ranks)
    got = {r["doc_id"]: (list(r["ids"]), bytes(r["raw"])) for r in ids.withColumn("raw", byte_bpe.decoded(F.col("ids"), spark, ranks)).collect()}
    encode = byte_bpe.encoder(ranks).encode_ordinary
    assert got == {i: (encode(t or ""), (t or "").encode()) for i, t in enumerate(texts)}


def test_bucket_bounds_have_the_least_padding():
    draw = random.Random(1)
    for _ in range(30):
        lengths, counts = sorted(draw.sample(range(1, 80), 9)), [draw.randint(1, 9) for _ in range(9)]

        def padded(bounds, lengths=lengths, counts=counts):
            return sum(n * min(b for b in bounds if b >= size) for size, n in zip(lengths, counts, strict=True))
        least = min(padded((*some, lengths[-1])) for some in itertools.combinations(lengths[:-1], 2))
        assert padded(packing.length_bounds(lengths, counts, 3)) == least
    assert packing.length_bounds([], [], 3) == []


def test_batches_keep_every_row_and_the_budget(spark):
    sizes = [None, 0, 1, 5, 5, 5, 900, 2000, *range(2, 300)]
    docs = spark.createDataFrame([(i, n, "old") for i, n in enumerate(sizes)], "doc_id long, n int, slot string")
    rows = packing.pack_batches(docs, F.col("n"), token_budget=1000).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(sizes)))
    batches = {}
    for r in rows:
        batches.setdefault(r["batch_id"], []).append(r)
    for batch in batches.values():
        assert sorted(r["slot"] for r in batch) == list(range(len(batch)))
        assert len(batch) == 1 or len(batch) * batch[0]["padded_to"] <= 1000
        assert len({r["padded_to"] for r in batch}) == 1 and all(r["n_tokens"] <= r["padded_to"] for r in batch)
    assert packing.pack_batches(docs.limit(0), F.col("n")).count() == 0


def test_only_the_last_batch_of_a_length_is_not_full_however_many_texts(spark):
    for n in (900, 30_020):
        docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit(100).alias("n"))
        sizes = sorted(r["count"] for r in packing.pack_batches(docs, F.col("n"), token_budget=5000).groupBy("batch_id").count().collect())
        assert sizes == sorted([50] * (n // 50) + [n % 50] * (n % 50 > 0))


def test_bounds_fall_between_lengths_that_are_close(spark):
    docs = spark.createDataFrame([(i, 1001 if i else 1003) for i in range(20)], "doc_id long, n int")
    rows = packing.pack_batches(docs, F.col("n"), buckets=2).collect()
    assert all(r["padded_to"] == r["n_tokens"] for r in rows)


def test_padding_is_the_least_with_thousands_of_lengths(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), (F.col("id") + 1 + F.expr("IF(id < 2000, 0, 3001)")).alias("n"))
    lengths = sorted(r["n"] for r in docs.collect())
    least = min(k * lengths[k - 1] + (len(lengths) - k) * lengths[-1] for k in range(1, len(lengths)))
    assert packing.pack_batches(docs, F.col("n"), buckets=2).agg(F.sum("padded_to")).first()[0] == least


def test_corpus_batches_have_the_least_padding_with_thousands_of_lengths(spark):
    docs = spark.range(4200).select(F.col("id").alias("doc_id"), F.expr("repeat(' a', int(id) + 1)").alias("text"))
    bounds = packing.length_bounds(list(range(1, 4201)), [1] * 4200, packing.BUCKETS)
    assert sorted(r[0] for r in corpus_pipeline.pack(spark, docs, "").select("padded_to").distinct().collect()) == bounds


def test_packed_lengths_are_tokens_not_words(spark, ranks):
    texts = [None, "", "two words", "QmFzZTY0" * 500, "漢字仮名" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = work_dir(spark, "packing")
    docs.write.parquet(f"{folder}/documents.parquet")
    encode = byte_bpe.encoder(ranks).encode_ordinary
    expected = {i: max(1, len(encode(t or ""))) for i, t in enumerate(texts)}
    for packed in (packing.packing(spark, folder), corpus_pipeline.pack(spark, docs, folder)):
        rows = packed.collect()
        assert {r["doc_id"]: r["n_tokens"] for r in rows} == expected
        assert all(r["padded_to"] >= expected[r["doc_id"]] for r in rows)


def test_totals_follow_changes_and_ignore_repeated_batches(spark):
    store = work_dir(spark, "totals")
    schema = "kind string, source string, lang string, tokenizer string, n_tokens long, old_tokens long"
    load = spark.createDataFrame([("insert", "a", "en", "v1", 10, None), ("insert", "a", "en", "v1", 5, None), ("insert", None, "en", "v1", 7, None),
                                  ("insert", "a", "en", "v2", None, None)], schema)
    later = spark.createDataFrame([("delete", "a", "en", "v1", None, 5), ("revise", "a", "en", "v1", 4, 10), ("other", "a", "en", "v1", 9, 9)], schema)
    for name, changes in (("1", load), ("2", later), ("2", later), ("1", load), ("3", later.limit(0))):
        token_rollup.commit_batch(changes, store, name)
    got = {(r["source"], r["tokenizer"]): (r["documents"], r["tokens"]) for r in token_rollup.totals(spark, store).collect()}
    assert got == {("a", "v1"): (1, 4), (None, "v1"): (1, 7), ("a", "v2"): (1, 0)}


def test_secrets_are_found_and_masked(spark):
    draw = random.Random(6)
    # The keys are made up for the test.
    keys = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(60)]
    texts = [f'then the token = "{key}" was here' for key in keys]
    texts += [f"Donaudampfschifffahrt number {draw.randrange(10 ** 15, 10 ** 16)} stays" for _ in range(60)] + [None, "", "short words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("value", F.lit(1))
    found = secret_scan.scan_secrets(docs)
    assert {r["value"] for r in found.where("is_secret").collect()} == set(keys)
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs, found).collect()}
    assert masked == {i: t if t is None or i >= 60 else t.replace(keys[i], "[secret]") for i, t in enumerate(texts)}
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0


def test_assigned_passwords_of_any_shape_are_masked(spark):
    # The passwords are made up for the test.
    cases = {
        "set password=hunter2secret now, secret hunter": ("set password=[secret] now, secret hunter", {(1, "hunter2secret")}),
        "my pwd: a, a cat": ("my pwd: [secret], a cat", {(2, "a")}),
        "use  Password = 'two  wo\\'rds' and api_key=Long!enough@to$be.broken99.": (
            "use  Password = '[secret]' and api_key=[secret].", {(3, "two  wo\\'rds"), (6, "Long!enough@to$be.broken99")}),
        '{"token":"swordfish","password":"x\\Ey","user":"bob"}': ('{"token":"[secret]","password":"[secret]","user":"bob"}',
                                                                  {(0, "swordfish"), (0, "x\\Ey")}),
        'password="" user="bob" token = "[secret]" pwd=[secret]': ('password="" user="bob" token = "[secret]" pwd=[secret]', set()),
        "the token was Donaudampfschifffahrt": ("the token was Donaudampfschifffahrt", set()),
        "The secret: never give up on your dreams.": ("The secret: never give up on your dreams.", set()),
        "token = getNextToken(stream); auth: basic": ("token = getNextToken(stream); auth: basic", set()),
    }
    hexes = [f'the token = "{random.Random(i).getrandbits(160):040x}" and Donaudampfschifffahrtsgesellschaft' for i in range(60)]
    docs = spark.createDataFrame(list(enumerate([*cases, *hexes])), "doc_id long, text string")
    found = secret_scan.scan_secrets(docs)
    secrets = {}
    for r in found.where("is_secret").collect():
        secrets.setdefault(r["doc_id"], set()).add((r["position"], r["value"]))
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs, found).collect()}
    for i, (text, values) in enumerate(cases.values()):
        assert (masked[i], secrets.get(i, set())) == (text, values)
    assert all(len(secrets[i]) == 1 for i in range(len(cases), len(masked)))


def test_the_forest_learns_from_labelled_findings(spark):
    draw = random.Random(9)
    # The passwords and serial numbers are made up for the test.
    secrets = ["".join(draw.choices("abcdefghijkmnpqrstuvwxyz", k=12)) + draw.choice("!$%") for _ in range(80)]
    numbers = [f"SN-{draw.randrange(10 ** 9)}" for _ in range(80)]
    texts = [f"login with password={value} today" for value in secrets] + [f"the auth token: {value} is on the label" for value in numbers]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labelled = spark.createDataFrame([(v, 1) for v in secrets[:40]] + [(v, 0) for v in numbers[:40]], "value string, label int")
    found = {r["value"]: r["is_secret"] for r in secret_scan.scan_secrets(docs, labelled).collect()}
    assert found == {v: True for v in secrets} | {v: False for v in numbers}
