"""Whitening, importance resampling and token counts against plain versions of themselves, on
small rows made up for the tests, with null, empty, repeated and very long ones and with extra
columns whose names could clash."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import importance, language_id, token_counts, whitening
from starmart.llm.token_files import default_tokenizer

DOCS = "doc_id bigint, text string, n_features int, rank string, pieces int, weight double"
VECTORS = "vec_id bigint, embedding array<float>, n int, x string, whitened int, weight int"


def random_texts(n, seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abAéßdñ9") for _ in range(rng.randint(1, 8))) for _ in range(60)]
    marks = [" ", "\n", ", ", "-", "  ", "'s ", "\t", " ", " 12 "]
    texts = [
        "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 70)))
        for _ in range(n)
    ]
    return [*texts, *texts[:5], None, "", " \n ", "é" * 3000, "long word " * 20000, "日本 🙂 語\x1cx", "İΣ ΑΣ é K"]


def as_docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "r", 2, 0.5) for i, t in enumerate(texts)], DOCS)


# --- whitening


def vectors(seed=1):
    rng = np.random.default_rng(seed)
    good = (rng.normal(size=(40, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32).tolist()
    nan, inf = float("nan"), float("inf")
    bad = [None, [], [1.0] * 5 + [None], [nan] * 6, [inf] + [0.0] * 5, [1.0, 2.0]]
    return good, good + good[:3] + [good[0]] * 60 + bad


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_equals_a_dense_computation(spark, count_copies):
    good, rows = vectors()
    table = spark.createDataFrame([(i, v, 1, "x", 2, 3) for i, v in enumerate(rows)], VECTORS)
    found = whitening.whiten(table, "vec_id", "embedding", count_copies=count_copies).collect()
    usable = {i: v for i, v in enumerate(rows) if v in good}
    assert Counter(r["vec_id"] for r in found) == dict.fromkeys(usable, 4)

    x = {i: np.floor(256 * np.array(v, np.float64)).astype(int) for i, v in usable.items()}
    fit = np.array(list(x.values()))
    if not count_copies:
        fit = np.unique(fit, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for r in found:
        at = -r["component"]
        value = (x[r["vec_id"]] - sums / n) @ axes[:, at] / math.sqrt(values[at])
        assert abs(r["whitened"]) == pytest.approx(abs(value), abs=1e-9)
        assert r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], sums))
        assert r["explained"] == pytest.approx(values[at] / values.sum())
        assert r["n"] == n and r["identity_error"] < 1e-9


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 1, "x", 2, 3) for i in range(4)], VECTORS)
    assert whitening.whiten(same, "vec_id", "embedding").count() == 0
    empty = whitening.whiten(same.limit(0), "vec_id", "embedding")
    assert empty.collect() == [] and empty.columns[0] == "vec_id"


def test_sums_stay_exact_beyond_64_bits(spark):
    big = (1 << 62) + 1
    rows = spark.createDataFrame([([big, 1], 3), ([big, -1], 5)], "x array<bigint>, weight bigint")
    assert whitening.exact_sums(rows) == (8, [8 * big, -2])


# --- importance resampling


WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return words + [" ".join(pair) for pair in zip(words, words[1:])]


def test_crc_of_joined_texts():
    rng = random.Random(8)
    pairs = [(rng.randbytes(rng.randint(0, 9)), rng.randbytes(n)) for n in [*range(40), 1000, 70000]]
    first, second = (np.array([zlib.crc32(p[i]) for p in pairs], np.uint32) for i in (0, 1))
    found = importance.joined_crc(first, second, np.array([len(b) for _, b in pairs]))
    assert found.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_resampling_equals_a_plain_version(spark):
    texts, wanted = random_texts(60), random_texts(8, seed=9)
    buckets = [Counter(zlib.crc32(f.encode()) % 10000 for t in part for f in features(t)) for part in (texts, wanted)]
    s, t = buckets
    s_all, t_all = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (s_all + 10000) / ((s[b] + 1) * (t_all + 10000))))

    want = {}
    for i, text in enumerate(texts):
        gains = [gain(zlib.crc32(f.encode()) % 10000) for f in features(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = [len(gains), weight, score, None]
    able = sorted((-want[i][2], i) for i, x in enumerate(texts) if len(WORD.findall((x or "").translate(LOWER))) >= 20)
    for place, (_, i) in enumerate(able[: 25 * len(able) // 100], 1):
        want[i][3] = place

    found = importance.resample(as_docs(spark, texts), as_docs(spark, wanted)).collect()
    assert {r["doc_id"]: [*r[1:]] for r in found} == want


def test_resampling_of_odd_tables(spark):
    docs = as_docs(spark, ["one two " * 15] * 4)
    assert importance.resample(docs.limit(0), docs).collect() == []
    copies = docs.withColumn("doc_id", F.lit(None).cast("bigint"))
    ranks = [r["rank"] for r in importance.resample(copies, docs.limit(0), share_percent=50).collect()]
    assert sorted(ranks, key=str) == [1, 2, None, None]


# --- token counts


def test_token_counts_equal_the_tokenizer(spark, monkeypatch):
    # A high bound, so that both ways of joining are used.
    monkeypatch.setattr(token_counts, "FREQUENT_SHARE", 0.002)
    path = default_tokenizer("word_bpe_49k.json")
    special = ["a<|endoftext|>b <|startoftext|><|endoftext|>", "<|EndOfText|> <| endoftext|>", "it's 'REally'LL x_y"]
    texts = random_texts(60) + special
    plain = Tokenizer.from_file(path)
    want = {
        i: (len((t or "").encode()), n, n > 100)
        for i, t in enumerate(texts)
        for n in [len(plain.encode(t or "", add_special_tokens=False).ids)]
    }
    found = token_counts.count_tokens(as_docs(spark, texts), path, limit=100).collect()
    assert len(found) == len(texts)
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in found} == want


def test_token_counts_of_repeated_rows(spark):
    path = default_tokenizer("word_bpe_49k.json")
    rows = [(1, "a b c"), (1, "a b c"), (1, "other text"), (None, "a"), (None, "a"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = token_counts.count_tokens(docs, path)
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in found.collect()) == [
        (0, 1), (0, 1), (1, 2), (1, 3), (1, 3), (2, 0),
    ]
    assert token_counts.count_tokens(docs.limit(0), path).collect() == []


# --- languages


def test_language_column_leaves_other_columns_alone(spark):
    texts = {"en": "the cat sat on the mat and the dog", "de": "der hund und die katze sind nicht hier"}
    rows = [(i, texts[lang] + f" {i}", lang) for i in range(40) for lang in texts]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.train(docs)
    odd = spark.createDataFrame(
        [(None, texts["en"], "x"), (1, texts["de"], "x"), (1, None, "x"), (2, "12 .", "x")],
        "doc_id bigint, text string, lang_pred string",
    )
    found = odd.withColumn("lang", language_id.language("text", model)).collect()
    assert [r["lang"] for r in found] == ["en", "de", "und", "und"]
    assert all(r["lang_pred"] == "x" for r in found)
