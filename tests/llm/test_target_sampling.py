"""Draws that resemble a target, against a plain computation of every feature."""

import hashlib
import math
import re
import zlib
from collections import Counter

from pairdiff.llm.target_sampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, weight string"


def features(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def expected(docs, target, percent):
    found = [(doc, *features(text)) for doc, text, _ in docs]
    s, t = Counter(b for row in found for b in row[2]), Counter(b for text in target for b in features(text)[1])
    s_all, t_all = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    rows = []
    for doc, n_words, buckets in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in buckets)
        draw = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
        rows.append((doc, len(buckets), weight, score, n_words >= 20))
    drawn = sorted((-r[3], r[0]) for r in rows if r[4])
    rank = {doc: i + 1 for i, (_, doc) in enumerate(drawn[: percent * len(drawn) // 100])}
    return sorted((*r[:4], rank.get(r[0], 0)) for r in rows)


def result(df):
    return sorted((r.doc_id, r.n_features, r.weight, r.score, r["rank"] or 0) for r in df.collect())


def test_odd_texts_and_ties(spark):
    long_word = "x" * 5000
    texts = [None, "", " \n ", "One", "a-b_C", "ÉCOLE école Ünder\x80x", f"{long_word} {long_word} end", "it's 10%!", "\x00a\x7fb"]
    texts += ["the cat sat on the mat " * n for n in range(2, 40)] + ["the cat sat on the mat " * 9] * 20
    docs = [(i, text, "clash") for i, text in enumerate(texts)]
    target = ["The cat sat down", None, "dogs too"]
    got = resample(spark.createDataFrame(docs, SCHEMA).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert result(got) == expected(docs, target, 30)


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    target = spark.read.parquet(f"{sf001}/benchmark.parquet")
    rows = [(r.doc_id, r.text, None) for r in docs.collect()]
    assert result(resample(docs, target)) == expected(rows, [r.text for r in target.collect()], 5)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none).collect() == []
    assert result(resample(spark.createDataFrame([(1, "a", None)], SCHEMA), none)) == expected([(1, "a", None)], [], 5)
