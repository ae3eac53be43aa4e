"""Importance resampling against plain counting with Python's own CRC32."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from switchyard.llm import resampling
from switchyard.llm.ordering import numbered

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest, buckets):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % buckets for r in runs)


def plain(texts, target, longest, buckets, percent, least, seed):
    found = {i: features(t, longest, buckets) for i, t in texts.items()}
    s = sum((f for _, f in found.values()), Counter())
    t = sum((features(x, longest, buckets)[1] for x in target), Counter())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = {}
    for i, (words, f) in found.items():
        weight = sum(gain[b] * n for b, n in f.items())
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [words, f.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    enough = sorted((i for i in rows if rows[i][0] >= least), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(enough[: len(enough) * percent // 100]):
        rows[i][4] = rank + 1
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("longest, buckets, slice_bytes", [(1, 10_000, 4 << 20), (3, 50, 500)])
def test_equals_plain_counting(spark, docs, texts, monkeypatch, longest, buckets, slice_bytes):
    monkeypatch.setattr(resampling, "SLICE_BYTES", slice_bytes)
    target = ["the of and to", None, "", texts[3], "x" * 5000 + " the"]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    rows = resampling.importance(docs, wanted, longest, buckets, percent=30, least=5).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == plain(texts, target, longest, buckets, 30, 5, resampling.SEED)
    assert len(rows) == len(texts)


def test_drawn_documents_resemble_the_target(spark):
    rows = [(i, " ".join([f"{'law' if i % 5 == 0 else 'sea'}{(i * 7 + k) % 40}" for k in range(30)]), i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number int")
    target = spark.createDataFrame([(" ".join(f"law{k}" for k in range(40)),)], "text string")
    drawn = resampling.resample(docs, target).collect()
    assert len(drawn) == 40 and all(r.doc_id % 5 == 0 and r.number == r.doc_id for r in drawn)


def test_checksums_of_joined_strings():
    parts = [(b"", b"a"), (b"abc", b""), ("é".encode(), b"x" * 70_000), (b"12", b" ")]
    first, second = (np.array([zlib.crc32(p[i]) for p in parts]) for i in (0, 1))
    joined = resampling.joined_crc(first, second, np.array([len(b) for _, b in parts]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in parts]


def test_odd_words_and_empty_tables(spark, docs):
    long = "Ab" * 500
    crc, length, words = resampling._payloads([f"{long}-{long}x 0 1 {'y' * 64}".encode(), b"", b"\x010 0"])
    assert words.tolist() == [5, 0, 2] and length.tolist() == [1000, 1001, 1, 1, 64, 1, 1]
    assert crc.tolist()[:3] == [zlib.crc32(w.encode()) for w in (long.lower(), long.lower() + "x", "0")]
    assert resampling.importance(docs.limit(0), docs).collect() == []
    assert resampling.importance(docs, docs.limit(0)).count() == docs.count()


def test_numbers_follow_the_order(spark):
    table = spark.range(1000).selectExpr("id * 7 % 1000 AS part", "id AS number").repartition(9)
    assert all(r.part == 999 - r.number for r in numbered(table, table.part.desc()).collect())
