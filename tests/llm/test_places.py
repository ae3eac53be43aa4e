"""Sharding, packing and search: every row gets a right and complete place."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from switchyard.llm import packing, sharding, topk


@pytest.mark.parametrize("count", [0, 1, 5, 101])
def test_shards_are_even_and_complete(spark, count):
    rows = sharding.shard(spark.range(count).withColumnRenamed("id", "doc_id"), 4).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert sorted(r.doc_id for r in rows) == list(range(count))
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_shards_do_not_depend_on_partitions(docs):
    place = lambda d: {r.doc_id: (r.shard, r.slot) for r in sharding.shard(d, 3).collect()}
    assert place(docs) == place(docs.repartition(7)) != {r.doc_id: (r.shard, r.slot) for r in sharding.shard(docs, 3, seed=1).collect()}


def test_whole_documents_move_to_their_shards(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    placed = sharding.shard_documents(spark, str(tmp_path), 3)
    assert {r.doc_id: r.text_crc32 for r in placed.collect()} == {i: zlib.crc32((t or "").encode()) for i, t in texts.items()}
    plan = placed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("crc32(") < plan.index("Window")  # the checksum is taken after the rows are placed


def test_best_fit_takes_the_tightest_bin():
    assert best_sizes([5, 4, 4, 3, 2], 9) == [[4, 3, 2], [5, 4]]
    assert packing.best_fit([], 9) == []


def best_sizes(sizes, capacity):
    return sorted([sizes[i] for i in b] for b in packing.best_fit(sizes, capacity))


def test_checksums_are_those_of_the_tokens(spark, docs, texts, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = packing.packed_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())


def test_added_tokens_keep_their_id(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    mark = "<|endoftext|>"
    texts = ["one  " + mark + "\n two" + mark + mark, mark, "a<|endof", "text|> b", f"x\u00a0{mark}\u00a0 y {mark[:-1]}", f"a {mark}'s"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = {r.doc_id: r.ids for r in packing.pack_texts(docs).collect()}
    assert rows == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    assert rows[1] == [50256, 2]


def test_pieces_are_the_tokens_and_sequences_are_full(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_texts(docs).collect()
    total = 0
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        assert [r.ids for r in pieces] == [ids[r.start : r.start + r.length].tolist() for r in pieces]
        assert sum(r.length for r in pieces) == len(ids)
        total += len(ids)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024
    assert len(sequences) <= -(-total // 1024) + 1
    assert packing.pack_texts(docs.limit(0)).count() == 0


def test_top_k_equals_scoring_every_pair(spark):
    pick = np.random.default_rng(4)
    vectors = {i: pick.integers(-3, 4, 6).tolist() for i in range(80)} | {90: [10**12] * 6, 91: [1], 92: []}
    rows = [*vectors.items(), (5, [9] * 6), (None, [1] * 6), (93, None)]  # a repeated id keeps its smallest vector
    vectors[5] = min(vectors[5], [9] * 6)
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    want = []
    for q in (i for i in vectors if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want += [(q, rank + 1, i, min(-s, 2**63 - 1)) for rank, (s, i) in enumerate(scores[:5])]
    assert sorted(tuple(r) for r in topk.top_k(table.where("id % 10 = 0"), table, 5, candidate_block=16).collect()) == sorted(want)
