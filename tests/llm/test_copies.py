"""Repeated passages and near-duplicates, against versions that compare everything."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from switchyard.llm import automata, neighbours, suffixes
from switchyard.llm import textbytes as tb
from switchyard.llm.passages import Contents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("width", [5, 35])
def test_words_of_repeated_windows_go(docs, texts, width):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    count = Counter(tuple(w[i : i + width]) for w in words.values() for i in range(len(w) - width + 1))
    rows = {r.doc_id: r for r in automata.remove_repeated_words(docs, width).collect()}
    assert rows[0].size == 7
    for doc, w in words.items():
        gone = {j for i in range(len(w) - width + 1) if count[tuple(w[i : i + width])] > 1 for j in range(i, i + width)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone).encode()
        assert (rows[doc]._symbols, rows[doc]._removed, bytes(rows[doc]._kept)) == (len(w), len(gone), kept)


@pytest.mark.parametrize("width", [20, 50])
def test_bytes_of_earlier_documents_go(docs, texts, width):
    raw = {i: (t or "").encode() for i, t in sorted(texts.items())}
    first: dict[bytes, int] = {}
    for doc, b in raw.items():
        for i in range(len(b) - width + 1):
            first.setdefault(b[i : i + width], doc)
    rows = {r.doc_id: r for r in suffixes.remove_earlier_strings(docs, width).collect()}
    for doc, b in raw.items():
        gone = bytearray(len(b))
        for i in range(len(b) - width + 1):
            if first[b[i : i + width]] < doc:
                gone[i : i + width] = b"\x01" * width
        kept = bytes(x for x, g in zip(b, gone) if not g)
        assert (rows[doc]._removed, rows[doc]._spans, bytes(rows[doc]._kept)) == (sum(gone), len(re.findall(b"\x01+", gone)), kept)


def test_shortened_texts_keep_all_columns(docs):
    short = suffixes.without_earlier_strings(docs)
    assert short.columns == docs.columns and short.count() == docs.count()
    assert suffixes.without_earlier_strings(docs.limit(0)).count() == 0


def test_groups_equal_comparing_all_pairs(docs, texts):
    sets = {}
    for doc, text in texts.items():
        w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {doc: doc for doc in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in neighbours.similar_groups(docs).collect()}
    assert rows == {d: (len(sets[d]), group[d]) for d in sets}
    assert neighbours.similar_groups(docs.limit(0)).count() == 0


def words_that_share_half_a_hash(spread=lambda h: h):
    """Pairs of different words whose hashes agree in their lower 32 bits, found by hashing many numbers."""
    names = [f"ref{i}" for i in range(400_000)]
    data = np.frombuffer(" ".join(names).encode(), np.uint8)
    low = spread(tb.word_hashes(data, *tb.words(data, np.array([0, len(data)]))[:2])).astype(np.uint32)
    order = np.argsort(low)
    return [(names[order[i]], names[order[i + 1]]) for i in np.flatnonzero(np.diff(low[order]) == 0)]


def test_similar_hashes_make_no_copies(spark):
    pairs = words_that_share_half_a_hash()
    assert len(pairs) > 5
    notice = " ".join(f"w{i}" for i in range(34)) + " "
    rows = [(10 * i + j, notice + word) for i, pair in enumerate(pairs) for j, word in enumerate(pair)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r._removed for r in automata.remove_repeated_words(table).collect()} == {0}
    # Shingles of one word each; two texts share 12 of 16, and two more only in half of the hash.
    few = " ".join(f"v{i}" for i in range(12))
    (a, b), (c, d) = words_that_share_half_a_hash(tb.mix)[:2]
    table = spark.createDataFrame([(1, f"{few} {a} {c}"), (2, f"{few} {b} {d}")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in neighbours.similar_groups(table, size=1).collect()} == {1: 1, 2: 2}


@pytest.mark.parametrize("letters", [b"a", b"ab", b"\0a", b"\0\xff", bytes(range(256))])
@pytest.mark.parametrize("n", [0, 1, 8, 9, 300])
def test_suffix_arrays_equal_sorting(letters, n):
    text = bytes(random.Random(n).choices(letters, k=n))
    order = sorted(range(n), key=lambda i: text[i:])
    array = np.frombuffer(text, np.uint8)
    assert suffixes.suffix_array(array).tolist() == order
    shared = [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])]
    if n:
        assert suffixes.common_prefixes(array, np.array(order), 50).tolist() == [0, *(min(50, k) for k in shared)]


def test_merged_blocks_equal_one_suffix_array(monkeypatch):
    """Cut into many small blocks, the same document keeps each string."""
    pick = random.Random(3)
    parts = [bytes(pick.choices(b"abc", k=20)) for _ in range(12)]
    contents = [b"".join(pick.choices(parts, k=pick.randint(2, 9))) for _ in range(80)]
    ids = np.array([pick.randint(0, 30) for _ in contents])
    shard = Contents(np.frombuffer(b"".join(contents), np.uint8), np.array([len(c) for c in contents]), ids, np.ones(len(ids), np.int64))
    whole = [x.tolist() for x in suffixes._judge(shard, 35)]
    monkeypatch.setattr(suffixes, "BLOCK", 200)
    assert [x.tolist() for x in suffixes._judge(shard, 35)] == whole
    least: dict[bytes, int] = {}
    windows = [(c, i, text[i : i + 35]) for c, text in enumerate(contents) for i in range(len(text) - 34)]
    for c, _, window in windows:
        least[window] = min(least.get(window, 99), int(ids[c]))
    found = {(c, i): keeper for c, a, b, keeper in zip(*whole) for i in range(a, b)}
    assert found == {(c, i): least[window] for c, i, window in windows}


def test_columns_named_like_the_results(spark):
    """A table may have any other columns; those named like a result give way to it."""
    names = ["_key", "_id", "_text", "_bucket", "row", "id", "body", "bucket", "_kept"]
    docs = spark.createDataFrame([(1, "x" * 60, *names), (2, "x" * 60, *names)], ["doc_id", "text", *names])
    rows = {r.doc_id: r.asDict() for r in suffixes.remove_earlier_strings(docs).collect()}
    assert all(rows[i][name] == name for i in rows for name in names[:-1])
    assert (bytes(rows[1]["_kept"]), bytes(rows[2]["_kept"])) == (b"x" * 60, b"")
    short = {r.doc_id: r for r in suffixes.without_earlier_strings(docs).collect()}
    assert (short[2].text, short[2]["_kept"], short[1].text) == ("", "_kept", "x" * 60)
