"""Divergence of sources against a plain computation with Python's whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from switchyard.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
COLUMNS = "doc_id long, text string, lang string, source string, term string, shard string, n int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain(rows, least, top):
    counts, having, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = Counter(map(lower, TERM.findall(text or "")))
        counts[lang, source] += terms
        having[lang].update(terms.keys())
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        terms = [t for t, n in having[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in terms) + 5 * len(terms)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in terms}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        of = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(of[s][t] - of[o][t]) for t in terms), o.encode()) for o in sources - {s}]
            more = [(whole[t] - of[s][t], t.encode()) for t in terms if counts[lang, s][t] and of[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def made_rows():
    pick = random.Random(3)
    words = ["the", "THE", "é", "É", "straße", "a1b", "\U0001f600x", "日本", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = []
    for i in range(300):
        text = pick.choice([" ", "\x00", "-", "\n"]).join(pick.choices(words, k=pick.randint(0, 30)))
        rows.append((i, text, pick.choice(["en", "de", None, ""]), pick.choice(["s1", "s2", "ß", "s10", None]), "x", "y", 1))
    rows += rows[:20] + [(900, None, "en", "silent", "x", "y", 1), (901, "only here", "fr", "s1", "x", "y", 1), (902, "", "fr", "s2", "x", "y", 1), (903, "the " * 50_000, "en", "s1", "x", "y", 1)]
    return rows


def test_equals_the_plain_computation(spark, monkeypatch):
    rows = made_rows()
    table = spark.createDataFrame(rows, COLUMNS).repartition(3)
    for least, top, shard_rows in ((5, 4, 1000), (1, 50, 20)):
        monkeypatch.setattr(divergence, "SHARD_ROWS", shard_rows)
        assert {tuple(r) for r in divergence.compare_sources(table, least, top).collect()} == plain(rows, least, top)


def test_slices_and_blocks_change_nothing(spark, monkeypatch):
    rows = made_rows()
    batch = spark.createDataFrame(rows, COLUMNS).select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).toArrow().combine_chunks().to_batches()
    total = lambda: sum(n for b in divergence._count_terms(batch) for n in b.column("n").to_pylist())
    whole = total()
    monkeypatch.setattr(divergence, "SLICE_BYTES", 50)
    assert total() == whole == sum(len(TERM.findall(r[1] or "")) for r in rows)
    assert divergence._shares(divergence.np.array([6 * 10**14]), 7 * 10**14).tolist() == [1 + 6 * 10**9 // 7]


def test_an_empty_table_has_no_sources(spark):
    assert divergence.compare_sources(spark.createDataFrame([], COLUMNS)).collect() == []
