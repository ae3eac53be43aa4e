"""Operators on single texts: pieces, personal data, quality and toxicity."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from switchyard.llm import personal, pieces, quality, toxicity
from switchyard.llm import textbytes as tb

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_pieces_equal_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = pieces.decode(pieces.encode(docs, path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = model.encode(texts[row.doc_id] or "")
        assert (list(row.ids), row.text) == (ids, model.decode(ids))


def test_spans_of_each_kind():
    # All numbers and names here are made up; the card and account numbers only pass their checksums.
    text = "To ann.b@mail.example.com or 10.0.0.255, not 10.0.0.256. Card 4111 1111 1111 1111, +1 (555) 010-7788; IBAN GB82 WEST 1234 5698 7654 32"
    found = [(kind, text[a:b], certain) for kind, a, b, _, certain in personal.find_spans(text)]
    assert found == [
        ("email", "ann.b@mail.example.com", True),
        ("ip", "10.0.0.255", True),
        ("card", "4111 1111 1111 1111", True),
        ("phone", "+1 (555) 010-7788", True),
        ("iban", "GB82 WEST 1234 5698 7654 32", False),
    ]
    assert personal.find_spans("1234567890123 and @ and x@y") == []
    assert personal.find_spans("call 555 010 7788") and not personal.find_spans("serial 555 010 7788")
    assert personal.mask("a 10.0.0.1 b") == "a [IP] b"


def test_secrets_need_no_digit():
    assert personal.mask("password: correcthorsebattery") == "password: [SECRET]"  # a made-up password


def test_cards_next_to_other_digits():
    # Made-up numbers that only pass the checksum.
    assert personal.mask("4111 1111 1111 1111 123") == "[CARD] 123"
    assert personal.mask("12 4111 1111 1111 1111") == "12 [CARD]"
    assert personal.mask("4111 1111 1111 1111 5500 0000 0000 0004") == "[CARD] [CARD]"
    assert personal.mask("card 411111 1111111111 123") == "card [CARD] 123"
    years = " ".join(map(str, range(1950, 2020)))
    assert personal.mask(years) == years


def test_masking_keeps_rows_and_columns(docs, texts):
    rows = personal.mask_texts(docs).collect()
    assert {r.doc_id: r.text for r in rows} == texts
    assert rows[0].size == 7


def test_counts_equal_a_plain_count(texts):
    column = pa.array(list(texts.values()))
    rows = np.vstack([quality.measure(data, offsets)[0] for _, _, data, offsets in tb.slices(column, 3000)])
    for text, row in zip(texts.values(), rows.tolist()):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row == [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)]


def test_viterbi_finds_the_best_labelling():
    pick = np.random.default_rng(2)
    field = quality.LineField(pick.normal(size=(3, 2)), pick.normal(size=(2, 2)))
    features, first = pick.normal(size=(9, 3)), np.array([0, 4, 4, 9])
    labels = field.viterbi(features, first)
    for a, b in ((0, 4), (4, 9)):
        def score(path):
            return sum((features[a + i] @ field.emit)[s] for i, s in enumerate(path)) + sum(field.step[x, y] for x, y in zip(path, path[1:]))
        best = max((tuple(int(c) for c in f"{n:0{b - a}b}") for n in range(2 ** (b - a))), key=score)
        assert tuple(labels[a:b]) == best


def test_quality_learns_to_reject_junk_lines(spark):
    good = "This is a plain sentence number {} about nothing much.\nAnd here is one more of them, as calm as ever."
    rows = [(i, good.format(i) if i % 2 else f"a{i}*** | b%%% | c### | d$$$ | e&&& | f*** | g%%% | h### | i$$$ | j&&& | k***", i % 2) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = quality.learn_line_field(table.drop("quality"), table.where("doc_id < 20").select("doc_id", "quality"))
    verdicts = {r.doc_id: r.kept for r in quality.judge(table, field).collect()}
    assert verdicts == {i: bool(q) for i, _, q in rows}
    assert sorted(r.doc_id for r in quality.keep_good_texts(table, field).collect()) == list(range(1, 40, 2))


def test_toxicity_on_held_out_texts(spark, texts):
    # "grobnik" and "zufflet" are made-up insults.
    plain = [t for t in texts.values() if t and 20 < len(t.split()) < 200]
    rows = [(i, plain[i % len(plain)] + (" grobnik zufflet" if i % 4 == 0 else "") + f" {i}", int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).collect()}
    assert all((scores[i] >= toxicity.TOXIC_FROM) == bool(toxic) for i, _, toxic in rows if i >= 300)
    assert scores[900] == scores[901] < toxicity.TOXIC_FROM


def test_toxicity_counts_every_labelled_text(spark):
    table = spark.range(7000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"), (F.col("id") % 7 == 0).cast("int").alias("toxic"))
    model = toxicity.learn_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    keys, _ = toxicity._letters(np.frombuffer(b"w", np.uint8), np.array([0]), np.array([1]))
    assert model.contexts[toxicity._slots(keys)[1]][:, :2].tolist() == [[6000, 1000]] * 2


def test_letters_equal_a_plain_count(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 300)
    monkeypatch.setattr(toxicity, "HELD_LETTERS", 50)
    want = Counter()
    for i, text in texts.items():
        for word in re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()):
            want.update((int.from_bytes((word + b" ")[max(0, n - 8) : n]) & (2**63 - 1), i % 2) for n in range(1, len(word) + 2))
    found = toxicity.count_letters(docs.selectExpr("text", "int(doc_id % 2) AS toxic", "doc_id % 4 = 1 AS held")).collect()
    assert len(found) == len({key for key, _ in want})
    assert all((r.ordinary, r.toxic) == (want[r.key, 0], want[r.key, 1]) and r.held_ordinary == 0 and r.held_toxic <= r.toxic for r in found)


def test_toxicity_reads_words_to_their_end(spark):
    # Made-up words that differ only after their first bytes.
    rows = [(i, f"plain words and unmistakab{'zzurk' if i % 2 else 'ly'} more", i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic"))
    scores = toxicity.score_toxicity(table, model).where("doc_id >= 300").collect()
    assert all((r.score >= toxicity.TOXIC_FROM) == (r.doc_id % 2 == 1) for r in scores)


def test_labels_meet_their_texts(spark):
    texts = spark.range(-300, 300).selectExpr("id AS doc_id", "string(id) AS text").union(spark.createDataFrame([(None, "x")], "doc_id long, text string"))
    labels = spark.range(-300, 600, 7).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    got, want = toxicity.with_labels(texts, labels), texts.join(labels, "doc_id", "left")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))


def test_nothing_is_toxic_without_labels(spark, docs, texts):
    for labels in ([], [(1, 0), (2, 0)], [(3, None)]):
        model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = [r.score for r in toxicity.score_toxicity(docs, model).collect()]
        assert len(scores) == len(texts) and max(scores) < 0.01


def checked_by_luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    """The certain spans by the plain patterns."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and checked_by_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (form, holds) in kinds.items() for m in re.finditer(form, text) if holds(m)]


def test_certain_spans_equal_the_plain_patterns():
    # Random runs of characters, made up for the test.
    pick = np.random.default_rng(5)
    parts = ["@", ".", "-", " ", "+", "0", "1", "25", "255", "4111 1111", "1111 1111", "a", "b.c", "(", "é", "4111111111111111", "_%"]
    for _ in range(4000):
        text = "".join(pick.choice(parts, pick.integers(1, 25)))
        assert [s[:3] for s in personal.find_spans(text) if s[4]] == base_spans(text), text


def test_very_long_texts_of_numbers():
    assert personal.find_spans("0" * 5000 + ".0.0.0")[0][:3] == ("ip", 0, 5006)
    assert not [s for s in personal.find_spans("1" * 5000 + ".0.0.0") if s[0] == "ip"]
    many = "call 555 010 7788, " * 50_000  # a made-up number, in a text of about a million characters
    assert len(personal.find_spans(many)) == 50_000
