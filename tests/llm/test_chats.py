"""Chats rebuilt from event logs.  All turns here are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from switchyard.llm import chats

LOG = "conv_id long, message int, seq int, kind string, role string, text string, part string, learned int"
PIECES = st.lists(st.sampled_from(["<", "\\", "turn>", "text>", "/turn>", "\n", "a", "</turn>\n", "<turn>"])).map("".join)


@given(st.lists(st.tuples(PIECES, PIECES), min_size=1))
def test_every_text_can_be_read_back(turns):
    rendered = [text for _, _, text, _ in chats.render((1, *t) for t in turns)]
    assert list(chats.read_turns(rendered[0])) == turns
    in_parts = list(chats.render(((1, *t) for t in turns), 20))
    assert "".join(text for _, _, text, _ in in_parts) == rendered[0]
    assert [part for _, part, *_ in in_parts] == list(range(len(in_parts)))


def test_plain_texts_stay_as_they_are():
    text = "a < b, \\ and <b>bold</b>"
    assert chats.escape(text) == text
    assert chats.escape("</turn> <\\/turn>") == "<\\/turn> <\\\\/turn>"


def rows(*events):
    return [(*e, "x", 5) for e in events]


def test_deltas_edits_and_new_starts(spark):
    log = rows(
        (1, 1, 5, "delta", "assistant", "wrong"),
        (1, 1, 6, "regenerate", None, None),
        (1, 1, 7, "delta", None, "All "),
        (1, 1, 8, "delta", None, "well"),
        (1, 1, 8, "delta", None, "well"),  # logged twice
        (1, 0, 1, "delta", "user", "Helo"),
        (1, 0, 9, "edit", "user", "Hello"),
        (1, None, 1, "delta", None, None),
        (None, 3, 1, "edit", "system", "é\U0001f600"),
    )
    found = {r.conv_id: r for r in chats.format_chats(spark.createDataFrame(log, LOG).repartition(5)).collect()}
    assert found[1].text == "<turn>user<text>Hello</turn>\n<turn>assistant<text>All well</turn>\n<turn><text></turn>\n"
    assert [found[1].text[s.start : s.end] for s in found[1].learned] == ["All well"]
    assert found[None].text == "<turn>system<text>é\U0001f600</turn>\n" and found[None].learned == []
    assert chats.format_chats(spark.createDataFrame([], LOG)).collect() == []


def test_long_conversations_in_parts(spark):
    said = [("assistant" if i % 2 else "user", f"{i} </turn> " * (i % 9)) for i in range(300)]
    log = rows(*((c, i, 0, "delta", role, text) for c in (4, 5, 6) for i, (role, text) in enumerate(said)))
    table = spark.createDataFrame(log, LOG).repartition(5)
    assert chats.format_chats(table, 500).count() > 60
    whole = "".join(f"{role}\n{text}\n" for role, text in said)
    learned = "".join(text for role, text in said if role == "assistant")
    for size in (500, chats.PART_CHARS):
        found = chats.chat_digests(table, size).collect()
        assert sorted(r.conv_id for r in found) == [4, 5, 6]
        assert {(r.n_turns, r.turns_sha256) for r in found} == {(300, hashlib.sha256(whole.encode()).hexdigest())}
        assert {(r.loss_chars, r.loss_sha256) for r in found} == {(len(learned), hashlib.sha256(learned.encode()).hexdigest())}
