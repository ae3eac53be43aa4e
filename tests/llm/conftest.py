"""Rows that the corpus tests build: ordinary, odd and repeated texts, all made up."""

from __future__ import annotations

import random

import pytest

WORDS = "der die un le the of and to in er tion ing ent".split()


def made_texts(seed: int = 1, n: int = 60) -> dict[int, str | None]:
    """Random texts with exact and near copies, shared passages, odd characters, nulls and empty texts."""
    pick = random.Random(seed)
    sentence = lambda k: " ".join("".join(pick.choices(WORDS, k=pick.randint(1, 3))) for _ in range(k))
    shared, texts = sentence(60), {}
    for i in range(n):
        lines = [sentence(pick.randint(3, 40)) for _ in range(pick.randint(1, 4))]
        if i % 5 == 0:
            lines.insert(1, shared)
        texts[i] = "\n".join(lines)
    texts |= {100: texts[7], 101: texts[7], 102: texts[8].replace("the", "THE", 1), 103: texts[9] + " end"}
    texts |= {200: None, 201: "", 202: " \n\t ", 203: "é 日本 \U0001f600 ﬁ", 204: "aa " * 300, 205: "x" * 5000, 206: "a\x00b  c　  d"}
    return texts


@pytest.fixture(scope="session")
def texts():
    return made_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with other columns, some of whose names operators use themselves."""
    rows = [(i, t, "x", 7, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, size int, key string").repartition(3)
