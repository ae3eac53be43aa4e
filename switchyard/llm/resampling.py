"""Drawing documents that resemble a target, by importance weights of hashed features.

Features are runs of consecutive words, counted in a fixed number of buckets by their
CRC32.  An Aho-Corasick automaton holds the different words of a slice of texts, each
between two spaces, with checksum and length as payload.  It reads every text of the
slice once.  Checksums of longer runs are composed from the payloads of neighbours.
"""

from __future__ import annotations

import functools
import math
import re
import uuid
import zlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.ordering import numbered
from switchyard.llm.tables import read, shared_folder

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Bytes of text that share an automaton.
SLICE_BYTES = 4 << 20
#: Longer words are replaced by a short mark of their own, so that no automaton grows with them.
LONG_WORD = 64

#: Upper case to lower case, anything else that is not part of a word to a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_LONG = re.compile(rb"[^ ]{%d,}" % (LONG_WORD + 1))
_FULL = 0xFFFFFFFF


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


@functools.cache
def _zero_bytes(power: int) -> np.ndarray:
    """What ``2**power`` zero bytes make of a checksum, for each value of each of its four bytes."""
    values = np.arange(256) << np.array([[0], [8], [16], [24]])
    if power:
        half = _zero_bytes(power - 1)
        return _apply(half, _apply(half, values))
    return np.array([[zlib.crc32(b"\0", int(v) ^ _FULL) ^ _FULL for v in row] for row in values])


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC32 of two strings one after the other, from the checksums of both and the bytes of the second."""
    for power in range(int(length.max(initial=0)).bit_length()):
        first = np.where(length >> power & 1, _apply(_zero_bytes(power), first), first)
    return first ^ second


def _payloads(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Checksum and length of every word of every text, and how many words each text has."""
    long: dict[bytes, bytes] = {}
    mark = lambda m: long.setdefault(m[0], b"\x01%d" % len(long))
    texts = [_LONG.sub(mark, t.translate(_PLAIN)) for t in texts]
    words = set()
    for text in texts:
        words.update(text.split())
    words.difference_update(long.values())
    known = [*words, *long]
    automaton = ahocorasick.Automaton()
    for i, word in enumerate(known):
        automaton.add_word(f" {long.get(word, word).decode()} ", i)
    if not known:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(texts), np.int64)
    automaton.make_automaton()
    found = [np.fromiter((i for _, i in automaton.iter(f" {t.decode()} ")), np.int64) for t in texts]
    which = np.concatenate(found)
    return np.array([zlib.crc32(w) for w in known])[which], np.array([len(w) for w in known])[which], np.array([len(f) for f in found])


def _features(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of up to ``longest`` words, text by text; how many runs and words each text has."""
    crc, length, words = _payloads(texts)
    text = np.repeat(np.arange(len(texts)), words)
    runs, of = [crc], [text]
    for n in range(2, longest + 1):
        same = text[n - 1 :] == text[: max(0, len(text) - n + 1)]
        spaced = joined_crc(runs[-1], np.int64(zlib.crc32(b" ")), np.ones(len(runs[-1]), np.int64))
        # Runs that reach into the next text belong to none.
        runs.append(joined_crc(spaced[: len(same)], crc[n - 1 :], length[n - 1 :]))
        of.append(np.where(same, text[: len(same)], len(texts)))
    values, of = np.concatenate(runs) % buckets, np.concatenate(of)
    order = np.argsort(of, kind="stable")
    counts = np.bincount(of, minlength=len(texts) + 1)[: len(texts)]
    return values[order][: counts.sum()], counts, words


def _slices(column: pa.Array):
    """``(first row, texts)`` of runs with about ``SLICE_BYTES`` of text; a longer text comes alone."""
    start, size, texts = 0, 0, []
    for i, text in enumerate(column):
        raw = (text.as_py() or "").encode()
        if texts and size + len(raw) > SLICE_BYTES:
            yield start, texts
            start, size, texts = i, 0, []
        texts.append(raw)
        size += len(raw)
    if texts:
        yield start, texts


def hashed_features(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, n_words, buckets``: the bucket of every run of 1 to ``longest`` words of each text; null texts have none."""

    def run(batches):
        for batch in batches:
            for start, texts in _slices(batch.column(1)):
                values, counts, words = _features(texts, longest, buckets)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, pa.int32()))
                yield pa.record_batch([batch.column(0).slice(start, len(texts)), pa.array(words), lists], ["doc_id", "n_words", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, buckets array<int>")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """How many features fall into each bucket: ``buckets`` numbers, whatever the size of the table."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    found = features.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = dict(map(tuple, found))
    return [counts.get(i, 0) for i in range(buckets)]


def gains(target: list[int], corpus: list[int]) -> list[int]:
    """Of each bucket: the logarithm of its share in the target over its share in the corpus, in thousandths."""
    more, less = (sum(x) + len(x) for x in (corpus, target))
    return [math.floor(1000 * math.log((t + 1) * more / ((s + 1) * less))) for t, s in zip(target, corpus)]


def _weigh(features: DataFrame, gain: list[int]) -> DataFrame:
    def run(batches):
        of = np.array(gain)
        for batch in batches:
            lists = batch.column(2)
            ends = lists.offsets.to_numpy()
            sums = np.concatenate([[0], np.cumsum(of[lists.values.to_numpy()[ends[0] : ends[-1]]])])[ends - ends[0]]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)), pa.array(np.diff(sums))], ["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(run, f"doc_id {features.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by ``doc_id`` and seed: the highest sums are then a draw by weight."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even)))


def importance(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, percent: int = PERCENT, least: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank``, one row for each row of ``docs``.

    ``weight`` says how much more likely the features of a text are in ``target`` (column
    ``text``) than in ``docs``; ``score`` adds noise.  Of the documents with ``least`` words or more,
    the ``percent`` in a hundred with the highest scores are drawn and ranked from 1, ties by
    smaller ``doc_id``; all others have no rank.  Null and empty texts weigh 0.
    Repeated rows are drawn one by one.  An empty table gives an empty result, an empty target
    weighs buckets by how rare they are.  The features are written to the shared folder, so that
    each text is read once.
    """
    spark = docs.sparkSession
    folder = f"{shared_folder(spark)}/features-{uuid.uuid4().hex}"
    features = hashed_features(docs, longest, buckets)
    features.write.parquet(folder)
    features = spark.read.schema(features.schema).parquet(folder)
    wanted = hashed_features(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gain = gains(bucket_counts(wanted, buckets), bucket_counts(features, buckets))
    scored = _weigh(features, gain).withColumn("score", F.col("weight") + _noise(seed))
    enough = F.col("n_words") >= least
    ordered = numbered(scored, enough.desc(), F.desc("score"), "doc_id", "weight", "n_features", "n_words")
    drawn = features.where(enough).count() * percent // 100
    return ordered.select(*scored.columns, F.when(F.col("number") < drawn, F.col("number") + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents with all their columns.  ``doc_id`` must be unique; options are those of ``importance``."""
    drawn = importance(docs, target, **options).where(F.col("rank").isNotNull()).select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi")


def drawn_documents(spark: SparkSession, path: str) -> DataFrame:
    """Weight, score and rank of every document, with the benchmark texts as target."""
    scored = importance(read(spark, path, "documents"), read(spark, path, "benchmark"))
    return scored.select("doc_id", "n_features", "weight", "score", "rank")
