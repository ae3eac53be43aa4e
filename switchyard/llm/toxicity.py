"""Toxicity scores from two Kneser-Ney language models.

One model learns from toxic texts, one from ordinary ones.  Both predict every byte of a
word from those before it.  They take a discount off every count and spread it by
shared counts of the whole corpus: after how many different beginnings a byte comes.  So a rare
expression is no evidence by itself.  The difference of the two log-likelihoods, per word
and over the whole text, is turned into a probability on labelled texts that neither model has
seen yet.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm import textbytes as tb
from switchyard.llm.tables import read, shared_folder

#: About so many labelled texts, but at most a quarter of them, weigh the features; every text is counted.
CALIBRATION_DOCUMENTS = 1500
TOXIC_FROM = 0.3
DISCOUNT = 0.75
#: The predicted byte and those before it that the models look at, as many as fit into a key.
DEPTH = 8
#: Bytes before the predicted one that the shared counts look at.
SHARED_CONTEXT = 3
#: Counts are held by their key modulo these primes, so that the model has a fixed size whatever the corpus.
LETTER_SLOTS, CONTEXT_SLOTS, SHARED_SLOTS = 4_194_301, 2_097_143, 1_048_573
#: Places for marks of labelled ids, in pieces of 32,768: 8 MB, whatever the number of labels.
LABEL_PLACES = 1 << 26
#: Text from which letters are counted at once, and different letters that a task holds before it passes them on.
SLICE_BYTES, HELD_LETTERS = 4 << 20, 1 << 20

#: Letters in lower case, digits and all beyond ASCII as they are, spaces for the rest.
_PLAIN = np.array([c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint8)


def _letters(plain: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each word, and its end, with the bytes of the word just before it, as a number; and where each word's numbers begin."""
    lengths = ends - starts + 1
    begins = np.cumsum(lengths) - lengths
    text = np.append(plain, np.uint8(32))[tb.ranges(starts, lengths)].astype(np.int64)
    text[begins + lengths - 1] = 32
    place = tb.ranges(np.zeros(len(starts), np.int64), lengths)
    keys = text.copy()
    for back in range(1, DEPTH):
        keys[back:] |= np.where(place[back:] >= back, text[:-back], 0) << 8 * back
    return keys & (2**63 - 1), begins


def _slots(key):
    """Where the counts of a key are held: its own, those of its context, and both for the shared counts.  For columns and arrays."""
    context = key // 256 if isinstance(key, np.ndarray) else F.shiftright(key, 8)
    short = 256**SHARED_CONTEXT
    return key % LETTER_SLOTS, context % CONTEXT_SLOTS, key % (256 * short) % SHARED_SLOTS, context % short % SHARED_SLOTS


@dataclass
class Counts:
    """Counts by sorted slot; the last row answers for slots never seen."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def collect(cls, table: DataFrame, key: str, *values: str) -> Counts:
        rows = table.select(key, *[F.col(v).cast("float") for v in values]).toArrow().combine_chunks()
        keys = rows[key].to_numpy()
        order = np.argsort(keys)
        counts = np.zeros((len(keys) + 1, len(values)), np.float32)
        for i, value in enumerate(values):
            counts[:-1, i] = rows[value].to_numpy()[order]
        return cls(keys[order], counts)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        found = self.keys[np.minimum(at, len(self.keys) - 1)] == keys if len(self.keys) else np.zeros(len(keys), bool)
        return self.values[np.where(found, at, len(self.keys))]


@dataclass
class ToxicityModel:
    """Both models.  Without labels of both classes all texts score 0."""

    letters: Counts  # in ordinary and in toxic texts
    contexts: Counts  # both totals, then both numbers of different bytes after it
    shared: Counts  # different contexts that the byte comes after
    shared_contexts: Counts
    weights: np.ndarray

    @classmethod
    def count(cls, letters: DataFrame) -> ToxicityModel:
        """From ``key, ordinary, toxic``: each letter of the corpus once, and how often it occurs in labelled texts of either class."""
        slots = dict(zip(("letter", "context", "short", "short_context"), _slots(F.col("key"))))
        sums = [F.sum(c).alias(c) for c in _COUNTS[:2]]
        kinds = [F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in _COUNTS[:2]]
        labelled = letters.where("ordinary + toxic > 0")
        by = lambda table, name: table.groupBy(slots[name].alias(name))
        return cls(
            Counts.collect(by(labelled, "letter").agg(*sums), "letter", *_COUNTS[:2]),
            Counts.collect(by(labelled, "context").agg(*sums, *kinds), "context", *_COUNTS[:2], *[f"{c}_kinds" for c in _COUNTS[:2]]),
            *[Counts.collect(by(letters, name).count(), name, "count") for name in ("short", "short_context")],
            np.array([-40.0, 0, 0, 0, 0]),
        )

    def _scores(self, keys: np.ndarray) -> np.ndarray:
        """Toxic less ordinary log-likelihood of each letter."""
        keys, which = np.unique(keys, return_inverse=True)
        letter, past, short, short_past = _slots(keys)
        lower = (self.shared[short][:, 0] + 1 / 257) / (self.shared_contexts[short_past][:, 0] + 1)
        count, context = self.letters[letter], self.contexts[past]
        total, kinds = context[:, :2], context[:, 2:]
        chance = np.where(total > 0, (np.maximum(count - DISCOUNT, 0) + DISCOUNT * kinds * lower[:, None]) / np.maximum(total, 1), lower[:, None])
        return (np.log(chance[:, 1]) - np.log(chance[:, 0]))[which]

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Of each text: the mean difference per word, that of its most toxic word and of its most toxic few, and its length."""
        texts, plain = len(offsets) - 1, _PLAIN[data]
        starts, ends, first = tb.words(plain, offsets)
        out = np.zeros((texts, 5))
        out[:, 0] = 1
        if len(starts):
            _, at, which = np.unique(tb.word_hashes(plain, starts, ends), return_index=True, return_inverse=True)
            keys, begins = _letters(plain, starts[at], ends[at])
            score = np.add.reduceat(self._scores(keys), begins)[which]
            total = np.concatenate([[0], np.cumsum(score)])
            some = np.flatnonzero(np.diff(first))
            words = np.diff(first)[some]
            out[some, 1] = (total[first[some + 1]] - total[first[some]]) / words
            out[some, 2] = np.maximum.reduceat(score, first[some]) / 5
            strong = np.concatenate([[0], np.cumsum(np.maximum(score - 3, 0))])
            out[some, 3] = np.minimum(strong[first[some + 1]] - strong[first[some]], 20) / 10
            out[some, 4] = np.log(words) / 5
        return out

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(data, offsets) @ self.weights, -40, 40)))


def calibrated(features: np.ndarray, label: np.ndarray, shrink: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -40, 40)))
        slope = features.T @ (label - p) - shrink * weights
        bend = (features * (p * (1 - p))[:, None]).T @ features + shrink * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(bend, slope), -5, 5)
    return weights


_COUNTS = ["ordinary", "toxic", "held_ordinary", "held_toxic"]


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys, and the sums of their rows of counts."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order][first], np.add.reduceat(counts[order], first, axis=0)


def _count_slice(data: np.ndarray, offsets: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """The letters of all texts, and how often each occurs in the texts of each column of ``texts``."""
    plain = _PLAIN[data]
    starts, ends, first = tb.words(plain, offsets)
    if not len(starts):
        return None
    _, at, which = np.unique(tb.word_hashes(plain, starts, ends), return_index=True, return_inverse=True)
    words = np.column_stack([np.bincount(which, np.repeat(t, np.diff(first)), len(at)).astype(np.int64) for t in texts.T])
    keys, begins = _letters(plain, starts[at], ends[at])
    return _summed([(keys, np.repeat(words, np.diff(begins, append=len(keys)), axis=0))])


def _count_letters(batches):
    """The different letters of a part of the corpus, with their number in each class and among the held texts."""

    def passed_on():
        keys, counts = _summed(parts)
        return pa.record_batch([pa.array(keys), *map(pa.array, np.ascontiguousarray(counts.T))], ["key", *_COUNTS])

    parts = []
    for batch in batches:
        toxic, held = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
        classes = [toxic == 0, toxic == 1]
        texts = np.column_stack([*classes, *[c & held for c in classes]])
        for i, j, data, offsets in tb.slices(batch.column(0), SLICE_BYTES):
            found = _count_slice(data, offsets, texts[i:j])
            if found:
                parts.append(found)
            if sum(len(keys) for keys, _ in parts) > HELD_LETTERS:
                parts = [_summed(parts)]
                if len(parts[0][0]) > HELD_LETTERS // 2:
                    yield passed_on()
                    parts = []
    if parts:
        yield passed_on()


def count_letters(rows: DataFrame) -> DataFrame:
    """Each different letter of ``text`` with its counts, by ``toxic`` (-1 where unknown) and ``held``."""
    found = rows.mapInArrow(_count_letters, "key long, " + ", ".join(f"{c} long" for c in _COUNTS))
    return found.groupBy("key").agg(*[F.sum(c).alias(c) for c in _COUNTS])


def with_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """All ``texts`` with the columns of ``labels``, null where there are none.

    Only texts whose id may be labelled, by a mark at a hash of it, are shuffled to meet their labels.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(LABEL_PLACES))
    piece, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    places = labels.select(piece.alias("piece"), bit.alias("bit")).repartition("piece")  # the places are far smaller than half-filled marks
    marks = places.groupBy("piece").agg(F.bitmap_construct_agg("bit").alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = texts.withColumn("piece", piece).join(F.broadcast(marks), "piece", "left")
    marked = marked.withColumn("marked", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)))
    found = marked.where("marked").select(*texts.columns).join(labels, "doc_id", "left")
    return found.unionByName(marked.where("NOT marked").select(*texts.columns), allowMissingColumns=True)


def learn_toxicity(docs: DataFrame, labels: DataFrame, calibration: int = CALIBRATION_DOCUMENTS) -> ToxicityModel:
    """Learn from every labelled text; the shared counts come from all texts.

    The features are weighed on about ``calibration`` labelled texts, picked by a hash
    of their id, with the counts of the others.  Then these texts are counted too.
    """
    labels = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(0.25, calibration / max(1, labels.count()))
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < int(share * (1 << 20))
    labels = labels.withColumn("held", held)
    texts = docs.select("doc_id", "text")
    rows = with_labels(texts, labels).select("text", F.coalesce("toxic", F.lit(-1)).alias("toxic"), F.coalesce("held", F.lit(False)).alias("held"))
    folder = f"{shared_folder(docs.sparkSession)}/letters-{uuid.uuid4().hex}"
    count_letters(rows).write.parquet(folder)  # in columns, far smaller than a checkpoint
    letters = docs.sparkSession.read.parquet(folder)
    others = letters.select("key", *[(F.col(c) - F.col(f"held_{c}")).alias(c) for c in _COUNTS[:2]])
    weighed = measure_toxicity(texts.join(F.broadcast(labels.where("held")), "doc_id"), ToxicityModel.count(others)).toArrow()
    model = ToxicityModel.count(letters)
    if len(set(weighed["toxic"].to_pylist())) == 2:
        model.weights = calibrated(np.array(weighed["features"].to_pylist()), weighed["toxic"].to_numpy())
    return model


def measure_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``features, toxic`` of labelled texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for i, j, data, offsets in tb.slices(batch.column(0)):
                features = pa.array(shared.value.features(data, offsets).tolist(), pa.list_(pa.float64()))
                yield pa.record_batch([features, batch.column(1).slice(i, j - i)], ["features", "toxic"])

    return docs.select("text", F.col("toxic").cast("int")).mapInArrow(run, "features array<double>, toxic int")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score``: how likely each whole text is toxic, from 0 to 1, one row for each row of ``docs``.

    Null and empty texts get the score of no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for i, j, data, offsets in tb.slices(batch.column(1)):
                yield pa.record_batch([batch.column(0).slice(i, j - i), pa.array(shared.value.scores(data, offsets))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def toxic_documents(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out by id, to measure the scores on."""
    docs, labels = read(spark, path, "documents"), read(spark, path, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
