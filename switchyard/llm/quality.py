"""Quality rules for documents: counting rules, and a line labeller for boilerplate.

A linear-chain conditional random field labels the lines of a text as content or
boilerplate.  Viterbi decoding finds the best labelling of the whole text, so a
short odd line between good ones stays content.  A text is kept if enough of its
words stand in content lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm import textbytes as tb
from switchyard.llm.tables import read

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 20
CONTENT_SHARE = 0.5
#: Labelled documents from which the line labeller learns, and the most lines one of them may have.
TRAINING_DOCUMENTS = 1000
TRAINING_LINES = 60

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL, _MARK, _UPPER = _table(SYMBOLS), _table(b"#*$%&<>!=_{}[]~^"), _table(bytes(range(65, 91)))
_LETTER, _PIPE, _STOP = _table(bytes(range(65, 91)) + bytes(range(97, 123))), _table(b"|"), _table(b".?!:;\"')")


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a slice of texts: counts per text, features per line, words per line, and each text's first line."""
    texts = len(offsets) - 1
    starts, ends, first = tb.words(data, offsets)
    hashes = tb.word_hashes(data, starts, ends) if len(starts) else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(texts), np.diff(first))
    # Lines: one begins with each text and after each line feed.
    feeds = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]))
    line_text = np.searchsorted(offsets[:-1], line_starts, "right") - 1
    closing = np.searchsorted(feeds, offsets[1:])  # a line feed that ends a text opens an empty line of that text
    last = closing[(closing > 0)]
    last = feeds[last - 1] + 1
    tail = np.isin(offsets[1:], last)
    if tail.any():
        # Its start equals that of the next text, which sorts after it.
        for t in np.flatnonzero(tail & (np.diff(offsets) > 0)).tolist():
            line_text[np.searchsorted(line_starts, offsets[t + 1])] = t
        line_text = np.sort(line_text)
    line_first = np.searchsorted(line_text, np.arange(texts + 1))
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), offsets[line_text + 1])
    fed = (line_ends > line_starts) & (data[np.maximum(line_ends - 1, 0)] == 10) if len(data) else np.zeros(len(line_starts), bool)
    line_ends = line_ends - fed
    lines = len(line_starts)
    word_line = np.searchsorted(line_starts, starts, "right") - 1
    line_words = np.bincount(word_line, minlength=lines)

    # Words in windows that occur twice or more in their text.
    repeated = np.zeros(len(starts), bool)
    if len(starts) >= WINDOW:
        sums = tb.rolling(hashes)
        at = np.arange(len(starts) - WINDOW + 1)
        at = at[owner[at] == owner[at + WINDOW - 1]]
        keys = tb.mix(tb.span_hashes(sums, at, at + WINDOW) + owner[at].astype(np.uint64))
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        step = np.zeros(len(starts) + 1, np.int64)
        again = at[counts[which] > 1]
        step[again] += 1
        np.subtract.at(step, again + WINDOW, 1)
        repeated = np.cumsum(step)[:-1] > 0

    # Lines with a word that are equal to an earlier line of their text.
    duplicate = np.zeros(lines, bool)
    worded = np.flatnonzero(line_words)
    if len(worded):
        content = tb.span_hashes(tb.rolling(tb.byte_values(data)), line_starts[worded], line_ends[worded])
        keys = tb.mix(content + line_text[worded].astype(np.uint64))
        _, earliest, which = np.unique(keys, return_index=True, return_inverse=True)
        duplicate[worded] = earliest[which] < np.arange(len(worded))

    def per(bounds: np.ndarray, flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[bounds[1:]] - total[bounds[:-1]]

    chars = tb._WORD[data] & ((data & 0xC0) != 0x80)
    counts = np.stack([
        np.diff(first), per(offsets, chars), per(offsets, _SYMBOL[data]),
        np.bincount(line_text[duplicate], minlength=texts), np.bincount(owner[repeated], minlength=texts),
    ], axis=1)

    bounds = np.append(line_starts, len(data))
    words = np.maximum(line_words, 1)
    letters = np.maximum(per(bounds, _LETTER[data]), 1)
    distinct = np.unique(tb.mix(hashes + word_line.astype(np.uint64)), return_index=True)[1]
    ending = _STOP[data[np.maximum(line_ends - 1, 0)]] if len(data) else np.zeros(lines, bool)
    features = np.stack([
        np.ones(lines), np.log1p(line_words) / 5, np.minimum(per(bounds, _MARK[data]) / words, 3) / 3,
        np.minimum(per(bounds, _PIPE[data]) / words, 1), per(bounds, _UPPER[data]) / letters,
        1 - np.bincount(word_line[distinct], minlength=lines) / words, duplicate,
        np.bincount(word_line[repeated], minlength=lines) / words, np.minimum(per(bounds, chars) / words, 30) / 10, ending,
    ], axis=1)
    features[line_words == 0] = 0
    return counts, features, line_words, line_first


@dataclass
class LineField:
    """Weights of the field: line features by label, and steps between labels (0 boilerplate, 1 content)."""

    emit: np.ndarray
    step: np.ndarray

    def viterbi(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best labels of all lines; texts advance together, line by line."""
        scores, lengths = features @ self.emit, np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = first[:-1][order], lengths[order]
        back = np.zeros((len(features), 2), np.int8)
        best = np.zeros((len(order), 2))
        active = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), "right")
        for t, n in enumerate(active.tolist()):
            rows = begins[:n] + t
            if t:
                ways = best[:n, :, None] + self.step
                back[rows] = ways.argmax(1)
                best[:n] = ways.max(1)
            best[:n] += scores[rows]
        labels, state = np.zeros(len(features), np.int8), best.argmax(1)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            rows = begins[:n] + t
            labels[rows] = state[:n]
            state[:n] = back[rows, state[:n]]
        return labels


def fit_line_field(texts: list[tuple[np.ndarray, int]], rounds: int = 80, rate: float = 0.5, shrink: float = 1e-3) -> LineField:
    """Fit the field by gradient ascent on the likelihood of the labels, by forward and backward sums.

    ``texts`` has the line features of each text and the label of its lines.
    """
    texts = sorted((t for t in texts if len(t[0])), key=lambda t: -len(t[0]))
    field = LineField(np.zeros((texts[0][0].shape[1] if texts else 10, 2)), np.zeros((2, 2)))
    if not texts:
        return field
    lengths = np.array([len(t[0]) for t in texts])
    x = np.zeros((len(texts), lengths[0], texts[0][0].shape[1]))
    for row, (features, _) in zip(x, texts):
        row[: len(features)] = features
    label = np.array([t[1] for t in texts])
    share = np.bincount(label, minlength=2) / len(label)
    weight = (0.5 / np.maximum(share, 1e-9))[label]  # both labels count alike
    inside = np.arange(lengths[0]) < lengths[:, None]
    target = np.eye(2)[label][:, None, :] * inside[..., None]
    total = (weight * lengths).sum()
    for _ in range(rounds):
        score = np.exp(np.clip(x @ field.emit, -30, 30))
        step = np.exp(field.step)
        ahead, behind = np.ones_like(score), np.ones_like(score)
        for t in range(lengths[0]):
            ahead[:, t] = score[:, t] * (ahead[:, t - 1] @ step if t else 1)
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
        for t in range(lengths[0] - 2, -1, -1):
            back = (score[:, t + 1] * behind[:, t + 1]) @ step.T
            behind[:, t] = np.where(inside[:, t + 1, None], back / back.sum(1, keepdims=True), 1)
        node = ahead * behind
        node *= inside[..., None] / node.sum(2, keepdims=True)
        edge = ahead[:, :-1, :, None] * step * (score * behind)[:, 1:, None, :]
        edge *= (inside[:, 1:] / edge.sum((2, 3)))[..., None, None]
        pairs = np.eye(2)[label][:, :, None] * np.eye(2)[label][:, None, :] * (lengths - 1)[:, None, None]
        field.emit += rate * (np.einsum("ntf,nts,n->fs", x, target - node, weight) / total * 10 - shrink * field.emit)
        field.step += rate * (np.einsum("nab,n->ab", pairs - edge.sum(1), weight) / total - shrink * field.step)
    return field


def learn_line_field(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineField:
    """Learn from up to ``documents`` texts whose quality is labelled, picked by a hash of their id.

    Lines inherit the label of their text.  Texts of more than ``TRAINING_LINES`` lines
    are not used for learning.
    """
    chosen = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(documents)
    lines = F.length("text") - F.length(F.translate("text", "\n", ""))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").where(lines < TRAINING_LINES).select("text", "quality").toArrow()
    texts, quality = [], rows["quality"].to_pylist()
    for i, _, data, offsets in tb.slices(rows["text"]):
        _, features, _, first = measure(data, offsets)
        texts += [(features[a:b], quality[i + k]) for k, (a, b) in enumerate(zip(first, first[1:]))]
    return fit_line_field(texts)


def _verdict(data: np.ndarray, offsets: np.ndarray, field: LineField, share: float) -> tuple[np.ndarray, ...]:
    counts, features, words, first = measure(data, offsets)
    total = np.concatenate([[0], np.cumsum(words * field.viterbi(features, first))])
    content = (total[first[1:]] - total[first[:-1]]) / np.maximum(counts[:, 0], 1)
    failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED * counts[:, 0])
    return counts, failed, content, ~failed & (content >= share)


def judge(docs: DataFrame, field: LineField, share: float = CONTENT_SHARE) -> DataFrame:
    """Counts, ``base_failed``, ``content_share`` and ``kept`` of every whole text.

    The counting rules reject texts of few words or with many words in repeated
    windows; the line labels then decide.  Null and empty texts have no words and are rejected.
    """

    def run(batches):
        for batch in batches:
            for i, j, data, offsets in tb.slices(batch.column(1)):
                counts, failed, content, good = _verdict(data, offsets, field, share)
                columns = [batch.column(0).slice(i, j - i), *map(pa.array, counts.T.astype(np.int64)), pa.array(failed), pa.array(content), pa.array(good)]
                yield pa.record_batch(columns, ["doc_id", *_COUNTS, "base_failed", "content_share", "kept"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", base_failed boolean, content_share double, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def keep_good_texts(docs: DataFrame, field: LineField, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is kept, unchanged."""

    def run(batches):
        for batch in batches:
            at, keep = batch.schema.get_field_index(text), [np.empty(0, bool)]
            for _, _, data, offsets in tb.slices(batch.column(at)):
                keep.append(_verdict(data, offsets, field, CONTENT_SHARE)[3])
            yield batch.filter(pa.array(np.concatenate(keep)))
        tb.release()

    return docs.mapInArrow(run, docs.schema)


def quality_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """The verdict on every document, by a line labeller that learns from the labelled ones."""
    docs = read(spark, path, "documents")
    return judge(docs, learn_line_field(docs, read(spark, path, "labels")))
