"""SentencePiece encoding and decoding of whole columns with numpy.

For a BPE model no piece reaches over a word boundary, so every distinct word is
merged once.  All new words of a slice are merged together: their symbols lie in
one flat array, each round finds the best-ranked pair of every word (leftmost if
tied), merges all of them at once, and drops words without a pair left.
"""

from __future__ import annotations

import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm import textbytes as tb
from switchyard.llm.tables import read

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Words of more characters are merged one by one with a queue, as rounds over them would be too many.
LONG_WORD = 256
_NONE = np.int64(1 << 62)


class PieceModel:
    """Pieces, merge ranks and byte pieces of a BPE model with byte fallback and no text normalisation."""

    def __init__(self, proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        if model.normalize(" a  ﬁ ") != f"{SPACE * 2}a{SPACE * 2}ﬁ{SPACE}":
            raise ValueError("only models that keep texts as they are and add a leading space are supported")
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.array([i for i in range(size) if model.is_byte(i)], np.int32)
        if len(self.byte_ids) != 256:
            raise ValueError("only models with byte fallback are supported")
        normal = {p: i for i, p in enumerate(pieces) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("only models whose pieces end at word boundaries are supported")
        scores = {p: model.get_score(i) for p, i in normal.items()}
        ranks = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        # Characters without a piece of their own still merge into pieces that hold them.
        self.symbols = dict(normal)
        for char in sorted({c for p in normal for c in p} - set(normal)):
            self.symbols[char] = size + len(self.symbols) - len(normal)
        self.other = size + len(self.symbols) - len(normal)  # from here on: symbol less this is a code point
        self.size, self.chars = size, {s: c for c, s in self.symbols.items() if s >= size}
        pairs = sorted(
            (self.key(self.symbols[p[:i]], self.symbols[p[i:]]), ranks[scores[p]], normal[p])
            for p in normal
            for i in range(1, len(p))
            if p[:i] in self.symbols and p[i:] in self.symbols
        )
        self.pair_keys, self.pair_ranks, self.pair_ids = (np.array(x, np.int64) for x in zip(*pairs))
        self.pairs = {k: (r, i) for k, r, i in pairs}
        raw = [b""] * size
        for piece, i in normal.items():
            raw[i] = piece.replace(SPACE, " ").encode()
        for value, i in enumerate(self.byte_ids.tolist()):
            raw[i] = bytes([value])
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_lengths = np.array([len(x) for x in raw], np.int64)
        self.raw_begins = np.cumsum(self.raw_lengths) - self.raw_lengths
        table = np.arange(0x110000, dtype=np.int64) + self.other
        for char, symbol in self.symbols.items():
            if len(char) == 1:
                table[ord(char)] = symbol
        self.first = table

    @staticmethod
    def key(left, right):
        return left * (1 << 22) + right

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self.key(left, right)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = self.pair_keys[at] == keys
        return np.where(found, self.pair_ranks[at], _NONE), self.pair_ids[at]

    def merge_words(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words until no pair remains in any."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks, ids = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int64)

        def rank(at: np.ndarray) -> None:
            """Ranks of the pairs that start at the given places."""
            at = at[(at >= 0) & (at < len(symbols))]
            ranks[at] = _NONE
            at = at[at + 1 < len(symbols)]
            at = at[word[at] == word[at + 1]]
            ranks[at], ids[at] = self.lookup(symbols[at], symbols[at + 1])

        rank(np.arange(len(symbols)))
        while len(symbols):
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(ranks, begins)
            counts = np.diff(begins, append=len(symbols))
            idle = np.repeat(best == _NONE, counts)
            if idle.any():
                done.append((word[idle], symbols[idle]))
                keep = ~idle
                word, symbols, ranks, ids = word[keep], symbols[keep], ranks[keep], ids[keep]
                if not len(symbols):
                    break
                counts, best = counts[best != _NONE], best[best != _NONE]
            hits = np.flatnonzero(ranks == np.repeat(best, counts))
            hits = hits[np.flatnonzero(np.diff(word[hits], prepend=-1))]  # the leftmost of each word
            symbols[hits] = ids[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            word, symbols, ranks, ids = word[keep], symbols[keep], ranks[keep], ids[keep]
            hits = hits - np.arange(len(hits))
            rank(np.concatenate([hits, hits - 1]))
        if not done:
            return symbols, np.zeros(len(lengths), np.int64)
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(lengths))

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same for one long word, with a queue of pairs."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(symbols) and (pair := self.pairs.get(self.key(symbols[i], symbols[after[i]]))):
                heapq.heappush(queue, (pair[0], i, symbols[i], symbols[after[i]], pair[1]))

        for i in range(len(symbols)):
            offer(i)
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that begin with their spaces."""
        texts = [w.decode("utf-8").replace(" ", SPACE) for w in words]
        lengths = np.array([len(t) for t in texts], np.int64)
        symbols = self.first[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
        long = lengths > LONG_WORD
        parts = np.repeat(long, lengths)
        merged, counts = self.merge_words(symbols[~parts], lengths[~long])
        if long.any():
            begins = np.cumsum(lengths) - lengths
            whole = {i: self.merge_long(symbols[begins[i] : begins[i] + lengths[i]].tolist()) for i in np.flatnonzero(long).tolist()}
            rest = np.split(merged, np.cumsum(counts)[:-1]) if len(counts) else []
            short = iter(rest)
            rows = [np.array(whole[i], np.int64) if i in whole else next(short) for i in range(len(texts))]
            merged, counts = np.concatenate(rows), np.array([len(r) for r in rows])
        return self._fall_back(merged, counts)

    def _fall_back(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their bytes."""
        unknown = np.flatnonzero(symbols >= self.size)
        if not len(unknown):
            return symbols, counts
        spelled = {}
        for s in np.unique(symbols[unknown]).tolist():
            spelled[s] = self.byte_ids[list((self.chars.get(s) or chr(s - self.other)).encode("utf-8"))]
        lengths = np.ones(len(symbols), np.int64)
        lengths[unknown] = [len(spelled[s]) for s in symbols[unknown].tolist()]
        begins = np.cumsum(lengths) - lengths
        out = np.repeat(symbols, lengths)
        out[tb.ranges(begins[unknown], lengths[unknown])] = np.concatenate([spelled[s] for s in symbols[unknown].tolist()])
        word = np.repeat(np.arange(len(counts)), counts)
        return out, np.bincount(word, lengths, len(counts)).astype(np.int64)


@lru_cache(maxsize=2)
def _loaded(proto: bytes) -> tuple[PieceModel, tb.WordIds]:
    model = PieceModel(proto)
    return model, tb.WordIds(model.encode_words)


def _chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of spaces, each with what follows it; other white space is ordinary text here."""
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


def _with_leading_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text that isn't empty with a space before it, and the model's space symbol as a space."""
    some = np.diff(offsets) > 0
    out = np.insert(data, offsets[:-1][some], 32)
    offsets = offsets + np.concatenate([[0], np.cumsum(some)])
    mark = np.flatnonzero(out[:-2] == 0xE2)
    mark = mark[(out[mark + 1] == 0x96) & (out[mark + 2] == 0x81)] if len(mark) else mark
    if len(mark):
        out[mark] = 32
        keep = np.ones(len(out), bool)
        keep[mark + 1] = keep[mark + 2] = False
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        out = out[keep]
    return out, offsets


def encode(docs: DataFrame, model_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, ids``: the piece ids of every whole text, as the sentencepiece library gives them without begin or end ids.

    Null and empty texts have no ids.  Only the two named columns are read.
    """
    with open(model_file, "rb") as file:
        proto = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        _, word_ids = _loaded(proto.value)
        for batch in batches:
            for i, j, data, offsets in tb.slices(batch.column(1)):
                data, offsets = _with_leading_space(data, offsets)
                starts, ends, first = _chunks(data, offsets)
                ids, lengths = word_ids(data, starts, ends) if len(data) else (np.empty(0, np.int32), np.empty(0, np.int64))
                total = np.concatenate([[0], np.cumsum(lengths)])[first]
                lists = pa.ListArray.from_arrays(pa.array(total, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch([batch.column(0).slice(i, j - i), lists], ["key", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(rows: DataFrame, model_file: str, ids: str = "ids", key: str = "doc_id") -> DataFrame:
    """``rows`` with ``text``, the decoded text of ``ids`` (null or empty: an empty text); bytes that are no UTF-8 become U+FFFD."""
    with open(model_file, "rb") as file:
        proto = rows.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        model, _ = _loaded(proto.value)
        for batch in batches:
            lists = batch.column(1)
            offsets, values = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy(zero_copy_only=False)
            for i in range(0, len(lists), 256):
                bounds = offsets[i : i + 257]
                part = values[bounds[0] : bounds[-1]]
                lengths = model.raw_lengths[part]
                raw = model.raw[tb.ranges(model.raw_begins[part], lengths)]
                bounds = np.concatenate([[0], np.cumsum(lengths)])[bounds - bounds[0]]
                raw, bounds = _without_leading_space(raw, bounds)
                yield pa.record_batch([batch.column(0).slice(i, 256), lists.slice(i, 256), _strings(raw, bounds)], ["key", "ids", "text"])

    kind = rows.schema[key].dataType.simpleString()
    source = rows.select(F.col(key).alias("key"), F.coalesce(ids, F.array().cast("array<int>")).alias("ids"))
    return source.mapInArrow(run, f"key {kind}, ids array<int>, text string").withColumnRenamed("key", key)


def _without_leading_space(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begins = bounds[:-1][np.diff(bounds) > 0]
    begins = begins[raw[begins] == 32]
    keep = np.ones(len(raw), bool)
    keep[begins] = False
    return raw[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def _strings(raw: np.ndarray, bounds: np.ndarray) -> pa.Array:
    data = raw.tobytes()
    try:
        data.decode("utf-8")
        return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(data))
    except UnicodeDecodeError:
        return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.string())


def encoded_documents(spark: SparkSession, path: str, model_file: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    decoded = decode(encode(read(spark, path, "documents"), model_file), model_file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
