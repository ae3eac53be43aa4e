"""Finding repeated passages of a whole corpus without comparing texts with each other.

Texts are sequences of symbols (bytes or words).  Every window of ``width`` symbols
has a mark: the smallest hash of the short grams in it.  Equal windows have equal
marks, so once segments (runs of windows with one mark) are dealt out by mark, all
occurrences of a window meet in one shard.

1. Each bucket of texts sends its different marks; those seen once are dropped, and most text with them.
2. Each bucket sends its different segments with a repeated mark to the shard of that mark,
   with the number of their copies and the smallest id among them.
3. Each shard decides with an index of its own which windows to remove.
4. The verdicts go back to the buckets, which find the segments in their texts again.

A passage with any number of copies thus reaches its shard at most once from each bucket.
Texts are shuffled once, in buckets of bounded size; all steps that need them read
the same shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm import textbytes as tb

_SLICE = 1 << 18
_PACK, _UNPACK = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
_MARKS = "part int, bucket int, marks binary, again binary"
_REPEATED = "part int, marks binary"
_SEGMENTS = "part int, bucket int, hashes binary, ids binary, counts binary, lengths binary, symbols binary"
_SPANS = "part int, hashes binary, starts binary, ends binary, keepers binary"
RESULTS = {"_kept": "binary", "_symbols": "long", "_removed": "long", "_spans": "long"}


@dataclass(frozen=True)
class Contents:
    """Different segments one after the other, with the smallest id and the number of the copies of each."""

    symbols: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Segments:
    """Runs of windows with one mark in a slice of texts."""

    text: np.ndarray
    first: np.ndarray  # its first symbol, counted from the start of the slice
    lengths: np.ndarray  # in symbols
    marks: np.ndarray
    twice: np.ndarray  # whether the mark occurs twice in the segment
    hashes: np.ndarray  # of the symbols


@dataclass(frozen=True)
class Passages:
    """How texts become symbols, and when a window of ``width`` symbols counts as repeated."""

    width: int
    gram: int
    symbols: Callable  # (bytes, offsets) -> (symbols, hash values, offsets in symbols)
    kind: type
    within: bool  # whether repeats within one text count, and the first occurrence goes too
    judge: Callable  # (Contents, width) -> (content, first window, end window, smallest id) of repeated runs
    remove: Callable  # (bytes, offsets, text numbers, starts, ends) -> (kept texts, symbols, removed, spans)
    shard_bytes: int

    def segments(self, values: np.ndarray, offsets: np.ndarray) -> Segments:
        n, grams = len(values), self.width - self.gram + 1
        if n < self.width:
            none = np.empty(0, np.int64)
            return Segments(none, none, none, none.astype(np.uint64), none.astype(bool), none.astype(np.uint64))
        sums = tb.rolling(values)
        gram = tb.mix((sums[self.gram :] - sums[: -self.gram]) * tb.powers(tb._INVERSE, n)[: n - self.gram + 1])
        low, size = gram, 1
        while 2 * size <= grams:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        if size < grams:
            low = np.minimum(low[: size - grams], low[grams - size :])
        step = np.zeros(n + 1, np.int8)
        long = np.diff(offsets) >= self.width
        step[offsets[:-1][long]] += 1
        step[offsets[1:][long] - self.width + 1] -= 1
        valid = np.cumsum(step[: len(low)], dtype=np.int8) > 0
        change = np.ones(len(low) + 1, bool)
        change[1:-1] = (low[1:] != low[:-1]) | (valid[1:] != valid[:-1])
        change[offsets[:-1][long]] = True
        first, end = np.flatnonzero(change[:-1] & valid), np.flatnonzero(change[1:] & valid) + 1
        mark, lengths = low[first], end - first + self.width - 1
        twice = np.zeros(len(first), bool)
        if self.within and len(first):
            own = lengths - self.gram + 1
            same = gram[tb.ranges(first, own)] == np.repeat(mark, own)
            twice = np.add.reduceat(same, np.cumsum(own) - own, dtype=np.int64) > 1
        text = np.searchsorted(offsets, first, "right") - 1
        return Segments(text, first, lengths, tb.mix(mark + np.uint64(1)), twice, tb.span_hashes(sums, first, first + lengths))

    def slices(self, column) -> Iterator[tuple[int, np.ndarray, np.ndarray, Segments]]:
        """``(first row, symbols, offsets in symbols, segments)`` of each slice of a column of texts."""
        for i, _, data, offsets in tb.slices(column, _SLICE):
            symbols, values, offsets = self.symbols(data, offsets)
            yield i, symbols, offsets, self.segments(values, offsets)


def _cut(parts: np.ndarray):
    """Rows of each part: ``(part, row numbers)``."""
    order = np.argsort(parts, kind="stable")
    bounds = np.flatnonzero(np.diff(parts[order], prepend=-1))
    return [(int(parts[order[a]]), order[a:b]) for a, b in zip(bounds, np.append(bounds[1:], len(order)))]


def _table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [c.split() for c in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    packed = lambda name, x: _PACK.compress(x.tobytes()) if name == "symbols" else x.tobytes()
    arrays = [pa.array(c, pa.int32()) if kind == "int" else pa.array([packed(n, x) for x in c], pa.binary()) for (n, kind), c in zip(fields, columns)]
    tb.release()
    return pa.table(arrays, [n for n, _ in fields])


def _joined(table: pa.Table, name: str, kind) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column, and how many each row has."""
    values = [np.frombuffer(_UNPACK.decompress(x) if name == "symbols" else x, kind) for x in table[name].to_pylist()]
    return np.concatenate(values) if values else np.empty(0, kind), np.array([len(v) for v in values], np.int64)


def _places(marks: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The range that each mark belongs to, and its number there."""
    return ((marks >> np.uint64(32)) % np.uint64(ranges)).astype(np.int64), marks.astype(np.uint32)


def _send_marks(passages: Passages, ranges: int):
    def run(group: tuple, docs: pa.Table) -> pa.Table:
        found = [(s.marks, i + s.text, s.twice) for i, _, _, s in passages.slices(docs["body"])]
        marks, text, twice = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(marks, kind="stable")
        marks, text, twice = marks[order], text[order], twice[order]
        new = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]])[: len(marks)])
        if not len(new):
            return _table([], _MARKS)
        if passages.within:
            again = (np.diff(new, append=len(marks)) > 1) | np.logical_or.reduceat(twice, new)
        else:
            again = np.minimum.reduceat(text, new) != np.maximum.reduceat(text, new)
        part, number = _places(marks[new], ranges)
        return _table([(p, group[0].as_py(), number[at], again[at]) for p, at in _cut(part)], _MARKS)

    return run


def _repeated_marks(table: pa.Table) -> pa.Table:
    """Tell each bucket which of its marks occur again, there or elsewhere."""
    marks, sizes = _joined(table, "marks", np.uint32)
    again, _ = _joined(table, "again", bool)
    bucket = np.repeat(table["bucket"].to_numpy(), sizes)
    order = np.argsort(marks, kind="stable")
    marks, again, bucket = marks[order], again[order], bucket[order]
    new = np.flatnonzero(np.diff(marks.astype(np.int64), prepend=-1))
    copies = np.diff(new, append=len(marks))
    keep = np.repeat((copies > 1) | np.logical_or.reduceat(again, new), copies)
    marks = (np.uint64(table["part"][0].as_py()) << np.uint64(32)) + marks[keep]
    return _table([(b, marks[at]) for b, at in _cut(bucket[keep])], _REPEATED)


def _send_segments(passages: Passages, ranges: int, shards: int):
    def run(group: tuple, docs: pa.Table, repeated: pa.Table) -> pa.Table:
        wanted = np.sort(_joined(repeated, "marks", np.uint64)[0])
        if not len(wanted) or not docs.num_rows:
            return _table([], _SEGMENTS)
        ids, copies, sent = docs["id"].to_numpy(), [], []
        seen = np.empty(0, np.uint64)
        for i, symbols, _, s in passages.slices(docs["body"]):
            part, number = _places(s.marks, ranges)
            mark = (part.astype(np.uint64) << np.uint64(32)) + number
            at = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, mark), len(wanted) - 1)] == mark)
            copies.append((s.hashes[at], ids[i + s.text[at]]))
            new, first = np.unique(s.hashes[at], return_index=True)
            fresh = ~np.isin(new, seen, assume_unique=True)
            new, at = new[fresh], at[first[fresh]]
            seen = np.concatenate([seen, new])
            sent.append((s.lengths[at], (s.marks[at] % np.uint64(shards)).astype(np.int64), symbols[tb.ranges(s.first[at], s.lengths[at])]))
        lengths, shard, symbols = (np.concatenate(x) for x in zip(*sent))
        begins = np.cumsum(lengths) - lengths
        hashes, own = (np.concatenate(x) for x in zip(*copies))
        order = np.argsort(seen)
        which = order[np.searchsorted(seen, hashes, sorter=order)]
        low = np.full(len(seen), np.iinfo(np.int64).max)
        np.minimum.at(low, which, own)
        counts = np.bincount(which, minlength=len(seen))
        rows = [(p, group[0].as_py(), seen[at], low[at], counts[at], lengths[at], symbols[tb.ranges(begins[at], lengths[at])]) for p, at in _cut(shard)]
        return _table(rows, _SEGMENTS)

    return run


def _judge(passages: Passages):
    def run(table: pa.Table) -> pa.Table:
        hashes, sizes = _joined(table, "hashes", np.uint64)
        ids, counts, lengths = (_joined(table, name, np.int64)[0] for name in ("ids", "counts", "lengths"))
        symbols, _ = _joined(table, "symbols", passages.kind)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        low, total = np.full(len(distinct), np.iinfo(np.int64).max), np.zeros(len(distinct), np.int64)
        np.minimum.at(low, which, ids)
        np.add.at(total, which, counts)
        symbols = symbols[tb.ranges((np.cumsum(lengths) - lengths)[first], lengths[first])]
        content, start, end, keeper = passages.judge(Contents(symbols, lengths[first], low, total), passages.width)
        runs = np.bincount(content, minlength=len(distinct))
        begins = np.cumsum(runs) - runs
        rows = []
        for bucket, own in zip(table["bucket"].to_pylist(), np.split(which, np.cumsum(sizes)[:-1])):
            at = tb.ranges(begins[own], runs[own])
            if len(at):
                rows.append((bucket, distinct[content[at]], start[at], end[at] + passages.width - 1, keeper[at]))
        return _table(rows, _SPANS)

    return run


def _apply(passages: Passages):
    def run(docs: pa.Table, spans: pa.Table) -> pa.Table:
        hashes = _joined(spans, "hashes", np.uint64)[0]
        starts, ends, keepers = (_joined(spans, name, np.int64)[0] for name in ("starts", "ends", "keepers"))
        order = np.argsort(hashes, kind="stable")
        hashes, starts, ends, keepers = hashes[order], starts[order], ends[order], keepers[order]
        ids, kept, counts = docs["id"].to_numpy(), [], []
        for i, _, data, offsets in tb.slices(docs["body"], _SLICE):
            text = first = last = np.empty(0, np.int64)
            if len(hashes):
                _, values, places = passages.symbols(data, offsets)
                s = passages.segments(values, places)
                a = np.searchsorted(hashes, s.hashes, "left")
                runs = np.searchsorted(hashes, s.hashes, "right") - a
                at, text, begin = tb.ranges(a, runs), np.repeat(s.text, runs), np.repeat(s.first - places[s.text], runs)
                gone = np.full(len(at), True) if passages.within else keepers[at] < ids[i + text]
                text, first, last = text[gone], (begin + starts[at])[gone], (begin + ends[at])[gone]
            texts, *numbers = passages.remove(data, offsets, text, first, last)
            kept.append(pa.array(texts, pa.binary()))
            counts.append(np.stack(numbers))
        numbers = np.concatenate(counts, axis=1) if counts else np.empty((3, 0), np.int64)
        columns = [pa.chunked_array(kept, pa.binary()), *map(pa.array, numbers)]
        tb.release()
        return pa.table([docs["row"], *columns], ["row", *RESULTS])

    return run


def covered(offsets: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which symbols the spans cover, and how many separate runs each text has."""
    step = np.zeros(int(offsets[-1]) + 1, np.int64)
    np.add.at(step, offsets[text] + starts, 1)
    np.subtract.at(step, offsets[text] + ends, 1)
    gone = np.cumsum(step)[:-1] > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = gone[heads]
    total = np.concatenate([[0], np.cumsum(begins)])
    return gone, total[offsets[1:]] - total[offsets[:-1]]


def remove_repeated(docs: DataFrame, passages: Passages, text: str = "text", key: str = "doc_id") -> DataFrame:
    """All columns of ``docs`` but ``text``, and ``_kept`` (binary), ``_symbols``, ``_removed``, ``_spans`` (maximal removed runs).

    These four take the place of columns of ``docs`` with the same names.  A null text is
    empty.  Rows equal in key and text are judged alike; a null key orders last.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = lambda of: 1 << max(0, math.ceil(math.log2(max(1, size / of))))
    ranges, buckets, shards = parts(48 << 20), parts(24 << 20), parts(passages.shard_bytes)
    body = F.coalesce(F.col(text), F.lit(""))
    row = F.struct(*[c for c in docs.columns if c != text and c not in RESULTS])
    texts = docs.select(
        row.alias("row"),
        F.coalesce(F.col(key), F.lit(2**63 - 1)).cast("long").alias("id"),
        body.alias("body"),
        F.pmod(F.xxhash64(F.col(key), body), F.lit(buckets)).cast("int").alias("bucket"),
    )
    bucketed = texts.groupBy("bucket")
    marks = bucketed.applyInArrow(_send_marks(passages, ranges), _MARKS)
    repeated = marks.groupBy("part").applyInArrow(_repeated_marks, _REPEATED)
    segments = bucketed.cogroup(repeated.groupBy("part")).applyInArrow(_send_segments(passages, ranges, shards), _SEGMENTS)
    spans = segments.groupBy("part").applyInArrow(_judge(passages), _SPANS)
    schema = texts.select("row", *[F.lit(None).cast(kind).alias(name) for name, kind in RESULTS.items()]).schema
    return bucketed.cogroup(spans.groupBy("part")).applyInArrow(_apply(passages), schema).select("row.*", *RESULTS)
