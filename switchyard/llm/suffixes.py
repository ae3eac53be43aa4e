"""Removing byte strings that an earlier document already has, with suffix arrays.

The passages of a shard are cut into blocks.  Each block gets a suffix array, sorted by
doubling: suffixes are ordered by their first eight bytes, and those still tied by the
ranks of what follows, twice as far each time.  Common prefixes of neighbours, found by one scan in text
order, tell which windows are equal.  The blocks are merged by binary search, and the
smallest document that has a string keeps it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm import textbytes as tb
from switchyard.llm.passages import Contents, Passages, covered, remove_repeated
from switchyard.llm.tables import read

WIDTH = 50
GRAM = 16
# Bytes of one suffix array.
BLOCK = 1 << 20
# Bytes that one lane of the scan for common prefixes covers; the lanes advance together.
_LANE = 256


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, zeros after the end; a view that takes no memory of its own."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text), ">u8", padded, strides=(1,))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order, by Larsson and Sadakane's refinement of the groups still tied."""
    n = len(text)
    keys = _eights(text).astype(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.concatenate([[True], keys[1:] != keys[:-1]])[:n]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    depth = 8
    tied = np.flatnonzero(~(heads & np.append(heads[1:], True)[:n]))
    while len(tied):
        starts = order[tied]
        after = starts + depth
        # A suffix that ends before comes first, the shortest of all before the others.
        then = np.where(after < n, rank[np.minimum(after, n - 1)], n - 1 - after) + depth + 1
        keys = rank[starts] * (n + depth + 2) + then
        by = np.argsort(keys)
        keys, starts = keys[by], starts[by]
        order[tied] = starts
        heads = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[starts] = np.maximum.accumulate(np.where(heads, tied, 0))
        tied = tied[~(heads & np.append(heads[1:], True))]
        depth *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, counted up to ``most``, by Kasai's scan.

    Going on by one place loses at most one shared byte, so a lane never starts to compare anew.
    """
    n = len(text)
    before, shared = np.full(n, n), np.zeros(n, np.int64)
    before[order[1:]] = order[:-1]
    text = np.append(text, np.int16(-1))  # no byte is equal to the end
    at = np.arange(0, n, _LANE)
    end, length = np.minimum(at + _LANE, n), np.zeros(len(at), np.int64)
    while len(at):
        more = (text[at + length] == text[before[at] + length]) & (length < most)
        shared[at] = length  # the last one written stays
        length = np.where(more, length + 1, np.maximum(length - 1, 0))
        at = at + ~more
        live = at < end
        if not live.all():
            at, end, length = at[live], end[live], length[live]
    return shared[order]


def _part(eights: np.ndarray, starts: np.ndarray, done: int, width: int) -> np.ndarray:
    """The next bytes, eight at most, of the windows at ``starts`` after the first ``done``, as numbers."""
    return eights[starts + done].astype(np.uint64) >> np.uint64(8 * max(0, 8 - width + done))


def _search(eights: np.ndarray, known: np.ndarray, keys: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows at ``starts`` belong among the different, sorted windows at ``known``, and whether they are there.

    ``keys`` has the first part of each known window, so that only windows that begin alike are compared further.
    """
    own = _part(eights, starts, 0, width)
    low, high, found = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right"), np.zeros(len(starts), bool)
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        even, less, more = np.arange(len(left)), [], []
        for done in range(8, width, 8):
            a, b = _part(eights, known[middle[even]], done, width), _part(eights, starts[left[even]], done, width)
            less.append(even[a < b])
            more.append(even[a > b])
            even = even[a == b]
        for at in less:
            low[left[at]] = middle[at] + 1
        for at in more:
            high[left[at]] = middle[at]
        low[left[even]] = high[left[even]] = middle[even]
        found[left[even]] = True
        left = left[low[left] < high[left]]
    return low, found


def _judge(contents: Contents, width: int) -> tuple[np.ndarray, ...]:
    text, lengths = contents.symbols, contents.lengths
    begins, ends = np.cumsum(lengths) - lengths, np.cumsum(lengths)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    window = np.arange(len(text)) <= np.repeat(ends, lengths) - width
    eights, group = _eights(text), np.full(len(text), -1)
    known, names, low, keys = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    i = 0
    while i < len(lengths):
        j = max(i + 1, int(np.searchsorted(ends, begins[i] + BLOCK, "right")))
        block = text[begins[i] : ends[j - 1]]
        order = suffix_array(block)
        same = np.cumsum(common_prefixes(block, order, width) < width)
        order = order + begins[i]
        order, same = order[window[order]], same[window[order]]
        heads = np.flatnonzero(np.diff(same, prepend=-1))
        first = order[heads]
        place, found = _search(eights, known, keys, first, width)
        name = np.empty(len(first), np.int64)
        name[found] = names[place[found]]
        name[~found] = len(low) + np.arange(int((~found).sum()))
        place, new = place[~found], first[~found]
        known, names = np.insert(known, place, new), np.insert(names, place, name[~found])
        keys = np.insert(keys, place, _part(eights, new, 0, width))
        low = np.concatenate([low, np.full(int((~found).sum()), np.iinfo(np.int64).max)])
        group[order] = np.repeat(name, np.diff(heads, append=len(order)))
        np.minimum.at(low, group[order], contents.ids[owner[order]])
        i = j
    # Runs of windows that one document keeps, within each content.
    starts = np.flatnonzero(window)
    keeper, owner = low[group[starts]], owner[starts]
    change = np.ones(len(starts) + 1, bool)
    change[1:-1] = (keeper[1:] != keeper[:-1]) | (owner[1:] != owner[:-1])
    heads = np.flatnonzero(change)
    run = heads[:-1]
    content = owner[run]
    first = starts[run] - begins[content]
    return content, first, first + np.diff(heads), keeper[run]


def _symbols(data: np.ndarray, offsets: np.ndarray):
    return data, tb.byte_values(data), offsets


def _remove(data, offsets, text, starts, ends):
    gone, runs = covered(offsets, text, starts, ends)
    total = np.concatenate([[0], np.cumsum(gone)])
    removed = total[offsets[1:]] - total[offsets[:-1]]
    left, bounds = data[~gone].tobytes(), (offsets - total[offsets]).tolist()
    return [left[a:b] for a, b in zip(bounds, bounds[1:])], np.diff(offsets), removed, runs


def _remove_characters(data, offsets, text, starts, ends):
    """As ``_remove``, but characters of which only some bytes were removed go too."""
    texts, *numbers = _remove(data, offsets, text, starts, ends)
    return [t.decode("utf-8", "ignore").encode() for t in texts], *numbers


def remove_earlier_strings(docs: DataFrame, width: int = WIDTH, text: str = "text", key: str = "doc_id", remove=_remove) -> DataFrame:
    """Remove every byte covered by a ``width``-byte string that also starts in a row with a smaller ``key``.

    Returns all columns of ``docs`` but ``text``, and ``_kept`` (the remaining bytes),
    ``_symbols`` (bytes), ``_removed`` and ``_spans`` (maximal removed runs).
    """
    passages = Passages(width, min(GRAM, width), _symbols, np.uint8, False, _judge, remove, 6 << 20)
    return remove_repeated(docs, passages, text, key)


def without_earlier_strings(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` with shortened texts.  Characters of which only some bytes were removed go too; null texts become empty."""
    others = F.struct(*[c for c in docs.columns if c != "text"])
    kept = remove_earlier_strings(docs.select("doc_id", "text", others.alias("others")), width, remove=_remove_characters)
    kept = kept.select("others", F.col("_kept").cast("string").alias("text"))
    columns = [F.col("text") if c == "text" else F.length("text").cast("long").alias(c) if c == "n_chars" else F.col("others")[c].alias(c) for c in docs.columns]
    return kept.select(*columns)


def documents_without_earlier_strings(spark: SparkSession, path: str) -> DataFrame:
    """What is left of every document once strings that an earlier one has are removed."""
    kept = remove_earlier_strings(read(spark, path, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id", F.col("_symbols").alias("n_bytes"), F.col("_removed").alias("n_removed"), F.col("_spans").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256")
    )
