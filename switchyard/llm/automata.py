"""Removing word passages that occur more than once, with suffix automata.

Each shard of candidate passages gets a suffix automaton over its words.  Its states
count how often their strings occur; streaming a passage through it gives, at every
word, the longest ending that occurs elsewhere too.  Where that reaches the length
threshold, the maximal span is removed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm import textbytes as tb
from switchyard.llm.passages import Contents, Passages, covered, remove_repeated
from switchyard.llm.tables import read

WIDTH = 35
GRAM = 8


class SuffixAutomaton:
    """States of all substrings of several sequences, with weighted counts of their occurrences."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _split(self, state: int, symbol: int, target: int) -> int:
        """A state for the shorter strings of ``target``, to which ``state`` and its suffixes lead from now on."""
        nexts, links = self.next, self.link
        clone = len(nexts)
        nexts.append(nexts[target].copy())
        links.append(links[target])
        self.length.append(self.length[state] + 1)
        self.count.append(0)
        links[target] = clone
        while state >= 0 and nexts[state].get(symbol) == target:
            nexts[state][symbol] = clone
            state = links[state]
        return clone

    def add(self, sequence: list[int], weight: int) -> list[int]:
        """Add a sequence that occurs ``weight`` times; returns the state of each of its prefixes."""
        nexts, links, lengths, counts = self.next, self.link, self.length, self.count
        last, path = 0, []
        for symbol in sequence:
            target = nexts[last].get(symbol)
            if target is not None:
                last = target if lengths[target] == lengths[last] + 1 else self._split(last, symbol, target)
            else:
                new, state = len(nexts), last
                nexts.append({})
                links.append(0)
                lengths.append(lengths[last] + 1)
                counts.append(0)
                while state >= 0 and symbol not in nexts[state]:
                    nexts[state][symbol] = new
                    state = links[state]
                if state >= 0:
                    target = nexts[state][symbol]
                    links[new] = target if lengths[target] == lengths[state] + 1 else self._split(state, symbol, target)
                last = new
            counts[last] += weight
            path.append(last)
        return path

    def repeated_lengths(self) -> np.ndarray:
        """For each state, the length of its longest string or ending that occurs twice or more."""
        link, length, count = np.array(self.link), np.array(self.length), np.array(self.count)
        order = np.argsort(length, kind="stable")
        bounds = np.flatnonzero(np.diff(length[order], prepend=-1))
        levels = np.split(order, bounds[1:])
        for states in reversed(levels[1:]):
            np.add.at(count, link[states], count[states])
        best = np.where(count > 1, length, 0)
        for states in levels[1:]:
            best[states] = np.where(count[states] > 1, length[states], best[link[states]])
        best[0] = 0
        return best


def _judge(contents: Contents, width: int) -> tuple[np.ndarray, ...]:
    lengths = contents.lengths
    begins = np.cumsum(lengths) - lengths
    automaton, paths = SuffixAutomaton(), []
    for begin, length, count in zip(begins.tolist(), lengths.tolist(), contents.counts.tolist()):
        paths += automaton.add(contents.symbols[begin : begin + length].tolist(), count)
    matched = automaton.repeated_lengths()[np.array(paths, np.int64)] >= width
    # Runs of windows (by their last word) that reach the threshold, within each distinct passage.
    edge = np.zeros(len(matched) + 1, bool)
    edge[begins] = edge[-1] = True
    starts = np.flatnonzero(matched & (edge[:-1] | ~np.concatenate([[False], matched[:-1]])))
    stops = np.flatnonzero(matched & (edge[1:] | ~np.concatenate([matched[1:], [False]]))) + 1
    owner = np.searchsorted(begins, starts, "right") - 1
    return owner, starts - begins[owner] - width + 1, stops - begins[owner] - width + 1, contents.ids[owner]


def _symbols(data: np.ndarray, offsets: np.ndarray):
    starts, ends, first = tb.words(data, offsets)
    hashes = tb.word_hashes(data, starts, ends)
    return hashes, tb.mix(hashes + np.uint64(1)), first


def _remove(data, offsets, text, starts, ends):
    word_starts, word_ends, first = tb.words(data, offsets)
    gone, runs = covered(first, text, starts, ends)
    kept, raw = [], data.tobytes()
    touched = np.zeros(len(offsets) - 1, bool)
    touched[text] = True
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if touched[i]:
            left = a + np.flatnonzero(~gone[a:b])
            kept.append(b" ".join([raw[x:y] for x, y in zip(word_starts[left].tolist(), word_ends[left].tolist())]))
        else:
            kept.append(b" ".join(raw[offsets[i] : offsets[i + 1]].split()))
    total = np.concatenate([[0], np.cumsum(gone)])
    return kept, np.diff(first), total[first[1:]] - total[first[:-1]], runs


def remove_repeated_words(docs: DataFrame, width: int = WIDTH, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove every word covered by ``width`` consecutive words that also start anywhere else in the corpus.

    Returns all columns of ``docs`` but ``text``, and ``_kept`` (the other words, joined by
    one space, as UTF-8), ``_symbols`` (words), ``_removed`` and ``_spans``.  Null and empty
    texts have no words.
    """
    passages = Passages(width, min(GRAM, width), _symbols, np.uint64, True, _judge, _remove, 4 << 20)
    return remove_repeated(docs, passages, text, key)


def documents_without_repeated_words(spark: SparkSession, path: str) -> DataFrame:
    """What is left of every document once passages that occur more than once are removed."""
    kept = remove_repeated_words(read(spark, path, "documents").select("doc_id", "text"))
    return kept.select("doc_id", F.col("_symbols").alias("n_words"), F.col("_removed").alias("n_removed"), F.sha2("_kept", 256).alias("kept_sha256"))
