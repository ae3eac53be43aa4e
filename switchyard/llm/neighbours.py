"""Near-duplicate documents: groups linked by the Jaccard similarity of their word shingles.

Two similar sets must share a token among the first few of each, under any order of
all tokens (the prefix filter).  Candidates are found under an order that puts rare
tokens first, so common phrases hardly ever make one; then the prefixes under two more,
unrelated orders must meet as well, and only pairs that pass all three are compared.

The place of the first shared token also bounds the overlap, which rules out sets that
share a passage only.

Only connected groups are wanted, not all pairs of near copies.  So candidates of a
token are first compared with one of them only: the one with the smallest share of
tokens that nothing else has, which is the original if the others are edited copies of
it.  In the end every pair that isn't connected by then is compared.  No link between
different groups is lost.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm import textbytes as tb
from switchyard.llm.components import components
from switchyard.llm.passages import _cut, _joined, _table
from switchyard.llm.tables import kept, read

SHINGLE = 5
PERCENT = 80
#: Rounds in which the candidates of a token are compared with one of them.
STAR_ROUNDS = 1

_INDEX = "part int, sets binary, sizes binary, counts binary, tokens binary, ranks binary"


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles (64-bit) of all texts in order, how many each text has, and a hash of each text's set."""
    texts = len(offsets) - 1
    lower = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    starts, ends, first = tb.words(lower, offsets)
    words = np.diff(first)
    runs = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    at = tb.ranges(first[:-1], runs)
    text = np.repeat(np.arange(texts, dtype=np.uint16), runs)  # a slice has no more texts than that
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(texts, np.int64), np.zeros(texts, np.int64)
    hashes = tb.span_hashes(tb.rolling(tb.word_hashes(lower, starts, ends)), at, np.minimum(at + size, np.repeat(first[1:], runs)))
    order = np.argsort(hashes)
    order = order[np.argsort(text[order], kind="stable")]
    text, tokens = text[order], hashes[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])
    text, tokens = text[new], tokens[new]
    counts = np.bincount(text, minlength=texts)
    total = np.concatenate([[np.uint64(0)], np.cumsum(tb.mix(tokens + np.uint64(7)), dtype=np.uint64)])
    ends = np.cumsum(counts)
    return tokens, counts, tb.mix(total[ends] - total[ends - counts] + counts.astype(np.uint64)).astype(np.int64)


def shingle_sets(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``doc_id, n_shingles, set``: the number of distinct shingles, and a hash that equal sets share."""

    def run(batches):
        for batch in batches:
            for i, j, data, offsets in tb.slices(batch.column(1), 1 << 18):
                _, counts, sets = _shingles(data, offsets, size)
                yield pa.record_batch([batch.column(0).slice(i, j - i), pa.array(counts), pa.array(sets)], ["doc_id", "n_shingles", "set"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set long")


def _send_tokens(size: int, ranges: int):
    def run(batches):
        for batch in batches:
            for _, _, data, offsets in tb.slices(batch.column(0)):
                tokens, counts, sets = _shingles(data, offsets, size)
                text = np.repeat(np.arange(len(counts)), counts)
                part = ((tokens >> np.uint64(32)) % np.uint64(ranges)).astype(np.int64)
                rows = []
                for p, at in _cut(part):
                    own, n = np.unique(text[at], return_counts=True)
                    rows.append((p, sets[own], counts[own].astype(np.int32), n.astype(np.int32), tokens[at], np.empty(0, np.uint8)))
                yield from _table(rows, _INDEX).to_batches()

    return run


def _shared_tokens(buckets: int):
    """Of one range of tokens, those that several different sets have, with a rank that grows with their number."""

    def run(table: pa.Table) -> pa.Table:
        sets, _ = _joined(table, "sets", np.int64)
        sizes, _ = _joined(table, "sizes", np.int32)
        counts, _ = _joined(table, "counts", np.int32)
        tokens, _ = _joined(table, "tokens", np.uint64)
        sets, at, which = np.unique(sets, return_index=True, return_inverse=True)
        sizes = sizes[at]
        tokens, token = np.unique(tokens, return_inverse=True)
        keys = np.unique((token.astype(np.uint64) << np.uint64(32)) | np.repeat(which, counts).astype(np.uint64))
        token, own = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.diff(token, prepend=-1))
        number = np.diff(new, append=len(token))
        number = np.repeat(number, number)
        keep = number > 1
        tokens, own, number = tokens[token[keep]], own[keep], number[keep]
        order = np.argsort(own, kind="stable")
        tokens, own, rank = tokens[order], own[order], np.ceil(4 * np.log2(number[order])).astype(np.uint8)
        held, counts = np.unique(own, return_counts=True)
        begins = np.cumsum(counts) - counts
        rows = []
        for bucket, at in _cut(sets[held] % buckets):
            take = tb.ranges(begins[at], counts[at])
            rows.append((bucket, sets[held[at]], sizes[held[at]], counts[at].astype(np.int32), tokens[take], rank[take]))
        return _table(rows, _INDEX)

    return run


def _prefixes(percent: int):
    """Of each set that can have a partner: its shared tokens and those of its prefix."""

    def run(table: pa.Table) -> pa.Table:
        sets, _ = _joined(table, "sets", np.int64)
        sizes, _ = _joined(table, "sizes", np.int32)
        counts, _ = _joined(table, "counts", np.int32)
        tokens, _ = _joined(table, "tokens", np.uint64)
        ranks, _ = _joined(table, "ranks", np.uint8)
        own = np.repeat(sets, counts)
        tokens = tb.mix(tokens + np.uint64(3))
        order = np.lexsort((tokens, ranks, own))
        own, tokens = own[order], tokens[order]
        sets, at = np.unique(sets, return_index=True)
        begins = np.searchsorted(own, sets)
        rows = []
        for s, n, a, b in zip(sets.tolist(), sizes[at].tolist(), begins.tolist(), [*begins[1:].tolist(), len(own)]):
            # Tokens that no other set has come first in the order and can't be shared.
            prefix = n - -(-percent * n // 100) + 1 - (n - (b - a))
            if prefix > 0:
                rows.append((s, n, prefix, np.sort(tokens[a:b]).tobytes(), tokens[a : a + prefix].astype(np.int64)))
        columns = list(zip(*rows)) or [()] * 5
        return pa.table(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int64())))], ["set", "size", "prefix", "tokens", "first"]
        )

    return run


_PREFIXES = "set long, size int, prefix int, tokens binary, first array<long>"


def _similar(percent: int):
    def run(batches):
        for batch in batches:
            names = ("a", "b", "a_size", "b_size", "a_prefix", "b_prefix", "a_tokens", "b_tokens")
            found = []
            for a, b, m, n, p, q, left, right in zip(*(batch.column(c).to_pylist() for c in names)):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                # Two more orders: by token number, and by a scrambled one.
                if not np.isin(left[:p], right[:q]).any():
                    continue
                x, y = (np.partition(tb.mix(t), min(k, len(t)) - 1)[:k] for t, k in ((left, p), (right, q)))
                if not np.isin(x, y).any():
                    continue
                both = len(np.intersect1d(left, right, assume_unique=True))
                if 100 * both >= percent * (m + n - both):
                    found.append((a, b))
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (list(zip(*found)) or [(), ()])], ["a", "b"])

    return run


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar."""
    side = lambda x: sets.select(F.col("set").alias(x), *[F.col(c).alias(f"{x}_{c}") for c in ("size", "prefix", "tokens")])
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_similar(percent), "a long, b long")


def _telling(members: DataFrame) -> DataFrame:
    """Without tokens whose sets are all connected, and with the first token of those that the very same sets have."""
    same = [F.bit_xor(F.xxhash64("set", F.lit(i))).alias(f"same{i}") for i in range(2)]
    tokens = members.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min("place").alias("place"), *same).where("low < high")
    return members.join(tokens.groupBy("same0", "same1").agg(F.min_by("token", "place").alias("token")).select("token"), "token", "left_semi")


def _with_hubs(members: DataFrame, turn: int) -> DataFrame:
    """Each set with one other: the first of each token's sets that most of its tokens lead to.

    The first turn puts sets with few tokens of their own first, later ones try others.
    """
    order = [F.col("alone") if turn == 0 else F.lit(0.0).alias("alone"), F.xxhash64("set", F.lit(turn)).alias("order")]
    first = F.min(F.struct(*order, F.col("set").alias("b"), F.col("size").alias("n"), F.col("group").alias("h")))
    led = members.join(members.groupBy("token").agg(first.alias("hub")), "token").groupBy("set", "size", "group", "hub").count()
    best = led.where(F.col("group") != F.col("hub.h")).groupBy("set", "size", "group").agg(F.max(F.struct("count", "hub")).alias("best"))
    return best.select(F.col("set").alias("a"), F.col("size").alias("m"), F.col("group").alias("g"), "best.hub.b", "best.hub.n", "best.hub.h")


def _all_pairs(members: DataFrame) -> DataFrame:
    """All pairs of sets that aren't connected and may be similar, judged by the first token that they share.

    What comes before that token in either set is not shared, so the token's place bounds
    the size that a similar partner can have (``reach``).  The smaller set of a pair must
    reach its own size at least.  Sets that share a passage but differ in the rest don't,
    so they are never paired, however many there are.
    """
    names = {"a": "set", "m": "size", "g": "group", "a_reach": "reach"}, {"b": "set", "n": "size", "h": "group", "b_reach": "reach"}
    small, large = (members.select("token", *[F.col(c).alias(a) for a, c in side.items()]) for side in names)
    ordered = (F.col("m") < F.col("n")) | ((F.col("m") == F.col("n")) & (F.col("a") < F.col("b")))
    within = (F.col("n") <= F.col("a_reach")) & (F.col("m") <= F.col("b_reach"))
    return small.where("a_reach >= m").join(large, "token").where(ordered & within & (F.col("g") != F.col("h")))


def similar_groups(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE, star_rounds: int = STAR_ROUNDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    Texts are compared by their distinct shingles of ``size`` words, A to Z in lower case; a
    shorter text is one shingle.  Two link when their similarity is ``percent`` or more, and
    a component is named by the smallest ``doc_id`` that links lead to.  Null texts and texts
    without a word have no shingle and link with nothing.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = lambda of: 1 << max(0, math.ceil(math.log2(max(1, total / of))))
    ranges, buckets = parts(16 << 20), parts(32 << 20)
    index = docs.select("text").where(F.col("text").isNotNull()).mapInArrow(_send_tokens(size, ranges), _INDEX)
    shared = index.groupBy("part").applyInArrow(_shared_tokens(buckets), _INDEX)
    sets = kept(shared.groupBy("part").applyInArrow(_prefixes(percent), _PREFIXES))

    postings = sets.select("set", "size", F.expr("octet_length(tokens) div 8").alias("shared"), F.posexplode("first").alias("at", "token"))
    # The tokens from here on, and the largest set that can be similar if no earlier one is shared.
    place, reach = F.expr("size - shared + at"), F.expr(f"(shared - at) * {100 + percent} div {percent} - size")
    alone = F.expr("(size - shared) / size")
    postings = postings.select("set", "size", "token", place.alias("place"), reach.alias("reach"), alone.alias("alone"))
    groups = None  # of sets that are known to be linked
    for turn in range(star_rounds + 1):
        members = postings.withColumn("group", F.col("set"))
        if groups is not None:
            members = postings.join(groups, postings["set"] == groups["node"], "left").select("set", "size", "token", "place", "reach", "alone", F.coalesce("component", "set").alias("group"))
        members = kept(_telling(members))
        if members.isEmpty():
            break
        pairs = _with_hubs(members, turn) if turn < star_rounds else _all_pairs(members)
        close = (100 * F.least("m", "n") >= percent * F.greatest("m", "n")) & (F.col("g") != F.col("h"))
        links = kept(_compare(pairs.where(close).select("a", "b").distinct(), sets, percent))
        # What is known so far goes on as one link for each set, not as all that were found.
        groups = components(links if groups is None else links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    if groups is None:
        groups = spark.createDataFrame([], "node long, component long")
    rows = shingle_sets(docs, size)
    lowest = rows.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("low")).join(groups, F.col("set") == F.col("node"), "left")
    lowest = lowest.select("set", "low", F.coalesce("component", "set").alias("group"))
    named = lowest.groupBy("group").agg(F.min("low").alias("component_id"))
    names = lowest.join(named, "group").select("set", "component_id")
    return rows.join(names, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_groups(read(spark, path, "documents"))
