"""How much the sources of a language differ in the terms they use.

Terms are counted with Arrow's own text functions, a slice of documents at a time.
The counts are added up by Spark and dealt out into shards of terms.  A shard is a
matrix of terms by sources, in which every pair of sources is compared at once; sums
over all shards are the divergences.  All shares are whole numbers of billionths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.llm.tables import kept, read

#: What separates terms: all of ASCII but letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: A term counts if so many documents of its language have it.
LEAST_DOCUMENTS = 30
#: Added to every count, so that no term has a share of zero.
SMOOTHING = 5
UNIT = 1_000_000_000
TOP_TERMS = 50
SLICE_BYTES = 4 << 20
#: Rows of counts that one shard of terms takes on average.
SHARD_ROWS = 200_000
#: Cells of the matrix that is held at once.
BLOCK_CELLS = 1 << 20

_COUNTS = "lang string, source string, term string, n long, docs long"
_FOUND = "lang string, source string, part string, item string, value long"


def _slices(batch: pa.RecordBatch):
    """Runs of rows with about ``SLICE_BYTES`` of text; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    i = 0
    while i < len(ends):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + SLICE_BYTES, "right")))
        yield batch.slice(i, j - i)
        i = j


def _count_terms(batches):
    """Of each slice: how often each source has each term, and in how many documents."""
    for batch in batches:
        for rows in _slices(batch):
            words = pc.split_pattern_regex(pc.ascii_lower(rows.column("text")), SEPARATORS)
            terms, row = pc.list_flatten(words), pc.list_parent_indices(words)
            real = pc.not_equal(terms, "")
            terms = terms.filter(real).dictionary_encode()
            found = pa.table({"row": row.filter(real), "term": terms.indices, "one": pa.repeat(pa.scalar(1, pa.int64()), len(terms))})
            found = found.group_by(["row", "term"]).aggregate([("one", "sum")])
            of = {c: rows.column(c).dictionary_encode() for c in ("lang", "source")}
            found = found.append_column("lang", pc.take(of["lang"].indices, found["row"])).append_column("source", pc.take(of["source"].indices, found["row"]))
            found = found.group_by(["lang", "source", "term"]).aggregate([("one_sum", "sum"), ("one_sum", "count")])
            named = {c: pc.take(of[c].dictionary, found[c]) for c in of} | {"term": pc.take(terms.dictionary, found["term"])}
            yield from pa.table(named | {"n": found["one_sum_sum"], "docs": found["one_sum_count"]}).to_batches()


def _shares(counts: np.ndarray, totals) -> np.ndarray:
    """One more than ``counts / totals`` in billionths, rounded down: long division by thousands, so that nothing overflows."""
    whole, rest = counts // totals, counts % totals
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // totals, rest % totals
    return whole + 1


def _compare(top: int):
    def run(key: tuple[pa.Scalar, ...], counts: pa.Table, groups: pa.Table) -> pa.Table:
        lang = key[0].as_py()
        sources = groups["source"].combine_chunks()
        terms = pc.unique(counts["term"])
        terms = terms.take(pc.sort_indices(terms))
        at = pc.index_in(counts["term"], terms).to_numpy()
        order = np.argsort(at, kind="stable")
        at, of = at[order], pc.index_in(counts["source"], sources).to_numpy()[order]
        n, width = counts["n"].to_numpy()[order], len(sources)
        added = SMOOTHING * groups["terms"].to_numpy()
        totals = groups["n"].to_numpy()
        everywhere = totals.sum() + added[:1]
        apart, best = np.zeros((width, width), np.int64), [np.empty((0, 3), np.int64)]
        height = max(1, BLOCK_CELLS // width)
        for start in range(0, len(terms), height):
            rows = slice(*np.searchsorted(at, [start, start + height]))
            matrix = np.zeros((min(height, len(terms) - start), width), np.int64)
            matrix[at[rows] - start, of[rows]] = n[rows]
            share = _shares(matrix + SMOOTHING, totals + added)
            for i in range(width):
                apart[i] += np.abs(share - share[:, i : i + 1]).sum(axis=0)
            more = np.where(matrix > 0, share - _shares(matrix.sum(axis=1, keepdims=True) + SMOOTHING, everywhere), 0)
            term, source = np.nonzero(more > 0)
            found = np.concatenate([*best, np.column_stack([source, more[term, source], term + start])])
            found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
            first = np.searchsorted(found[:, 0], found[:, 0])
            best = [found[np.arange(len(found)) - first < top]]
        one, other = np.nonzero(~np.eye(width, dtype=bool))
        source, value, term = best[0].T
        names = pa.chunked_array([sources.take(pa.array(x)) for x in (one, source)])
        items = pa.chunked_array([sources.take(pa.array(other)), terms.take(pa.array(term)).cast(sources.type)])
        parts = ["pair"] * len(one) + ["term"] * len(term)
        return pa.table({"lang": pa.array([lang] * len(parts), pa.string()), "source": names, "part": pa.array(parts, pa.string()), "item": items, "value": np.concatenate([apart[one, other], value])})

    return run


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term in each source, and the number of documents that have it.

    Only A-Z are made lower case.  Null texts have no terms; null languages and sources are named ''.
    """
    texts = docs.select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")])
    found = texts.mapInArrow(_count_terms, _COUNTS)
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def compare_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: each source against the others of its language.

    In part ``pair`` the item is another source and the value how far their term shares
    lie apart in total.  In part ``term`` the item is one of the ``top`` terms that the
    source uses most beyond its language, and the value by how much.  Ranks start at 1
    with the highest value; ties go by name.  Only terms in at least ``least`` documents of the
    language count.  Sources without any terms are compared too.  Repeated rows count as often
    as they come, an empty table gives an empty result, and other columns are not read.
    """
    in_language = Window.partitionBy("lang", "term")
    common = count_terms(docs).withColumn("docs", F.sum("docs").over(in_language)).where(F.col("docs") >= least)
    common = kept(common.select("lang", "source", "term", "n"))
    shards = max(1, -(-common.count() // SHARD_ROWS))
    groups = (
        docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")])
        .distinct()
        .join(common.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
        .join(common.groupBy("lang").agg(F.countDistinct("term").alias("terms")), "lang", "left")
        .select("lang", "source", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("terms", F.lit(0)).alias("terms"))
    )
    dealt = common.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
    # A row for each source and shard: no more than the pairs of sources that are returned, times the shards.
    every = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    found = dealt.groupBy("lang", "shard").cogroup(every.groupBy("lang", "shard")).applyInArrow(_compare(top), _FOUND)
    values = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = values.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence(spark: SparkSession, path: str) -> DataFrame:
    """Divergence of the sources of all documents, and the terms that set each source apart."""
    return compare_sources(read(spark, path, "documents"))
