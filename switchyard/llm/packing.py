"""Packing documents into training sequences of a fixed number of tokens.

Each partition first packs its own pieces by best fit: longest first, each into
the fullest sequence with room for it.  Full or nearly full sequences are done.
Underfull ones go on as items of the next round, where several partitions are
merged and packed again, until one partition has seen all that was left.
"""

from __future__ import annotations

import base64
import json
import os
import re
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm import textbytes as tb
from switchyard.llm.tables import kept, read, shared_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How a byte-level BPE of this family splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CAPACITY = 1024
END_ID = 2
#: A sequence with at most so many free places is done before the last round.
SLACK = 2
FAN_IN = 8
#: Underfull sequences that one task packs at most.
TASK_ITEMS = 500_000
#: Words whose tokens a task keeps in memory.
REMEMBERED = 400_000

_PIECE = "doc_id long, piece int, start long, length long, ids array<int>"
_BIN = "size int, members array<struct<number:long,length:long>>"


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes, added: tuple[tuple[str, int], ...]) -> tuple[re.Pattern | None, tb.WordIds]:
    """A pattern that finds the added tokens, if there are any, and the ids of chunks."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})

    own = {token.encode(): [number] for token, number in added}

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [own.get(w) or encoding.encode_ordinary(w.decode("utf-8")) for w in words]
        return np.array([i for x in ids for i in x], np.int32), np.array([len(x) for x in ids], np.int64)

    longest_first = sorted(own, key=len, reverse=True)
    return re.compile(b"|".join(map(re.escape, longest_first))) if own else None, tb.WordIds(encode, REMEMBERED)


def added_tokens(ranks_file: str) -> tuple[tuple[str, int], ...]:
    """Tokens with an id of their own, such as an end-of-text mark, from the JSON file of the same vocabulary."""
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as file:
        return tuple((token["content"], token["id"]) for token in json.load(file)["added_tokens"])


_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def _chunks(data: np.ndarray, offsets: np.ndarray, added: re.Pattern | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of white space, each with the word after it.

    No token crosses from a word into the white space after it, so chunks are encoded
    alone.  White space outside ASCII may join what follows; a chunk doesn't end there.
    Each match of ``added`` is a chunk of its own.
    """
    white = _WHITE[data]
    begins = white.copy()
    begins[1:] &= ~white[:-1]
    wide = np.flatnonzero((data[:-1] == 0xC2) & ((data[1:] == 0x85) | (data[1:] == 0xA0))) + 1
    if len(data) > 2:
        a, b, c = data[:-2], data[1:-1], data[2:]
        three = (a == 0xE1) & (b == 0x9A) & (c == 0x80)
        three |= (a == 0xE2) & (((b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))) | ((b == 0x81) & (c == 0x9F)))
        three |= (a == 0xE3) & (b == 0x80) & (c == 0x80)
        wide = np.concatenate([wide, np.flatnonzero(three) + 2])
    begins[wide[wide + 1 < len(data)] + 1] = False
    if added and added.search(raw := data.tobytes()):
        for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
            for m in added.finditer(raw, a, b):
                begins[m.start() : m.end()] = False
                begins[m.start()] = True
                begins[m.end() : m.end() + 1] = True
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token pieces of every document: its ids and ``end_id``, cut only where longer than ``capacity``.

    All pieces of a cut document are full but its first.  A null or empty text is its end id alone.
    """
    with open(ranks_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast((file.read(), added_tokens(ranks_file)))

    def run(batches):
        added, word_ids = _tokenizer(*vocabulary.value)
        yield from pieces(batches, added, word_ids)
        word_ids.clear()  # workers live on and do other work

    def pieces(batches, added, word_ids):
        for batch in batches:
            for i, j, data, offsets in tb.slices(batch.column(1)):
                ids, lengths, first = np.empty(0, np.int32), np.empty(0, np.int64), np.zeros(j - i + 1, np.int64)
                if len(data):
                    starts, ends, first = _chunks(data, offsets, added)
                    ids, lengths = word_ids(data, starts, ends)
                bounds = np.concatenate([[0], np.cumsum(lengths)])[first].tolist()
                rows, tokens = [], []
                for doc, a, b in zip(batch.column(0).slice(i, j - i).to_pylist(), bounds, bounds[1:]):
                    own = np.append(ids[a:b], end_id).astype(np.int32)
                    cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    rows += [(doc, k, x, y - x) for k, (x, y) in enumerate(zip(cuts, cuts[1:]))]
                    tokens.append(own)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)]
                ends = np.cumsum([0, *[row[3] for row in rows]]).astype(np.int32)
                yield pa.record_batch([*columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens)))], _NAMES)

    return docs.select("doc_id", "text").mapInArrow(run, _PIECE)


_NAMES = ["doc_id", "piece", "start", "length", "ids"]
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Item numbers of each bin.  Bins are kept by free space, so the tightest with room is found at once."""
    by_space: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    spaces, bins = 0, []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            target = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, target = capacity, []
            bins.append(target)
        target.append(item)
        by_space[space - size].append(target)
        spaces |= 1 << (space - size)
    return bins


def _pack_partition(capacity: int):
    def run(batches):
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        sizes, members = table["size"].to_pylist(), table["members"].combine_chunks()
        bins = best_fit(sizes, capacity)
        order = np.array([i for b in bins for i in b])
        taken = members.take(pa.array(order))
        inner = taken.offsets.to_numpy()
        ends = np.cumsum([len(b) for b in bins])
        offsets = inner[np.concatenate([[0], ends])]
        fill = np.add.reduceat(np.array(sizes)[order], np.concatenate([[0], ends[:-1]]))
        yield pa.record_batch([pa.array(fill, pa.int32()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), taken.values)], ["size", "members"])

    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY, slack: int = SLACK) -> DataFrame:
    """Place every piece: adds ``sequence_id`` and ``offset`` (from 0, without gaps within a sequence).

    ``pieces`` has the columns of ``token_pieces``, with lengths from 1 to ``capacity``.
    Rounds end when one task has packed all that is left, or when a round saves so
    little that what is left cannot be packed better.  Each round is written to the
    checkpoint folder, so a lost executor costs at most one round.  The tokens stay out of
    the rounds: they are written there once and joined to their places at the end.
    """
    spark, folder = pieces.sparkSession, f"{shared_folder(pieces.sparkSession)}/pieces-{uuid.uuid4().hex}"
    numbered = pieces.select(*_NAMES, F.monotonically_increasing_id().alias("number"))
    numbered.write.parquet(folder)
    pieces = spark.read.schema(numbered.schema).parquet(folder)
    member = F.struct("number", "length")
    whole = pieces.where(F.col("length") == capacity).select(F.col("length").cast("int").alias("size"), F.array(member).alias("members"))
    items = pieces.where(F.col("length") < capacity).select(F.col("length").cast("int").alias("size"), F.array(member).alias("members"))
    done, left, parts = [whole], None, items.rdd.getNumPartitions()
    while True:
        bins = kept(items.mapInArrow(_pack_partition(capacity), _BIN))
        count, before = bins.where(F.col("size") < capacity - slack).count(), left
        left = count
        if parts == 1 or (before is not None and parts <= -(-before // TASK_ITEMS) and left > 0.99 * before):
            done.append(bins)
            break
        done.append(bins.where(F.col("size") >= capacity - slack))
        parts = max(1, -(-parts // FAN_IN), -(-left // TASK_ITEMS))
        items = bins.where(F.col("size") < capacity - slack).repartition(parts)
    packed = done[0]
    for more in done[1:]:
        packed = packed.unionByName(more)
    placed = packed.select(F.monotonically_increasing_id().alias("sequence_id"), F.col("members"))
    before = F.aggregate(
        F.col("members"),
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("offsets")),
        lambda acc, m: F.struct((acc["at"] + m["length"]).alias("at"), F.concat(acc["offsets"], F.array(acc["at"])).alias("offsets")),
        lambda acc: acc["offsets"],
    )
    rows = placed.select("sequence_id", F.inline(F.arrays_zip(F.col("members").alias("m"), before.alias("offset"))))
    places = rows.select(F.col("m.number").alias("number"), "sequence_id", "offset")
    return pieces.join(places, "number").select(*_NAMES, "sequence_id", "offset")


def pack_texts(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Token pieces of all texts, with their ids, and the place of each in as few training sequences as possible."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack(token_pieces(docs, ranks_file))


def packed_documents(spark: SparkSession, path: str, ranks_file: str | None = None) -> DataFrame:
    """Place of every piece of every document, with a checksum of its token ids (as 32-bit little-endian numbers)."""

    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            ids, ends = batch.column(at).flatten().to_numpy().astype("<u4"), np.cumsum([0, *batch.column("length").to_pylist()])
            sums = pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends, ends[1:])], pa.int64())
            yield batch.set_column(at, "ids_crc32", sums)

    packed = pack_texts(read(spark, path, "documents"), ranks_file)
    return packed.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
