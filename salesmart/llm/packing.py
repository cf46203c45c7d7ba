"""Best-fit-decreasing packing of tokenised documents into fixed-size training sequences.

Packing depends on lengths alone, and there are only as many lengths as
tokens in a sequence.  So the corpus is reduced to a count per length, the
packing is planned on those counts, and every piece looks its place up.  The
plan is exactly best-fit decreasing over all pieces of the corpus, yet its
size depends on the sequence length, not on the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.encoding import word_encoder
from salesmart.llm.storage import settle
from salesmart.llm.words import slices

SEQUENCE_TOKENS = 4096
PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids binary, "
                "task int, place_in_task long")


class OpenSpaces:
    """A segment tree over remaining capacities: which sizes of free space have open sequences."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.leaves)

    def mark(self, space: int, is_open: bool) -> None:
        node = space + self.leaves
        self.tree[node] = is_open
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open space that holds ``length`` tokens."""
        node = length + self.leaves
        if self.tree[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.tree[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.tree[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length by best-fit decreasing.

    Sequences with equal free space are handled as ranges of sequence numbers,
    and equal pieces as ranges of ranks.  Each row of the result is a run:
    (length, first rank, first sequence, pieces for each sequence, first
    offset), sorted by length and rank.
    """
    spaces, ranges = OpenSpaces(capacity), defaultdict(list)
    plan, sequences = [], 0

    def leave(space: int, first: int, count: int) -> None:
        if count and space:
            ranges[space].append((first, count))
            spaces.mark(space, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            space = spaces.tightest(length)
            each = (space or capacity) // length
            if space is None:
                space, first, count = capacity, sequences, -(-left // each)
                sequences += count
            else:
                first, count = ranges[space].pop()
                if not ranges[space]:
                    spaces.mark(space, False)
            full = min(count, left // each)
            if full:
                plan.append((length, rank, first, each, capacity - space))
                leave(space - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < count and left:
                plan.append((length, rank, first + full, left, capacity - space))
                leave(space - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(space, first + full, count - full)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def encode_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1,
                  capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every document with ``end_id`` behind them, cut only where longer than ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit ids.  ``place_in_task`` counts
    equal lengths within a task, so that ranks need no shuffle later.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(tokenizer), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in slices(batches, limit=16 << 20):
            ids, bounds = encoder.encode(batch.column("text"), end_id)
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[owner] - start, capacity)
            places = []
            for n in length.tolist():
                places.append(seen[n])
                seen[n] += 1
            ends = np.concatenate([[0], np.cumsum(length)]) * 4
            blob = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(length),
                [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(owner)),
                "piece": piece.astype(np.int32), "start": start, "length": length,
                "ids": blob.cast(pa.binary()),
                "task": np.full(len(length), task, np.int32),
                "place_in_task": np.array(places, np.int64)})

    return docs.select("doc_id", "text").mapInArrow(encode, PIECE_SCHEMA)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces, whatever other columns they have.

    Leave ``ids`` out of ``pieces`` where only the places are wanted; the
    pieces are shuffled once, to learn their rank among equal lengths.
    """
    # At most one row for each length and task.
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    totals = by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()
    plan = plan_packing({r.length: r.pieces for r in totals}, capacity)
    before = by_task.selectExpr(
        "length", "task", "sum(pieces) OVER (PARTITION BY length ORDER BY task) - pieces AS before")
    kept = [c for c in pieces.columns if c not in ("task", "place_in_task")]
    ranked = pieces.join(before, ["length", "task"]).select(
        *kept, (F.col("before") + F.col("place_in_task")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)) for c in ("length", "rank"))
            _, first_rank, sequence, each, offset = plan[
                np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            yield pa.record_batch({c: batch.column(c) for c in kept} | {
                "sequence_id": sequence + (rank - first_rank) // each,
                "offset": offset + (rank - first_rank) % each * length})

    schema = pieces.select(*kept).schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text``; further columns are ignored.  Returns one
    row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.
    A null or empty text is one piece that holds the end token alone; equal
    documents and repeated rows are packed separately; an empty table gives no
    rows.  Pieces of one sequence fill it from offset 0 without gaps.
    """
    return place_pieces(settle(encode_pieces(docs, tokenizer, end_id, capacity), "packing"), capacity)


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, n_tokens, ids`` with pieces in offset order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")).select(
        "sequence_id", "n_tokens",
        F.aggregate("parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p.ids)).alias("ids"))
