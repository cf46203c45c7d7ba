"""Exact duplicates by sorting content: equal texts become neighbours and are compared in full.

Each task numbers the runs of equal neighbours in its part of the sorted rows.
A group of copies lies in one run, or, if it is large, in the last run of one
part, whole parts, and the first run of another.  Parts therefore also report
the content at their edges, and runs with equal edges are joined.  No task ever
handles more of a group than its own part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import settle
from salesmart.llm.words import slices

WHITE_SPACE = " \t\n\x0b\f\r"
# Splitters are sampled to Spark's driver, so they hold a bounded head of the text and a hash of the rest.
SPLITTER_CHARS = 32
# Documents have no ``edge``; a row with one says that other parts may continue that run.
RUN_SCHEMA = "run long, doc_id long, n_chars long, text_sha256 string, edge binary"
# Runs are numbered from their part's number, moved left by this many bits.
RUN_BITS = 40


def _edges(runs: dict[int, pa.Buffer]) -> pa.RecordBatch:
    empty = pa.nulls(len(runs), pa.int64())
    return pa.record_batch({
        "run": pa.array(runs, pa.int64()), "doc_id": empty, "n_chars": empty,
        "text_sha256": pa.nulls(len(runs), pa.string()),
        "edge": pa.array([content.to_pybytes() for content in runs.values()], pa.binary())})


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours, take one digest for each, and report the runs at both edges.

    Parts are cut by ``head`` and ``rest``, so all runs under a part's first or last such key are at its edge.
    """
    run = TaskContext.get().partitionId() << RUN_BITS
    key, last, digest = None, None, ""
    under_key: dict[int, pa.Buffer] = {}
    in_first_key = True
    for batch in slices(batches, "content"):
        content = batch.column("content")
        starts = [True, *pc.not_equal(content[1:], content[:-1]).to_pylist()]
        runs, digests = [], []
        for i, new in enumerate(starts):
            text = content[i].as_buffer() if new else last
            if new and (last is None or not text.equals(last)):
                run, last, digest = run + 1, text, hashlib.sha256(text).hexdigest()
                new_key = batch.column("head")[i].as_py(), batch.column("rest")[i].as_py()
                if key not in (None, new_key):
                    if in_first_key:
                        yield _edges(under_key)
                    in_first_key, under_key = False, {}
                key, under_key[run] = new_key, text
            runs.append(run)
            digests.append(digest)
        # Copies, so that the batch can be freed.
        under_key = {number: pa.py_buffer(text.to_pybytes()) for number, text in under_key.items()}
        last = under_key[run]
        yield pa.record_batch({"run": pa.array(runs, pa.int64()), "doc_id": batch.column("doc_id"),
                               "n_chars": batch.column("n_chars"), "text_sha256": pa.array(digests, pa.string()),
                               "edge": pa.nulls(len(runs), pa.binary())})
    if under_key:
        yield _edges(under_key)


def content_runs(docs: DataFrame) -> DataFrame:
    """Every row with its run of equal neighbours, from one range-partitioned external sort.

    The last sort key lets a large group of copies spread over several parts.
    """
    text = F.coalesce("text", F.lit(""))
    content = F.translate(text, WHITE_SPACE, "")
    keyed = docs.select(F.col("doc_id").cast("long"), F.length(text).cast("long").alias("n_chars"),
                        content.alias("content")).select(
        "*", F.substring("content", 1, SPLITTER_CHARS).alias("head"), F.xxhash64("content").alias("rest"))
    order = ["head", "rest", "doc_id"]
    spread = keyed.repartitionByRange(*order).sortWithinPartitions("head", "rest", "content")
    return spread.mapInArrow(_mark_runs, RUN_SCHEMA)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows whose texts are equal without white space, and choose the row that stays.

    Takes ``doc_id`` and ``text``; further columns are ignored.  Returns one
    row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.  Of
    each group the longest original text stays, then the smallest ``doc_id``.
    Null and white-space-only texts are equal to the empty text.  Rows that
    repeat the staying row's id are all marked kept.
    """
    sorted_rows = settle(content_runs(docs), "content-sort")
    rows, edges = sorted_rows.where("edge IS NULL"), sorted_rows.where("edge IS NOT NULL").select("run", "edge")
    runs = rows.groupBy("run").agg(F.min(F.struct(-F.col("n_chars"), "doc_id")).alias("best"), F.count("*").alias("size"))
    # A group has at most a few runs in each part, so lists of them stay short.
    joined = edges.distinct().join(runs, "run").groupBy("edge").agg(
        F.min("best").alias("group_best"), F.sum("size").alias("group_size"), F.collect_list("run").alias("runs")) \
        .select(F.explode("runs").alias("run"), "group_best", "group_size")
    groups = runs.join(joined, "run", "left").select(
        "run", F.coalesce("group_best", "best").getField("doc_id").alias("keep_id"),
        F.coalesce("group_size", "size").alias("group_size"))
    return rows.join(groups, "run").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
