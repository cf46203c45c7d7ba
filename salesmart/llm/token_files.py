"""Token-id files: one concatenated id array per segment, with Elias-Fano document boundaries.

A corpus is a Parquet folder of segments in ascending document order.  Each
segment is a self-contained binary: a header, the document ids, the document
boundaries, then all token ids as little-endian unsigned 32-bit integers.
Spark's own writer stores the segments, so the files reach whatever store the
cluster uses, and a task that is lost leaves no partial file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm import elias_fano
from salesmart.llm.encoding import word_encoder
from salesmart.llm.words import slices

MAGIC = b"IDS1"
# Magic, documents without an id (they come first), smallest id.
HEADER = "<4sQq"
# Text in a segment.  Encoding it takes many times its size in memory.
SEGMENT_BYTES = 2 << 20
SEGMENT_SCHEMA = "part int, segment int, n_tokens long, content binary"
DOCUMENT_SCHEMA = "doc_id long, part int, segment int, start_in_segment long, n_tokens long, ids binary"


def pack_segment(doc_ids: pa.Array, bounds: np.ndarray, ids: np.ndarray) -> bytes:
    """The binary form of one segment; ``doc_ids`` ascend with nulls first."""
    known = np.asarray(doc_ids.drop_null()).astype(np.int64)
    first = int(known[0]) if len(known) else 0
    return (struct.pack(HEADER, MAGIC, doc_ids.null_count, first) + elias_fano.encode(known - first)
            + elias_fano.encode(bounds) + ids.astype("<u4").tobytes())


def read_segment(content: bytes, documents: int = 1024) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Some documents of a segment at a time: their ids, boundaries (one more than documents) and token ids."""
    magic, nulls, first = struct.unpack_from(HEADER, content)
    if magic != MAGIC:
        raise ValueError("not a token-id segment")
    known = elias_fano.EliasFano(content, struct.calcsize(HEADER))
    bounds = elias_fano.EliasFano(content, known.end)
    ids = np.frombuffer(content, "<u4", offset=bounds.end)
    for start in range(0, bounds.count - 1, documents):
        stop = min(start + documents, bounds.count - 1)
        missing = min(max(nulls - start, 0), stop - start)
        doc_ids = known.select(max(start - nulls, 0), max(stop - nulls, 0)) + first
        cuts = bounds.select(start, stop + 1)
        yield pa.concat_arrays([pa.nulls(missing, pa.int64()), pa.array(doc_ids)]), cuts, ids[cuts[0]:cuts[-1]]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode ``doc_id, text`` and write the ids in ascending ``doc_id`` order to a new folder.

    Each document is followed by ``end_id``; a null or empty text holds that
    id alone.  Repeated ids are kept as separate documents, null ids come
    first, further columns are ignored, and an empty table gives a readable
    folder without segments.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        for segment, batch in enumerate(slices(batches, limit=SEGMENT_BYTES)):
            ids, bounds = encoder.encode(batch.column("text"), end_id)
            yield pa.record_batch({
                "part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()),
                "n_tokens": [len(ids)],
                "content": [pack_segment(batch.column("doc_id"), bounds, ids)]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a folder, with its token ids and its place in its segment."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, segment, content in zip(*(batch.column(c) for c in ("part", "segment", "content"))):
                for doc_ids, bounds, ids in read_segment(content.as_py()):
                    blob = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(doc_ids), [None, pa.py_buffer((bounds - bounds[0]) * 4), pa.py_buffer(ids)])
                    yield pa.record_batch({
                        "doc_id": doc_ids,
                        "part": pa.repeat(part, len(doc_ids)), "segment": pa.repeat(segment, len(doc_ids)),
                        "start_in_segment": bounds[:-1], "n_tokens": np.diff(bounds),
                        "ids": blob.cast(pa.binary())})

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    return segments.select("part", "segment", "content").mapInArrow(decode, DOCUMENT_SCHEMA)


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """Tokens before each segment in the whole corpus: ``part, segment, segment_start``."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path).select("part", "segment", "n_tokens")
    in_part = Window.partitionBy("part").orderBy("segment")
    # One row for each writing task is small enough to add up in one place.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens")).select(
        "part", (F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")).alias("before"))
    return segments.join(parts, "part").select(
        "part", "segment",
        (F.col("before") + F.sum("n_tokens").over(in_part) - F.col("n_tokens")).alias("segment_start"))
