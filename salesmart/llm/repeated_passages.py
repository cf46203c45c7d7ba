"""Removal of long passages that stand earlier in the corpus, found by recompression.

Two rounds of recompression name neighbouring symbols: a round splits the
alphabet in two halves by hash and joins each symbol of the first half with a
following one of the second.  Names are hashes of what they stand for, so
every task gives equal passages the same symbols inside without exchanging a
dictionary.  Equal neighbours fall in the same half, so each copy in a run
keeps the name of the run.

A window of words is filed under one symbol inside it, chosen by smallest
name.  Equal windows choose the same one and so meet after a single shuffle,
in which neighbouring windows travel as one row.  There the fingerprints of
the whole windows are compared in reading order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import mix, pair, slices, word_hashes

WINDOW_WORDS = 20
# A symbol of round two is known from two words before its start to one behind; its name adds six words.
MARGIN, NAME_WORDS = 2, 6
CHOICES = WINDOW_WORDS - NAME_WORDS - MARGIN + 1
FINGERPRINT_BYTES = 6
COMBINE_BYTES = 8 << 20
RUN_SCHEMA = "symbol long, doc_id long, start long, windows long, fingerprints binary"
FOUND_SCHEMA = "doc_id long, start long, windows long"
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string"


def _join_pairs(names: np.ndarray, starts: np.ndarray, opens_text: np.ndarray, bit: int):
    """One round: drop the boundary between a first-half symbol and a second-half one behind it."""
    second = (names >> np.uint64(bit) & np.uint64(1)).astype(bool)
    joined = np.zeros(len(names), bool)
    joined[1:] = ~second[:-1] & second[1:] & ~opens_text[1:]
    heads = np.flatnonzero(~joined)
    followed = np.append(joined, False)[heads + 1]
    new = names[heads]
    new[followed] = pair(new[followed], names[heads[followed] + 1])
    return new, starts[heads], opens_text[heads]


def symbol_starts(words: np.ndarray, opens_text: np.ndarray) -> np.ndarray:
    """Word positions where a symbol of the second round starts."""
    symbols = words, np.arange(len(words)), opens_text
    for bit in (17, 43):
        symbols = _join_pairs(*symbols, bit)
    return symbols[1]


def _spans(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``NAME_WORDS`` and ``WINDOW_WORDS`` words from each position on."""
    of = {1: words}
    for size in (1, 2, 4, 8):
        of[2 * size] = pair(of[size][:-size], of[size][size:])
    return (pair(of[4][:len(words) - NAME_WORDS + 1], of[2][4:]),
            pair(of[16][:len(words) - WINDOW_WORDS + 1], of[4][16:]))


def _runs(*changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of runs; a run ends where any of the boolean ``changes`` is true."""
    new = np.logical_or.reduce(changes)
    starts = np.flatnonzero(np.append(True, new))
    return starts, np.diff(np.append(starts, len(new) + 1))


def _repeats(fingerprints: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows, given in reading order, also start at an earlier place."""
    _, first, which = np.unique(fingerprints, return_index=True, return_inverse=True)
    earliest = first[which]
    return (doc != doc[earliest]) | (start != start[earliest])


def _file_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows for the shuffle, combined first: a window repeated within the slice is sent once.

    Repeats found here pass through with no fingerprints.
    """
    for batch in slices(batches, limit=COMBINE_BYTES):
        batch = batch.sort_by("doc_id")
        words, offsets = word_hashes(batch.column("text"))
        sizes = np.maximum(np.diff(offsets) - WINDOW_WORDS + 1, 0)
        if not sizes.sum():
            continue
        opens_text = np.zeros(len(words) + 1, bool)
        opens_text[offsets] = True
        names, windows = _spans(words)
        rank = np.full(len(words), ~np.uint64(0))
        starts = symbol_starts(words, opens_text[:-1])
        starts = starts[starts < len(names)]
        rank[starts] = names[starts]
        choices = np.lib.stride_tricks.sliding_window_view(rank[MARGIN:], CHOICES)
        # Windows that lie within one text, as positions in the slice.
        at = np.arange(sizes.sum()) + np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes)
        chosen = at + MARGIN + choices.argmin(axis=1)[at]
        doc = np.repeat(np.asarray(batch.column("doc_id")), sizes)
        start = at - np.repeat(offsets[:-1], sizes)
        repeated = _repeats(windows[at], doc, start)
        heads, counts = _runs(np.diff(at) != 1, np.diff(chosen) != 0, np.diff(repeated))
        sent = ~repeated
        # Finds need no partner, so they are spread by document instead of heaping up on a common symbol.
        symbol = np.where(sent[heads], names[chosen[heads]], mix(doc[heads].view(np.uint64))).view(np.int64)
        sizes_sent = np.where(sent[heads], counts * FINGERPRINT_BYTES, 0)
        data = np.ascontiguousarray(windows[at[sent]].view(np.uint8).reshape(-1, 8)[:, :FINGERPRINT_BYTES])
        ends = np.concatenate([[0], np.cumsum(sizes_sent)]).astype(np.int32)
        yield pa.record_batch({
            "symbol": symbol, "doc_id": doc[heads], "start": start[heads], "windows": counts,
            "fingerprints": pa.Array.from_buffers(pa.binary(), len(heads),
                                                  [None, pa.py_buffer(ends), pa.py_buffer(data)])})


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read rows sorted by symbol and place; return the windows that were met before."""
    open_symbol, met = None, (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for batch in batches:
        done = batch.filter(pc.equal(pc.binary_length(batch.column("fingerprints")), 0))
        if done.num_rows:
            yield done.select(["doc_id", "start", "windows"])
        batch = batch.filter(pc.greater(pc.binary_length(batch.column("fingerprints")), 0))
        if not batch.num_rows:
            continue
        symbol, doc, start, counts = (np.asarray(batch.column(c))
                                      for c in ("symbol", "doc_id", "start", "windows"))
        data = np.frombuffer(b"".join(batch.column("fingerprints").to_pylist()), np.uint8)
        wide = np.zeros((len(data) // FINGERPRINT_BYTES, 8), np.uint8)
        wide[:, :FINGERPRINT_BYTES] = data.reshape(-1, FINGERPRINT_BYTES)
        row = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + start[row]
        prints = pair(symbol.view(np.uint64)[row], wide.view(np.uint64).ravel())
        if symbol[0] != open_symbol:
            met = tuple(x[:0] for x in met)
        everything = [np.concatenate(x) for x in zip(met, (prints, doc[row], place))]
        again = _repeats(*everything)
        open_symbol = symbol[-1]
        same = np.concatenate([np.full(len(met[0]), symbol[0] == open_symbol), (symbol == open_symbol)[row]])
        keep = same & ~again
        again = again[len(met[0]):]
        met = tuple(x[keep] for x in everything)
        found = np.flatnonzero(again)
        if len(found):
            heads, sizes = _runs(np.diff(row[found]) != 0, np.diff(place[found]) != 1)
            yield pa.record_batch({"doc_id": doc[row[found[heads]]], "start": place[found[heads]],
                                   "windows": sizes})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words that found windows cover and join the rest by single spaces."""
    for batch in slices(batches):
        rows = []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
            words = (text or "").encode().split()
            n_words = len(words)
            if found:
                edge = np.zeros(n_words + 1, np.int32)
                for run in found:
                    edge[run["start"]] += 1
                    edge[run["start"] + run["windows"] + WINDOW_WORDS - 1] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            rows.append((n_words, n_words - len(words), b" ".join(words).decode()))
        n_words, n_removed, kept = zip(*rows)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                               "n_removed": pa.array(n_removed, pa.int64()), "kept_text": kept})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a 20-word window that also starts earlier in the corpus.

    Takes ``doc_id`` (not null) and ``text``; further columns are ignored.
    Earlier means a smaller ``doc_id``, or the same document nearer its start;
    windows are judged on the input.  Returns one row per input row:
    ``doc_id, n_words, n_removed, kept_text``.  A null text has no words, texts
    under 20 words stay whole, and rows that repeat a ``doc_id`` with the same
    text count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    filed = texts.mapInArrow(_file_windows, RUN_SCHEMA).repartition("symbol")
    found = filed.sortWithinPartitions("symbol", "doc_id", "start").mapInArrow(_find_repeats, FOUND_SCHEMA)
    by_doc = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("found"))
    return texts.join(by_doc, "doc_id", "left").mapInArrow(_cut, RESULT_SCHEMA)
