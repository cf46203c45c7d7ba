"""Benchmark text in training documents, found with an FM-index for each shard of the corpus.

A shard is a batch of documents.  Its words that occur in the benchmark are
indexed: their suffixes are sorted, and the words in front of the sorted
suffixes go into a wavelet tree.  A phrase is then searched backwards, from its
last word to its first, by ranks in that tree, at a cost that doesn't depend on
the shard's length.  Sampled suffix positions tell where its occurrences stand,
and overlapping ones are merged into spans to remove.

The benchmark reaches the tasks in blocks of bounded size, so it may grow too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.encoding import gather
from salesmart.llm.words import ALPHANUMERIC, slices, word_hashes

WINDOW_WORDS = 10
# Characters of benchmark text that one pass over the corpus looks for.
BLOCK_CHARACTERS = 4 << 20
# Every so many positions of a shard are stored.
SAMPLE_STEP = 8

FOUND_SCHEMA = "doc_id long, n_words long, spans array<struct<start: int, end: int>>, item_ids array<string>"
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])


class Phrases:
    """Distinct windows of benchmark items, as codes of the benchmark's own words."""

    def __init__(self, texts: pa.Array, window: int):
        hashes, bounds = word_hashes(texts, ALPHANUMERIC, lower=True)
        self.alphabet, codes = np.unique(hashes, return_inverse=True)
        sizes = np.diff(bounds)
        # An item of fewer words than a window is one window; without words it has none.
        counts = np.where(sizes >= window, sizes - window + 1, np.minimum(sizes, 1))
        items = np.repeat(np.arange(len(sizes)), counts)
        starts = np.arange(len(items)) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[items]
        lengths = np.minimum(sizes, window)[items]
        # Codes start at 1.  Windows are aligned at their last word, with 0 in front of short ones.
        places = np.arange(window) - window + lengths[:, None]
        words = np.where(places >= 0, codes[np.minimum(starts[:, None] + np.maximum(places, 0), len(codes) - 1)] + 1, 0) \
            if len(items) else np.zeros((0, window), np.int64)
        self.words, same = np.unique(words, axis=0, return_inverse=True)
        self.lengths = (self.words > 0).sum(axis=1)
        order = np.argsort(same, kind="stable")
        self.items = items[order]
        self.item_bounds = np.searchsorted(same[order], np.arange(len(self.words) + 1))

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The code of each word, 0 for words that no item has."""
        if not len(self.alphabet):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.alphabet, hashes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == hashes, at + 1, 0)


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of the suffixes that start there, by prefix doubling."""
    rank, size = text.astype(np.int64), 1
    while True:
        behind = np.zeros(len(rank), np.int64)
        behind[:-size] = rank[size:] + 1
        key = rank << 32 | behind
        order = np.argsort(key)
        key = key[order]
        new = np.cumsum(np.append(False, key[1:] != key[:-1]))
        if new[-1] == len(text) - 1:
            return order
        rank = np.empty_like(new)
        rank[order] = new
        size *= 2


class FmIndex:
    """Counts and locates phrases in a text of codes; code 0 separates and is part of no phrase."""

    def __init__(self, text: np.ndarray, largest: int):
        separators = text == 0
        # Every separator sorts as a symbol of its own, so equal passages are told apart right behind them.
        symbols = np.where(separators, np.cumsum(separators) - 1, text + separators.sum())
        suffixes = sort_suffixes(symbols)
        before = text[suffixes - 1]
        self.firsts = np.searchsorted(text[suffixes], np.arange(largest + 2))
        sampled = (suffixes % SAMPLE_STEP == 0) | (before == 0)
        self.sampled = np.concatenate([[0], np.cumsum(sampled, dtype=np.int32)])
        self.positions = suffixes[sampled].astype(np.int32)
        # The wavelet tree, one level for each bit of a code: ones before each place, and the number of zeros.
        self.levels = []
        nodes = before
        for shift in reversed(range(int(largest).bit_length())):
            ones = (nodes >> shift & 1).astype(bool)
            self.levels.append((shift, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), len(ones) - int(ones.sum())))
            nodes = np.concatenate([nodes[~ones], nodes[ones]])
        self.leaves = self._descend(np.arange(largest + 1), np.zeros(largest + 1, np.int64))

    def _descend(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Follow each code from its place at the root to its leaf."""
        for shift, ones, zeros in self.levels:
            before = ones[places]
            places = np.where(codes >> shift & 1, zeros + before, places - before)
        return places

    def step(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The first suffix that starts with the code and goes on no lower than the suffix at the place."""
        return self.firsts[codes] + self._descend(codes, places) - self.leaves[codes]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``phrases`` that occur, with the first and last of their suffixes (the last excluded)."""
        found = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.sampled) - 1)
        for column in reversed(range(phrases.shape[1])):
            codes = phrases[found, column]
            going = codes > 0
            low[going], high[going] = (self.step(codes[going], edge[going]) for edge in (low, high))
            occurs = low < high
            found, low, high = found[occurs], low[occurs], high[occurs]
        return found, low, high

    def _before(self, places: np.ndarray) -> np.ndarray:
        """The code in front of the suffix at each place, read from the tree."""
        codes = np.zeros(len(places), np.int64)
        for shift, ones, zeros in self.levels:
            one = ones[places + 1] > ones[places]
            codes |= one.astype(np.int64) << shift
            places = np.where(one, zeros + ones[places], places - ones[places])
        return codes

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back until a position is stored."""
        positions, open_, steps = np.zeros(len(places), np.int64), np.arange(len(places)), 0
        while len(open_):
            known = self.sampled[places + 1] > self.sampled[places]
            positions[open_[known]] = self.positions[self.sampled[places[known]]] + steps
            open_, places = open_[~known], places[~known]
            places = self.step(self._before(places), places)
            steps += 1
        return positions


def find_phrases(phrases: Phrases, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a phrase in a shard: its first word's index and the phrase.

    ``hashes`` holds the words of all documents in a row, ``bounds`` where each document starts.
    """
    codes = phrases.codes(hashes)
    # A document's end separates like a foreign word; of adjacent separators one is enough.
    text, at = np.insert(codes, bounds[1:], 0), np.insert(np.arange(len(codes)), bounds[1:], -1)
    useful = np.append(text[1:] > 0, True) | (text > 0)
    text, at = text[useful], at[useful]
    if not text.any() or not len(phrases.words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    index = FmIndex(text, len(phrases.alphabet))
    found, low, high = index.search(phrases.words)
    which = np.repeat(np.arange(len(found)), high - low)
    places = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[which]
    return at[index.locate(places)], found[which]


def _covered(n_words: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def _search_block(items: pa.Table, window: int, last_block: bool):
    """Add the spans and items of one benchmark block to each document's; further blocks need the text again."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(items["text"].combine_chunks(), window)
        item_ids = np.array(items["item_id"].to_pylist(), object)
        for batch in slices(batches):
            hashes, bounds = word_hashes(batch.column("text"), ALPHANUMERIC, lower=True)
            starts, found = find_phrases(phrases, hashes, bounds)
            earlier = batch.column("spans")
            rows = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(earlier.offsets)))
            known = [np.asarray(earlier.flatten().field(k)) + bounds[rows] for k in range(2)]
            hit = _covered(len(hashes), np.concatenate([starts, known[0]]),
                           np.concatenate([starts + phrases.lengths[found], known[1]]))
            # A document's first word opens a span of its own.
            first, last = hit.copy(), hit.copy()
            inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(hit))]
            same_text = np.ones(max(len(hit) - 1, 0), bool)
            same_text[inner - 1] = False
            first[1:] &= ~(hit[:-1] & same_text)
            last[:-1] &= ~(hit[1:] & same_text)
            first, last = np.flatnonzero(first), np.flatnonzero(last)
            offsets = np.searchsorted(first, bounds)
            text_start = np.repeat(bounds[:-1], np.diff(offsets))
            owners, owner_bounds = gather(phrases.items, phrases.item_bounds, found)
            text_of = np.searchsorted(bounds, np.repeat(starts, np.diff(owner_bounds)), "right") - 1
            named = [set(ids) for ids in batch.column("item_ids").to_pylist()]
            for row, item in np.unique(np.stack([text_of, owners]), axis=1).T:
                if item_ids[item] is not None:
                    named[row].add(item_ids[item])
            spans = pa.StructArray.from_arrays(
                [pa.array(first - text_start, pa.int32()), pa.array(last + 1 - text_start, pa.int32())], fields=list(SPAN))
            found = pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": np.diff(bounds),
                "spans": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                "item_ids": pa.array(map(sorted, named), pa.list_(pa.string()))})
            yield found if last_block else found.append_column("text", batch.column("text"))

    return search


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where each document repeats ``window`` consecutive words of a benchmark item.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  An item of fewer words than a window has to occur as a
    whole; one without words is never found.

    Takes ``doc_id, text`` and the benchmark's ``item_id, text``; further
    columns are ignored.  Returns one row per input row, without a shuffle:
    ``doc_id, n_words``, the ``spans`` of words to remove (from 0, end
    excluded, ascending and apart) and the sorted
    ``item_ids`` found.  A null text has no words.  Items that share an id
    count as one; an item without an id gives spans, but isn't listed.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(F.length("text") > 0)
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // BLOCK_CHARACTERS)
    found = docs.select(
        F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"), F.array().cast("array<string>").alias("item_ids"))
    for block in range(blocks):
        own, last = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), block == blocks - 1
        found = found.mapInArrow(_search_block(own.toArrow(), window, last), FOUND_SCHEMA + ("" if last else ", text string"))
    return found
