"""Words of a whole Arrow batch of texts as 64-bit hashes, without a Python loop per text.

A word is a run of "word bytes" in the UTF-8 text.  Both word rules used here
split at ASCII characters only, so working on bytes gives the same words as
working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


def _members(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


# Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~_members((0x20, 0x20), (0x09, 0x0D))
# ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = _members((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Words(NamedTuple):
    """Word hashes of consecutive texts; text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each; a longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        cuts = np.flatnonzero(np.diff(block)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xD6E8FEB86659FD93)
               + np.uint64(0x2545F4914F6CDD1D))


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Hash every word of every text; a null text has no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = word_bytes[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    text_starts = bounds[:-1][bounds[:-1] < len(raw)]
    first[text_starts] = inside[text_starts]
    starts = np.flatnonzero(first)
    offsets = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), offsets)
    at = np.flatnonzero(inside)
    heads = np.flatnonzero(first[at])
    lengths = np.diff(np.append(heads, len(at)))
    place = np.arange(len(at)) - np.repeat(heads, lengths)
    # One fixed random factor per place in the word makes the sum depend on order.
    factors = mix(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64)
                  * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    letters = (LOWER[raw[at]] if lower else raw[at]).astype(np.uint64) + np.uint64(1)
    sums = np.add.reduceat(factors[place] * letters, heads)
    return Words(mix(sums + lengths.astype(np.uint64)), offsets)


def hash_word(word: str) -> int:
    """The hash that ``word_hashes`` gives to one word."""
    return int(word_hashes(pa.array([word])).hashes[0])
