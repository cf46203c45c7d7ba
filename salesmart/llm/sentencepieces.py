"""SentencePiece encoding and decoding of many texts at once through a suffix array.

The new words of a batch are laid end to end and indexed.  A binary
search per vocabulary piece gives all places where it occurs.  These edges
from start to end of a piece, sorted by position, are then relaxed: in each
round every word takes the best-scored edge that joins two of its symbols,
until none is left.  That is the order of merges that defines the encoding.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesmart.llm.encoding import gather
from salesmart.llm.words import slices

PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Pieces never reach from a letter into the space behind it, so these parts are encoded one by one.
PART = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
END = 0x110000
# One merge a round is too slow for parts beyond this; they are merged one at a time with a heap.
LONG_PART = 64
DECODED_ROWS = 500
# Beyond this the encoder starts to collect words anew.
REMEMBERED_PARTS = 1 << 19


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of (at least) the ``depth`` symbols that start there, by prefix doubling."""
    present = np.zeros(text.max(initial=0) + 1, bool)
    present[text] = True
    # Symbols are numbered from 1, so that 0 stands behind the end.
    key, size = np.cumsum(present)[text], 1
    bits = int(key.max(initial=1)).bit_length()
    behind = lambda ranks: np.append(ranks[size:], np.zeros(min(size, len(ranks)), np.int64))
    # As many symbols as fit into one number need no sorting.
    while size < depth and 2 * size * bits < 63:
        key, size = key << size * bits | behind(key), 2 * size
    while size < depth:
        order = np.argsort(key)
        ordered, rank = key[order], np.empty_like(key)
        rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
        key, size = rank * (len(text) + 1) + behind(rank), 2 * size
    return np.argsort(key)


class PieceDecoder:
    """The bytes of every piece of a model with byte fallback."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        pieces = [b"" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
                  else bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
                  else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(model.get_piece_size())]
        self.pool = np.frombuffer(b"".join(pieces), np.uint8)
        self.bounds = np.cumsum([0, *map(len, pieces)])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of consecutive runs of ids, without the space that encoding puts in front."""
        data, ends = gather(self.pool, self.bounds, ids)
        data, ends = data.tobytes(), ends[bounds].tolist()
        return [data[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(ends, ends[1:])]


class PieceEncoder:
    """Encoder for a BPE model with byte fallback and unchanged white space; it remembers words it has met."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self._forget()
        size = model.get_piece_size()
        byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        normal = [i for i in range(size)
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.byte_ids = byte_ids
        self.ids = {model.id_to_piece(i): i for i in normal}
        order = sorted((i for i in normal if len(model.id_to_piece(i)) > 1), key=lambda i: -model.get_score(i))
        self.merged_ids = np.array(order)
        self.rank = {model.id_to_piece(i): r for r, i in enumerate(order)}
        self.sizes = np.array([len(model.id_to_piece(i)) for i in order])
        self.pieces = np.full((len(order), self.sizes.max()), -1, np.int64)
        for row, i in zip(self.pieces, order):
            row[:len(model.id_to_piece(i))] = code_points(model.id_to_piece(i))

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.part_ids, self.part_bounds = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _bound(self, text: np.ndarray, order: np.ndarray, behind: bool) -> np.ndarray:
        """Per piece: the first suffix not before it, or the first one ``behind`` all that start with it."""
        low, high = np.zeros(len(self.sizes), np.int64), np.full(len(self.sizes), len(order))
        places = np.arange(self.pieces.shape[1])
        for _ in range(len(order).bit_length()):
            middle = (low + high) // 2
            suffix = text[order[np.minimum(middle, len(order) - 1)][:, None] + places]
            differs = (suffix != self.pieces) & (self.pieces >= 0)
            at = differs.argmax(axis=1)
            rows = np.arange(len(at))
            before = np.where(differs[rows, at], suffix[rows, at] < self.pieces[rows, at], behind)
            before &= low < high
            low, high = np.where(before, middle + 1, low), np.where(before, high, middle)
        return low

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and merge rank of every occurrence of every piece, sorted by position."""
        depth = self.pieces.shape[1]
        order = suffix_array(text, depth)
        padded = np.append(text, np.full(depth, END))
        first, last = (self._bound(padded, order, behind) for behind in (False, True))
        start = order[np.repeat(first, last - first) + _counting(last - first)]
        rank = np.repeat(np.arange(len(first)), last - first)
        by_position = np.argsort(start, kind="stable")
        return start[by_position], rank[by_position]

    def _merge(self, text: np.ndarray, part_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol starts after all merges, and the piece that starts at each merged one (else -1)."""
        start, rank = self._edges(text)
        end = start + self.sizes[rank]
        edge_of = part_of[start]
        border, piece = np.ones(len(text) + 1, bool), np.full(len(text), -1)
        while len(start):
            borders = np.flatnonzero(border)
            index = np.cumsum(border) - 1
            joins_two = index[end] - index[start] == 2
            if not joins_two.any():
                break
            at = np.flatnonzero(joins_two)
            heads = np.flatnonzero(np.append(True, np.diff(edge_of[at]) != 0))
            best = np.minimum.reduceat(rank[at] << 32 | start[at], heads)
            chosen, merged = best & 0xFFFFFFFF, best >> 32
            border[borders[index[chosen] + 1]] = False
            piece[chosen] = merged
            alive = border[start] & border[end] & ((rank != piece[start]) | (index[end] - index[start] > 2))
            start, rank, end, edge_of = start[alive], rank[alive], end[alive], edge_of[alive]
        return np.flatnonzero(border[:-1]), piece

    def _merge_long(self, part: str) -> list[str]:
        """The same merges for one long part, best first from a heap."""
        symbols, after = list(part), list(range(1, len(part) + 1))
        before = list(range(-1, len(part) - 1))
        queue: list[tuple[int, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(symbols):
                joined = symbols[left] + symbols[after[left]]
                if joined in self.rank:
                    heapq.heappush(queue, (self.rank[joined], left, joined))

        for i in range(len(symbols)):
            offer(i)
        while queue:
            _, left, joined = heapq.heappop(queue)
            right = after[left]
            if not symbols[left] or right >= len(symbols) or symbols[left] + symbols[right] != joined:
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [s for s in symbols if s]

    def _symbol_ids(self, symbol: str) -> list[int]:
        known = self.ids.get(symbol)
        return [self.byte_ids[b] for b in symbol.encode()] if known is None else [known]

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct parts in a row, and where each part starts in them."""
        short = [p if len(p) <= LONG_PART else "" for p in parts]
        sizes = np.fromiter(map(len, short), np.int64, len(short)) + 1
        part_of = np.repeat(np.arange(len(short)), sizes)
        ends = np.cumsum(sizes) - 1
        text = np.full(len(part_of), END)
        text[np.delete(np.arange(len(text)), ends)] = code_points("".join(short))
        starts, piece = self._merge(text, part_of)
        starts = starts[text[starts] != END]
        # A symbol is a merged piece, or one character with one id or one for each of its bytes.
        single, which = np.unique(text[starts], return_inverse=True)
        known = [self._symbol_ids(chr(c)) for c in single]
        pool = np.concatenate([self.merged_ids, *known]).astype(np.int64)
        bounds = np.concatenate([np.arange(len(self.merged_ids)),
                                 len(self.merged_ids) + np.cumsum([0, *map(len, known)])]).astype(np.int64)
        symbol = np.where(piece[starts] >= 0, piece[starts], len(self.merged_ids) + which)
        ids, symbol_bounds = gather(pool, bounds, symbol)
        part_bounds = symbol_bounds[np.searchsorted(part_of[starts], np.arange(len(parts) + 1))]
        long_parts = [i for i, p in enumerate(parts) if len(p) > LONG_PART]
        if long_parts:
            runs = np.split(ids, part_bounds[1:-1])
            for i in long_parts:
                runs[i] = np.array([x for s in self._merge_long(parts[i]) for x in self._symbol_ids(s)])
            ids = np.concatenate(runs)
            part_bounds = np.concatenate([[0], np.cumsum([len(r) for r in runs])])
        return ids, part_bounds

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts in them (one offset more than texts)."""
        if len(self.codes) > REMEMBERED_PARTS:
            self._forget()
        codes, known = self.codes, len(self.codes)
        which, counts = [], [0]
        for text in texts:
            if text:
                which += [codes.setdefault(p, len(codes)) for p in PART.findall(SPACE + text.replace(" ", SPACE))]
            counts.append(len(which))
        if len(codes) > known:
            ids, bounds = self._encode_parts(list(islice(codes, known, None)))
            self.part_bounds = np.concatenate([self.part_bounds, bounds[1:] + len(self.part_ids)])
            self.part_ids = np.concatenate([self.part_ids, ids])
        ids, bounds = gather(self.part_ids, self.part_bounds, np.array(which, np.int64))
        return ids, bounds[counts]


def _counting(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, … for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids`` for every row; a null or empty text has no ids.

    Takes ``doc_id`` and ``text``; further columns are ignored, and rows are
    encoded in place without a shuffle.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in slices(batches, limit=8 << 20):
            ids, bounds = encoder.encode(batch.column("text").to_pylist())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, text`` for rows with ``doc_id`` and ``ids``; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(model)
        for whole in batches:
            for start in range(0, whole.num_rows, DECODED_ROWS):
                batch = whole.slice(start, DECODED_ROWS)
                ids = batch.column("ids")
                sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
                texts = decoder.decode(ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": ids,
                                       "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
