"""Which tokens of a byte-level BPE and of a SentencePiece model end together, and how often.

Both tokenizers encode every text.  Two tokens are linked where they end at
the same byte; these places also cut the text into groups.  How often each id
pair is linked in the whole corpus is counted out of core: the pairs of many
documents are sorted into runs, one for each radix of the pair's piece id, and
stored compressed.  A heap merges the runs' totals in piece order, which gives
every pair's count and each piece's highest.  The counts then go back over the
runs, so every document learns how common its links are.

No task holds more than one run, one radix of the counts, or the open ends of
a merge, however often a pair or a piece occurs.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salesmart.llm.encoding import gather
from salesmart.llm.storage import settle
from salesmart.llm.words import mix, slices

BYTE_TOKENIZER = "byte_bpe_50k.json"
SPACE = "▁"
# How byte-level BPE cuts a text before it merges: contractions, words, numbers, marks and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_SPACE = re.compile(r"\s{500}")
RADICES = 16
# A run is closed at this many links or documents, whichever comes first.
RUN_LINKS = 4 << 20
RUN_DOCUMENTS = 1 << 15
# Runs merged at once.
FAN_IN = 256

# Columns of the encoded table: those of documents, then those of runs; each kind of row leaves the other's null.
ENCODED = {"part": "int", "run": "int", "place": "int", "doc_id": "long", "n_a": "long", "n_b": "long",
           "n_groups": "long", "n_links": "long", "groups": "string", "groups_sha256": "string",
           "radix": "int", "documents": "int", "totals": "binary", "links": "binary"}
ARROW = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
# Layouts of packed columns: pairs with their links and documents; the documents of those pairs in turn; shares.
TOTALS = ("<u8", "<u8", "<u4")
LINKS = ("<u2", "<u4")
SHARES = ("<i8", "<i8")
SHARE_SCHEMA = "part int, run int, shares binary"
PLACE_SCHEMA = "part int, run int, place int, n_best long, count_sum long"
# A link's sort key holds the piece id, the other id and the document's place in its run, 16 bits each.
PIECE_BITS, PLACE_BITS = np.uint64(16), np.uint64(16)


def pack(types: tuple[str, ...], *columns: np.ndarray) -> bytes:
    """Equally long columns as one compressed value."""
    return zstandard.compress(b"".join(c.astype(t).tobytes() for t, c in zip(types, columns)), 1)


def unpack(types: tuple[str, ...], content: bytes) -> list[np.ndarray]:
    data, columns, at = zstandard.decompress(content), [], 0
    rows = len(data) // sum(np.dtype(t).itemsize for t in types)
    for t in types:
        columns.append(np.frombuffer(data, t, rows, at))
        at += columns[-1].nbytes
    return columns


def record(**columns) -> pa.RecordBatch:
    """Rows of the encoded table; columns not given are null."""
    rows = len(columns["part"])
    return pa.record_batch({
        name: pa.array(columns[name], ARROW[kind]) if name in columns else pa.nulls(rows, ARROW[kind])
        for name, kind in ENCODED.items()})


def byte_level_alphabet() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class _Side:
    """Ids of many texts under one tokenizer, and the bytes of its tokens."""

    def __init__(self, token_bytes: list[bytes]):
        self.bounds = np.concatenate([[0], np.cumsum([len(t) for t in token_bytes])])
        self.pool = np.frombuffer(b"".join(token_bytes), np.uint8)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts in them."""
        ids = self.ids(texts)
        starts = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int64)
        return np.concatenate([np.zeros(0, np.int64), *(np.array(i, np.int64) for i in ids)]), starts

    def spell(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The joined bytes of the tokens, and where each token starts in them."""
        data, bounds = gather(self.pool, self.bounds, ids)
        return data.tobytes(), bounds


class ByteSide(_Side):
    """A byte-level BPE whose ids follow the order of its merges; special tokens' strings are ordinary text.

    Such a vocabulary can be read as ranks, which encode several times faster
    than the ``tokenizers`` library.  That library takes texts with long runs
    of white space, which the faster one can't split.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        alphabet, tokens = byte_level_alphabet(), [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(alphabet[c] for c in token)
        super().__init__(tokens)
        self.ranked = tiktoken.Encoding("ranked", pat_str=SPLIT, special_tokens={},
                                        mergeable_ranks={t: i for i, t in enumerate(tokens)})

    def ids(self, texts: list[str]) -> list[Sequence[int]]:
        return [self.tokenizer.encode(" " + t, add_special_tokens=False).ids if LONG_SPACE.search(t)
                else self.ranked.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]


class PieceSide(_Side):
    """A SentencePiece model, which puts a space before every text itself."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        super().__init__([bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode()
                          for i, p in enumerate(pieces)])

    def ids(self, texts: list[str]) -> list[Sequence[int]]:
        return self.model.encode(texts, num_threads=1)


# The decimal digits of every id, left-aligned, with room for the mark behind them.
DIGITS = np.array([list(str(i).encode().ljust(6, b"\0")) for i in range(1 << 16)], np.uint8)
DIGIT_COUNTS = (DIGITS > 0).sum(axis=1)


def describe_groups(a: np.ndarray, a_last: np.ndarray, b: np.ndarray, b_last: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Groups as ``a1,a2|b1;a3|b2,b3;``, and where the text of each group starts.

    ``a_last`` and ``b_last`` mark the tokens that end a group.
    """
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    a_sizes, b_sizes = np.bincount(a_group), np.bincount(b_group)
    ids = np.zeros(len(a) + len(b), np.int64)
    marks = np.full(len(ids), ord(","), np.uint8)
    a_at = np.arange(len(a)) + (np.cumsum(b_sizes) - b_sizes)[a_group]
    b_at = np.arange(len(b)) + np.cumsum(a_sizes)[b_group]
    ids[a_at], ids[b_at] = a, b
    marks[a_at[a_last]], marks[b_at[b_last]] = ord("|"), ord(";")
    text, sizes = DIGITS[ids], DIGIT_COUNTS[ids]
    text[np.arange(len(ids)), sizes] = marks
    ends = np.cumsum(sizes + 1)
    return text[text > 0].tobytes(), np.concatenate([[0], ends[b_at[b_last]]])


def _heads(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def align(texts: list[str | None], byte_side: ByteSide, piece_side: PieceSide, with_groups: bool) -> tuple[
        dict[str, object], np.ndarray, np.ndarray, np.ndarray]:
    """Columns that describe each text's groups, and every link as piece id, other id and text."""
    texts = [t or "" for t in texts]
    wanted = [f" {t}".encode() if t else None for t in texts]
    sides = []
    for side in (byte_side, piece_side):
        ids, starts = side.encode(texts)
        data, bounds = side.spell(ids)
        cuts = bounds[starts].tolist()
        wanted = [w if w == data[a:b] else None for w, a, b in zip(wanted, cuts, cuts[1:])]
        sides.append((ids, np.diff(starts), np.diff(bounds)))
    spelled = np.array([w is not None for w in wanted], bool)
    tokens = []
    for ids, counts, sizes in sides:
        used = np.repeat(spelled, counts)
        tokens.append((ids[used], np.repeat(np.arange(len(texts)), counts)[used], np.cumsum(sizes[used])))
    (a, a_text, a_ends), (b, b_text, b_ends) = tokens
    common = np.zeros((2, (int(a_ends[-1]) if len(a_ends) else 0) + 1), bool)
    common[0, a_ends], common[1, b_ends] = True, True
    a_last, b_last = common[1, a_ends], common[0, b_ends]
    linked = a_text[a_last]
    n_links = np.bincount(linked, minlength=len(texts))
    groups, starts = describe_groups(a, a_last, b, b_last)
    cuts = starts[np.concatenate([[0], np.cumsum(n_links)])].tolist()
    groups = [groups[x:max(x, y - 1)] for x, y in zip(cuts, cuts[1:])]
    columns = {
        "n_a": np.bincount(a_text, minlength=len(texts)), "n_b": np.bincount(b_text, minlength=len(texts)),
        "n_groups": n_links, "n_links": n_links,
        "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in groups]}
    if with_groups:
        columns["groups"] = [g.decode() for g in groups]
    return columns, b[b_last], a[a_last], linked


def _encode(byte_path: str, piece_path: str, with_groups: bool):
    """One row for every document, and the runs of their links."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_side, piece_side = ByteSide(byte_path), PieceSide(piece_path)
        part, run, places, keys = TaskContext.get().partitionId(), 0, 0, []
        for batch in slices(batches, limit=2 << 20):
            for start in range(0, batch.num_rows, RUN_DOCUMENTS):
                docs = batch.slice(start, RUN_DOCUMENTS)
                if places + docs.num_rows > RUN_DOCUMENTS or sum(map(len, keys)) > RUN_LINKS:
                    yield from _close_run(part, run, places, keys)
                    run, places, keys = run + 1, 0, []
                columns, piece, other, text = align(docs.column("text").to_pylist(), byte_side, piece_side, with_groups)
                keys.append((piece.astype(np.uint64) << PIECE_BITS | other.astype(np.uint64)) << PLACE_BITS
                            | (text + places).astype(np.uint64))
                yield record(part=np.full(docs.num_rows, part), run=np.full(docs.num_rows, run),
                             place=np.arange(places, places + docs.num_rows), doc_id=docs.column("doc_id"), **columns)
                places += docs.num_rows
        yield from _close_run(part, run, places, keys)

    return encode


def _close_run(part: int, run: int, documents: int, keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Sort the links of a run by piece, other id and document, and store them by the piece's radix."""
    keys = np.sort(np.concatenate([np.zeros(0, np.uint64), *keys]))
    heads = _heads(keys)
    times, keys = np.diff(np.append(heads, len(keys))), keys[heads]
    pairs = keys >> PLACE_BITS
    radices = (mix(pairs >> PIECE_BITS) % np.uint64(RADICES)).astype(np.int64)
    for radix in np.unique(radices):
        own = np.flatnonzero(radices == radix)
        heads = _heads(pairs[own])
        yield record(
            part=[part], run=[run], radix=[int(radix)], documents=[documents],
            totals=[pack(TOTALS, pairs[own][heads], np.add.reduceat(times[own], heads),
                         np.diff(np.append(heads, len(own))))],
            links=[pack(LINKS, keys[own] & np.uint64((1 << 16) - 1), times[own])])


def _entries(content: bytes) -> Iterator[tuple[int, int]]:
    """A run's pairs in order with their number of links, a few at a time."""
    pairs, counts, _ = unpack(TOTALS, content)
    for start in range(0, len(pairs), 4096):
        yield from zip(pairs[start:start + 4096].tolist(), counts[start:start + 4096].tolist())


def _merge(table: pa.Table) -> pa.Table:
    """Add up the totals of several runs of one radix with a heap over their next pairs."""
    merged = [(pair, sum(map(itemgetter(1), same))) for pair, same in groupby(
        heapq.merge(*map(_entries, table["totals"].to_pylist())), itemgetter(0))]
    pairs, counts = np.array(merged, np.uint64).T
    return pa.table({"radix": table["radix"][:1], "part": table["part"][:1],
                     "totals": [pack(TOTALS, pairs, counts, np.zeros(len(pairs)))]})


def count_pairs(runs: DataFrame, parts: int) -> DataFrame:
    """``radix, totals``: how often each pair is linked in all runs, merged from ``parts`` tasks."""
    totals = runs.select("radix", "part", "totals")
    while True:
        parts = -(-parts // FAN_IN)
        totals = totals.withColumn("part", F.col("part") % parts).groupBy("radix", "part").applyInArrow(
            _merge, "radix int, part int, totals binary")
        if parts == 1:
            return totals.select("radix", F.col("totals").alias("counts"))


def _give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the links of one radix add to each document of a run."""
    for batch in batches:
        for row in batch.to_pylist():
            pairs, counts, _ = unpack(TOTALS, row["counts"])
            pieces = pairs >> PIECE_BITS
            heads = _heads(pieces)
            highest = np.repeat(np.maximum.reduceat(counts, heads), np.diff(np.append(heads, len(pieces))))
            own, _, documents = unpack(TOTALS, row["totals"])
            places, times = unpack(LINKS, row["links"])
            at = np.repeat(np.searchsorted(pairs, own), documents)
            total = times * counts[at]
            # Sums of 30 bits at a time stay exact in the floating-point numbers that bincount adds.
            low, high = (np.bincount(places, x, row["documents"]).astype(np.int64)
                         for x in (total & np.uint64((1 << 30) - 1), total >> np.uint64(30)))
            best = np.bincount(places, times * (counts == highest)[at], row["documents"])
            yield pa.record_batch({"part": pa.array([row["part"]], pa.int32()), "run": pa.array([row["run"]], pa.int32()),
                                   "shares": [pack(SHARES, best, low + (high << 30))]})


def _add_shares(table: pa.Table) -> pa.Table:
    """Sum the shares that all radices add to the documents of one run."""
    best, total = map(sum, zip(*(unpack(SHARES, s) for s in table["shares"].to_pylist())))
    same = lambda column: pa.repeat(table[column][0], len(best))
    return pa.table({"part": same("part"), "run": same("run"), "place": pa.array(np.arange(len(best)), pa.int32()),
                     "n_best": best, "count_sum": total})


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, with_groups: bool = False) -> DataFrame:
    """Link the tokens of two tokenizers in every text, and weigh the links by their corpus-wide counts.

    Takes ``doc_id`` and ``text``; further columns are ignored.  ``byte_path``
    is a byte-level BPE for the ``tokenizers`` library, applied to a space and
    the text, ``piece_path`` a SentencePiece model, which adds that space.
    Both vocabularies may hold up to 65,536 ids.

    Returns one row per input row: ``doc_id``, the tokens of both sides
    (``n_a``, ``n_b``), ``n_groups``, ``n_links``, ``n_best`` (links whose pair
    is the piece's most frequent, ties included), ``count_sum`` (the counts of
    all its links) and ``groups_sha256``; with ``with_groups`` also the
    ``groups`` themselves as ``a1,a2|b1;a3|b2,b3``.  A text that is null, empty
    or not spelled out exactly by both tokenizers has no tokens: its numbers
    are 0 and its checksum is empty.
    """
    encoded = settle(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _encode(byte_path, piece_path, with_groups),
        ", ".join(f"{name} {kind}" for name, kind in ENCODED.items())), "token-links")
    runs = encoded.where(F.col("radix").isNotNull())
    parts = (runs.agg(F.max("part")).first()[0] or 0) + 1
    # Each copy of the counts serves the runs of a few tasks, so no radix is bound to one task.
    copies = -(-parts // 16)
    counts = count_pairs(runs, parts).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    shares = runs.withColumn("copy", F.col("part") % copies).join(counts, ["radix", "copy"]).select(
        "part", "run", "documents", "totals", "links", "counts").mapInArrow(_give_back, SHARE_SCHEMA)
    places = shares.groupBy("part", "run").applyInArrow(_add_shares, PLACE_SCHEMA)
    found = encoded.where(F.col("radix").isNull()).join(places, ["part", "run", "place"], "left")
    weights = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *weights, "groups_sha256",
                        *(["groups"] if with_groups else []))
