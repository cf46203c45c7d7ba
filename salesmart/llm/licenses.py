"""Licence notices in documents, found through a positional index of rare licence words.

Each licence text is indexed under its rarest words, by document frequency in
the corpus itself.  A file's occurrences of such words point to places where
the licence text would have to start.  Places on which several words agree
are compared with the whole text, and count only if its key phrase is there
word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import ALPHANUMERIC, hash_word, slices, word_hashes

# Phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Label, words of the notice, and the phrase in it that must match exactly.
NOTICES = [
    ("agpl", "gnu affero general public license", "affero general public"),
    ("apache", "licensed under the apache license version 2 0", "apache license version"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met", "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "cc0 1 0 universal public domain dedication", "cc0 1 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
            "gnu general public license", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
            "fee is hereby granted", "with or without fee"),
    ("lgpl", "gnu lesser general public license", "lesser general public"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", "free of charge to any person"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license",
     "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
]
INDEXED_WORDS = 3
AGREEING_WORDS = 2
LEAST_SHARE = 0.6
RESULT_SCHEMA = ("doc_id long, n_words long, phrases array<struct<label: string, start: long>>, "
                 "notices array<struct<label: string, start: long, share: double>>")
RESULT_TYPES = (pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())])),
                pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("share", pa.float64())])))


class Notice(NamedTuple):
    """A licence text as word hashes, with its key phrase as a range of them."""

    label: str
    words: np.ndarray
    key_start: int
    key_end: int


def _hashes(text: str) -> np.ndarray:
    return np.array([hash_word(w) for w in text.split()], np.uint64)


def notices() -> list[Notice]:
    found = []
    for label, text, key in NOTICES:
        start = len(text[:text.index(key)].split())
        found.append(Notice(label, _hashes(text), start, start + len(key.split())))
    return found


def _document_frequency(vocabulary: np.ndarray):
    """Count the texts of each slice that hold each word of the sorted ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in slices(batches):
            words, offsets = word_hashes(batch.column("text"), ALPHANUMERIC, lower=True)
            at = np.searchsorted(vocabulary, words)
            known = np.flatnonzero(vocabulary[np.minimum(at, len(vocabulary) - 1)] == words)
            text = np.searchsorted(offsets, known, "right") - 1
            once = np.unique(text * len(vocabulary) + at[known])
            total += np.bincount(once % len(vocabulary), minlength=len(vocabulary))
        yield pa.record_batch({"word": vocabulary.view(np.int64), "texts": total})

    return count


def rare_word_index(docs: DataFrame, texts: list[Notice]) -> dict[int, list[tuple[int, int]]]:
    """Postings ``(notice, position)`` of each notice's rarest words in the corpus."""
    vocabulary = np.unique(np.concatenate([n.words for n in texts]))
    # One row for each word of the notices, however large the corpus is.
    counts = docs.select("text").mapInArrow(_document_frequency(vocabulary), "word long, texts long").groupBy(
        "word").agg(F.sum("texts").alias("texts")).collect()
    frequency = defaultdict(int, {np.int64(r.word).view(np.uint64).item(): r.texts for r in counts})
    index = defaultdict(list)
    for number, notice in enumerate(texts):
        words = notice.words.tolist()
        for word in sorted(set(words), key=lambda w: (frequency[w], w))[:INDEXED_WORDS]:
            index[word] += [(number, place) for place, w in enumerate(words) if w == word]
    return dict(index)


def _within_text(starts: np.ndarray, size: int, offsets: np.ndarray) -> np.ndarray:
    """The starts from which ``size`` words fit into one text."""
    starts = starts[starts >= 0]
    return starts[starts + size <= offsets[np.searchsorted(offsets, starts, "right").clip(max=len(offsets) - 1)]]


def _find_phrase(words: np.ndarray, offsets: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    starts = _within_text(np.flatnonzero(words == phrase[0]), len(phrase), offsets)
    for k in range(1, len(phrase)):
        starts = starts[words[starts + k] == phrase[k]]
    return starts


def _find_notices(words, offsets, texts, index):
    """``(notice, start, share of its words in place)`` for every verified place."""
    votes = defaultdict(list)
    indexed = np.flatnonzero(np.isin(words, np.fromiter(index, np.uint64, len(index))))
    for word, postings in index.items():
        places = indexed[words[indexed] == np.uint64(word)]
        for number, place in postings:
            votes[number].append(places - place)
    for number, starts in votes.items():
        notice = texts[number]
        starts, agreeing = np.unique(np.concatenate(starts), return_counts=True)
        starts = _within_text(starts[agreeing >= AGREEING_WORDS], len(notice.words), offsets)
        same = words[starts[:, None] + np.arange(len(notice.words))] == notice.words
        share = same.mean(axis=1)
        good = same[:, notice.key_start:notice.key_end].all(axis=1) & (share >= LEAST_SHARE)
        yield from ((notice.label, s, x) for s, x in zip(starts[good].tolist(), share[good].tolist()))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Find licence phrases and licence notices in every whole text.

    Takes ``doc_id`` and ``text``; further columns are ignored.  Words are
    lower-cased runs of ASCII letters and digits and of characters beyond
    ASCII.  Returns one row per input row: ``doc_id, n_words``, ``phrases``
    with label and first word of every place of a phrase, and ``notices`` with
    the share of the notice's words that stand in place.  A null or empty text
    has no words and empty lists.
    """
    texts = notices()
    index = rare_word_index(docs, texts)
    phrases = [(label, _hashes(phrase)) for phrase, label in PHRASES.items()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, offsets = word_hashes(batch.column("text"), ALPHANUMERIC, lower=True)
            found = [[[] for _ in range(batch.num_rows)] for _ in range(2)]
            for label, phrase in phrases:
                for start in _find_phrase(words, offsets, phrase).tolist():
                    text = np.searchsorted(offsets, start, "right") - 1
                    found[0][text].append({"label": label, "start": start - offsets[text]})
            for label, start, share in _find_notices(words, offsets, texts, index):
                text = np.searchsorted(offsets, start, "right") - 1
                found[1][text].append({"label": label, "start": start - offsets[text], "share": share})
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": np.diff(offsets),
                "phrases": pa.array(found[0], RESULT_TYPES[0]),
                "notices": pa.array(found[1], RESULT_TYPES[1])})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, RESULT_SCHEMA)
