"""Benchmark text in documents, against a search through all word positions.  Texts and items are made up."""

import random
import re

import pytest

from salesmart.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM = "which of these rivers flows through the old town of the north, and where does it end"


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(docs, items, size):
    found = []
    for doc_id, text in docs:
        own, hit, ids = words(text), set(), set()
        for item_id, item in items:
            asked = words(item)
            windows = [asked[i:i + size] for i in range(max(1, len(asked) - size + 1))] if asked else []
            for w in windows:
                for at in range(len(own) - len(w) + 1):
                    if own[at:at + len(w)] == w:
                        hit |= set(range(at, at + len(w)))
                        ids |= {item_id} - {None}
        found.append((doc_id, len(own), sorted(hit), sorted(ids)))
    return sorted(found, key=str)


def flat(found):
    return sorted(((r.doc_id, r.n_words, [i for s in r.spans for i in range(s.start, s.end)], r.item_ids)
                   for r in found.collect()), key=str)


@pytest.fixture
def benchmark(spark):
    return lambda items: spark.createDataFrame(
        [(i, t, "x", 1) for i, t in items], "item_id string, text string, spans string, n_words int")


def test_odd_rows(documents, benchmark):
    items = [("q1", ITEM), ("q2", "Short one"), ("q3", None), ("q4", " ... "), ("q2", "other text"), (None, "no id here"),
             ("10", ITEM.upper() + "?"), ("9", "Ünïcode")]
    docs = [(1, f"Intro. {ITEM}! {ITEM} short ONE"), (2, None), (3, ""), (3, "short; one other text"), (None, "short one"),
            (4, " ".join(ITEM.split()[:9])), (5, " ".join(ITEM.split()[2:12])), (6, "short"), (7, "one no id here short"),
            (8, "ünïcode Ünïcode"), (9, ITEM + " x" * 30_000 + " " + ITEM)]
    found = contamination.find_benchmark_text(documents(*docs).repartition(2), benchmark(items))
    assert flat(found) == by_hand(docs, items, 10)


@pytest.mark.parametrize("block", [contamination.BLOCK_CHARACTERS, 60])
def test_random_texts_over_few_words(documents, benchmark, monkeypatch, block):
    """Few words repeat often, so windows overlap, touch document ends and occur in several items."""
    monkeypatch.setattr(contamination, "BLOCK_CHARACTERS", block)
    draw = random.Random(5)
    text = lambda most: " ".join(draw.choice("abcde") for _ in range(draw.randrange(most)))
    docs, items = [(i, text(60)) for i in range(40)], [(str(i), text(9).replace("e", "d")) for i in range(12)]
    found = contamination.find_benchmark_text(documents(*docs).coalesce(1), benchmark(items), window=4)
    assert flat(found) == by_hand(docs, items, 4)


def test_empty_tables(documents, benchmark, spark):
    assert contamination.find_benchmark_text(documents((1, "a b")), benchmark([])).first().spans == []
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert contamination.find_benchmark_text(empty, benchmark([("1", ITEM)])).count() == 0
