"""Links between the tokens of two tokenizers, against counting them one by one.  The texts are made up."""

import hashlib
from collections import Counter

import pytest

from salesmart.llm import token_alignment
from salesmart.llm.encoding import tokenizer_path

ROWS = [(1, "The cat sat on the mat, the cat."), (2, "the the the the"), (3, None), (4, ""), (5, " \n\t  "),
        (6, "héllo wörld — naïve ▁ mark"), (7, "naïve Größe 北京 🙂"), (2, "the the the the"), (None, "the mat"),
        (8, "<|endoftext|> </s> <0x41>"), (9, "word " * 1_000), (10, "x" * 5_000)]


def by_hand(rows, byte_side, piece_side):
    """Token ends as sets, links and counts in plain dictionaries."""
    texts = []
    for doc_id, text in rows:
        sides = []
        for side in (byte_side, piece_side):
            ends, end, spelled = [], 0, b""
            for i in side.ids([text or ""])[0] if text else []:
                token = side.pool[side.bounds[i]:side.bounds[i + 1]].tobytes()
                end, spelled = end + len(token), spelled + token
                ends.append((end, int(i)))
            sides.append(ends if spelled == f" {text}".encode() else [])
        if not all(sides):
            sides = [[], []]
        common = sorted({e for e, _ in sides[0]} & {e for e, _ in sides[1]})
        groups = ["|".join(",".join(str(i) for e, i in side if low < e <= high) for side in sides)
                  for low, high in zip([0, *common], common)]
        a, b = map(dict, sides)
        texts.append((doc_id, *map(len, sides), [(a[e], b[e]) for e in common], ";".join(groups)))
    counts = Counter(link for t in texts for link in t[3])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return sorted(((i, n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links),
                    sum(counts[x] for x in links), hashlib.sha256(g.encode()).hexdigest() if g else "", g)
                   for i, n_a, n_b, links, g in texts), key=str)


@pytest.fixture(scope="module")
def paths():
    return tokenizer_path(name=token_alignment.BYTE_TOKENIZER), tokenizer_path(name="piece_bpe_32k.model")


@pytest.mark.parametrize("limit", [token_alignment.RUN_DOCUMENTS, 2])
def test_links_equal_counting_by_hand(spark, documents, paths, monkeypatch, limit):
    monkeypatch.setattr(token_alignment, "RUN_DOCUMENTS", limit)
    monkeypatch.setattr(token_alignment, "FAN_IN", min(limit, 256))
    found = token_alignment.align_tokens(documents(*ROWS).repartition(3), *paths, with_groups=True)
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(
        ROWS, token_alignment.ByteSide(paths[0]), token_alignment.PieceSide(paths[1]))


def test_ids_are_those_of_the_tokenizers_library(paths):
    texts = ["it's  a test,\n\n 12345 of\tthings ", " " * 499 + "x", "\n" * 600, " \n" * 100_000 + "end",
             "<|endoftext|>naïve\u00a0 🙂", "a\x00b"]
    side = token_alignment.ByteSide(paths[0])
    wanted = [side.tokenizer.encode(" " + t, add_special_tokens=False).ids for t in texts]
    assert [list(map(int, ids)) for ids in side.ids(texts)] == wanted


def test_an_empty_table_gives_no_rows(documents, paths, spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(empty, *paths).count() == 0
