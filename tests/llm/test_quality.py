import random
import re

import pytest

from salesmart.llm.quality import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = set()
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            repeated.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(2)
    word = lambda: "".join(chance.choice("aeionrst") for _ in range(chance.randrange(1, 10)))
    clean = [" ".join(word() for _ in range(chance.randrange(20, 90))) for _ in range(200)]
    odd = [None, "", " \n\t\r", "a b", "é\x0bü " * 4, "a b c d e f g h " * 3, " x " * 9, "same line here\n" * 9,
           "one two three four five six seven eight nine " * 2, "\r\n".join(["l 1", "l 1 ", "", "l 1"] * 3)]
    # Junk made up for the test: every word carries marks.
    junk = [" ".join(word() + "###$$$" for _ in range(60)) for _ in range(5)]
    return clean, odd, junk


def test_counts_and_verdicts(documents, texts):
    clean, odd, junk = texts
    rows = list(enumerate(clean + odd + junk))
    got = {r.doc_id: r for r in judge_quality(documents(*rows).repartition(4)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == base_counts(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert all(got[i].kept for i in range(len(clean)))
    assert not any(got[i].kept for i in range(len(clean) + len(odd), len(rows)))


def test_small_group_nulls_and_empty_table(spark, documents):
    text = " ".join(map(str, range(40)))
    row = spark.createDataFrame([(1, text, None, None)], "doc_id long, text string, lang string, source string")
    assert [(r.distance, r.kept) for r in judge_quality(row).collect()] == [(None, True)]
    assert judge_quality(documents()).count() == 0


def test_small_groups_are_judged_by_their_language_or_the_corpus(spark, texts):
    clean, _, junk = texts
    rows = [(i, text, "en", f"site {i // 5}") for i, text in enumerate(clean)]
    rows += [(1000, junk[0], "en", "site 0"), (1001, junk[1], "en", None), (1002, junk[2], "xx", "site 0"),
             (1003, junk[3], None, None), (1004, clean[0], "xx", "site 0"), (1005, clean[1], None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in judge_quality(table).collect()}
    assert len(got) == len(rows) and all(r.distance is not None for r in got.values())
    assert sorted(i for i, r in got.items() if not r.kept) == [1000, 1001, 1002, 1003]
