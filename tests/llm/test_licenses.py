import random
import re

from salesmart.llm.licenses import NOTICES, PHRASES, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def phrases_by_scan(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    found = []
    for phrase, label in PHRASES.items():
        wanted = phrase.split()
        found += [(label, i) for i in range(len(words)) if words[i:i + len(wanted)] == wanted]
    return len(words), sorted(found)


def test_phrases_equal_a_plain_scan_and_notices_are_labelled(documents):
    chance = random.Random(8)
    filler = lambda n: " ".join(chance.choice(["the", "of", "cc", "by", "license", "é", "MIT"]) for _ in range(n))
    rows = [None, "", " .-", "cc", "by the cc", "CC-BY", "cc by cc by", "Éapache license", "GNU General  Public\nLICENSE",
            "\x00mit\x7flicense{", "apache", "license"]
    notices = [f"{filler(9)}. {text.upper()}, {filler(5)}" for _, text, _ in NOTICES]
    rows = list(enumerate(rows + notices + [filler(60) for _ in range(40)] + [filler(30_000)]))
    got = {r.doc_id: r for r in find_licenses(documents(*rows).repartition(4)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        r = got[doc_id]
        assert (r.n_words, sorted((p.label, p.start) for p in r.phrases)) == phrases_by_scan(text), text
    for i, (label, _, _) in enumerate(NOTICES):
        assert {(n.label, n.start, n.share) for n in got[12 + i].notices} == {(label, 9, 1.0)}


def test_changed_notice_needs_its_key_phrase(documents):
    text = NOTICES[10][1]
    changed, broken = text.replace("obtaining", "getting"), text.replace("free of charge", "for a charge")
    got = {r.doc_id: r.notices for r in find_licenses(documents((1, changed), (2, broken))).collect()}
    assert [n.label for n in got[1]] == ["mit"] and 0.9 < got[1][0].share < 1 and got[2] == []


def test_empty_table(documents):
    assert find_licenses(documents()).count() == 0
