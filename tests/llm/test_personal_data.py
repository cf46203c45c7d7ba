import random
import re

import numpy as np

from salesmart.llm import boosting
from salesmart.llm.personal_data import find_personal_data, passes_luhn

# The addresses, numbers and texts below are made up for the test.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_plain_patterns(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((kind, *m.span()))
    return found


def card(chance):
    digits = "".join(chance.choice("0123456789") for _ in range(15))
    return next(digits + d for d in "0123456789" if passes_luhn(digits + d))


def texts():
    chance = random.Random(9)
    rows = [None, "", "a@b", "@a.b@c.d", "x@a.b@c.de@f.g", "a..b@c.d.", "é@x.y", "éa+%@x-.y-", "1.2.3.4.5.6.7.8",
            "256.1.1.1 001.2.3.255", "0000.0.0.0", "+1 (017) 555-7713.", "++12345678901234567", "+1----2345678 9",
            "4111 1111-1111 1111", "4111  111111111111", "@" * 500, "9" * 5000, "a" * 50_000, "x@y.z " * 3000]
    pieces = ["a@b.c", "..", "@", "+", "1", "22", "255", ".", "-", " ", "(", "4111111111111111", "é"]
    rows += ["".join(chance.choice(pieces) for _ in range(chance.randrange(40))) for _ in range(400)]
    number = lambda n: "".join(chance.choice("0123456789") for _ in range(n))
    for _ in range(300):
        parts = [f"+1 ({number(3)}) {number(3)}-{number(4)}", card(chance), number(16), f"order {number(9)}",
                 f"a.{number(2)}@mail.example.com", f"10.{chance.randrange(256)}.3.4", "2024-05-06", number(5)]
        rows.append(" ".join(f"{p} {'word ' * chance.randrange(9)}"
                             for p in chance.sample(parts, chance.randrange(1, 6))))
    return rows


def test_strict_finds_equal_plain_patterns_and_are_redacted(documents):
    rows = list(enumerate(texts()))
    got = {r.doc_id: r for r in find_personal_data(documents(*rows).repartition(4), keep=("lang",)).collect()}
    assert len(got) == len(rows) and got[3].lang == "en"
    for doc_id, text in rows:
        base = [tuple(s) for s in got[doc_id].base_spans]
        assert base == by_plain_patterns(text), text[:99]
        assert set(base) <= {tuple(s) for s in got[doc_id].spans}
        if not got[doc_id].spans:
            assert got[doc_id].redacted == text
    assert got[11].redacted == "[PHONE]."


def test_trees_add_a_phone_number_without_its_plus_but_no_order_number(documents):
    rows = [*enumerate(texts()[-300:]), (9000, "ask 1 (219) 555-0148 now, order 123456789 of 2024-05-06")]
    got = find_personal_data(documents(*rows)).where("doc_id = 9000").first()
    assert got.base_spans == [] and got.redacted == "ask [PHONE] now, order 123456789 of 2024-05-06"


def test_boosting_learns_an_interaction_and_holds_its_precision():
    chance = np.random.default_rng(1)
    rows = chance.integers(0, 10, (3000, 4)).astype(float)
    labels = ((rows[:, 0] > 4) & (rows[:, 2] < 3)).astype(float)
    model = boosting.fit(rows[:2000], labels[:2000])
    p = model.probability(rows[2000:])
    assert ((p > 0.5) == labels[2000:]).mean() > 0.98
    chosen = p >= boosting.threshold_for_precision(p, labels[2000:], 0.99, 20)
    assert labels[2000:][chosen].mean() >= 0.99 and chosen.sum() > 50


def test_empty_table(documents):
    assert find_personal_data(documents()).count() == 0
