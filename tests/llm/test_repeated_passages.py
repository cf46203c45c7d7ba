import random

from salesmart.llm.repeated_passages import remove_repeated_passages


def by_brute_force(rows):
    met, result = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        covered = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if met.setdefault(window, (doc_id, i)) != (doc_id, i):
                covered.update(range(i, i + 20))
        kept = b" ".join(w for i, w in enumerate(words) if i not in covered).decode()
        result[doc_id] = (len(words), len(covered), kept)
    return result


def sample_rows():
    chance = random.Random(5)
    draw = lambda n, of=30: " ".join(f"w{chance.randrange(of)}é" for _ in range(n))
    passages = [draw(n) for n in (19, 20, 21, 45, 80)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "a " * 90), (4, "a " * 40 + "b"), (5, "x y " * 50),
            (6, draw(5000)), (7, passages[3]), (8, passages[3])]
    for i in range(10, 90):
        parts = [draw(chance.randrange(30)), chance.choice(passages), draw(chance.randrange(30), 3),
                 chance.choice(passages)]
        rows.append((i, "\n".join(parts)))
    chance.shuffle(rows)
    return rows


def test_equals_brute_force(documents):
    rows = sample_rows()
    got = remove_repeated_passages(documents(*rows).repartition(7)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == by_brute_force(rows)
    assert len(got) == len(rows)


def test_repeated_row_and_empty_table(documents):
    text = " ".join(map(str, range(30)))
    got = remove_repeated_passages(documents((1, text), (1, text)).repartition(2)).collect()
    assert [r.n_removed for r in got] == [0, 0]
    assert remove_repeated_passages(documents()).count() == 0
