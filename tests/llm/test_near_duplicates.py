import random

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import near_duplicates as near
from salesmart.llm.components import connected_components


def lowest_reachable(links, nodes):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def by_brute_force(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        words = ["".join(c.lower() if c.isascii() else c for c in w).encode()
                 for w in (text or "").replace("\xa0", "_").replace("　", "_").split()]
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {d: (len(sets[d]), c) for d, c in lowest_reachable(links, sets).items()}


def sample_rows(copies):
    chance = random.Random(4)
    draw = lambda n: [f"w{chance.randrange(4000)}" for _ in range(n)]
    rows = [None, "", " \n", "one", "ONE", "one two", "One  two", "É x\xa0y z", "é x\xa0y z", " ".join(draw(4000))]
    for _ in range(12):
        base = draw(chance.choice([30, 60, 150]))
        for _ in range(copies if len(rows) < 20 else 9):
            text = list(base)
            for _ in range(chance.randrange(0, 1 + len(text) // 25)):
                text[chance.randrange(len(text))] = f"new{chance.randrange(10**6)}"
            rows.append(" ".join(text))
    chance.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("size, percent, members", [(3, 85, 128), (5, 80, 8)])
def test_equals_brute_force(documents, monkeypatch, size, percent, members):
    """With small nodes, the group of many near copies takes the path for large ones."""
    monkeypatch.setattr(near, "NODE_MEMBERS", members)
    rows = sample_rows(60)
    got = near.near_duplicates(documents(*rows).repartition(5), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_brute_force(rows, size, percent)
    assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_copies_are_not_sent_down_all_levels(documents, monkeypatch):
    """Each text has one word of its own, so all are linked; one more shares only half of their words."""
    monkeypatch.setattr(near, "NODE_MEMBERS", 16)
    sent, branch = [], near._branch
    monkeypatch.setattr(near, "_branch", lambda *levels: sent.append(levels) or branch(*levels))
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words, f"own{i}"])) for i in range(100)] + [(100, " ".join(words[:100] + words[:0:-2]))]
    got = near.near_duplicates(documents(*rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 0 for i in range(100)} | {100: 100}
    assert sent == [near.FIRST_LEVELS]


def test_only_texts_of_large_groups_are_fetched_for_them(documents, monkeypatch):
    monkeypatch.setattr(near, "NODE_MEMBERS", 16)
    fetched, links = [], near._links
    monkeypatch.setattr(near, "_links", lambda texts, *rest: fetched.append(texts.count()) or links(texts, *rest))
    words = [f"w{i}" for i in range(200)]
    copies = [(i, " ".join([*words, f"own{i}"])) for i in range(60)]
    others = [(i, " ".join(f"other{i}_{k}" for k in range(50))) for i in range(60, 260)]
    got = near.near_duplicates(documents(*copies, *others)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 0 if i < 60 else i for i in range(260)}
    assert fetched[0] == 60


def test_group_is_listed_once_however_many_nodes_it_fills(spark):
    rows = [(node, doc_id, 5, 1 if doc_id < 5 else doc_id) for node in (70, 80, 90) for doc_id in (1, 2, 3, 4, node)]
    placed = spark.createDataFrame(rows, "node long, doc_id long, members long, component long")
    main = spark.createDataFrame([(70, 1, True), (80, 1, True), (90, 1, False)], "node long, main long, filled boolean")
    found = sorted(tuple(r) for r in near._meetings(placed, main).collect())
    assert found == [(1, d, False) for d in (1, 2, 3, 4)] + [(1, 70, True), (1, 80, True)] + \
        [(90, d, d == 90) for d in (1, 2, 3, 4, 90)]


def test_linked_members_of_a_block_form_a_star():
    """Each set is similar to its neighbours only."""
    sets = [np.arange(i, i + 20, dtype=np.uint64) for i in range(0, 12, 2)]
    table = pa.record_batch({
        "block": [1] * 6, "asks": [True] * 6, "doc_id": [15, 14, 13, 12, 11, 10],
        "marks": pa.array([bytes(near.MARK_BYTES)] * 6, pa.binary()), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})
    links = pa.Table.from_batches(near._compare(80)(iter([table])))
    assert sorted(links["doc_id"].to_pylist()) == [11, 12, 13, 14, 15] and set(links["other_id"].to_pylist()) == {10}


def test_repeated_row_and_empty_table(documents):
    got = near.near_duplicates(documents((4, "a b c d"), (4, "a b c d"))).collect()
    assert [(r.component_id, r.kept) for r in got] == [(4, True)] * 2
    assert near.near_duplicates(documents()).count() == 0


def test_components_of_chains_and_stars(spark):
    chance = random.Random(6)
    nodes = list(range(400))
    links = [(i, i + 1) for i in range(100)] + [(399, i) for i in range(150, 300)] + \
        [tuple(chance.sample(range(300, 390), 2)) for _ in range(60)] + [(7, 7)]
    edges = spark.createDataFrame(links + [(None, 3)], "a long, b long")
    got = {r.id: r.component for r in connected_components(edges).collect()}
    ends = {n for link in links for n in link}
    assert got == {n: c for n, c in lowest_reachable(links, nodes).items() if n in ends}


def test_pairs_whose_ids_have_equal_hash_sums_are_both_compared(documents):
    """The ids are chosen so that the 40-bit hash sums of both pairs are equal."""
    one, two = (" ".join(f"{w}{i}" for i in range(30)) for w in "ab")
    rows = [(2003, one), (4374, one + " end"), (1716, two), (2592, two + " end")]
    got = near.near_duplicates(documents(*rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == {2003: 2003, 4374: 2003, 1716: 1716, 2592: 1716}


def test_trees_rarely_all_miss_a_similar_pair():
    """Pairs that agree on each minwise token with probability 0.8, sent down to the last level."""
    chance, pairs, width = np.random.default_rng(3), 20_000, len(near.FACTORS)
    left, other = chance.integers(0, 1 << 32, (2, pairs, width), dtype=np.uint32)
    ends = []
    for tokens in (left, np.where(chance.random((pairs, width)) < 0.8, left, other)):
        rows = pa.array([t.tobytes() for t in tokens], pa.binary())
        node, doc_id = np.repeat(np.arange(near.TREES), pairs), np.tile(np.arange(pairs), near.TREES)
        for levels in [near.FIRST_LEVELS, *near.NEXT_LEVELS]:
            batch = pa.record_batch({"nodes": pa.array(node[:, None].tolist()), "doc_id": doc_id, "tokens": rows.take(pa.array(doc_id))})
            parts = list(near._branch(*levels)(iter([batch])))
            node, doc_id = (np.concatenate([np.asarray(p.column(c)) for p in parts]) for c in ("node", "doc_id"))
        ends.append(near.pair(node.view(np.uint64), doc_id.astype(np.uint64)))
    met = np.unique(doc_id[np.isin(ends[1], ends[0])])
    assert pairs - len(met) <= 20
