"""Hard negatives against scoring every pair.  All vectors are random or made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, rank int, slot string"


def by_hand(rows, positives=5, negatives=3, low=50, high=95):
    width = max(len(v) for _, _, v in rows)
    rows = [(i, label, list(v) + [0] * (width - len(v))) for i, label, v in rows]
    found = set()
    for a, a_label, q in rows:
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, label) for i, label, v in rows if i != a)
        for p_score, p, _ in [s for s in scored if s[2] == a_label][:positives]:
            fits = [s for s in scored if s[2] != a_label and low * -p_score <= 100 * -s[0] <= high * -p_score]
            found |= {(a, p, k, n, -p_score, -n_score) for k, (n_score, n, _) in enumerate(fits[:negatives], 1)}
    return found


@pytest.fixture
def mine(spark):
    def run(rows, **options):
        table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
        found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0, **options).collect()
        assert len(found) == len(set(found))
        return set(map(tuple, found))
    return run


@pytest.mark.parametrize("spread", [0.1, 1.0, 20.0])
def test_equals_scoring_every_pair(mine, monkeypatch, spread):
    """Tight clusters let ranges rule most vectors out, wide ones none; small cells make many of them."""
    monkeypatch.setattr(hard_negatives, "CELL_VECTORS", 150)
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", 40)
    monkeypatch.setattr(hard_negatives, "BUCKET_VECTORS", 50)
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 100, (12, 6))
    vectors = centres[draw.integers(0, 12, 400)] + draw.normal(0, 10 * spread, (400, 6))
    vectors *= draw.uniform(0.2, 3, (400, 1))
    rows = [(i, int(draw.integers(0, 3)), v) for i, v in enumerate(np.floor(vectors).astype(int).tolist())]
    assert mine(rows) == by_hand(rows) != set()


def test_ties_copies_and_short_vectors(mine):
    rows = [(i, i % 2, [10, 0]) for i in range(40)] + [(i, i % 2, [8]) for i in range(40, 60)] + [
        (60, 0, [0, 0]), (65, 0, []), (70, 1, [-10, 3]), (75, 7, [9, 9])]
    assert mine(rows) == by_hand(rows) != set()


def test_incomplete_rows_take_no_part(mine):
    rows = [(0, 0, [10, 0]), (1, 0, [10, 1]), (2, 1, [7, 0]), (3, 1, [6, 0])]
    odd = [(None, 1, [8, 0]), (5, None, [8, 0]), (6, 1, None), (7, 1, [8, None]), (2, 1, [7, 0]), (2, 1, [9, 9])]
    assert mine(rows + odd) == by_hand(rows) == {(0, 1, 1, 2, 100, 70), (0, 1, 2, 3, 100, 60)}
    assert mine([]) == mine(odd[:2]) == set()
