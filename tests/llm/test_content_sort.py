import hashlib
import re

import pytest
from pyspark.sql import functions as F

from salesmart.llm.content_sort import content_runs, exact_duplicates


def test_groups_equal_texts(documents):
    rows = [(9, "a b"), (3, "ab"), (4, "a\x0bb"), (5, "a b"), (1, None), (2, " \r\n"), (7, ""),
            (8, "A b"), (10, "é" * 50_000), (11, "é" * 50_000 + " "), (12, "é" * 49_999)]
    rows += [(100 + i, "copied text " * 9) for i in range(300)]
    got = {r.doc_id: r for r in exact_duplicates(documents(*rows).repartition(5)).collect()}
    assert len(got) == len(rows)
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    for content, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            r = got[doc_id]
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(members), doc_id == keep)
            assert r.text_sha256 == hashlib.sha256(content.encode()).hexdigest()


@pytest.fixture
def many_parts(spark):
    """Keep small parts apart, as large ones would be."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_group_over_several_parts_is_one(documents, many_parts):
    """Copies fill most of eight parts; their neighbours in order have the same first words."""
    head = "one beginning that many texts have in common "
    rows = [(i, head if i % 8 else head + str(i % 24)) for i in range(4000)]
    docs = documents(*rows).repartition(6)
    parts = content_runs(docs).where("edge IS NULL").groupBy("text_sha256").agg(F.count_distinct("run").alias("runs"))
    assert parts.agg(F.max("runs")).first()[0] > 1
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text, []).append((-len(text), doc_id))
    want = {(min(members)[1], len(members)): len(members) for members in groups.values()}
    got = exact_duplicates(docs).groupBy("keep_id", "group_size").count().collect()
    assert {(r.keep_id, r.group_size): r["count"] for r in got} == want


def test_empty_table(documents):
    assert exact_duplicates(documents()).count() == 0
