"""Landing files with odd contents or paths, and replays that stop part-way.  All rows are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from salesmart.operators import greatest_per_key
from salesmart.sources.files import ORDER_CSV_HEADER, csv_lines, split_csv_line, tolerant_order_load


def test_a_quoted_field_may_be_long(spark):
    text = 'a,b""' * 50_000
    row = spark.createDataFrame([(f'x,"{text}",,"open,y',)], "line string").select(split_csv_line(F.col("line"))).first()
    assert row[0] == ["x", text.replace('""', '"'), None, '"open', "y"]


def test_one_large_order_file_is_read_by_several_tasks(spark, tmp_path):
    line = "O{},C1,P1,2024-01-05,1,10.0,,10.0,shipped,Europe,card"
    (tmp_path / "big.csv").write_text("\r\n".join([ORDER_CSV_HEADER, *map(line.format, range(2000)), "short,line", ""]))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        lines = csv_lines(spark, str(tmp_path))
        accepted, rejected = tolerant_order_load(lines)
        assert lines.rdd.getNumPartitions() > 3
        assert accepted.count() == 2000 and [r.line for r in rejected.collect()] == ["short,line"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_rows_with_mostly_unique_keys_are_sorted_once(spark):
    rows = spark.createDataFrame([("E1", "a", 1), ("E1", "a", None), ("E1", "b", 1), (None, "a", 2), (None, "a", 3)],
                                 "id string, file string, n int")
    one = greatest_per_key(rows, ["id", "file"], mostly_unique=True)
    assert {tuple(r) for r in one.collect()} == {("E1", "a", 1), ("E1", "b", 1), (None, "a", 3)} and one.count() == 3
    assert one._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Sort [") == 1
