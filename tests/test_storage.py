"""Late files are loaded, and warehouses of one session keep apart."""

import os
import time

from salesmart.plans.quality import _scd2_findings
from salesmart.session import new_run_dir
from salesmart.sources.warehouse import Warehouse


def test_warehouses_of_one_session_keep_apart(spark):
    first, second = (Warehouse(spark, new_run_dir(spark, "warehouse")) for _ in range(2))
    first.append(spark.range(3), "raw", "ROWS")
    second.append(spark.range(5), "raw", "ROWS")
    assert (first.table("raw", "ROWS").count(), second.table("raw", "ROWS").count()) == (3, 5)


def test_open_earlier_version_is_an_overlap(spark):
    dim = spark.sql("""
        SELECT 'a' AS id, timestamp_ntz'2024-01-01' AS _valid_from, CAST(NULL AS timestamp_ntz) AS _valid_to,
               true AS _is_current
        UNION ALL SELECT 'a', timestamp_ntz'2024-02-01', NULL, true""")
    problems = {value for row in _scd2_findings(dim, "d", "id").collect() for value in row}
    assert "overlap" in problems and "gap" not in problems


def test_a_load_tried_again_replaces_itself(spark):
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    assert [wh.append(spark.range(n), "raw", "ROWS", load) for n, load in ((3, "a"), (5, "b"), (4, "a"), (0, None))] == [3, 5, 4, 0]
    assert wh.table("raw", "ROWS").count() == 9
