"""Staging views outlive the session that published them and equal the DataFrame models."""

import pytest

from salesmart.plans import staging
from salesmart.plans.build import StarBuild
from salesmart.session import new_run_dir
from salesmart.sources import Warehouse, read_feed


@pytest.mark.parametrize("name,feed", [("stg_orders", "order_feed"), ("stg_customers", "customer_feed")])
def test_another_session_reads_the_view(spark, odd_root, name, feed):
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    StarBuild.from_feeds(spark, odd_root).publish_staging(wh)
    view = spark.newSession().table(f"{wh.database('staging')}.{name}")
    model = getattr(staging, name)(read_feed(spark, odd_root, feed))
    assert view.dtypes == model.dtypes
    assert sorted(map(repr, view.collect())) == sorted(map(repr, model.collect()))
    assert view.count() > 0
