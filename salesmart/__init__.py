"""salesmart: an online shop's sales analytics pipeline on Apache Spark.

Raw landing feeds (orders, products, customers, web events) are loaded into
append-only raw tables, staged (latest row per key, cleaned), turned into
Type 2 customer and product dimensions, a star-schema order fact and monthly
KPI marts, with data-quality checks over every layer.

Every transformation is a plain ``DataFrame -> DataFrame`` function built
from Spark's native column expressions, so Catalyst sees one plan and the
work runs on the cluster; I/O sits at the edges (``salesmart.sources``).
"""

__version__ = "0.1.0"
