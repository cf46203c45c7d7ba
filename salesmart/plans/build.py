"""One build of the star schema from the raw feed tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import dimensions, facts, marts, rollups, staging, staging_views
from salesmart.schemas import RAW_TABLES
from salesmart.sources import read_feed
from salesmart.sources.tables import feed_relation


@dataclass
class StarBuild:
    """The relations of one build, derived lazily from the raw feeds.

    ``orders``, ``customers`` and ``products`` are the raw tables (the feed
    tables, or the ingested raw tables), and ``raw_orders`` and ``raw_customers``
    name two of them in SQL, for the staging views.  Each relation is a lazy DataFrame;
    nothing is computed until a query runs or a table is written.
    """

    spark: SparkSession
    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    raw_orders: str
    raw_customers: str
    calendar_start: str = dimensions.CALENDAR_START
    calendar_end: str = dimensions.CALENDAR_END

    @classmethod
    def from_feeds(cls, spark: SparkSession, root: str, **kw) -> "StarBuild":
        return cls(spark, read_feed(spark, root, "order_feed"),
                   read_feed(spark, root, "customer_feed"),
                   read_feed(spark, root, "product_feed"),
                   *(feed_relation(root, name) for name in ("order_feed", "customer_feed")), **kw)

    @classmethod
    def from_raw(cls, warehouse, **kw) -> "StarBuild":
        """A build over the warehouse's raw tables, which batch loads and streams fill."""
        return cls(warehouse.spark, *(warehouse.table("raw", RAW_TABLES[feed]) for feed in ("orders", "customers", "products")),
                   *(f"{warehouse.database('raw')}.{RAW_TABLES[feed]}" for feed in ("orders", "customers")), **kw)

    def publish_staging(self, warehouse) -> "StarBuild":
        """Publish the staging models as catalog views, which later steps then read."""
        self.__dict__["stg_orders"] = warehouse.publish_view(staging_views.stg_orders(self.raw_orders), "stg_orders")
        self.__dict__["stg_customers"] = warehouse.publish_view(
            staging_views.stg_customers(self.raw_customers), "stg_customers")
        return self

    def materialize(self, warehouse) -> "StarBuild":
        """Publish staging views and write dimensions, fact, mart and customer activity, in dependency order.

        Each table is written and then read back, so later steps (and any
        check run over this build) read the stored tables: one consistent
        build, and no step recomputes the raw layer.
        """
        self.publish_staging(warehouse)
        for name in ("dim_date", "dim_geography", "dim_customers", "dim_products"):
            self.__dict__[name] = warehouse.overwrite(getattr(self, name), "analytics", name)
        self.__dict__["fact_orders"] = warehouse.overwrite(self.fact_orders, "analytics",
                                                           "fact_orders")
        self.__dict__["mart_revenue_kpis"] = warehouse.overwrite(
            self.mart_revenue_kpis.coalesce(1), "analytics", "mart_revenue_kpis")
        self.__dict__["customer_activity"] = warehouse.overwrite(
            self.customer_activity, "analytics", "customer_activity")
        return self

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.orders)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.customers)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.dim_customers(self.customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.products)

    @cached_property
    def dim_geography(self) -> DataFrame:
        return dimensions.dim_geography(self.spark)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return facts.fact_orders(self.stg_orders, self.dim_customers, self.dim_products,
                                 self.dim_geography)

    @cached_property
    def fact_as_of_wide(self) -> DataFrame:
        return facts.resolve_as_of(self.stg_orders, self.dim_customers, self.dim_products,
                                   self.dim_geography)

    @cached_property
    def fact_orders_as_of(self) -> DataFrame:
        return self.fact_as_of_wide.select(*facts.FACT_COLUMNS)

    @cached_property
    def mart_revenue_kpis(self) -> DataFrame:
        return marts.mart_revenue_kpis(self.fact_orders, self.dim_date)

    @cached_property
    def customer_activity(self) -> DataFrame:
        return rollups.customer_activity(self.fact_orders, self.dim_date, self.dim_geography)

    @cached_property
    def mart_revenue_kpis_as_of(self) -> DataFrame:
        return marts.mart_revenue_kpis(self.fact_as_of_wide, self.dim_date,
                                       customer="version_customer_id")
