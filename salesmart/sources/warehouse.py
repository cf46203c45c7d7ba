"""Layered table storage: raw, staging and analytics, as Parquet tables.

Parquet has no MERGE and no atomic overwrite, so a full rebuild writes a
new build folder and only then repoints the catalog table at it: a failed
build leaves the previous table readable.  Each append adds a folder of its own to the
table.  Every write reports the rows it wrote, counted by an observation
on the write itself rather than by a second pass over the data.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.session import shared_dir

LAYERS = ("raw", "staging", "analytics")


class Warehouse:
    """Tables of the three layers below one root folder, registered in the session catalog."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/warehouse").rstrip("/")
        for layer in LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                      f"LOCATION '{self.root}/{layer}'")

    def database(self, layer: str) -> str:
        """The layer's name in the catalog; each root has its own, so warehouses never mix."""
        return f"{layer}_{hashlib.md5(self.root.encode()).hexdigest()[:12]}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name.lower()}"

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"{self.database(layer)}.{name}")

    def has(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{name}")

    def _register(self, layer: str, name: str, location: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.database(layer)}.{name}")
        self.spark.sql(f"CREATE TABLE {self.database(layer)}.{name} USING parquet LOCATION '{location}'")

    def overwrite(self, df: DataFrame, layer: str, name: str,
                  sort_within: list | None = None) -> DataFrame:
        """Fully rebuild a table; the previous build stays readable until this one is complete."""
        location = f"{self.path(layer, name)}/build-{uuid.uuid4().hex}"
        writer = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer.write.mode("errorifexists").parquet(location)
        self._register(layer, name, location)
        return self.table(layer, name)

    def append(self, df: DataFrame, layer: str, name: str, load_id: str | None = None) -> int:
        """Append rows to a table as one load and return how many were written.

        Every load has a folder of its own.  A load that is tried again under
        the same ``load_id`` replaces its earlier attempt, so a retried stream
        batch leaves no row twice.
        """
        observed = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:8]}")
        df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite") \
          .parquet(f"{self.path(layer, name)}/load-{load_id or uuid.uuid4().hex}")
        table = f"{self.database(layer)}.{name}"
        if self.has(layer, name):
            self.spark.catalog.refreshTable(table)
        else:
            self.spark.catalog.createTable(table, self.path(layer, name), "parquet", df.schema, recursiveFileLookup="true")
        return int(observed.get["rows"])

    def publish_view(self, query: str, name: str) -> DataFrame:
        """Publish a staging model as a view of the staging layer: stored nowhere, recomputed on each read.

        It belongs to the catalog, not to this session, so ``query`` may only name tables and files.
        """
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database('staging')}.{name} AS {query}")
        return self.table("staging", name)
