"""Sources and sinks: raw feed tables, landing files, the layered warehouse."""

from salesmart.sources.tables import FEEDS, read_feed
from salesmart.sources.warehouse import Warehouse

__all__ = ["FEEDS", "Warehouse", "read_feed"]
