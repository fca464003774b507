"""Inventory analytics for a spare-parts business, built on PySpark.

Raw catalog and sales extracts are loaded into a star schema, from which the library computes each
part's ABC class by revenue and its reorder point.
"""

from sparekeep.session import build_session
from sparekeep.settings import ExtractLayout, PolicySettings
from sparekeep.sources.warehouse import Warehouse

__all__ = ["ExtractLayout", "PolicySettings", "Warehouse", "build_session"]
