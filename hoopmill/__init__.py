"""Spark ETL for basketball league statistics: raw API responses to validated analytics tables."""

from hoopmill.session import build_session
from hoopmill.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
