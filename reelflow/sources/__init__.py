"""Declared schemas, readers and writers for the raw and derived tables."""

from reelflow.sources.schemas import SCHEMAS
from reelflow.sources.tables import read_table, read_stream, RAW_TABLES

__all__ = ["SCHEMAS", "read_table", "read_stream", "RAW_TABLES"]
