"""Declared schemas and readers for the shop's tables."""

from shopstream.sources.schemas import SCHEMAS, schema_of
from shopstream.sources.tables import Tables, read_table

__all__ = ["SCHEMAS", "schema_of", "Tables", "read_table"]
