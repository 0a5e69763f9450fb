"""Declared schemas, readers and text export loaders for the raw source tables."""

from vouchermart.sources.reader import SchemaMismatch, Sources, read_checked
from vouchermart.sources.schemas import NIGHTLY_SOURCES, SCHEMAS

__all__ = ["NIGHTLY_SOURCES", "SCHEMAS", "SchemaMismatch", "Sources", "read_checked"]
