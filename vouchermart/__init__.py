"""Spark jobs for the reporting tables, audits and analytics of a voucher marketplace."""

__version__ = "0.1.0"
