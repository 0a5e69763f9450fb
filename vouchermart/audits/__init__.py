"""Data quality audits of the source tables and the refresh output."""
