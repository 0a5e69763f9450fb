"""Merchant rating reports that supplement the daily averages built by the refresh."""
