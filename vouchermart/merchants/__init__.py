"""Merchant profiles and relationships based on names, ownership and shared buyers."""
