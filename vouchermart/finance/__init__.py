"""Voucher-level revenue and costs, deal profitability and merchant settlement."""
