"""Billing and revenue reports.

Gross billing (``gb``) is the price of the vouchers sold and gross revenue (``gr``) the commission
on them. Unless stated otherwise, reports cover the distinct lines of paid orders.
"""
