"""Column expressions for marketplace codes, monetary amounts and local time."""
