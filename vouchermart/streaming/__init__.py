"""Tables updated incrementally from streams with late, duplicate and out-of-order rows.

No watermark is set: rows are accepted however late they arrive, so state can never be evicted.
State is stored on disk in RocksDB, and each batch writes only the result rows that changed.
"""
