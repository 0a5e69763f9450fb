"""CLI entry point: run ``python -m vouchermart`` or pass this file to ``spark-submit``."""

import sys

from vouchermart.cli import main

if __name__ == "__main__":
    sys.exit(main())
