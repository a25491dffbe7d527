"""CLI entry point for `python -m sparklingo` and `spark-submit sparklingo/__main__.py`."""

import sys

from sparklingo.cli import main

if __name__ == "__main__":
    sys.exit(main())
