"""Entry point for spark-submit and ``python -m ringledger``."""

import sys

from ringledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
