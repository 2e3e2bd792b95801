"""Entry point for `python -m tsquality` and `spark-submit`."""

import sys

from tsquality.cli import main

if __name__ == "__main__":
    sys.exit(main())
