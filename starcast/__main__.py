"""Entry point for ``python -m starcast`` and ``spark-submit``."""

import sys

from starcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
