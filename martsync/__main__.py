"""Entry point for ``python -m martsync`` and for ``spark-submit``."""

import sys

from martsync.cli import main

if __name__ == "__main__":
    sys.exit(main())
