"""Entry point for ``python -m deskpulse`` and ``spark-submit``."""

import sys

from deskpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
