"""CLI entry point. Run ``python -m salesmart`` or pass this file to ``spark-submit``."""

import sys

from salesmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
