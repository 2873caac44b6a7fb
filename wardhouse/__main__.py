"""Entry point for ``python -m wardhouse`` and for ``spark-submit``."""

import sys

from wardhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
