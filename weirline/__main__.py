"""CLI entry point for ``python -m weirline``."""

import sys

from weirline.cli import main

if __name__ == "__main__":
    sys.exit(main())
