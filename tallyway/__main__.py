"""Entry point for `python -m tallyway`."""

import sys

from tallyway.cli import main

if __name__ == "__main__":
    sys.exit(main())
