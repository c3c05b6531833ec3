"""CLI entry point for ``python -m curblake`` and ``spark-submit``."""

import sys

from curblake.cli import main

sys.exit(main())
