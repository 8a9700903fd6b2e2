"""CLI entry point for ``python -m gapscope`` and ``spark-submit``."""

import sys

from gapscope.cli import main

sys.exit(main())
