"""Entry point for ``python -m ladderkey`` and ``spark-submit``."""

import sys

from ladderkey.cli import main

sys.exit(main())
