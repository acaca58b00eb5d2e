"""Entry point. Run with ``python -m tallywire``, or pass this file to ``spark-submit``."""

import sys

from tallywire.cli import main

sys.exit(main())
