"""Entry point for ``python -m millweir`` and ``spark-submit``."""

import sys

from millweir.cli import main

sys.exit(main())
