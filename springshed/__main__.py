"""Entry point for ``python -m springshed`` and for ``spark-submit``."""

import sys

from springshed.cli import main

sys.exit(main())
