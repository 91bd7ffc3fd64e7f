"""Entry point for `python -m bunkhouse` and `spark-submit`."""

import sys

from bunkhouse.cli import main

sys.exit(main())
