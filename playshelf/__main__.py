"""The entry point for `python -m playshelf` and for spark-submit."""

import sys

from playshelf.cli import main

sys.exit(main())
