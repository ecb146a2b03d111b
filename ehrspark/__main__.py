"""``python -m ehrspark JOB DATA_DIR`` or ``spark-submit ehrspark/__main__.py JOB DATA_DIR``."""

import sys
from pathlib import Path

if __package__ in (None, ""):
    sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from ehrspark.cli import main

sys.exit(main())
