"""Where the tests find their tables."""

import os
from pathlib import Path


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
