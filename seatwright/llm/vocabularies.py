"""Loading of tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path


def read_vocabulary(file: str) -> bytes:
    """Read ``file``, given as a path or as a bare filename in the ``TOKENIZER_DIR`` directory.

    The contents are shipped with the tasks, so the file only needs to exist on the machine that submits the job.
    """
    return (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    ).read_bytes()
