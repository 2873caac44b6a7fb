"""Locate vocabulary files and broadcast them to executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 << 20


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file so that executors do not need a local copy."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} has over {MAX_FILE_BYTES} bytes, which is too large for a vocabulary"
        )
    return SparkSession.active().sparkContext.broadcast(Path(path).read_bytes())
