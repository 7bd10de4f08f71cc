"""Locate and load public tokenizer files."""

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_VOCABULARY_BYTES = 64 << 20


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return os.path.join(directory, name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file, so the file only needs to exist on the driver."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} has over {MAX_VOCABULARY_BYTES} bytes, too many for a vocabulary."
        )
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
