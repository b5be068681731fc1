"""Locate and read tokenizer files on the driver, for broadcast to executors."""

import os

from pyspark.sql import SparkSession

from panhouse.sources import files

MAX_TOKENIZER_BYTES = 64 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to the local `TOKENIZER_DIR`."""
    if folder is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
        folder = "file://" + os.path.abspath(os.environ["TOKENIZER_DIR"])
    return files.join(folder, name)


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file, after checking that it is small enough to broadcast."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    size = file_system.getFileStatus(hadoop_path).getLen()
    if size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} has {size} bytes, which is too many for a tokenizer")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
