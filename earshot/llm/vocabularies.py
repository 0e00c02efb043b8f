"""Locate and read the vocabulary files of pretrained tokenizers."""

import os

from pyspark.sql import SparkSession

from earshot.sources.files import Folder


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a file's path in ``folder``, by default the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return f"{folder}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file from the local disk or, if ``path`` is a URL, from that file system."""
    if "://" in path:
        folder, _, name = path.rpartition("/")
        return Folder(spark, folder).read_text(name)
    with open(path, encoding="utf-8") as file:
        return file.read()
