"""Files that tasks write to and read from the shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession

from pageflow.session import checkpoint_root, scratch_path


def filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URI or an absolute path."""
    return fs.FileSystem.from_uri(location)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """An unused shared folder, made here so that tasks can write into it."""
    checkpoint_root(spark)
    location = scratch_path(spark, purpose)
    store, path = filesystem(location)
    store.create_dir(path, recursive=True)
    return location
