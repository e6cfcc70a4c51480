"""Access to shared folders from Spark tasks, for file formats that Spark has no reader or writer for."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from quaybook.runtime.filesystem import FileSystem


def resolve_task_folder(
    spark: SparkSession, folder: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve `folder` as Spark would, and return its Arrow file system and the path within it."""
    return arrow_fs.FileSystem.from_uri(
        quote(FileSystem(spark, folder).absolute(folder), safe=":/@")
    )


def create_task_folder(
    spark: SparkSession, folder: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Like `resolve_task_folder`, but also create the folder. Raise if it exists, so nothing is ever overwritten."""
    if FileSystem(spark, folder).exists(folder):
        raise FileExistsError(folder)
    fs, root = resolve_task_folder(spark, folder)
    fs.create_dir(root)
    return fs, root
