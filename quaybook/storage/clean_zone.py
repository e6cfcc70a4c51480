"""The clean layer: flattened rows published for each source under `{source}/{endpoint}/clean`."""

from __future__ import annotations

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, lit, regexp_replace, split
from pyspark.sql.types import StructType

from quaybook.functions.naming import CLEAN, folder_name, folder_text, layer_folder
from quaybook.runtime.filesystem import FileSystem
from quaybook.runtime.scratch import create_empty_df, save
from quaybook.schemas import STRING, build_struct
from quaybook.storage.commits import CommitLog


class CleanZone:
    """Exports for one endpoint. Each export is a full tree of clean folders that atomically replaces the last."""

    def __init__(self, spark: SparkSession, root: str, endpoint: str) -> None:
        self._spark = spark
        self._root = root
        self._endpoint = endpoint
        self._fs = FileSystem(spark, root)
        self._log = CommitLog(self._fs, f"{root}/_commits/{endpoint}")

    def publish(self, df: DataFrame) -> None:
        """Write and commit a new export, with one clean folder per `source_system`."""
        export_name = f"export-{uuid4().hex}"
        export_path = f"{self._root}/{export_name}"
        # Rebalancing coalesces small sources into few files and splits a skewed source across many tasks.
        export_df = df.withColumn("source_system", folder_name("source_system"))
        save(
            export_df.hint("rebalance", "source_system"), export_path, ["source_system"]
        )
        folders = []
        for partition in self._fs.subfolders(export_path):
            folder = f"{export_name}/{unquote(partition.removeprefix('source_system='))}/{self._endpoint}/{CLEAN}"
            if not self._fs.move(
                f"{export_path}/{partition}", f"{self._root}/{folder}"
            ):
                raise OSError(f"could not create {self._root}/{folder}")
            folders.append(folder)
        manifest = {
            "folders": folders,
            "schema": df.drop("source_system").schema.jsonValue(),
        }
        while not self._log.try_commit(self._log.latest()[0] + 1, manifest):
            continue

    def folders(self) -> list[str]:
        """Return the full paths of the current clean folders, which contain plain Parquet files."""
        manifest = self._log.latest()[1]
        return (
            [f"{self._root}/{folder}" for folder in manifest["folders"]]
            if manifest
            else []
        )

    def read(self) -> DataFrame:
        """Read the current export, adding a `folder` column with each row's relative folder path."""
        manifest = self._log.latest()[1]
        if manifest is None:
            raise FileNotFoundError(
                f"nothing has been published for {self._endpoint} under {self._root}"
            )
        schema = StructType.fromJson(manifest["schema"])
        if not manifest["folders"]:
            return create_empty_df(self._spark, build_struct(schema, folder=STRING))
        df = self._spark.read.schema(schema).parquet(
            *(f"{self._root}/{name}" for name in manifest["folders"])
        )
        # File paths are URIs, so percent signs in an already escaped folder name are encoded a second time.
        encoded_source = element_at(split("_metadata.file_path", "/"), -4)
        source = folder_text(regexp_replace(encoded_source, "%25", "%"))
        return df.withColumn("folder", layer_folder(source, lit(self._endpoint), CLEAN))
