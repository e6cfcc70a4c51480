"""A data lake: the ledger, the raw store and their derived tables under one root directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quaybook.functions.times import utc_now
from quaybook.plans.ledger import Ledger
from quaybook.runtime.scratch import MaterializedResult, new_checkpoint_path, save
from quaybook.schemas import LEDGER_SCHEMA, RAW_OBJECT_SCHEMA
from quaybook.sources.tables import table_path
from quaybook.storage.raw_store import PARTITION_COLUMNS, STORED_OBJECT_SCHEMA, RawStore
from quaybook.storage.table import Table

log = logging.getLogger(__name__)


@dataclass
class Lake:
    """The tables under `root`, each created on first use.

    `seeds` maps table names to existing Parquet data that initializes those tables. `worker` distinguishes
    concurrent runs in the ledger, and `clock` supplies the ledger's timestamps.
    """

    spark: SparkSession
    root: str
    seeds: Mapping[str, str] = field(default_factory=dict)
    worker: str = "main"
    clock: Callable[[], datetime] = utc_now

    @classmethod
    def working_copy(
        cls, spark: SparkSession, data_dir: str, *table_names: str
    ) -> Lake:
        """Create a lake in the shared scratch directory, seeded from the named input tables without modifying them."""
        return cls(
            spark,
            new_checkpoint_path(spark, "lake"),
            {name: table_path(data_dir, name) for name in table_names},
        )

    @cached_property
    def ledger(self) -> Ledger:
        # Runs query the few unfinished jobs, so cluster by status to separate them from the finished ones.
        table = self.table(
            "job_ledger",
            LEDGER_SCHEMA,
            ["ingestion_id"],
            cluster_by=["bronze_status", "silver_status"],
        )
        return Ledger(table, self.worker, self.clock)

    @cached_property
    def store(self) -> RawStore:
        table = Table(
            self.spark,
            self._table_path("raw_objects"),
            STORED_OBJECT_SCHEMA,
            (),
            PARTITION_COLUMNS,
            ["file_path"],
        )
        seed_path = self.seeds.get("raw_objects")
        return RawStore(
            table,
            (
                self.spark.read.schema(RAW_OBJECT_SCHEMA).parquet(seed_path)
                if seed_path
                else None
            ),
        )

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> Table:
        """Return the named table, creating it if it does not exist."""
        return Table(
            self.spark,
            self._table_path(name),
            schema,
            key,
            partition_by,
            cluster_by,
            self.seeds.get(name),
        )

    def existing_table(self, name: str) -> Table | None:
        """Open the named table with its stored definition, or return None if it does not exist."""
        return Table.open(self.spark, self._table_path(name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with `df` and read it back."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    def report(self, name: str, df: DataFrame) -> MaterializedResult:
        """Write rows that need an operator's attention under `reports/{name}`, and log a warning if there are any."""
        result = save(
            df,
            f"{self.root}/reports/{name}/run={self.clock():%Y%m%dT%H%M%S}-{uuid4().hex[:8]}",
        )
        if result.count:
            log.warning(
                "%d %s, listed in %s",
                result.count,
                name.replace("_", " "),
                result.folder,
            )
        return result

    def _table_path(self, name: str) -> str:
        # Names can come from data, so encode each as a single directory name to prevent path traversal.
        return f"{self.root}/tables/{quote(name, safe='').replace('.', '%2E') or '%'}"
