"""Writing model tables with their declared schemas.

Tables live under the session's shared folder (``spark.checkpoint.dir``) and
are never overwritten in place: every write goes to a new version folder,
and a version becomes current only when its name is appended to the table's
``_published`` log after the write has finished. Readers take the latest
published version, so they never see a half-written table, and a rerun
replaces a table without deleting anything an earlier run wrote.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.session import output_dir

log = logging.getLogger("starledger")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to exactly the declared columns and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def new_version() -> str:
    """A version name that sorts in creation order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    """A table stored as immutable versions with an append-only publish log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: str) -> str:
        return f"{self.root}/v={version}"

    def publish(self, version: str) -> None:
        self.spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("append").text(
            f"{self.root}/_published"
        )

    def current(self) -> str | None:
        try:
            row = self.spark.read.text(f"{self.root}/_published").agg(F.max("value")).first()
        except AnalysisException:
            return None
        return row[0] if row else None

    def write(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as a new version, publish it and return its path."""
        version = new_version()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(version))
        self.publish(version)
        return self.path(version)

    def read(self) -> DataFrame:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.spark.read.parquet(self.path(version))


def write_table(spark: SparkSession, name: str, df: DataFrame, schema: T.StructType,
                partition_by: tuple[str, ...] = (), path: str | None = None) -> DataFrame:
    """Write table ``name`` from ``df`` (conformed to ``schema``) and return
    the written table read back with that schema.

    Without ``path`` the table is a new published version of
    ``tables/<name>``; with ``path`` it is written to that new folder.
    """
    extra = [c for c in partition_by if c not in schema.fieldNames()]
    out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *extra)
    if path is None:
        target = VersionedTable(spark, output_dir(spark, "tables", name)).write(out, partition_by)
    else:
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        target = path
    return read_table(spark, target, schema)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(path), schema)


class StarVersions(VersionedTable):
    """Versions of the whole star schema: one folder per version holding all
    nine tables, published once every table is written."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root or output_dir(spark, "star"))

    def new_version(self) -> str:
        return new_version()

    def table_path(self, version: str, table: str) -> str:
        return f"{self.path(version)}/{table}"

    def publish(self, version: str) -> None:
        super().publish(version)
        log.info("published star schema version %s", version)
