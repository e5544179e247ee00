"""Shared parts of the text operators: reading tables, batches of bounded
size for Python tasks, and tables written to the shared folder to cut lineage."""

from __future__ import annotations

import ctypes
import gc
import shutil
import tempfile
import weakref
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

import starledger
from starledger.session import run_dir

BATCH_BYTES = 1 << 18
_SHIPPED: weakref.WeakSet[SparkContext] = weakref.WeakSet()
# Tables written by this process, with their folders.
_STORED: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def ship_package(context: SparkContext) -> None:
    """Send this package to the executors once per application, so that
    Python tasks find it without an installation there."""
    if context not in _SHIPPED:
        package = Path(starledger.__file__).parent
        if package.is_dir():
            target = tempfile.mkdtemp(prefix="starledger-package-")
            context.addPyFile(shutil.make_archive(f"{target}/starledger", "zip", package.parent, package.name))
        _SHIPPED.add(context)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps neither repeat its work nor depend on executors that may be lost."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _STORED[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once nothing will
    read it again, to free its disk before the next step."""
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(_STORED.pop(table))
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def told_apart(docs: DataFrame, key: str, text: str, name: str) -> DataFrame:
    """``docs`` with a column ``name`` that differs between documents and is
    the same in every pass over them.

    That is the key, unless a key is null or repeats; then the text's hash
    joins it. So rows equal in key and text are one document delivered twice,
    and one key with two texts stands for two documents.
    """
    used = docs.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("rows")).where("rows > 1 OR key IS NULL")
    if used.isEmpty():
        return docs.withColumn(name, F.col(key))
    return docs.withColumn(name, F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash")))


def one_of_each(docs: DataFrame, name: str) -> DataFrame:
    """One row per document of ``docs``, told apart by the column ``name``
    that ``told_apart`` gave."""
    return docs.dropDuplicates([name]) if isinstance(docs.schema[name].dataType, T.StructType) else docs


def slices(batch: pa.RecordBatch, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` of about ``most`` bytes, a longer row alone."""
    rows = batch.num_rows
    step = max(1, min(rows, int(rows * most / max(batch.nbytes, 1)))) if rows else 0
    start = 0
    while start < rows:
        count = min(step, rows - start)
        while count > 1 and batch.slice(start, count).nbytes > 2 * most:
            count = (count + 1) // 2
        yield batch.slice(start, count)
        start += count


def return_memory() -> None:
    """Give memory that this process no longer uses back to the system. Spark
    keeps Python workers for later stages, whose tasks need it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # absent outside glibc
    if trim is not None:
        trim(0)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]], schema: str) -> DataFrame:
    """Apply ``run`` to the Arrow batches of each partition. It yields
    dictionaries of equally long columns that follow ``schema``."""
    ship_package(df.sparkSession.sparkContext)
    fields = to_arrow_schema(T._parse_datatype_string(schema))

    def arrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in run(batches):
            arrays = [columns[f.name] for f in fields]
            yield pa.RecordBatch.from_arrays(
                [a.cast(f.type) if isinstance(a, pa.Array) else pa.array(a, type=f.type) for a, f in zip(arrays, fields)],
                schema=fields)
        return_memory()

    return df.mapInArrow(arrow, schema)


def map_slices(df: DataFrame, work: Callable[[pa.RecordBatch], Iterable[dict]], schema: str) -> DataFrame:
    """As ``map_batches``, for ``work`` that looks at rows apart from each
    other: it gets slices of bounded size."""
    return map_batches(df, lambda batches: (
        columns for batch in batches for part in slices(batch) for columns in work(part)), schema)
