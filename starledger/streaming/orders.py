"""Structured Streaming over sales rows arriving in load order.

Sales rows arrive as Parquet files in a folder, in ``loaded_at`` order. Every
job here counts each order once, by its first complete row: the least by
(loaded_at, sheet, source_file, row_no). Rows may arrive long after their
order date; nothing is dropped as late, so there is no watermark and the
per-order state lives as long as the stream.

The per-order state is a streaming aggregation, all on the JVM:
``min(struct(first-row ordering, order columns, batch time))`` and the span of
batch times in which the order appeared. Spark fixes one time for each
micro-batch and repeats it in a replay, so it tells a batch's own rows from
those before it. In update mode each micro-batch emits the orders it touched.
Each batch then

1. writes the current first rows of those orders that are new or whose first
   row changed to the change log,
2. derives signed changes to the counted orders: +1 for every logged row, and
   -1 for the earlier first row of an order that was counted before, looked up
   in the change log.

With rows arriving in load order no first row is ever replaced, the change log
is not looked through, and a batch costs work proportional to the batch, not
to the stream.

Exactly-once output: every write of batch ``id`` goes to a new folder
``batch=<id>/attempt=<version>``. A batch replayed after a failure
recomputes the same data from the same offsets and state; readers take one
attempt per batch (the latest), and the change-log readers are idempotent
(min), so a replay never double counts and nothing is deleted.
Spark's checkpoint commits the batch, and its state, only after the writes;
a restart resumes after the last committed batch.

The state grows with the number of orders, so it lives in RocksDB on the
executors' disks unless the session names another state store: the in-memory
store copies all orders for every batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger import schemas
from starledger.plans.storage import new_version
from starledger.schemas import ORDER_COLUMNS

# The ordering that picks an order's first row.
FIRST_ROW_ORDER = ["loaded_at", "sheet", "source_file", "row_no"]

# Money is summed through the changes as whole ten-thousandths, exact in a
# long, and turned back into decimal(38,4) at the end.
UNITS_PER_MONEY = 10000

STATE_STORE = "spark.sql.streaming.stateStore"
# Each batch saves its changes only, and all stores of an executor share one
# bound on memory outside the heap.
STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# Order columns that a job over whole orders keeps.
ALL_COLUMNS = tuple(ORDER_COLUMNS[1:])


def log_schema(columns: Sequence[str]) -> str:
    """Schema of a change log that keeps ``columns`` of each first row."""
    kept = ",".join(f"{c}:{schemas.SALES_ORDERS[c].dataType.simpleString()}" for c in [*FIRST_ROW_ORDER, *columns])
    return f"order_id string, first struct<{kept},batch_time:timestamp>, existed boolean"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within the block keep their state in RocksDB, unless the
    session names a state store of its own."""
    own = spark.conf.get(f"{STATE_STORE}.providerClass", None) is not None
    added = {} if own else {k: v for k, v in STATE_SETTINGS.items() if spark.conf.get(k, None) is None}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def arrivals(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Complete sales rows streamed from ``source_dir`` with the time of their batch."""
    stream = (
        spark.readStream.schema(schemas.SALES_ORDERS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    complete = " AND ".join(f"`{c}` IS NOT NULL" for c in ORDER_COLUMNS)
    return stream.where(complete).withColumn("batch_time", F.current_timestamp())


def first_rows(rows: DataFrame, columns: Sequence[str] = ALL_COLUMNS) -> DataFrame:
    """Per order id: ``columns`` of its least row so far, whether an earlier
    batch had the order, and whether the least row came with this batch."""
    now = F.current_timestamp()
    return rows.groupBy("order_id").agg(
        F.min(F.struct(*FIRST_ROW_ORDER, *columns, "batch_time")).alias("first"),
        F.min("batch_time").alias("since"),
        F.max("batch_time").alias("until"),
    ).select(
        "order_id",
        "first",
        ((F.col("since") != now) | (F.col("until") != now)).alias("existed"),
        (F.col("first.batch_time") == now).alias("arrived"),
    )


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        fields = StructType.fromDDL(schema)
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def latest_attempt(rows: DataFrame) -> DataFrame:
    """The rows of the latest attempt of the highest batch."""
    top = rows.agg(F.max(F.struct("batch", "attempt")).alias("_top"))
    return rows.join(
        F.broadcast(top), (F.col("batch") == F.col("_top.batch")) & (F.col("attempt") == F.col("_top.attempt"))
    )


class Snapshots:
    """Versions of a small table, one per micro-batch, each complete.

    ``<root>/batch=<id>/attempt=<version>`` holds the table after that batch;
    the latest attempt counts. The version written last is remembered, so the
    next batch opens that one alone; only the first batch after a start looks
    through the earlier ones.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._written: tuple[int, str] | None = None

    def before(self, batch_id: int | None) -> DataFrame:
        """The table as of the last batch before ``batch_id`` (or the last one)."""
        if self._written is not None and (batch_id is None or self._written[0] < batch_id):
            return self.spark.read.schema(self.schema).parquet(self._written[1])
        found = _read_or_empty(self.spark, self.root, self.schema + ", batch long, attempt string")
        prior = found if batch_id is None else found.where(F.col("batch") < batch_id)
        return latest_attempt(prior).drop("batch", "attempt", "_top")

    def latest(self) -> DataFrame:
        """The table after the highest batch written."""
        return self.before(None)

    def write(self, batch_id: int, df: DataFrame) -> None:
        path = f"{self.root}/batch={batch_id}/attempt={new_version()}"
        df.write.parquet(path)
        self._written = (batch_id, path)


class OrderLog:
    """Change log of first rows, with the order columns that a job needs."""

    def __init__(self, spark: SparkSession, root: str, columns: Sequence[str] = ALL_COLUMNS):
        self.spark, self.columns, self.schema = spark, columns, log_schema(columns)
        self.changes_dir = f"{root.rstrip('/')}/changes"

    def changes(self) -> DataFrame:
        """Every logged first row, with the batch that logged it."""
        return _read_or_empty(self.spark, self.changes_dir, f"{self.schema}, batch long, attempt string")

    def first_rows(self) -> DataFrame:
        """``order_id`` and ``first``, the least logged row, of every order.

        The state lets an order into the log a second time only if an earlier
        row replaced its first one, and marks that row. Without such rows
        the log is read as it is, with one attempt of each batch.
        """
        logged = self.changes()
        if not logged.where("existed").isEmpty():
            return logged.groupBy("order_id").agg(F.min("first").alias("first"))
        attempts = logged.groupBy("batch").agg(F.max("attempt").alias("attempt"))
        return logged.join(F.broadcast(attempts), ["batch", "attempt"]).select("order_id", "first")

    def record(self, touched: DataFrame, batch_id: int) -> DataFrame:
        """Write this batch's new and changed first rows and return them."""
        path = f"{self.changes_dir}/batch={batch_id}/attempt={new_version()}"
        touched.where("arrived").select("order_id", "first", "existed").write.parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def signed_changes(self, now: DataFrame, batch_id: int) -> DataFrame:
        """What the recorded rows of a batch change in the counted orders."""
        both = now.select(F.lit(1).alias("_sign"), "first")
        replaced = now.where("existed").select("order_id")
        if not replaced.isEmpty():
            previous = (
                self.changes()
                .where(F.col("batch") < batch_id)
                .join(replaced, "order_id", "left_semi")
                .groupBy("order_id")
                .agg(F.min("first").alias("first"))
            )
            both = both.unionByName(previous.select(F.lit(-1).alias("_sign"), "first"))
        return both.select(
            *[F.col(f"first.{c}").alias(c) for c in self.columns if c not in ("quantity", "price")],
            F.col("_sign").cast("long").alias("orders"),
            (F.col("_sign") * F.col("first.quantity")).cast("long").alias("quantity"),
            (F.col("_sign") * F.col("first.quantity") * F.col("first.price") * UNITS_PER_MONEY)
            .cast("long")
            .alias("units"),
        )


def run_to_end(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    log_dir: str,
    on_changes: Callable[[DataFrame, int], None] | None = None,
    files_per_batch: int = 1,
    columns: Sequence[str] = ALL_COLUMNS,
) -> OrderLog:
    """Process every file now in ``source_dir`` and stop.

    ``on_changes`` receives each batch's signed changes to the counted
    orders. State and log hold ``columns`` of an order only, which must
    include quantity and price for ``on_changes``. A later call with the same
    folders resumes after the last committed batch.
    """
    log = OrderLog(spark, log_dir, columns)

    def on_batch(touched: DataFrame, batch_id: int) -> None:
        now = log.record(touched, batch_id)
        if on_changes is not None:
            on_changes(log.signed_changes(now, batch_id), batch_id)

    with state_on_disk(spark):
        query = (
            first_rows(arrivals(spark, source_dir, files_per_batch), columns)
            .writeStream.outputMode("update")
            .foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return log
