"""Exporting tables as headered CSV folders and checking the round trip.

Each table becomes one folder of CSV part files, each with a header line.
Reading a folder back with the table's declared schema must give exactly the
written multiset of rows: nulls are written as empty fields, empty strings
as a quoted empty field, decimals and dates in their plain text forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Ids and names keep surrounding spaces (' LC105' is not 'LC105').
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On read, a quoted empty field would otherwise become null like an
# unquoted one; it is read as a private-use marker and turned back into "".
EMPTY_MARKER = "\ue000"
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": EMPTY_MARKER}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path``."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    raw = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: whether ``a`` and ``b`` hold the same multiset of rows.

    Each distinct row is counted up on one side and down on the other, so
    every row crosses the network once and no table is gathered anywhere.
    """
    signed = a.withColumn("_n", F.lit(1)).unionByName(b.select(*a.columns).withColumn("_n", F.lit(-1)))
    surplus = signed.groupBy(*a.columns).agg(F.sum("_n").alias("_n"))
    return surplus.agg(F.coalesce(F.bool_and(F.col("_n") == 0), F.lit(True)).alias("same"))


def export_and_check(spark: SparkSession, name: str, df: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as CSV and return (table_name, rows_written,
    round_trip_ok) computed from the files."""
    write_csv(df, path)
    back = read_csv(spark, path, schema)
    rows = back.agg(F.count(F.lit(1)).alias("rows_written"))
    ok = same_rows(df, back)
    return rows.crossJoin(ok).select(
        F.lit(name).alias("table_name"), "rows_written", F.col("same").alias("round_trip_ok")
    )
