"""Stored tables: the feature store and append-only serving tables.

Stores are Parquet folders written by one job at a time. Appends are idempotent:
a row whose key is already stored is never written again, so a replayed or
resumed load changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlens.operators.features import FEATURE_COLUMNS


def write_features(features_with_ts: DataFrame, path: str) -> None:
    """Write feature rows partitioned by UTC booking date (needs a ``timestamp`` column).

    The rows are rebalanced on the date first (Spark's REBALANCE hint), so each write
    task holds few dates and the store gets about one file per date instead of one
    per (task, date) pair. Adaptive execution splits a busy date over several tasks
    and merges small ones, without an extra pass to sample the input.
    """
    (features_with_ts.withColumn("booking_date", F.to_date("timestamp"))
     .select("transaction_id", *FEATURE_COLUMNS, "booking_date")
     .hint("rebalance", "booking_date")
     .write.mode("overwrite").partitionBy("booking_date").parquet(path))


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("transaction_id", *FEATURE_COLUMNS)


def exists(spark: SparkSession, path: str, kind: str = "parquet") -> bool:
    """Whether Spark can read ``path``, which may lie in any store, as files of that ``kind``."""
    try:
        spark.read.format(kind).load(path).schema
        return True
    except AnalysisException:
        return False


def load_or_build_features(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Stored features when the store exists, else build, store and return the stored rows."""
    if not exists(spark, path):
        write_features(build(), path)
    return read_features(spark, path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored table, or an empty one with ``schema`` when nothing is stored yet."""
    if exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def append_absent(spark: SparkSession, path: str, new_rows: DataFrame, key: list[str], schema: str) -> DataFrame:
    """Append rows whose key is not stored yet (first row per key within the batch wins by key order).

    Returns the rows actually appended. Existing keys always win over new ones.
    """
    stored = read_or_empty(spark, path, schema)
    cols = [f.split()[0] for f in schema.split(",")]
    fresh = new_rows.select(*cols).dropDuplicates(key).join(stored.select(*key), key, "left_anti")
    # Materialise before writing: the rows depend on the table being appended to.
    fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").parquet(path)
    return fresh


# ---------------------------------------------------------------- chunks committed as a whole

def committed(spark: SparkSession, path: str) -> dict[str, str]:
    """Chunks that are completely written to the store at ``path``, with the folder that holds each."""
    return {r["chunk"]: r["folder"] for r in read_or_empty(spark, os.path.join(path, "commits"), "chunk string, folder string").collect()}


def commit_chunk(spark: SparkSession, path: str, chunk: str, tables: dict[str, DataFrame]) -> None:
    """Write the rows of one chunk to several tables of a store; readers see all of them or none.

    Each attempt has a folder of its own. Its name is recorded last, so what a stopped attempt left behind is never read, and
    the chunk can simply be written again, also by another application.
    """
    folder = uuid.uuid4().hex
    for name, rows in tables.items():
        rows.write.parquet(os.path.join(path, name, folder))
    spark.createDataFrame([(chunk, folder)], "chunk string, folder string").coalesce(1).write.mode("append").parquet(os.path.join(path, "commits"))


def read_chunks(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    """All committed rows of one table of a store."""
    folders = [os.path.join(path, name, folder) for folder in committed(spark, path).values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
