"""Shared pieces of the corpus operators: table access, stored intermediate tables, text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path, ship_package

#: Runs of ASCII white space, the only characters that separate words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Spark's setting to remove a query's shuffle files when it has ended.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Texts that are held in Python at once, per task.
ROWS_AT_ONCE = 500


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Its shuffle files are removed once it is written. Later passes scan the stored columns instead of computing them again, and a lost
    executor takes no part of them with it.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, name), spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


_KEPT: dict[tuple, object] = {}
_ASKED: list[tuple] = []


def kept_by_worker(make: Callable[[str], object], path: str) -> object:
    """``make(path)``, kept by this Python worker for its next tasks until a task of another kind runs there."""
    key = (make.__qualname__, path)
    _ASKED.append(key)
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make(path)
    return _KEPT[key]


def release_unasked() -> None:
    """Free what earlier tasks left in this worker unless the present one has asked for it."""
    if not _ASKED:
        _KEPT.clear()
    _ASKED.clear()


def map_batches(df: DataFrame, schema: str, prepare: Callable[[], Callable[[pa.RecordBatch], dict[str, list]]]) -> DataFrame:
    """Run a Python function over Arrow batches of ``df``.

    ``prepare`` is called once per task and returns the function for its batches, so
    tables and caches are built once. That function returns columns by name.
    """
    ship_package(df.sparkSession)
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow_schema = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = prepare()
        release_unasked()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                columns = step(batch.slice(start, ROWS_AT_ONCE))
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type) for f in arrow_schema],
                    schema=arrow_schema)

    return df.mapInArrow(run, schema)
