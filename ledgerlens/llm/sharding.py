"""Sharding by size: contiguous ranges of atomic groups under the smallest feasible capacity.

Equal texts always share a shard. They hash to one of ``UNITS`` units, whose total sizes form
an ordered list of fixed length. A binary search finds the smallest capacity for which a greedy
pass over that list needs no more than the wanted number of shards; the list is cut there.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table, stored, text_or_empty

UNIT_BITS = 16
UNITS = 1 << UNIT_BITS
#: Rows that one task numbers at most, on average.
ROWS_PER_CELL = 500_000
LEAST_CELLS = 64


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Starts of shards 1, 2, ... in the ordered ``sizes``, so that the largest shard is as small as can be.

    Binary search for the smallest capacity that a greedy pass can keep with ``shards`` shards.
    Under that capacity each cut then goes as near to an even share of the rest as it can, so no
    shard is left empty only because an earlier one was filled to the brim.
    """
    ends = [0, *accumulate(sizes)]

    def reach(start: int, capacity: int) -> int:
        return bisect_right(ends, ends[start] + capacity) - 1

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
        return at == len(sizes)

    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)

    # earliest[k]: the first unit from which k shards can hold everything that follows
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - low))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        share = ends[at] + (ends[-1] - ends[at]) / left
        near = bisect_left(ends, share)
        if near > at + 1 and share - ends[near - 1] < ends[min(near, len(sizes))] - share:
            near -= 1
        at = max(at, earliest[left - 1], min(near, reach(at, low)))
        cuts.append(at)
    return cuts


def shard_rows(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every row a shard and a gapless slot in it.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 1; null counts as empty),
    ``text_crc32``, ``shard`` and ``slot``. Equal texts share a shard; a repeated row gets a slot
    of its own; shards may stay empty when there are fewer groups than shards.
    """
    text = text_or_empty(text_col)
    rows = stored(docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - UNIT_BITS).cast("int").alias("_unit"),
        F.monotonically_increasing_id().alias("_row")), "sizes")
    # At most UNITS rows, however large the corpus is.
    units = rows.groupBy("_unit").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).orderBy("_unit").collect()
    cuts = [units[c]["_unit"] if c < len(units) else UNITS for c in cut_points([u["size"] for u in units], shards)]
    cells = max(LEAST_CELLS, sum(u["n"] for u in units) // ROWS_PER_CELL)

    shard = sum(((F.col("_unit") >= c).cast("int") for c in cuts), F.lit(0))
    placed = rows.withColumn("shard", shard).withColumn("_cell", F.pmod(F.xxhash64("_row"), F.lit(cells)))
    # Slots: rows are numbered within small cells, and each cell starts where the one before it ends.
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_cell").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_row"))
    return placed.withColumn("_at", within).join(starts, ["shard", "_cell"]).select(
        id_col, "size", "text_crc32", "shard", (F.col("_start") + F.col("_at") - 1).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    return shard_rows(read_table(spark, root, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
