"""Exact de-duplication: runs of text digests merged in rounds, smallest identifier kept.

Every row gets the SHA-256 of its white-space-normalised text and joins one of many runs.
Each run is reduced to one entry per digest; then, round by round, ``FAN_IN`` runs at a time
are merged and reduced again until one run is left. A text that makes up a third of the
corpus is thus spread over all runs, and what moves between rounds is one entry per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import WHITE_SPACE, read_table, stored, text_or_empty

RUNS = 256
FAN_IN = 16
KEY = ["_digest", "_check"]


def merge_runs(entries: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """Merge runs (``_run``) of entries (digest, smallest row, count) until one remains.

    The digest is verified by a second, independent hash at every level: entries merge only
    if both agree.
    """
    while runs > 1:
        runs = max(1, runs // fan_in)
        entries = (entries.withColumn("_run", F.col("_run") % runs)
                   .groupBy(*KEY, "_run").agg(F.min("_keep").alias("_keep"), F.sum("_n").alias("_n")))
    return entries.drop("_run")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add to every row's id the group of equal texts it belongs to.

    Returns ``id_col``, ``_row`` (the row's own number), ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``. Texts are equal when they are identical after each run of ASCII white
    space became one space; a null text counts as empty. The smallest id stays; null ids come
    last, and of rows that repeat an id exactly one is kept. An empty table gives an empty result.
    """
    normal = F.regexp_replace(text_or_empty(text_col), WHITE_SPACE, " ")
    rows = stored(
        docs.select(F.col(id_col).alias("_id"), F.monotonically_increasing_id().alias("_row"), normal.alias("_text"))
        .select("_id", "_row", F.unhex(F.sha2("_text", 256)).alias("_digest"), F.xxhash64("_text").alias("_check"))
        .withColumn("_run", F.pmod(F.xxhash64("_row"), F.lit(RUNS)).cast("int")), "digests")
    runs = rows.groupBy(*KEY, "_run").agg(
        F.min(F.struct(F.col("_id").isNull().alias("last"), F.col("_id").alias("id"), F.col("_row").alias("row"))).alias("_keep"),
        F.count(F.lit(1)).alias("_n"))
    # The answer travels back the way the entries came: to each run first, then to its rows.
    answers = runs.select(*KEY, "_run").join(merge_runs(runs), KEY)
    return rows.join(answers, [*KEY, "_run"]).select(
        F.col("_id").alias(id_col), "_row", F.col("_keep.id").alias("keep_id"), F.col("_n").alias("group_size"),
        (F.col("_row") == F.col("_keep.row")).alias("kept"), F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each group of equal texts: the one with the smallest id, all columns as they were."""
    def key(digest):
        return F.concat(digest, F.lit(":"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))

    name = "_key"
    while name in docs.columns:
        name = f"_{name}"
    kept = exact_groups(docs, id_col, text_col).where("kept").select(key(F.col("text_sha256")).alias(name))
    digest = F.sha2(F.regexp_replace(text_or_empty(text_col), WHITE_SPACE, " "), 256)
    # Repeated rows have one key; the join then reuses the partitioning by that key.
    return docs.withColumn(name, key(digest)).dropDuplicates([name]).join(kept, name, "left_semi").drop(name)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id of the copy that stays, the size of its group and its digest."""
    return exact_groups(read_table(spark, root, "documents")).drop("_row")
