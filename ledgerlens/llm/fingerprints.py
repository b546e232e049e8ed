"""Document fingerprints: the k smallest hashes of a text's word shingles.

Two fingerprints are enough to estimate how much two texts resemble each other, how much of
one is contained in the other, and how many distinct shingles a text has. Fingerprints of parts
merge into the fingerprint of the whole, so they can be built piece by piece.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import WHITE_SPACE, read_table

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
#: Rows that stand in order within one window group, on average, and sampled ids per group.
ROWS_PER_RANGE = 100_000
SAMPLE_PER_RANGE = 20


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, k: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest 64-bit hashes of the text's shingles of ``words`` words, ascending.

    Words are separated by ASCII white space. A text with fewer words is one shingle; null counts as empty.
    """
    clean = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    hashes = F.transform(F.split(clean, WHITE_SPACE), lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        runs = F.transform(F.slice(h, 1, F.greatest(F.size(h) - (words - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, words)]))
        return F.when(F.size(h) < words, F.array(F.xxhash64(h))).otherwise(runs)

    return F.slice(F.sort_array(F.array_distinct(_let(hashes, shingles))), 1, k)


def merge_sketches(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of both texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts (0 to 1)."""
    return _let(merge_sketches(a, b, k), lambda both: F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def distinct_shingles(s: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact for sketches that are not full."""
    share = (F.element_at(s, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(s) < k, F.size(s).cast("double")).otherwise(F.lit(k - 1.0) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too (0 to 1)."""
    common = resemblance(a, b, k) * distinct_shingles(merge_sketches(a, b, k), k)
    return F.least(F.lit(1.0), common / distinct_shingles(a, k))


def as_text(s: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal digits, joined by commas."""
    return F.array_join(F.transform(s, lambda x: F.lower(F.hex(x))), ",")


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, Window]:
    """Place every row before its successor in descending order of the integer id.

    Ids are cut into ranges at sampled ids. A row whose id is such a cut also goes, marked
    ``_guard``, to the range above, whose last row it follows; the row with the largest id follows
    the very last one. So a window over one range finds each row's successor and no task sees all rows.
    """
    spark = docs.sparkSession
    n, low, high = docs.agg(F.count(F.lit(1)), F.min(id_col), F.max(id_col)).first()
    low, high = low or 0, high or 0
    ranges = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), n // ROWS_PER_RANGE)
    wanted = ranges * SAMPLE_PER_RANGE
    ids = sorted({r[0] - low for r in docs.select(id_col).where(F.col(id_col).isNotNull())
                  .sample(min(1.0, wanted / max(n, 1)), seed=11).collect()})
    cuts = sorted({ids[i * len(ids) // ranges] for i in range(1, ranges) if ids} - {high - low}) or [high - low + 2]  # no id is that large
    position = (F.coalesce(F.col(id_col), F.lit(low)) - low).cast("double")
    cut = Bucketizer(splitsArray=[[-float("inf"), *map(float, cuts), float("inf")]] * 2, inputCols=["_before", "_at"], outputCols=["_own", "_above"])
    placed = cut.transform(docs.select(id_col, text_col, position.alias("_at"), (position - 1).alias("_before")))
    guards = F.array_compact(F.array(
        F.struct(F.col("_own").alias("range"), F.lit(0).alias("guard")),
        F.when((F.col("_own") != F.col("_above")) & F.col(id_col).isNotNull(), F.struct(F.col("_above").alias("range"), F.lit(1).alias("guard"))),
        F.when(F.col(id_col) == high, F.struct(F.lit(0.0).alias("range"), F.lit(2).alias("guard")))))
    rows = placed.select(id_col, text_col, F.explode(guards).alias("_g")).select(
        id_col, text_col, F.col("_g.range").alias("_range"), F.col("_g.guard").alias("_guard"))
    order = Window.partitionBy("_range").orderBy("_guard", F.col(id_col).desc_nulls_last(), F.xxhash64(text_col))
    return rows, order


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them.

    The edit replaces the last third of a text (rounded down) by as many characters from the start
    of the next document in descending order of ``doc_id``, the last one being followed by the first.
    Null texts count as empty; rows with equal ids follow each other; a lone row follows itself.
    """
    rows, order = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 3) as int))"), F.substring(F.col("_next"), F.lit(1), third))
    own = (rows.withColumn("_next", F.coalesce(F.lead("text").over(order), F.lit("")))
           .select("doc_id", "_range", "_guard", F.xxhash64("text").alias("_hash"), F.length("text").cast("long").alias("n_chars"), "text", edited.alias("_edited"))
           .select("doc_id", "_range", "_guard", "_hash", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"), sketch(F.col("text")).alias("_own"), sketch(F.col("_edited")).alias("_new")))
    again = Window.partitionBy("_range").orderBy("_guard", F.col("doc_id").desc_nulls_last(), "_hash")
    return own.withColumn("_follows", F.lead("_own").over(again)).where("_guard = 0").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("_own")).alias("fingerprint"), as_text(F.col("_new")).alias("edited_fingerprint"),
        resemblance(F.col("_own"), F.col("_new")).alias("near_edited"), resemblance(F.col("_own"), F.col("_follows")).alias("near_next"),
        distinct_shingles(F.col("_own")).alias("shingles"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions, with their likeness."""
    return fingerprint_edits(read_table(spark, root, "documents"))
