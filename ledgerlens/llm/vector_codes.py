"""Compressing vectors: each is cut into 16 parts, and each part is replaced by its nearest entry of a learned codebook.

The nearest entry is found by equal-average search. The squared gap between two component sums, divided by the
number of components, never exceeds the squared distance. So the entries are sorted by their sums, and from
a part's own sum the search goes outward on both sides until that bound is strictly above the best distance.
All arithmetic is on integers, so results don't depend on how the rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table, stored
from ledgerlens.session import ship_package

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Beyond this, a component times the vector's length could overflow the 64-bit sums of squared distances.
LARGEST = 2.0 ** 24


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest of ``entries`` for each row of ``parts``; ties go to the lower index."""
    n, width = parts.shape
    sums = entries.sum(1)
    order = np.argsort(sums, kind="stable")
    ranked, sums, own = entries[order], sums[order], parts.sum(1)
    start = np.searchsorted(sums, own)
    best, found = np.full(n, np.iinfo(np.int64).max), np.full(n, len(entries))
    for step in (-1, 1):  # down from the entry below the part's sum, then up from the one at or above it
        rows, at = np.arange(n), start - (step < 0)
        while len(rows):
            inside = (at >= 0) & (at < len(entries))
            rows, at = rows[inside], at[inside]
            gap = own[rows] - sums[at]
            # Divided and rounded up, since the other side times the width could overflow. Equal bounds go on: a tie may have a lower index.
            near = (gap * gap + width - 1) // width <= best[rows]
            rows, at = rows[near], at[near]
            away = parts[rows] - ranked[at]
            distance, index = (away * away).sum(1), order[at]
            better = (distance < best[rows]) | (distance == best[rows]) & (index < found[rows])
            best[rows[better]], found[rows[better]] = distance[better], index[better]
            at = at + step
    return found, best


def components(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The vectors of a batch as rows x parts x components."""
    return batch.column(batch.num_columns - 1).flatten().to_numpy().reshape(batch.num_rows, PARTS, width // PARTS)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and integer components ``v`` of the rows with a whole, finite vector.

    Others are dropped: null vectors, null or non-finite components, components that times the length exceed ``LARGEST``, and
    lengths that don't divide by 16.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x).cast("double") * F.size("embedding") <= LARGEST))
    return vectors.where(fine & (F.size("embedding") > 0) & (F.size("embedding") % PARTS == 0)).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("v"))


def first_vectors(kept: DataFrame) -> list:
    """The vectors with the smallest ids, as many as a codebook has entries; a repeated id's in order of their components."""
    return kept.orderBy(F.col("vec_id").asc_nulls_last(), "v").select("v").limit(ENTRIES).collect()


def refine(kept: DataFrame, books: np.ndarray) -> np.ndarray:
    """Move each entry to the mean, rounded down, of the parts nearest to it; entries without parts stay.

    Tasks send sums for each entry, never vectors; what reaches the driver has the codebooks' size.
    """
    width = books.shape[2] * PARTS

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], dtype=np.int64), np.zeros(books.shape, dtype=np.int64)
        for batch in batches:
            rows = components(batch, width)
            for p in range(PARTS):
                code, _ = nearest_entries(rows[:, p], books[p])
                counts[p] += np.bincount(code, minlength=books.shape[1])
                for i in range(books.shape[2]):  # doubles hold the sums of a batch exactly
                    sums[p, :, i] += np.bincount(code, rows[:, p, i], books.shape[1]).astype(np.int64)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                                         ["part", "entry", "n", "sums"])

    total = kept.select("v").mapInArrow(add, "part long, entry long, n long, sums array<long>") \
        .select("part", "entry", "n", *[F.col("sums")[i].alias(f"s{i}") for i in range(books.shape[2])]) \
        .groupBy("part", "entry").agg(F.sum("n"), *[F.sum(f"s{i}") for i in range(books.shape[2])]).collect()  # a row per entry at most
    moved = books.copy()
    for part, entry, n, *sums in total:
        moved[part, entry] = [s // n for s in sums]
    return moved


def compress(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all usable vectors (see ``usable_vectors``) under codebooks that are refined in ``rounds`` passes.

    Each part's codebook starts as that part of the vectors with the 64 smallest ids. Returns ``vec_id``, ``code`` (two hex digits a
    part), ``error`` (squared distances, summed), ``label_error`` (the errors of all rows with that label, null being one) and
    ``codebooks_sha256``. Repeated ids are rows of their own; of vectors with different lengths those count that are as long
    as the one with the smallest id. An empty table stays empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, label {vectors.schema['label'].dataType.simpleString()}, code string, error long"
    kept = usable_vectors(vectors)
    start = first_vectors(kept)
    if not start:
        return spark.createDataFrame([], schema + ", label_error long, codebooks_sha256 string")
    width = len(start[0]["v"])
    kept = kept.where(F.size("v") == width)
    if any(len(r["v"]) != width for r in start):
        start = first_vectors(kept)
    books = np.array([r["v"] for r in start], dtype=np.int64).reshape(len(start), PARTS, width // PARTS).transpose(1, 0, 2)
    for _ in range(rounds):
        books = refine(kept, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = components(batch, width)
            codes, errors = zip(*(nearest_entries(rows[:, p], books[p]) for p in range(PARTS)))
            hexed = [c.tobytes().hex() for c in np.stack(codes, 1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(hexed, pa.string()), pa.array(sum(errors))],
                                             ["vec_id", "label", "code", "error"])

    coded = stored(kept.mapInArrow(encode, schema), "vector-codes")
    by_label = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    # Stored, the sums have a known size, by which Spark chooses how to join them.
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress(read_table(spark, root, "embeddings"))
