"""How text filters interact: what each one removes, alone and after others, for every order of applying them.

A document fails some of five filters. It survives a subset of them if it fails none in it, so its fate under all 32
subsets is one 32-bit word. Counting each bit over all words gives every subset's survivors at once,
and from these follows what any order of the filters keeps, removes or finds already gone. Bits are
counted by carry-save addition: three words become one of sums and one of carries that weigh twice as much,
until two are left for each weight.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import map_batches, read_table, stored, text_or_empty
from ledgerlens.session import ship_package

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
#: Words a text needs; least share of different words; most capital letters among all characters (both in percent).
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 2
CAPITAL, SYMBOL = regex.compile(r"[A-Z]+"), regex.compile(r"[#$%&*|]")
#: The word of a document by the set of filters that it fails: bit s is set if it survives subset s.
SURVIVES = np.array([sum(1 << s for s in range(SUBSETS) if not s & fails) for fails in range(SUBSETS)], dtype=np.uint32)
COUNTS = "part string, step int, filter_order string, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def text_failures(text: str) -> int:
    """Bits of the filters that look at one text: few words (A), few different words (B), many capitals (C), symbols (D)."""
    words = text.encode("utf-8", "replace").split()  # bytes are split at ASCII white space only
    capitals = sum(len(run) for run in CAPITAL.findall(text))
    return ((len(words) < LEAST_WORDS) | (100 * len(set(words)) < LEAST_DISTINCT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS * len(text)) << 2 | (SYMBOL.search(text) is not None) << 3)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """For each of the 32 bits, the number of words that have it set."""
    total, weight = np.zeros(32, dtype=np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate([either ^ c, words[3 * third:]])
        total += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return total


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and the bits of the failed filters of every row of ``docs``.

    The last filter (E) fails a text that a smaller ``doc_id`` has too. Only digests are compared between
    documents, and by group only the smallest id is kept, so copies of one text can be any number.
    """
    def prepare():
        def step(batch):
            texts = batch.column(2).to_pylist()
            return {"doc_id": batch.column(0), "part": batch.column(1), "fails": [text_failures(t) for t in texts],
                    "digest": [hashlib.blake2b(t.encode("utf-8", "replace"), digest_size=16).digest() for t in texts]}
        return step

    # A row without an id comes after all others.
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2 ** 63 - 1)).alias("doc_id"), text_or_empty("source").alias("part"), text_or_empty("text"))
    single = stored(map_batches(rows, "doc_id long, part string, fails int, digest binary", prepare), "text-failures")
    first = single.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(0))
    return single.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.col("fails").bitwiseOR(F.coalesce("_first", F.lit(1 << 4))).alias("fails"))


def subset_survivors(failed: DataFrame) -> DataFrame:
    """Survivors of every subset of the filters by ``part``: all, the ``good`` and the ``toxic`` ones.

    Each batch is counted where it lies; only its counts are shuffled.
    """
    ship_package(failed.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            code, words = parts.indices.to_numpy(), SURVIVES[batch.column(1).to_numpy()]
            marks = [np.ones(len(code), dtype=bool), *(batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))]
            order = np.argsort(code, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(code[order])) + 1) if len(order) else []:
                counts = [bit_counts(words[rows[mark[rows]]]) for mark in marks]
                yield pa.RecordBatch.from_arrays([pa.array([parts.dictionary[code[rows[0]]].as_py()] * SUBSETS),
                                                  pa.array(range(SUBSETS), pa.int32()), *map(pa.array, counts)],
                                                 ["part", "subset", "n", "good", "toxic"])

    counted = failed.select("part", "fails", "good", "toxic").mapInArrow(count, "part string, subset int, n long, good long, toxic long")
    return counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def order_rows(part: str, n: list[int], good: list[int], toxic: list[int]) -> list[tuple]:
    """One row for each step of each order of the filters, from the survivors of all subsets."""
    rows, every, shares = [], SUBSETS - 1, dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            after, removed = before | bit, n[before] - n[before | bit]
            shares[name] += removed
            rows.append((part, step, "".join(order), n[after], removed, n[0] - n[bit] - removed, n[every ^ bit] - n[every],
                         good[before] - good[after], toxic[before] - toxic[after]))
            before = after
    return [(*r, shares[r[2][r[1] - 1]]) for r in rows]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does in every order, by ``part`` (the source; a null one is the empty string).

    For each of the 120 orders and its five steps: documents ``kept`` after the step, ``removed`` in it, ``redundant``
    (fail its filter but are gone already), ``unique_fails`` (fail no other filter), ``good_lost`` and
    ``toxic_lost`` (removed ones by label) and ``shapley`` (removed by this filter, added up over all orders).

    A null text is an empty one. Rows without an id count as copies only of rows before them, which have one. Documents without labels
    are neither good nor toxic; with several labels, one that says so is enough. An empty table gives no rows.
    """
    marked = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failed = failures(docs).join(marked, "doc_id", "left").select(
        "part", "fails", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    by_part = subset_survivors(failed).groupBy("part").agg(F.sort_array(F.collect_list(F.struct("subset", "n", "good", "toxic"))).alias("s")) \
        .select("part", *[F.col(f"s.{c}").alias(c) for c in ("n", "good", "toxic")])

    def prepare():
        def step(batch):
            rows = [r for part in zip(*(c.to_pylist() for c in batch.columns)) for r in order_rows(*part)]
            return dict(zip([c.split()[0] for c in COUNTS.split(", ")], map(list, zip(*rows))))
        return step

    return map_batches(by_part, COUNTS, prepare).select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                                        "good_lost", "toxic_lost", "shapley")


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents with their labels."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
