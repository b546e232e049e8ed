"""Passages that several documents share, by a sparse suffix array.

Of all suffixes of all texts, only those are kept that start where the content itself selects a place (the
smallest hash of ``SEED`` words within a window). Copies of a passage select the same places, and one of them
lies so near to its start that ``ANCHOR`` words after it are still shared. The kept suffixes are
sorted; neighbours are compared and their match is extended word by word, to the right and to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import map_batches, read_table, text_or_empty
from ledgerlens.llm.shingles import runs, word_hashes

LEAST_WORDS = 50
SEED = 8
#: Words that neighbours in the suffix array share at least, and words that are looked at on either side of them.
ANCHOR = 25
AROUND = LEAST_WORDS - ANCHOR
WINDOW = LEAST_WORDS - ANCHOR + 1


def kept_suffixes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start words of the kept suffixes, the hash of their first ``ANCHOR`` words, and the words around these.

    The surroundings are 16-bit hashes: first those that follow, then those before, nearest first; 0 stands for no word.
    """
    words = word_hashes(text.encode("utf-8", "replace"))[0]
    if len(words) < LEAST_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, 2 * AROUND), np.uint16)
    seeds = np.lib.stride_tricks.sliding_window_view(runs(words, SEED), WINDOW)
    at = np.unique(seeds.argmin(1) + np.arange(len(seeds)))
    at = at[at + ANCHOR <= len(words)]
    short = np.concatenate([np.zeros(AROUND, np.uint16), (words % np.uint64(65535) + np.uint64(1)).astype(np.uint16), np.zeros(AROUND, np.uint16)])
    step = np.arange(AROUND)
    places = np.concatenate([AROUND + ANCHOR + step, AROUND - 1 - step])
    return at, runs(words, ANCHOR)[at], short[at[:, None] + places]


def shared_words(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words neighbours share after and before their common ones, row by row."""
    same = (a == b) & (a > 0)
    return np.logical_and.accumulate(same[:, :AROUND], 1).sum(1), np.logical_and.accumulate(same[:, AROUND:], 1).sum(1)


def _matches(key: np.ndarray, row: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each suffix: words shared after and before with the better neighbour from another document, and that neighbour (or -1)."""
    n = len(key)
    border = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (row[1:] != row[:-1]), [True]]))
    run = np.repeat(np.arange(len(border) - 1), np.diff(border))
    best, after, before, partner = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, -1)
    for other in (border[run] - 1, border[run + 1]):
        mine = np.flatnonzero((other >= 0) & (other < n))
        mine = mine[key[mine] == key[other[mine]]]
        right, left = shared_words(around[mine], around[other[mine]])
        better = right + left > best[mine]
        mine, right, left = mine[better], right[better], left[better]
        best[mine], after[mine], before[mine], partner[mine] = right + left, right, left, other[mine]
    return after, before, partner


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every passage of at least ``LEAST_WORDS`` words that another document has too.

    Returns ``id_col``, ``start_word`` and ``end_word`` (numbers of words, the end is exclusive) and ``also_in``,
    the smallest id among the documents it was matched with. Passages that touch or overlap are one. Words
    are separated by ASCII white space and compared without regard to the case of A-Z. Documents without
    such a passage, null texts and null ids don't appear; rows that repeat an id count as one document.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def select():
        def step(batch):
            found = [kept_suffixes(t) for t in batch.column(1).to_pylist()]
            around = np.concatenate([f[2] for f in found]) if found else np.zeros((0, 2 * AROUND), np.uint16)
            ends = np.arange(len(around) + 1, dtype=np.int32) * (4 * AROUND)
            return {"id": batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))),
                    "at": pa.array(np.concatenate([f[0] for f in found]).astype(np.int32)), "key": pa.array(np.concatenate([f[1] for f in found]).view(np.int64)),
                    "around": pa.Array.from_buffers(pa.binary(), len(around), [None, pa.py_buffer(ends), pa.py_buffer(around.tobytes())])}
        return step

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, 0
        for batch in _with_end(batches):
            table = held if batch is None else batch if held is None else pa.concat_batches([held, batch])
            if table is None or not table.num_rows:
                continue
            ids, key = table.column("id"), table.column("key").to_numpy()
            row = ids.dictionary_encode().indices.to_numpy()
            around = np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint16).reshape(-1, 2 * AROUND)
            after, before, partner = _matches(key, row, around)
            # Suffixes of the last document wait for what follows, together with the one before them.
            other = np.flatnonzero((key != key[-1]) | (row != row[-1]))
            last = len(key) if batch is None else other[-1] + 1 if len(other) else 0
            at = table.column("at").to_numpy()
            found = np.flatnonzero((partner >= 0) & (after + before + ANCHOR >= LEAST_WORDS))
            found = found[(found >= first) & (found < last)]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(found)), pa.array((at - before)[found].astype(np.int32)),
                                              pa.array((at + ANCHOR + after)[found].astype(np.int32)), ids.take(pa.array(partner[found]))],
                                             names=["id", "start_word", "end_word", "also_in"])
            keep = max(0, last - 1)
            held, first = table.slice(keep), last - keep

    suffixes = map_batches(docs.where(F.col(id_col).isNotNull()).select(id_col, text_or_empty(text_col)), f"id {kind}, at int, key long, around binary", select)
    matches = (suffixes.repartition("key").sortWithinPartitions("key", "around", "id")
               .mapInArrow(compare, f"id {kind}, start_word int, end_word int, also_in {kind}"))
    order = Window.partitionBy("id").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (matches.withColumn("_new", F.coalesce((F.col("start_word") > reached).cast("int"), F.lit(1)))
            .withColumn("_passage", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "_passage").agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("also_in").alias("also_in"))
            .select(F.col("id").alias(id_col), "start_word", "end_word", "also_in"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of all documents that other documents repeat."""
    return repeated_passages(read_table(spark, root, "documents"))
