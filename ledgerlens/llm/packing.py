"""Packing token sequences: a linear program over ways to fill a sequence, solved on a histogram.

Documents are cut into pieces of at most ``CAPACITY`` tokens. What matters for packing is only how
many pieces there are of each length, so the plan is made from that histogram, which has at most
``CAPACITY`` entries for a corpus of any size. Ways to fill a sequence (patterns) are priced by a
knapsack dynamic program under weights that grow multiplicatively for lengths that are still to
be covered, and each is used a whole number of times. The plan holds nine tenths of the pieces or more; the few that are left, with which
no sequence can be filled to the end, go where they fit best.
Spark then numbers the pieces of each length and reads their places off the plan.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import kept_by_worker, map_batches, read_table, stored, text_or_empty

CAPACITY = 2048
END_OF_TEXT = 0
#: Patterns that the multiplicative weights may ask for.
STEPS = 150
#: How much more a length weighs in them while all its pieces are left than when none is, as an exponent.
WEIGHT = 0.3
#: Memory for the chunks that a worker met lately, and what an entry takes besides its text and ids. The chunks met before those take as much again.
BYTES_KEPT, ENTRY = 64_000_000, 150
#: Pieces of one length are numbered in so many parts.
PARTS = 64


def best_fillings(values: np.ndarray, capacity: int) -> list[int]:
    """For every room up to ``capacity`` the length to put in first, at the highest total value (``values[l]`` for length l), repeats allowed.

    Dynamic program: the best filling of a room is one length and the best filling of what that leaves. 0 leaves a place empty.
    """
    lengths = np.flatnonzero(values)
    worth, best, taken = values[lengths], np.zeros(capacity + 1), [0] * (capacity + 1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            gain = best[room - lengths[:n]] + worth[:n]
            top = int(gain.argmax())
            if gain[top] > best[room]:
                best[room], taken[room] = gain[top], int(lengths[top])
    return taken


def priced_plan(counts: np.ndarray, capacity: int, steps: int = STEPS) -> list[tuple[Counter, int]]:
    """Patterns and how often to use each, so that together they use no length more often than there are pieces.

    Multiplicative weights: a length weighs less the more of its pieces are used. Each step prices the lengths once and takes
    a pattern for every length that is left, longest first: that length with the best filling of the room beside it. A pattern is used
    until its scarcest length runs out, so there are hardly more patterns than lengths. Steps go on until no piece is left that fills a sequence with others.
    """
    lengths, left, plan = np.arange(len(counts)), counts.astype(np.int64), []
    for _ in range(steps):
        open_lengths = np.flatnonzero(left >= 1)
        if not len(open_lengths):
            break
        unused = np.divide(left, counts, out=np.zeros(len(counts)), where=counts > 0)
        # Long pieces are hard to place later, so their room counts up to half more.
        values = np.where(left >= 1, lengths * (1 + lengths / capacity * 0.5) * np.exp(WEIGHT * unused), 0.0)
        taken, before = best_fillings(values, capacity), len(plan)
        for length in open_lengths[::-1].tolist():
            pattern, room = Counter({length: 1}), capacity - length
            while room:
                pattern[taken[room]] += 1
                room -= taken[room] or 1
            empty = pattern.pop(0, 0)
            often = int(min(left[l] // n for l, n in pattern.items()))
            if often < 1 or empty:
                continue
            for l, n in pattern.items():
                left[l] -= n * often
            plan.append((pattern, often))
        if len(plan) == before:
            break
    return plan


def best_fit(counts: Counter, capacity: int) -> list[tuple[Counter, int]]:
    """Patterns for what is left, longest first: a sequence takes, again and again, the longest piece that fits."""
    left, plan = Counter({l: n for l, n in counts.items() if n}), []
    while left:
        pattern, room = Counter(), capacity
        for length in sorted(left, reverse=True):
            take = min(left[length], room // length)
            if take:
                pattern[length] += take
                room -= take * length
        often = min(left[l] // n for l, n in pattern.items())
        plan.append((pattern, often))
        left = Counter({l: r for l, n in left.items() if (r := n - often * pattern[l])})
    return plan


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Counter, int]]:
    """Patterns, each with the number of sequences that follow it; together they hold every piece once."""
    counts = np.zeros(capacity + 1)
    for length, n in histogram.items():
        counts[length] = n
    left, plan = Counter(histogram), []
    for pattern, often in priced_plan(counts, capacity):
        plan.append((pattern, often))
        left.subtract({l: n * often for l, n in pattern.items()})
    return plan + best_fit(left, capacity)


def places(plan: list[tuple[Counter, int]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first number, pieces, first sequence, offset): numbered pieces of a length go to successive sequences."""
    rows, taken, sequence = [], Counter(), 0
    for pattern, often in plan:
        offset = 0
        for length in sorted(pattern, reverse=True):
            for _ in range(pattern[length]):
                rows.append((length, taken[length], often, sequence, offset))
                taken[length] += often
                offset += length
        sequence += often
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with ``length`` from 1 to ``capacity``.

    Every piece has its place, and the pieces of a sequence follow each other without gaps. An empty
    table stays empty.
    """
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("_piece"), F.lit(PARTS)).cast("int")
    numbered = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()).withColumn("_part", part), "pieces")
    sizes = numbered.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n")).orderBy("length", "_part").collect()  # at most capacity * PARTS rows
    histogram, starts = Counter(), []
    for row in sizes:
        starts.append((row["length"], row["_part"], histogram[row["length"]]))
        histogram[row["length"]] += row["n"]
    rows = places(plan_sequences(dict(histogram), capacity))
    # For each part of a length: the plan's rows that its numbers fall in. Both tables are bounded by the plan.
    start = spark.createDataFrame(starts, "length long, _part int, _start long")
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_piece")) - 1
    by_length = spark.createDataFrame(rows, "length long, first long, n long, sequence long, offset long").groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("first", "n", "sequence", "offset"))).alias("_rows"))
    found = F.element_at("_rows", F.expr("cast(size(filter(_rows, r -> r.first <= _number)) as int)"))
    return (numbered.withColumn("_at", within).join(F.broadcast(start), ["length", "_part"]).withColumn("_number", F.col("_start") + F.col("_at"))
            .join(F.broadcast(by_length), "length").withColumn("_place", found)
            .withColumn("sequence_id", F.col("_place.sequence") + F.col("_number") - F.col("_place.first")).withColumn("offset", F.col("_place.offset"))
            .select(*pieces.columns, "sequence_id", "offset"))


class ChunkTokenizer:
    """Token ids by the ``tokenizers`` library, remembered for each chunk between two spaces.

    For vocabularies that drop white space and never merge across it, a text's ids are those of its chunks.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        #: Ids of the chunks met lately, and of those before; what isn't met again is forgotten.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def encode(self, text: str) -> bytes:
        """Ids as unsigned 32-bit numbers in the machine's order, which is little-endian wherever Spark runs."""
        if self.size > BYTES_KEPT:
            self.known, self.older, self.size = {}, self.known, 0
        chunks, known, older = text.split(" "), self.known, self.older
        new = {c for c in chunks if c not in known}
        if new:
            met = {c: older[c] for c in new if c in older}
            unmet = [c for c in new if c not in met]
            known.update(met)
            known.update(zip(unmet, (array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(unmet, add_special_tokens=False))))
            self.size += sum(ENTRY + len(c) + len(known[c]) for c in new)
        return b"".join(map(known.__getitem__, chunks))


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Cut every document's ids, closed by ``END_OF_TEXT``, into pieces of at most ``capacity``.

    Returns ``id_col``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).
    A null or empty text is one piece that holds only the closing id.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    close = np.array([END_OF_TEXT], dtype="<u4").tobytes()

    def prepare():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        encode = kept_by_worker(ChunkTokenizer, vocabulary).encode

        def step(batch):
            rows = [(i, p, p * capacity, ids[at:at + 4 * capacity]) for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for ids in [encode(t) + close] for p, at in enumerate(range(0, len(ids), 4 * capacity))]
            ids, piece, start, parts = map(list, zip(*rows)) if rows else ([], [], [], [])
            return {id_col: ids, "piece": piece, "start": start, "length": [len(p) // 4 for p in parts], "ids": parts}
        return step

    return map_batches(docs.select(id_col, text_or_empty(text_col)), f"`{id_col}` {kind}, piece int, start long, length long, ids binary", prepare)


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Places of all documents' pieces in sequences of ``CAPACITY`` tokens, with a checksum of their ids."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into as few sequences as possible."""
    return pack_documents(read_table(spark, root, "documents"))
