"""Near copies: documents whose shingle sets have a Jaccard similarity of at least 0.75, and their groups.

All sets list their shingles in one order, rare ones first. Two similar sets always share a shingle among the
first quarter of both lists, so only those are indexed, and common shingles are seldom among them. Equal sets are
indexed once. Each set is first compared with two others of the lists it is in, which finds most of every group;
then all pairs that share an indexed shingle and aren't in one group yet are compared exactly. A fixed part of the
universe is indexed for every set, so shingles of that part that no other group has are known to be a set's own; sets that
share a passage but have too many shingles of their own aren't paired. No pair that could join two groups is left out,
and a large group isn't compared with itself pair by pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import map_batches, read_table, stored, text_or_empty
from ledgerlens.llm.shingles import mix, shingle_set

PERCENT = 75
#: Shingles that are counted to tell common ones from rare ones, and common ones that are remembered, at most about.
#: They decide how long the compared lists are, not which pairs are found.
SAMPLED, COMMON = 4_000_000, 200_000
#: Members of a group that share a shingle are dealt to so many blocks.
BLOCKS = 64
#: Shingles below this are indexed for every set, unless they are common: a quarter of the universe.
INDEXED = np.uint64(2**62)
#: Parts of the universe in which sets are counted, to rule pairs out before their texts are fetched.
COUNTED = 128


def signature(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, int]:
    """Shingles under which a set is indexed, in the order of all sets; two similar sets share at least one.

    Also returns how many of them, the first ones, are all that the set has in the part indexed for every set.

    ``common``: frequent shingles, ascending, and how often each was seen. They come last.
    """
    seen = np.zeros(len(shingles), dtype=np.int64)
    if common and len(common[0]):
        at = np.minimum(np.searchsorted(common[0], shingles), len(common[0]) - 1)
        seen = np.where(common[0][at] == shingles, common[1][at], 0)
    shared = (len(shingles) * PERCENT + 99) // 100  # at least, with any similar set
    low = int(np.count_nonzero((seen == 0) & (shingles < INDEXED)))
    return shingles[np.argsort(seen, kind="stable")[:max(low, len(shingles) - shared + 1)]], low


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common > 0 and 100 * common >= PERCENT * (len(a) + len(b) - common)


def whole(shingles: np.ndarray) -> int:
    """Hash of the set."""
    return int(mix(shingles).sum(dtype=np.uint64).view(np.int64))


def counts(shingles: np.ndarray) -> bytes:
    """Number of shingles in each counted part, up to 255."""
    return np.minimum(np.bincount((shingles % np.uint64(COUNTED)).astype(np.int64), minlength=COUNTED), 255).astype(np.uint8).tobytes()


def may_be_similar(left: list[bytes], right: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Which pairs can still be similar; ``sizes`` has both sets' sizes together.

    Sets differ in at least as many shingles as their counts do, and similar ones in at most a seventh of ``sizes``.
    """
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, COUNTED).astype(np.int16) for x in (left, right))
    return np.abs(a - b).sum(1) * (100 + PERCENT) <= sizes * (100 - PERCENT)


def may_share_enough(a: Column, b: Column) -> Column:
    """Whether two sets (``n`` shingles, one at place ``at``) can be similar if that shingle is the first they share."""
    return F.least(a["n"] - a["at"], b["n"] - b["at"]) * (100 + PERCENT) >= (a["n"] + b["n"]) * PERCENT


def common_shingles(texts: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of the sampled ``texts`` have, ascending, with their counts; ``total``: shingles of all texts."""
    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(total // SAMPLED + 1)) == 0).select("text")
    shingles = map_batches(sample, "keys array<long>", lambda: lambda batch: {"keys": [shingle_set(t).view(np.int64) for t in batch.column(0).to_pylist()]})
    found = (shingles.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("seen"))
             .where("seen > 1").orderBy(F.desc("seen"), "key").limit(COMMON).toArrow())
    keys, seen = found["key"].to_numpy().view(np.uint64), found["seen"].to_numpy()
    order = np.argsort(keys)
    return keys[order], seen[order]


def components(nodes_and_links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id, from links (``a``, ``b``): columns ``node`` and ``component``.

    Rounds of two steps: every neighbour larger than a node, then every smaller one, is linked to the smallest
    id around that node. Links turn into stars; it ends when a round changes nothing.
    """
    def star(links: DataFrame, larger: bool) -> DataFrame:
        both = links.union(links.select("b", "a")) if larger else links
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("_least"))
        near = both.join(least, "a")
        kept = near.where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")) if larger else (
            near.select(F.col("b").alias("a"), F.col("_least").alias("b")).union(least.select("a", F.col("_least").alias("b"))))
        return kept.where("a != b").distinct()

    links = stored(nodes_and_links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, links = state, stored(star(star(links, True), False), "links")


def in_several_groups(rows: DataFrame) -> DataFrame:
    """Rows whose ``key`` occurs in more than one ``group``."""
    ends = rows.groupBy("key").agg(F.min("group").alias("_first"), F.max("group").alias("_last"))
    return rows.join(ends.where("_first < _last").select("key"), "key", "left_semi")


def blocks_to_pair(meeting: DataFrame) -> DataFrame:
    """Indexed sets of ``meeting`` (see ``in_several_groups``) as lists of one key, group and block.

    Of its first ``low`` shingles, those that aren't in ``meeting`` are a set's own. The smaller of two similar sets has
    few of them; sets that can be the smaller one are ``open``.
    """
    own = meeting.groupBy("id", "n", "low").agg((F.col("low") - F.count_if(F.col("at") < F.col("low"))).alias("own"))
    rest = F.col("n") - F.greatest("at", "own")
    sets = (meeting.join(own, ["id", "n", "low"]).where(rest * 100 >= F.col("n") * PERCENT)
            .select("key", "group", (rest * (100 + PERCENT) >= F.col("n") * 2 * PERCENT).alias("open"), F.pmod(F.xxhash64("id"), F.lit(BLOCKS)).alias("block"),
                    F.struct("id", "n", F.greatest("at", "own").alias("at")).alias("set")))
    return sets.groupBy("key", "group", "open", "block").agg(
        F.collect_list("set").alias("sets"), F.min("set.n").alias("n"), F.max(F.col("set.n") - F.col("set.at")).alias("rest"))


def pairs_between(blocks: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups that share a key and may be similar."""
    left, right = (blocks.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("group", "open", "sets", "n", "rest"))) for side in "ab")
    return (left.join(right, "key").where("group_a < group_b and (open_a or open_b)"
                                          f" and least(rest_a, rest_b) * {100 + PERCENT} >= (n_a + n_b) * {PERCENT}")
            .select(F.explode("sets_a").alias("a"), "sets_b")
            .select("a.id", F.explode(F.filter("sets_b", lambda b: may_share_enough(F.col("a"), b))["id"]).alias("b")).toDF("a", "b"))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row.

    Two documents are linked when their shingle sets share at least ``PERCENT`` percent of their union; the
    component is the smallest id reachable over links. Null and empty texts and null ids are linked with nothing.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    def describe():
        def step(batch):
            sets = [shingle_set(t) for t in batch.column(1).to_pylist()]
            return {"id": batch.column(0), "n": [len(s) for s in sets], "whole": list(map(whole, sets)),
                    "counts": list(map(counts, sets))}
        return step

    def index():
        def step(batch):
            sets = [shingle_set(t) for t in batch.column(1).to_pylist()]
            signatures = [signature(s, common) for s in sets]
            return {"id": batch.column(0), "n": [len(s) for s in sets], "whole": list(map(whole, sets)),
                    "low": [low for _, low in signatures], "keys": [keys.view(np.int64) for keys, _ in signatures]}
        return step

    def rule_out():
        def step(batch):
            possible = may_be_similar(batch.column(3).to_pylist(), batch.column(4).to_pylist(), batch.column(2).to_numpy())
            return {"a": batch.column(0), "b": batch.column(1), "possible": possible}
        return step

    def compare():
        def step(batch):
            a, b, left, right = (c.to_pylist() for c in batch.columns)
            sets = {t: shingle_set(t) for t in {*left, *right}}
            return {"a": a, "b": b, "linked": [similar(sets[x], sets[y]) for x, y in zip(left, right)]}
        return step

    known = stored(map_batches(texts, f"id {kind}, n long, whole long, counts binary", describe), "sets")
    sets = known.where("n > 0 and id is not null")
    copies = stored(sets.join(sets.groupBy("n", "whole").agg(F.min("id").alias("first")), ["n", "whole"]).where("id != first")
                    .select("id", "whole", "first").distinct(), "copies")
    common = common_shingles(texts, known.agg(F.sum("n")).first()[0] or 0)
    keys = (map_batches(texts.where("id is not null"), f"id {kind}, n long, whole long, low long, keys array<long>", index)
            .join(copies.select("id", "whole"), ["id", "whole"], "left_anti").select("id", "n", "low", F.posexplode("keys").alias("at", "key")))
    order, this = Window.partitionBy("key").orderBy("id"), F.struct("id", "n", "low", "at")
    near = F.filter(F.array("_first", "_last"), lambda other: (other["id"] != F.col("set.id")) & may_share_enough(other, F.col("set")))
    shared = stored(keys.select("key", this.alias("set"), F.first(this).over(order).alias("_first"), F.lag(this).over(order).alias("_last"), F.lead("id").over(order).alias("_next"))
                    .where("_last is not null or _next is not null").select("key", "set", near["id"].alias("near")), "shared")
    parts = known.select("id", "n", "counts").distinct()

    def possible(pairs: DataFrame) -> DataFrame:
        counted = (pairs.join(parts.toDF("a", "n_a", "left"), "a").join(parts.toDF("b", "n_b", "right"), "b")
                   .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "left", "right"))
        return stored(map_batches(counted, f"a {kind}, b {kind}, possible boolean", rule_out).where("possible").select("a", "b").distinct(), "possible")

    def linked(pairs: DataFrame) -> DataFrame:
        wanted = stored(texts.join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi"), "texts")
        both = pairs.join(wanted.toDF("a", "left"), "a").join(wanted.toDF("b", "right"), "b").select("a", "b", "left", "right")
        return map_batches(both, f"a {kind}, b {kind}, linked boolean", compare).where("linked").select("a", "b")

    # Most documents of a group are near its first one.
    met = possible(shared.select(F.col("set.id").alias("a"), F.explode("near").alias("b")).distinct())
    found = components(copies.select("id", "first").toDF("a", "b").union(linked(met.groupBy("a").agg(F.min("b").alias("b")))))
    # Every other pair matters only where it would join two groups.
    grouped = shared.join(found, F.col("set.id") == F.col("node"), "left").select("key", "set.*", F.coalesce("component", "set.id").alias("group"))
    blocks = stored(blocks_to_pair(stored(in_several_groups(grouped), "meeting")), "blocks")
    between = pairs_between(blocks).distinct()
    found = components(found.toDF("a", "b").union(linked(possible(between))))
    return known.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; all other rows and columns stay."""
    extra = near_copy_groups(docs, id_col, text_col).where(F.col("component_id") != F.col(id_col)).select(id_col)
    return docs.join(extra, id_col, "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Shingle counts and near-copy groups of all documents."""
    return near_copy_groups(read_table(spark, root, "documents"))
