"""Exact copies, near copies, shared passages, fingerprints and shards against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerlens.llm import exact_dedup, fingerprints, jaccard_join, repeated_passages, sharding
from pyspark.sql import functions as F


def invented(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def related_texts():
    """Invented word lists: copies with growing edits, chains of edits, and texts that share a passage."""
    rng, texts = random.Random(5), []
    for size in (3, 8, 40, 90, 400):
        base = invented(rng, size)
        for edits in range(12):
            copy = list(base)
            for _ in range(edits * size // 100 + (edits > 6)):
                copy[rng.randrange(size)] = "new"
            texts.append(" ".join(copy))
            base = copy if size == 90 else base
    passage = invented(rng, 60)
    return texts + [" ".join(invented(rng, 200) + passage + invented(rng, n)) for n in (0, 50, 300)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_exact_copies(make_docs, odd_texts):
    rows = exact_dedup.exact_groups(make_docs(odd_texts)).collect()
    groups = {}
    for i, text in enumerate(odd_texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    for r in rows:
        normal = re.sub(r"[\x20\x09-\x0D]+", " ", odd_texts[r.doc_id] or "")
        assert (r.keep_id, r.group_size, r.kept) == (min(groups[normal]), len(groups[normal]), r.doc_id == min(groups[normal]))
        assert r.text_sha256 == hashlib.sha256(normal.encode()).hexdigest()
    assert len(rows) == len(odd_texts)


def test_one_of_repeated_rows_stays(make_docs):
    docs = make_docs(["same", "same", "same", "other", "x"], [4, 4, None, 7, None])
    kept = exact_dedup.drop_copies(docs)
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == [(-1, "x"), (4, "same"), (7, "other")]
    assert kept.columns == docs.columns and exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_near_copies_equal_brute_force(make_docs, related_texts, odd_texts):
    texts = related_texts + odd_texts
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_copy_groups(make_docs(texts)).collect()}
    assert rows == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert jaccard_join.drop_near_copies(make_docs(texts)).count() == len(set(group))


def test_near_copies_with_others_between(make_docs):
    """Longer texts that hold the whole notice stand before and between its two near copies."""
    notice = [f"n{i}" for i in range(24)]
    longer = [" ".join(notice + [f"{name}{i}" for i in range(18)]) for name in "xyz"]
    texts = [longer[0], " ".join(notice), longer[1], longer[2], " ".join(notice[:-1] + ["other"])]
    rows = jaccard_join.near_copy_groups(make_docs(texts, [1, 2, 3, 4, 5])).collect()
    assert {r.doc_id: r.component_id for r in rows} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 2}


def test_similar_sets_share_a_key():
    import numpy as np
    rng = np.random.default_rng(3)
    for size in (4, 20, 33, 47, 64, 65, 200, 700):
        both = np.unique(rng.integers(1, 2**63, 2 * size, dtype=np.uint64))
        a = both[:size]
        b = np.unique(np.concatenate([a[size // 8:], both[size:size + size // 8 + 1]]))
        if jaccard_join.similar(a, b):
            assert np.intersect1d(jaccard_join.signature(a)[0], jaccard_join.signature(b)[0]).size


def test_shared_passage(make_docs, related_texts, odd_texts):
    tail = related_texts[-3:]
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(make_docs(tail + odd_texts + ["unique text of few words"])).collect()}
    assert sorted(found) == [0, 1, 2]
    assert all(found[i].start_word == 200 and found[i].end_word == 260 for i in found)
    assert repeated_passages.repeated_passages(make_docs([])).count() == 0


def test_edited_texts(make_docs, odd_texts):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(make_docs(odd_texts)).collect()}
    n = len(odd_texts)
    for i, text in enumerate(t or "" for t in odd_texts):
        cut = len(text) // 3
        edited = text[:len(text) - cut] + (odd_texts[(i - 1) % n] or "")[:cut]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[3].fingerprint == rows[5].fingerprint != rows[4].fingerprint
    assert rows[5].near_next == 0 and fingerprints.fingerprint_edits(make_docs(["a b"])).first().near_next == 1


def test_estimates_and_merging(spark):
    rng = random.Random(9)
    a, b = invented(rng, 3000), invented(rng, 3000)
    row = spark.createDataFrame([(" ".join(a + b), " ".join(a), " ".join(b))], "both string, a string, b string")
    sa, sb, sab = (fingerprints.sketch(F.col(c)) for c in ("a", "b", "both"))
    got = row.select(fingerprints.resemblance(sa, sab).alias("near"), fingerprints.containment(sa, sab).alias("inside"), fingerprints.distinct_shingles(sab).alias("n"),
                     fingerprints.resemblance(fingerprints.merge_sketches(sa, sb), sab).alias("merged")).first()
    assert abs(got.near - 0.5) < 0.15 and got.inside > 0.75 and abs(got.n / 5996 - 1) < 0.3 and got.merged > 0.97


def test_smallest_capacity():
    rng = random.Random(2)

    def feasible(sizes, shards, capacity):
        used, room = 1, capacity
        for s in sizes:
            if s > capacity:
                return False
            if s > room:
                used, room = used + 1, capacity
            room -= s
        return used <= shards

    for _ in range(300):
        sizes = [rng.choice([1, 2, 5, 40]) for _ in range(rng.randrange(0, 25))]
        shards = rng.randrange(1, 6)
        cuts = [0, *sharding.cut_points(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts) and len(cuts) == shards + 1
        largest = max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:]))
        assert largest == next(c for c in range(sum(sizes) + 1) if feasible(sizes, shards, c))


def test_shards(make_docs, odd_texts):
    rows = sharding.shard_rows(make_docs(odd_texts * 5), 3).collect()
    for s in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    texts = odd_texts * 5
    assert all(len({r.shard for r in rows if (texts[r.doc_id] or "") == t}) == 1 for t in {x or "" for x in texts})
    assert sharding.shard_rows(make_docs([]), 3).count() == 0
