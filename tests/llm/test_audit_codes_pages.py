"""Filter audit, vector codes and main texts of pages, against plain versions of their rules."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.filter_audit import audit_filters, bit_counts
from ledgerlens.llm.main_text import extract_text, page_blocks
from ledgerlens.llm.vector_codes import compress, nearest_entries

LABELS = "doc_id long, quality int, toxic int, part string"
VECTORS = "vec_id long, embedding array<float>, label int, code string"
PAGES = "page_id long, url string, html string, text string"


def test_bits_are_counted_by_carry_save_addition():
    for n in (0, 1, 2, 3, 7, 1000):
        words = np.random.default_rng(n).integers(0, 2 ** 32, n, dtype=np.uint32)
        assert bit_counts(words).tolist() == [int(sum(int(w) >> b & 1 for w in words)) for b in range(32)]


def plain_audit(rows, labels):
    """The audit by applying the filters to lists of documents, one order after another."""
    fails, space = {}, " \t\n\r\x0b\x0c"
    texts = [t or "" for _, t, _ in rows]
    for k, (i, _, _) in enumerate(rows):
        t = texts[k]
        words = "".join(" " if c in space else c for c in t).split(" ")
        words = [w for w in words if w]
        fails[k] = {f for f, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * sum("A" <= c <= "Z" for c in t) > 2 * len(t),
            any(c in "#$%&*|" for c in t), any(u == t and j < i for (j, _, _), u in zip(rows, texts)))) if bad}
    out, by_part = {}, defaultdict(list)
    for k, (_, _, source) in enumerate(rows):
        by_part[source or ""].append(k)
    for part, members in by_part.items():
        shapley, steps = Counter(), []
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [k for k in left if f in fails[k]]
                shapley[f] += len(gone)
                failing = sum(f in fails[k] for k in members)
                steps.append((f, (part, "".join(order), step), [len(left) - len(gone), len(gone), failing - len(gone), sum(fails[k] == {f} for k in members),
                              sum(labels.get(rows[k][0], (0, 0))[0] == 1 for k in gone), sum(labels.get(rows[k][0], (0, 0))[1] == 1 for k in gone)]))
                left = [k for k in left if f not in fails[k]]
        out.update({key: (*values, shapley[f]) for f, key, values in steps})
    return out


def test_audit_equals_applying_the_filters_in_every_order(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        words = [rng.choice(["a", "b", "Cd", f"w{rng.randrange(400)}"]) if i % 3 else f"w{j}" for j in range(rng.choice([3, 199, 200, 260]))]
        text = rng.choice([" ", "\t\n", "  "]).join(words) + rng.choice(["", " #", " é*"]) if i % 7 else rng.choice([None, "", "x"])
        rows.append((i, text, rng.choice(["web", "books", "", None])))
    rows += [(100 + i, rows[i][1], "web") for i in range(12)] + [rows[1]]
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, 110, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("fails", F.lit("x")).withColumn("part", F.lit("y"))
    marks = spark.createDataFrame([(i, *m, "z") for i, m in labels.items()] + [(None, 1, 1, None), (3, None, None, None)], LABELS)
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit_filters(docs.repartition(5), marks).collect()}
    assert got == plain_audit(rows, labels)
    assert audit_filters(docs.limit(0), marks).count() == 0


def plain_codes(rows):
    """Codes by comparing every part with every entry."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 16
    part = lambda v, p: v[p * width:(p + 1) * width]
    books = [[part(v, p) for _, v, _ in kept[:64]] for p in range(16)]

    def nearest(v, p):
        return min((sum((a - b) ** 2 for a, b in zip(part(v, p), e)), k) for k, e in enumerate(books[p]))
    for _ in range(2):
        sums = [[[0] * (width + 1) for _ in b] for b in books]
        for _, v, _ in kept:
            for p in range(16):
                s = sums[p][nearest(v, p)[1]]
                s[:] = [a + b for a, b in zip(s, [*part(v, p), 1])]
        books = [[[x // s[-1] for x in s[:-1]] if s[-1] else e for e, s in zip(b, t)] for b, t in zip(books, sums)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    out, by_label = [], Counter()
    for i, v, label in kept:
        found = [nearest(v, p) for p in range(16)]
        out.append((i, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), label))
        by_label[label] += out[-1][2]
    return sorted((i, code, error, by_label[label], digest) for i, code, error, label in out)


@pytest.mark.parametrize("n, width", [(230, 32), (20, 16)])
def test_codes_equal_comparing_all_entries(spark, n, width):
    rng = np.random.default_rng(n)
    rows = [(i * 3, [float(np.float32(x)) for x in rng.normal(scale=0.05, size=width)], int(rng.integers(4)) or None) for i in range(n)]
    rows += [(900 + i, rows[i][1], 2) for i in range(9)] + [(7000, [0.0] * width, 1)]  # ties and repeated vectors
    odd = [(-1, None, 1), (-2, [], 1), (-3, [None] * width, 1), (-4, [float("nan")] * width, 1), (-5, [float("inf")] * width, None)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], VECTORS).repartition(6)
    assert sorted(map(tuple, compress(df).collect())) == plain_codes(rows)
    assert compress(df.limit(0)).count() == 0


def test_search_prefers_the_lower_index_among_equal_entries():
    entries = np.array([[4, 0], [0, 4], [2, 2], [0, 4], [9, 9]])
    found, distance = nearest_entries(np.array([[0, 4], [2, 2], [3, 3], [100, 100]]), entries)
    assert found.tolist() == [1, 2, 2, 4] and distance.tolist() == [0, 0, 2, 2 * 91 ** 2]


def page(article, menu="Home News Sport", note="We value your privacy and use some files on your device"):
    return f"<html><body><div>{menu}</div><div>{note}</div>{article}<div>Imprint</div></body></html>"


def test_text_repeated_on_other_pages_of_the_host_is_removed(spark):
    story = "<p>Story {0} tells of the {0} ways to cross a river.</p><p>It ends &amp; begins {0} times.</p>"
    rows = [(i, f"https://a.org/{i}", page(story.format(i))) for i in range(5)]
    rows += [(5, "https://A.org:443/again", page(story.format(4)))]  # the same article under another address
    rows += [(6, "http://b.org/", page(story.format(0))), (7, None, None), (8, "x", ""), (0, "https://a.org/0", rows[0][2])]
    got = {(r["page_id"], r["url"]): (r["text"], r["n_chars"]) for r in extract_text(spark.createDataFrame([(*r, "x") for r in rows], PAGES)).collect()}
    text = "Story {0} tells of the {0} ways to cross a river.\nIt ends & begins {0} times.".format
    for i, url, _ in rows[:6]:
        # "Imprint" has too few words to count as repeated by itself, and what stands before it differs.
        assert got[i, url][0] == text(min(i, 4)) + "\nImprint"
    assert got[6, "http://b.org/"][0].startswith("Home News Sport\nWe value")  # a host's only page
    assert got[7, None] == got[8, "x"] == ("", 0)
    assert all(n == len(t) for t, n in got.values())


def test_marked_articles_stay_whole_and_free_of_furniture(spark):
    quote = "<p>This very common sentence stands in many articles of the host.</p>"
    body = """<head><title>T</title></head><body><header><h1>Site</h1></header><nav><ul><li>Home</ul></nav><div class="layout sidebar-left">
        <article class=post><header><h1>Title {0} &lt;&eacute;&#33;</h1><p>By someone</p></header>{1}<p>One <span class="share-button">Share</span>
        two<br>three<script>x = "</p>"</script> four<p class="notice"><b>Buy<p>Five &amp</p><aside>More</aside><ul><li>a<li>b</ul>
        <!-- <p>no</p> --><div id="comments"><article><p>Reader</p></article></div></article></div><form>Name</form><footer>End</footer>"""
    rows = [(i, f"https://a.org/{i}", body.format(i, quote), "x") for i in range(3)]
    got = sorted(tuple(r)[::2] for r in extract_text(spark.createDataFrame(rows, PAGES)).collect())
    assert got == [(i, f"Title {i} <é!\nThis very common sentence stands in many articles of the host.\nOne two three four\nFive &\na\nb") for i in range(3)]


def test_broken_markup_keeps_its_text():
    assert [t for _, t in page_blocks('a < b <a title="x>y">link</a> <')] == ["a < b link <"]
    assert page_blocks("<script>never closed <p>x</p>") == [] and page_blocks("</p></div>") == []
    assert [t for _, t in page_blocks("<p>" * 3000 + "deep" + "<b>" * 3000 + "er")] == ["deeper"]
