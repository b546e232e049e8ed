"""Tokens, packing, personal data, toxicity and web archives against brute force or exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import bpe, packing, pii, toxicity, warc
from ledgerlens.session import scratch_path

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCRAPS = ["a", "b", " ", "  ", "\n", "\t", "'s", "é", "漢", "1", "²", "\x1c", "\x85", "　", "<|endoftext|>", ".", ",", "aa", "the", "́", "😀", "ß", "İ"]


def scraps(rng, n):
    return "".join(rng.choice(SCRAPS) for _ in range(n))


@pytest.mark.skipif(not TOKENIZERS, reason="needs the vocabulary files")
def test_automaton_encodes_like_the_library(make_docs, odd_texts):
    from tokenizers import Tokenizer
    path, rng = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), random.Random(1)
    own, library = bpe.ByteTokenizer(path), Tokenizer.from_file(path)
    for text in [scraps(rng, n % 14) for n in range(4000)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ",".join(map(str, ids)) and own.decode(own.encode(text)) == text
    encoded = bpe.encode_texts(make_docs(odd_texts), path)
    assert {r.doc_id: r.text for r in bpe.decode_texts(encoded, path).collect()} == {i: t or "" for i, t in enumerate(odd_texts)}


def test_automaton_has_one_path_per_word():
    merges = [("a", "a"), ("a", "b"), ("aa", "a"), ("b", "aa"), ("ab", "ab"), ("aa", "aa")]
    vocabulary = {t: i for i, t in enumerate([*bpe.byte_letters(), *(u + v for u, v in merges)])}
    automaton = bpe.MergeAutomaton(vocabulary, merges)
    for n in range(1, 9):
        for bits in range(2**n):
            parts = ["ab"[bits >> i & 1] for i in range(n)]
            word = "".join(parts)
            for u, v in merges:  # merge from left to right, one rule after the other
                i = 0
                while i < len(parts) - 1:
                    if (parts[i], parts[i + 1]) == (u, v):
                        parts[i:i + 2] = [u + v]
                    i += 1
            assert automaton.encode(word.encode()) == [vocabulary[p] for p in parts]


def test_plan_places_every_piece():
    rng = random.Random(4)
    for capacity in (1, 7, 64):
        histogram = dict(Counter(rng.randint(1, capacity) for _ in range(500)))
        plan = packing.plan_sequences(histogram, capacity)
        assert all(sum(length * n for length, n in pattern.items()) <= capacity for pattern, _ in plan)
        assert sum((Counter({length: n * often for length, n in pattern.items()}) for pattern, often in plan), Counter()) == Counter(histogram)
        least = -(-sum(length * n for length, n in histogram.items()) // capacity)
        assert sum(often for _, often in plan) <= 1.05 * least + 2 or capacity == 7
    assert packing.plan_sequences({}) == []


def test_priced_patterns_place_most_pieces():
    rng = random.Random(5)
    counts = np.bincount([rng.randint(1, 400) for _ in range(3000)], minlength=401)
    plan = packing.priced_plan(counts, 400)
    placed = sum((Counter({length: n * often for length, n in pattern.items()}) for pattern, often in plan), Counter())
    assert all(n <= counts[length] for length, n in placed.items())
    assert sum(placed.values()) > 0.8 * counts.sum()


@pytest.mark.skipif(not TOKENIZERS, reason="needs the vocabulary files")
def test_packed_documents(make_docs, odd_texts):
    from tokenizers import Tokenizer
    path, rng = os.path.join(TOKENIZERS, "word_bpe_49k.json"), random.Random(8)
    own, library = packing.ChunkTokenizer(path), Tokenizer.from_file(path)
    for text in [scraps(rng, n % 14) for n in range(4000)]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    rows = packing.pack_documents(make_docs(odd_texts), path).collect()
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= packing.CAPACITY and {r.doc_id for r in rows} == set(range(len(odd_texts)))
    assert packing.pack_documents(make_docs([]), path).count() == 0


def test_personal_data_equals_patterns():
    """All addresses and numbers here are made up for the test."""
    automaton, rng = pii.anchors(), random.Random(6)
    bits = ["@", ".", "+", "-", " ", "  ", "a", "x.org", "1", "42", "4111 1111 1111 1111", "10.0.0.1", "999", "(", "\n", "é", "joe@x", "+49 30 1234567", "%"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")), "card": 14 <= len(digits) <= 19 and pii.luhn(digits),
                "phone": 10 <= len(digits) <= 15}[kind]

    for n in range(8000):
        text = "".join(rng.choice(bits) for _ in range(n % 12))
        expected = {(m.start(), m.end(), k) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])}
        assert {s for s in pii.find_spans(text, automaton) if s[2] in pii.BASE_KINDS} == expected, text


def test_account_numbers_in_groups():
    automaton = pii.anchors()
    # All numbers are made up for the test or published examples.
    for before, number, after in [("IBAN: ", "DE89 3704 0044 0532 0130 00", " 12 euros"), ("iban ", "GB82 WEST 1234 5698 7654 32", " thanks"),
                                  ("IBAN ", "DE89370400440532013000", "."), ("IBAN ", "DE88 3704 0044 0532 0130 00", " mistyped"),
                                  ("account ", "1234 5678 90", " is closed"), ("Account no. ", "1234-5678-90", ""), ("account ", "12345678", " 10 times")]:
        found = [s for s in pii.find_spans(before + number + after, automaton) if s[2] == "account"]
        assert found == [(len(before), len(before + number), "account")], number
    assert not [s for s in pii.find_spans("account of 12 people, account 12 34", automaton) if s[2] == "account"]


def test_masking_keeps_columns(make_docs):
    docs = make_docs(["mail joe@example.org or see https://example.org/a.", None, "", "account no 12345678"])  # made up for the test
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["mail [email] or see [url].", None, "", "account no [account]"]


def test_toxicity_on_held_out_texts(make_docs):
    """Invented words; those that start with zorg stand for toxic ones."""
    rng = random.Random(3)

    def text(toxic):
        words = [f"{rng.choice('bdfgklm')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.choice('aeiou')}{rng.randrange(9)}" for _ in range(60)]
        if toxic:
            words[rng.randrange(60)] = f"zorg{rng.choice('aeiou')}{rng.randrange(40)}"
        return " ".join(words)

    model = toxicity.fit_model([text(i % 4 == 0) for i in range(600)], [int(i % 4 == 0) for i in range(600)])
    texts = [text(i % 2 == 0) for i in range(100)] + [None, "", "..."]
    rows = toxicity.score_documents(make_docs(texts), model).collect()
    assert sum((r.score >= 0.5) == (r.doc_id < 100 and r.doc_id % 2 == 0) for r in rows) >= 100
    assert all(texts[r.doc_id][s.start:s.end].startswith("zorg") for r in rows if r.doc_id % 2 == 0 and r.doc_id < 100 for s in r.spans)
    assert not toxicity.fit_model([], []).word_weight("zorg") > 0


def test_forward_backward_equals_enumeration():
    odds, change = np.array([[0.5, 3.0, 0.2]]), np.array([[0.9, 0.2], [0.4, 1.5]])
    total, toxic = 0.0, np.zeros(3)
    for states in np.ndindex(2, 2, 2):
        weight = np.prod([change[a, b] * (odds[0, t] if b else 1) for t, (a, b) in enumerate(zip((0, *states), states))])
        total += weight
        toxic += weight * np.array(states)
    assert np.allclose(toxicity.chain(odds, change)[0][0], toxic / total)


def test_archives_round_trip(spark):
    big, trap = "é" * 700, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
    pages = [(1, "http://a/\r\nx", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u", trap), (None, "u", "n"), (2, None, big)]
    path = scratch_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path)).collect()
    assert len(captures) == len(pages) and all(c.request and c.metadata for c in captures)
    by_id = {c.record_id.removeprefix(warc.ID_PREFIX): c for c in captures}
    assert by_id["1"].type == "revisit" and by_id["1"].refers_to == f"{warc.ID_PREFIX}2" and by_id["1"].declared_bytes == 1400
    assert {i: bytes(by_id[i].payload).decode() for i in ("2", "3", "5", "6", "")} == {"2": big, "3": "small", "5": "", "6": trap, "": "n"}
    assert by_id["6"].declared_sha1 == by_id["6"].payload_sha1 == hashlib.sha1(trap.encode()).hexdigest()
