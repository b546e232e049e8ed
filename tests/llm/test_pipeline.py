"""The corpus pipeline from end to end, and what keeps its workers small."""

from __future__ import annotations

import os
from ledgerlens.llm import common, packing


def test_chunks_are_forgotten_by_size_and_encoded_alike(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [" ".join(f"word{i % 7} w{i * j}" for i in range(40)) + "x" * j for j in range(60)]
    whole = packing.ChunkTokenizer(path)
    expected = [whole.encode(t) for t in texts]
    monkeypatch.setattr(packing, "BYTES_KEPT", 5000)
    small = packing.ChunkTokenizer(path)
    for text, ids in zip(texts, expected):
        assert small.encode(text) == ids
        assert small.size <= 5000 + sum(packing.ENTRY + 9 * len(c) for c in set(text.split(" ")))
    assert len(small.known) + len(small.older) < len(whole.known)


def test_a_worker_keeps_one_thing_while_it_is_asked_for():
    made = []

    def make(path):
        made.append(path)
        return path * 2

    for path in ("a", "a", "b"):
        assert common.kept_by_worker(make, path) == path * 2
        common.release_unasked()
    assert made == ["a", "b"]
    common.release_unasked()  # a task that asks for nothing
    assert common.kept_by_worker(make, "b") == "bb" and made == ["a", "b", "b"]
    common.release_unasked()
    common.release_unasked()
