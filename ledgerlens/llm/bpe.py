"""Byte-level BPE as a deterministic automaton: compiled from the merges, encoding by table look-ups.

Compilation starts from one state with an arc per byte and applies the merges in their order.
The gadget of a merge (u, v) adds an arc labelled uv wherever an arc u leads to one labelled v, gives
it the state that v leads to, and removes the arc v after u, since that pair is now written uv.
A state is known by the token that was read last, and its arcs are those of an older state less what
later merges removed; so each gadget is three table entries, and whether an arc is there is
found by going back through the gadgets. In the finished automaton every word has exactly one path, and
the labels of its arcs are the word's tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.common import map_batches, read_table, text_or_empty

#: How a text is split before any merge; merges never cross these borders.
PRE_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A space whose neighbours are white space too: only here does the split depend on more than the word after a space.
TANGLED = regex.compile(r"  |\p{White_Space} (?:\p{White_Space}|\Z)")
#: Words whose tokens a worker remembers at most; beyond that it starts anew.
WORDS_KEPT = 600_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if visible, else the next one from U+0100 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeAutomaton:
    """The automaton of a vocabulary (spelling to id) and its ordered merges (pairs of spellings)."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        letters = byte_letters()
        self.label = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.born: dict[int, int] = {vocabulary[c]: -1 for c in letters if c in vocabulary}
        self.parts: dict[int, tuple[int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}
        #: Arcs by spelling: (node, byte) to the next node; the token that ends at a node.
        self.next: list[dict[int, int]] = [{}]
        self.token: list[int] = [-1]
        for token in self.born:
            self._spell(token)
        for time, (u, v) in enumerate(merges):
            pair, merged = (vocabulary[u], vocabulary[v]), vocabulary[u + v]
            if merged in self.born:
                raise ValueError(f"two merges make {u + v!r}")
            there = self.follows(*pair)
            self.born[merged], self.parts[merged], self.removed[pair] = time, pair, time
            if there:
                self._spell(merged)
        self.longest = max(map(len, self.label.values()))
        #: Look-ups made so far: whether one token follows another, and what a rest of a word starts with.
        self.arcs: dict[tuple[int, int], bool] = {}
        self.starts: dict[bytes, tuple[tuple[int, int], ...]] = {}

    def _spell(self, token: int) -> None:
        node = 0
        for byte in self.label[token]:
            node = self.next[node].setdefault(byte, len(self.next))
            if node == len(self.next):
                self.next.append({})
                self.token.append(-1)
        self.token[node] = token

    def follows(self, last: int, token: int) -> bool:
        """Whether the state after ``last`` has an arc ``token``."""
        until = len(self.born)
        while True:
            if self.removed.get((last, token), until) < until:
                return False
            made, added = self.born[last], self.born[token]
            if made < 0 and added < 0:
                return True
            if made > added:  # the state was copied from that of its right part, before its own merge
                until, last = made, self.parts[last][1]
            else:  # the arc came where its left part was, after its own merge had removed arcs
                until, token = added + 1, self.parts[token][0]

    def _arcs_from(self, rest: bytes) -> tuple[tuple[int, int], ...]:
        """Tokens that ``rest`` starts with, each with its length, longest first."""
        found, node, spelled, tokens = [], 0, self.next, self.token
        for length, byte in enumerate(rest, 1):
            node = spelled[node].get(byte)
            if node is None:
                break
            if tokens[node] >= 0:
                found.append((tokens[node], length))
        if len(self.starts) >= WORDS_KEPT:
            self.starts.clear()
        self.starts[rest] = arcs = tuple(reversed(found))
        return arcs

    def _arc(self, pair: tuple[int, int]) -> bool:
        if len(self.arcs) >= WORDS_KEPT:
            self.arcs.clear()
        self.arcs[pair] = there = self.follows(*pair)
        return there

    def encode(self, word: bytes) -> list[int]:
        """The labels on the word's only path.

        The longest arc is tried first. Every prefix has one path too, so a place that turned out
        not to lead to the word's end never needs a second visit.
        """
        size, arcs, starts, longest = len(word), self.arcs, self.starts, self.longest
        path, ends, at, last, choices, closed = [], [], 0, -1, [], set()
        options = iter(starts.get(rest := word[:longest]) or self._arcs_from(rest))
        while at < size:
            for token, length in options:
                if at + length in closed:
                    continue
                if last >= 0:
                    there = arcs.get((last, token))
                    if not (self._arc((last, token)) if there is None else there):
                        continue
                path.append(token)
                ends.append(at)
                choices.append(options)
                at, last = at + length, token
                options = iter(starts.get(rest := word[at:at + longest]) or self._arcs_from(rest))
                break
            else:
                closed.add(at)
                path.pop()
                at, options, last = ends.pop(), choices.pop(), path[-1] if path else -1
        return path


class ByteTokenizer:
    """Encodes and decodes whole texts with a byte-level BPE file of the ``tokenizers`` library.

    Special tokens of the file count as such where their text occurs.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in file["model"]["merges"]]
        self.automaton = MergeAutomaton(file["model"]["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.border = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.spelled = {str(i): b for i, b in self.automaton.label.items()} | {str(i): s.encode() for s, i in self.special.items()}
        self.words: dict[str, str] = {}
        self.pieces: dict[str, str] = {}

    def _kept(self, known: dict[str, str], piece: str, ids: str) -> str:
        if len(known) >= WORDS_KEPT:
            known.clear()
        known[piece] = ids
        return ids

    def _word(self, word: str) -> str:
        return self.words.get(word) or self._kept(self.words, word, ",".join(map(str, self.automaton.encode(word.encode("utf-8", "replace")))))

    def _plain(self, text: str) -> str:
        """Decimal ids, joined by commas, of a text without special tokens."""
        if TANGLED.search(text):
            return ",".join(map(self._word, PRE_SPLIT.findall(text)))
        first, *rest = text.split(" ")
        known = self.pieces
        ids = [known.get(p) or self._kept(known, p, ",".join(map(self._word, PRE_SPLIT.findall(" " + p)))) for p in rest]
        return ",".join([*map(self._word, PRE_SPLIT.findall(first)), *ids])

    def encode(self, text: str) -> str:
        """The text's ids in decimal digits, joined by commas."""
        parts, at = [], 0
        for found in self.border.finditer(text):
            parts += [self._plain(text[at:found.start()]), str(self.special[found[0]])]
            at = found.end()
        return ",".join(p for p in [*parts, self._plain(text[at:])] if p)

    def decode(self, ids: str) -> str:
        """The text that the ids' labels spell; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.spelled.__getitem__, ids.split(","))).decode("utf-8", "replace") if ids else ""


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> ByteTokenizer:
    """Compiled once per Python worker."""
    return ByteTokenizer(path)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ``ids``, an array. Null and empty texts have none.

    ``vocabulary`` is the path of the BPE file, which every executor can read.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def prepare():
        encode = load_tokenizer(vocabulary).encode
        return lambda batch: {id_col: batch.column(0), "ids": [[int(i) for i in encode(t).split(",") if i] for t in batch.column(1).to_pylist()]}

    return map_batches(docs.select(id_col, text_or_empty(text_col)), f"`{id_col}` {kind}, ids array<int>", prepare)


def decode_texts(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text of every array of token ids: ``id_col`` and ``text``. A null array gives an empty text."""
    kind = encoded.schema[id_col].dataType.simpleString()

    def prepare():
        decode = load_tokenizer(vocabulary).decode
        return lambda batch: {id_col: batch.column(0), "text": [decode(",".join(map(str, ids or []))) for ids in batch.column(1).to_pylist()]}

    return map_batches(encoded.select(id_col, ids_col), f"`{id_col}` {kind}, text string", prepare)


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text, for all documents."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, root, "documents").select("doc_id", text_or_empty("text"))

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def prepare():
        tokenizer = load_tokenizer(path)

        def step(batch):
            encoded = [tokenizer.encode(t) for t in batch.column(1).to_pylist()]
            return {"doc_id": batch.column(0), "n_tokens": [ids.count(",") + 1 if ids else 0 for ids in encoded],
                    "ids_sha256": list(map(digest, encoded)), "decoded_sha256": [digest(tokenizer.decode(ids)) for ids in encoded]}
        return step

    return map_batches(docs, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", prepare)
