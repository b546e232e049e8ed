"""Toxicity: a linear-chain conditional random field tags toxic words; documents get a score and spans.

Only documents are labelled, so word labels are derived first: word forms and stems that occur in toxic
documents, in changing company, and hardly in clean ones. On texts tagged that way the field
learns weights for a word's form, stems and ending and for the change between clean and toxic words.
Its marginals (forward-backward) give every word a probability, also one never seen before. A
document's score is the highest of them, and neighbouring toxic words form a span.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import map_batches, read_table, text_or_empty

#: The field is fitted on at most so many clean and toxic labelled documents; everything else reads all rows.
MOST_CLEAN, MOST_TOXIC = 2000, 600
STEMS = (3, 4, 5, 6)
#: Gradient steps, and words per training window and per window that is tagged at once.
STEPS, TRAIN_WINDOW, TAG_WINDOW = 25, 24, 128
#: Words on either side of a window that it reads too, so that its own marginals don't feel the border.
MARGIN = 8
WORDS_KEPT = 500_000
WORD = re.compile(r"\w+")
CERTAINLY_CLEAN = -30.0


def features(word: str) -> list[int]:
    """Hashed features of a word: a constant, its last three letters, its form and its stems, all in lower case.

    The first stands in for stems that are longer than the word.
    """
    word = word.lower()
    parts = ["", f"${word[-3:]}", f"={word}", *(f"{n}^{word[:n]}" if len(word) >= n else "" for n in STEMS)]
    return [zlib.crc32(p.encode("utf-8", "replace")) for p in parts]


def chain(odds: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over rows of word odds (toxic to clean), all rows at once.

    ``change[i, j]`` weighs state j after state i; a row starts after a clean word. Returns each word's
    marginal probability of being toxic and the expected number of each change.
    """
    rows, n = odds.shape
    ahead, behind = np.empty((n, rows)), np.empty((n, rows))
    share = np.zeros(rows)
    for t in range(n):
        toxic = (change[0, 1] * (1 - share) + change[1, 1] * share) * odds[:, t]
        share = ahead[t] = toxic / (toxic + change[0, 0] * (1 - share) + change[1, 0] * share)
    share = behind[n - 1] = np.full(rows, 0.5)
    for t in range(n - 1, 0, -1):
        toxic, clean = odds[:, t] * share, 1 - share
        after_toxic, after_clean = change[1, 0] * clean + change[1, 1] * toxic, change[0, 0] * clean + change[0, 1] * toxic
        share = behind[t - 1] = after_toxic / (after_toxic + after_clean)
    both = ahead * behind
    marginal = both / (both + (1 - ahead) * (1 - behind))
    expected = np.zeros((2, 2))
    for t in range(1, n):
        before, after = np.stack([1 - ahead[t - 1], ahead[t - 1]]), np.stack([1 - behind[t], behind[t] * odds[:, t]])
        joint = before[:, None] * change[:, :, None] * after[None]
        expected += (joint / joint.sum((0, 1))).sum(2)
    return marginal.T, expected


@dataclass
class ToxicityModel:
    """Weights (log odds) by feature, weights of changes between clean and toxic words, and the log odds that count as even."""

    weights: dict[int, float]
    change: np.ndarray
    even: float = 0.0

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in dict.fromkeys(features(word)))


def _distinct(groups: np.ndarray, table: np.ndarray, size: int) -> np.ndarray:
    """For each feature, the number of different groups of the words that have it."""
    total = np.zeros(size, dtype=np.int64)
    for column in table.T:  # no feature stands in two columns, but for the constant
        total += np.bincount(np.unique(groups * size + column) % size, minlength=size)
    return total


def toxic_words(words: np.ndarray, docs: np.ndarray, labels: np.ndarray, table: np.ndarray, size: int) -> np.ndarray:
    """Which rows of the word ``table`` are toxic, from all words in order, their documents and these' labels.

    A word is toxic by its form or by a stem; a stem alone doesn't do for a form that clean documents have.
    Each toxic document with the feature speaks for it, and each clean one against it. Copies of a toxic text
    repeat all its words, but always after the same word; so what counts is the number of different words
    before, up to one a document. The evidence has to beat what chance would give among all features.
    """
    share, toxic = labels.mean(), labels[docs]
    own = table[words, 2:]
    before = np.concatenate([[len(table)], words[:-1]])
    support = np.minimum(_distinct(before[toxic], own[toxic], size), _distinct(docs[toxic], own[toxic], size))
    against = _distinct(docs[~toxic], own[~toxic], size)
    evidence = support * np.log(0.97 / min(share, 0.9)) + against * np.log(0.03 / max(1 - share, 0.1))
    evidence[table[0, 0]] = -np.inf
    marked = evidence > np.log(size) + 1
    form = table[:, 2]
    return marked[form] | marked[table[:, 3:]].any(1) & (against[form] == 0)


def fit_model(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fit the field on labelled texts. Without toxic ones, every word is clean."""
    numbers: dict[str, int] = {}
    tokens = [[numbers.setdefault(w, len(numbers)) for w in WORD.findall(t.lower())] for t in texts]
    known, change = np.array(labels, dtype=bool), np.zeros((2, 2))
    docs = np.repeat(np.arange(len(texts)), [len(t) for t in tokens])
    if not len(docs) or not known[docs].any():
        return ToxicityModel({features("")[0]: CERTAINLY_CLEAN}, np.exp(change))
    words = np.concatenate([np.array(t, dtype=np.int64) for t in tokens])
    names, table = np.unique(np.fromiter((f for w in numbers for f in features(w)), dtype=np.uint32), return_inverse=True)
    table = table.reshape(len(numbers), -1)
    toxic = toxic_words(words, docs, known, table, len(names))
    truth = toxic[words] & known[docs]
    rows = -(-len(words) // TRAIN_WINDOW)
    flat, truth = (np.resize(x, rows * TRAIN_WINDOW).reshape(rows, TRAIN_WINDOW) for x in (words, truth))
    pairs = np.array([[np.sum((truth[:, :-1] == a) & (truth[:, 1:] == b)) for b in (0, 1)] for a in (0, 1)], dtype=float)
    hits = np.bincount(flat.ravel(), truth.ravel(), minlength=len(table))
    # The constant stands in for missing stems, but weighs once.
    once = np.ones(table.shape)
    once[:, 1:] = table[:, 1:] != table[0, 0]
    # The changes start as they occur, so that a word without known features is as rarely toxic as words are.
    change = np.log((pairs + [[1, 0.1], [1, 1]]) / (pairs + 1).sum(1, keepdims=True))
    weights, squares, change_squares = np.zeros(len(names)), np.full(len(names), 1e-3), np.full((2, 2), 1.0)
    for _ in range(STEPS):
        odds = np.exp(np.clip((weights[table] * once).sum(1), -30, 30))
        marginal, expected = chain(odds[flat], np.exp(change))
        error = np.bincount(flat.ravel(), marginal.ravel(), minlength=len(table)) - hits
        slope = np.bincount(table.ravel(), (error[:, None] * once).ravel(), minlength=len(names)) + 1e-2 * weights
        squares += slope**2
        weights -= slope / np.sqrt(squares)
        slope = expected - pairs + 1e-2 * change
        change_squares += slope**2
        change -= 0.1 * slope / np.sqrt(change_squares)
    model = ToxicityModel(dict(zip(names.tolist(), weights.tolist())), np.exp(change))
    tagger = Tagger(model)
    highest = np.array([m.max(initial=1e-9) for i in range(0, len(texts), 100) for m in tagger.marginals(texts[i:i + 100])])
    model.even = even_odds(np.log(highest / (1 - highest + 1e-9)), known)
    return model


def even_odds(odds: np.ndarray, labels: np.ndarray) -> float:
    """The log odds that part toxic from clean documents with the fewest mistakes, in the middle of the widest such gap."""
    order = np.argsort(odds, kind="stable")
    odds, labels = odds[order], labels[order]
    mistakes = np.cumsum(labels)[:-1] + np.cumsum(~labels[::-1])[::-1][1:]
    gaps = np.where(mistakes == mistakes.min(), np.diff(odds), -1.0) if len(mistakes) else np.zeros(0)
    return float(np.clip((odds[gaps.argmax()] + odds[gaps.argmax() + 1]) / 2, -2, 3)) if len(gaps) else 0.0


class Tagger:
    """Applies a model to batches of texts; remembers the odds of words."""

    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, {}

    def _weight(self, word: str) -> float:
        if len(self.known) >= WORDS_KEPT:
            self.known.clear()
        self.known[word] = weight = self.model.word_weight(word)
        return weight

    def marginals(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the probability of each of its words being toxic."""
        get, weights, lengths = self.known.get, [], []
        for text in texts:
            words = WORD.findall(text)
            weights += [self._weight(w) if (x := get(w)) is None else x for w in words]
            weights.append(CERTAINLY_CLEAN)  # a clean word between texts keeps them apart
            lengths.append(len(words) + 1)
        rows = -(-len(weights) // TAG_WINDOW)
        line = np.full(rows * TAG_WINDOW + 2 * MARGIN, CERTAINLY_CLEAN)
        line[MARGIN:MARGIN + len(weights)] = weights
        windows = np.lib.stride_tricks.sliding_window_view(np.exp(np.clip(line, -30, 30)), TAG_WINDOW + 2 * MARGIN)[::TAG_WINDOW]
        toxic = chain(windows, self.model.change)[0][:, MARGIN:-MARGIN].ravel()
        toxic = toxic / (toxic + (1 - toxic) * np.exp(self.model.even))
        ends = np.cumsum(lengths)
        return [toxic[end - n:end - 1] for end, n in zip(ends, lengths)]


def _spans(text: str, toxic: np.ndarray) -> list[dict]:
    """Runs of words with a probability of at least one half, with their highest probability."""
    spans, open_span = [], None
    for word, p in zip(WORD.finditer(text), toxic):
        if p < 0.5:
            open_span = None
        elif open_span:
            open_span |= {"end": word.end(), "score": max(open_span["score"], float(p))}
        else:
            spans.append(open_span := {"start": word.start(), "end": word.end(), "score": float(p)})
    return spans


def training_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[int]]:
    """At most ``MOST_CLEAN`` and ``MOST_TOXIC`` labelled texts, the same on every call, without repeated texts.

    Of a document with several labels the highest counts; null labels don't.
    """
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [r for y, most in ((0, MOST_CLEAN), (1, MOST_TOXIC))
              for r in marked.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()]
    if not chosen:
        return [], []
    small = docs.sparkSession.createDataFrame(chosen, marked.schema)
    rows = docs.select("doc_id", text_or_empty("text").alias("text")).join(F.broadcast(small), "doc_id").select("text", "toxic").collect()
    texts = dict(sorted((r["text"], r["toxic"]) for r in rows))
    return list(texts), list(texts.values())


def share_model(spark: SparkSession, model: ToxicityModel) -> Callable[[], Tagger]:
    """Send the model to all executors, once. Its size is bounded by the training sample, not by the corpus."""
    names, weights = np.array(list(model.weights), dtype=np.int64), np.array(list(model.weights.values()), dtype=np.float32)
    shared = spark.sparkContext.broadcast((names, weights, model.change, model.even))

    def tagger() -> Tagger:
        names, weights, change, even = shared.value
        return Tagger(ToxicityModel(dict(zip(names.tolist(), weights.tolist())), change, even))

    return tagger


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and toxic ``spans`` (code points, end exclusive) of every whole text.

    A null text or one without words scores 0.
    """
    tagger_on = share_model(docs.sparkSession, model)

    def prepare():
        tagger = tagger_on()

        def step(batch):
            texts = batch.column(1).to_pylist()
            marginals = tagger.marginals(texts)
            scores = [float(m.max()) if len(m) else 0.0 for m in marginals]
            return {"doc_id": batch.column(0), "score": scores, "spans": [_spans(t, m) if s >= 0.5 else [] for t, m, s in zip(texts, marginals, scores)]}
        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", text_or_empty("text")), f"doc_id {kind}, score double, spans array<struct<start:int,end:int,score:double>>", prepare)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half under a model fitted on all labels; their columns stay as they are."""
    model = fit_model(*training_sample(docs, labels))
    tagger_on, columns = share_model(docs.sparkSession, model), docs.columns
    place = columns.index("text")

    def prepare():
        tagger = tagger_on()

        def step(batch):
            clean = [not len(m) or m.max() < 0.5 for m in tagger.marginals([t or "" for t in batch.column(place).to_pylist()])]
            kept = batch.filter(pa.array(clean))
            return {f: kept.column(i) for i, f in enumerate(columns)}
        return step

    return map_batches(docs, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), prepare)


def held_out() -> Column:
    """Documents whose labels are kept for measuring: a fifth, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def fit_on_tables(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labels that are not held out."""
    return fit_model(*training_sample(docs, labels.where(~held_out())))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, with the spans that cause it."""
    docs = read_table(spark, root, "documents")
    scored = score_documents(docs, fit_on_tables(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
