"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters the network as what its letters and the word itself tell: the
evidence of the word, and the strongest and mean evidence of its character
n-grams, all learnt as log odds from labelled documents.  Two gated recurrent
layers read a window of words in both directions, attention pools their states,
and the pooled state gives the window's score.  Windows overlap by half and
cover the whole text; a document scores as its most toxic window.

Texts shorter than a window are filled up with neutral words, so null and empty
texts get a score too.  Without labelled documents there is nothing to learn, and
every text scores 0; with labels of one kind only, all texts score much alike.
Repeated rows are scored one by one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivepulse.sources.tables import read_table

#: Most labelled documents that the network is trained on.
TRAINING_DOCUMENTS = 3000
WINDOW, STRIDE = 32, 16
FEATURES, HIDDEN = 4, 8
GRAM_SIZES = range(4, 7)
PRIOR = 8.0
EPOCHS = 120
#: Words whose features are kept from one call of ``Model.scores`` to the next.
MOST_WORDS = 400_000

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _grams(word: str) -> list[str]:
    held = f"<{word}>"
    return [held[i : i + n] for n in GRAM_SIZES for i in range(len(held) - n + 1)]


class Evidence:
    """Log odds of words and character n-grams, and the features of each word met."""

    def __init__(self, docs: list[list[str]], toxic: np.ndarray):
        sides = [Counter(), Counter()]
        for words, label in zip(docs, toxic):
            sides[int(label)].update(set(words))
        totals = [max(1, int((toxic == 0).sum())), max(1, int((toxic == 1).sum()))]
        self.words = self._log_odds(sides, totals)
        grams = [Counter(), Counter()]
        for side, counts in zip(grams, sides):
            for word, n in counts.items():
                for gram in set(_grams(word)):
                    side[gram] += n
        self.grams = self._log_odds(grams, totals)
        self.forget()

    @staticmethod
    def _log_odds(sides: list[Counter], totals: list[int]) -> dict[str, float]:
        share = totals[1] / sum(totals)
        keys = list(sides[0].keys() | sides[1].keys())
        clean, bad = (np.fromiter((side[k] for k in keys), np.float64, len(keys)) for side in sides)
        odds = np.log((bad + PRIOR * share) / (totals[1] + PRIOR * share))
        odds -= np.log((clean + PRIOR * (1 - share)) / (totals[0] + PRIOR * (1 - share)))
        return {keys[i]: float(odds[i]) for i in np.flatnonzero((np.abs(odds) > 0.3) & (clean + bad > 1))}

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.table = np.zeros((1 << 12, FEATURES), np.float32)

    def __getstate__(self) -> dict:
        return {"words": self.words, "grams": self.grams}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.forget()

    def _place(self, word: str) -> int:
        """Row of a new word in the feature table; row 0 is the neutral word."""
        place = len(self.places) + 1
        if place == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        found = [self.grams.get(g, 0.0) for g in _grams(word)] or [0.0]
        self.table[place] = self.words.get(word, 0.0), max(found), sum(found) / len(found), min(found)
        self.places[word] = place
        return place

    def rows(self, words: list[str]) -> np.ndarray:
        """Feature rows of a text's words; they hold until the next ``forget``."""
        known = self.places
        return np.array([known.get(w) or self._place(w) for w in words], np.int32)


def window_rows(rows: np.ndarray) -> np.ndarray:
    """All windows of a text, the last one ending with the text."""
    if len(rows) <= WINDOW:
        return np.pad(rows, (0, WINDOW - len(rows)))[None]
    starts = np.append(np.arange(0, len(rows) - WINDOW, STRIDE), len(rows) - WINDOW)
    return rows[starts[:, None] + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """The recurrent network; arrays are ordered (position, window, value)."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"v": (2 * HIDDEN,), "w": (2 * HIDDEN,), "c": (1,)}
        for side in "fb":
            shapes |= {f"W{side}": (FEATURES, 3 * HIDDEN), f"U{side}": (HIDDEN, 3 * HIDDEN), f"b{side}": (3 * HIDDEN,)}
        self.p = {k: rng.normal(0, 0.3 if len(s) > 1 or k in "vw" else 0, s).astype(np.float32) for k, s in shapes.items()}

    def _read(self, x: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """States of one direction at every position."""
        H, U = HIDDEN, self.p[f"U{side}"]
        inputs = x @ self.p[f"W{side}"] + self.p[f"b{side}"]
        h, out = np.zeros((x.shape[1], H), np.float32), np.empty((*x.shape[:2], H), np.float32)
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            u = h @ U
            gates = _sigmoid(inputs[t, :, : 2 * H] + u[:, : 2 * H])
            update, reset = gates[:, :H], gates[:, H:]
            new = np.tanh(inputs[t, :, 2 * H :] + reset * u[:, 2 * H :])
            if keep is not None:
                keep.append((t, h, u[:, 2 * H :], update, reset, new))
            h = out[t] = update * h + (1 - update) * new
        return out

    def logits(self, x: np.ndarray, keep: dict | None = None) -> np.ndarray:
        steps = {"f": [], "b": []} if keep is not None else {"f": None, "b": None}
        states = np.concatenate([self._read(x, side, steps[side]) for side in "fb"], axis=2)
        focus = states @ self.p["v"]
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", focus, states)
        if keep is not None:
            keep |= {"x": x, "steps": steps, "states": states, "focus": focus, "pooled": pooled}
        return pooled @ self.p["w"] + self.p["c"][0]

    def gradients(self, keep: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of the loss by every parameter, from those by the logits."""
        H, states, focus = HIDDEN, keep["states"], keep["focus"]
        g = {"w": keep["pooled"].T @ error, "c": np.array([error.sum()])}
        by_pooled = error[:, None] * self.p["w"]
        by_focus = np.einsum("nh,tnh->tn", by_pooled, states)
        by_score = focus * (by_focus - (focus * by_focus).sum(axis=0))
        g["v"] = np.einsum("tn,tnh->h", by_score, states)
        by_states = focus[:, :, None] * by_pooled + by_score[:, :, None] * self.p["v"]
        for i, side in enumerate("fb"):
            U = self.p[f"U{side}"]
            by_inputs, gU = np.zeros((*focus.shape, 3 * H), np.float32), np.zeros_like(U)
            carried = np.zeros((focus.shape[1], H), np.float32)
            for t, before, u, update, reset, new in reversed(keep["steps"][side]):
                total = carried + by_states[t, :, i * H : (i + 1) * H]
                by_new = total * (1 - update) * (1 - new**2)
                by_update = total * (before - new) * update * (1 - update)
                by_reset = by_new * u * reset * (1 - reset)
                by_inputs[t] = np.concatenate([by_update, by_reset, by_new], axis=1)
                by_u = np.concatenate([by_update, by_reset, by_new * reset], axis=1)
                gU += before.T @ by_u
                carried = total * update + by_u @ U.T
            g[f"U{side}"], g[f"b{side}"] = gU, by_inputs.sum(axis=(0, 1))
            g[f"W{side}"] = np.einsum("tnf,tnk->fk", keep["x"], by_inputs)
        return g


def _adam(net: Network, grads: dict, moments: dict, step: int, rate: float) -> None:
    for k, g in grads.items():
        m, v = moments.setdefault(k, [0.0, 0.0])
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        moments[k] = [m, v]
        net.p[k] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


class Model:
    def __init__(self, evidence: Evidence, network: Network | None):
        self.evidence, self.network = evidence, network

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Score of each text, 0 to 1: that of its most toxic window."""
        if self.network is None:
            return np.zeros(len(texts))
        if len(self.evidence.places) > MOST_WORDS:
            self.evidence.forget()
        windows = [window_rows(self.evidence.rows(words_of(t))) for t in texts]
        counts = np.array([len(w) for w in windows])
        logits = _window_logits(self.network, self.evidence.table, np.concatenate(windows))
        return _sigmoid(np.maximum.reduceat(logits, np.cumsum(counts) - counts).astype(np.float64))


def _window_logits(network: Network, table: np.ndarray, windows: np.ndarray, at_once: int = 2048) -> np.ndarray:
    parts = [windows[i : i + at_once] for i in range(0, len(windows), at_once)]
    return np.concatenate([network.logits(table[part.T]) for part in parts])


def train(texts: list[str | None], toxic: np.ndarray, seed: int = 0) -> Model:
    """Fit evidence and network.

    For the network, a document's evidence comes from the other half of the
    documents, so it learns what evidence is worth on unseen text.  Each
    document counts through its most toxic window so far.
    """
    docs = [words_of(t) for t in texts]
    if not docs:
        return Model(Evidence([], toxic), None)
    half = np.random.default_rng(seed).permutation(len(docs)) % 2
    inputs: list[np.ndarray] = [None] * len(docs)
    for side in (0, 1):
        others = np.flatnonzero(half != side)
        evidence = Evidence([docs[i] for i in others], toxic[others])
        for i in np.flatnonzero(half == side):
            rows = window_rows(evidence.rows(docs[i]))
            inputs[i] = evidence.table[rows]
    network, moments = Network(seed), {}
    windows, ends = np.concatenate(inputs), np.cumsum([len(x) for x in inputs])

    def highest(values: np.ndarray) -> np.ndarray:
        """The window of highest value of each document."""
        first = ends - [len(x) for x in inputs]
        return windows[[a + values[a:b].argmax() for a, b in zip(first, ends)]].transpose(1, 0, 2)

    best = highest(windows.sum(axis=(1, 2)))
    weight = np.where(toxic == 1, 2.0, 1.0)
    for step in range(1, EPOCHS + 1):
        if step % 40 == 0:
            parts = (windows[i : i + 2048] for i in range(0, len(windows), 2048))
            best = highest(np.concatenate([network.logits(part.transpose(1, 0, 2)) for part in parts]))
        keep: dict = {}
        error = (_sigmoid(network.logits(best, keep)) - toxic) * weight / len(toxic)
        _adam(network, network.gradients(keep, error.astype(np.float32)), moments, step, 0.03)
    return Model(Evidence(docs, toxic), network)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.scores(part.column(1).to_pylist()))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def training_rows(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> pd.DataFrame:
    """Text and label of up to ``most`` labelled documents outside the held-out fifth."""
    usable = labels.where(~_held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas()


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled documents that are not held out, and score all documents."""
    docs = read_table(spark, tables_dir, "documents")
    rows = training_rows(docs, read_table(spark, tables_dir, "labels"))
    model = train(rows["text"].tolist(), rows["toxic"].to_numpy(np.float64))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_documents(docs, model).select("doc_id", _held_out().alias("held_out"), "score", predicted)
