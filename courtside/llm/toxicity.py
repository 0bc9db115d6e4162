"""Toxicity of texts by a factorization machine over hashed terms.

Besides a weight for each term, the model has a short vector for each; the dot
product of two terms' vectors is the weight of their meeting in one text.  So it
learns that an insult next to a group's name is worse than either alone (Rendle,
2010).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 18
FACTORS = 8
#: The model is fitted on about this many labelled texts, chosen by a hash of doc_id.
TRAINING_TEXTS = 20_000
#: Terms in fewer training texts than this say nothing.
MIN_TEXTS = 5
PRIOR_TEXTS = 50
EPOCHS, BATCH, RATE, DECAY = 12, 64, 0.1, 1e-4

_TERM = re.compile(r"[^\W_]+")
_KNOWN_TERMS = 300_000


class _Slots(dict):
    def __missing__(self, term: str) -> int:
        self[term] = slot = zlib.crc32(term.encode("utf-8", "surrogatepass")) >> (32 - SLOT_BITS)
        return slot


_slots = _Slots()


def term_slots(text: str | None) -> np.ndarray:
    """The hash slots of the text's different words; none for null."""
    if len(_slots) > _KNOWN_TERMS:
        _slots.clear()
    return np.array(sorted(set(map(_slots.__getitem__, set(_TERM.findall((text or "").lower()))))), dtype=np.int32)


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each text's slots."""
        owner = np.repeat(np.arange(len(texts)), list(map(len, texts)))
        slots = np.concatenate(texts) if texts else np.zeros(0, dtype=np.int32)
        used = self.weights[slots] != 0
        slots, owner = slots[used], owner[used]
        return _sigmoid(_margins(self.bias, self.weights[slots], self.vectors[slots], owner, len(texts))[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sums(values: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Sum of the rows of ``values`` by owner."""
    return np.stack([np.bincount(owner, column, minlength=count) for column in values.T], axis=1)


def _margins(bias: float, weights: np.ndarray, vectors: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each text from its terms' weights and vectors, and the sum of its vectors."""
    together = _sums(vectors, owner, count)
    pairs = 0.5 * ((together**2).sum(axis=1) - np.bincount(owner, (vectors**2).sum(axis=1), minlength=count))
    return bias + np.bincount(owner, weights, minlength=count) + pairs, together


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> FactorizationMachine:
    """Fit by mini-batch gradient descent with a step for each parameter that
    shrinks as it moves (Adagrad)."""
    size = 1 << SLOT_BITS
    rng = np.random.default_rng(seed)
    with_label, without = (np.bincount(np.concatenate([np.zeros(0, dtype=np.int32), *(t for t, y in zip(texts, labels, strict=True) if y == k)]), minlength=size) for k in (1, 0))
    seen = with_label + without >= MIN_TEXTS
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    # A term counts for as much as label 1 is more or less frequent with it than
    # without, shrunk as if PRIOR_TEXTS more texts had shown no difference.
    lift = (with_label + PRIOR_TEXTS * share) / ((with_label + without + PRIOR_TEXTS) * share)
    values = np.where(seen, np.abs(np.log(lift)), 0.0)
    texts = [t[seen[t]] for t in texts]
    bias = float(np.log(share / (1 - share)))
    weights = np.zeros(size)
    vectors = np.where(seen[:, None], rng.normal(0, 0.01, (size, FACTORS)), 0.0)
    past_weights, past_vectors = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6)
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            owner = np.repeat(np.arange(len(rows)), [len(texts[r]) for r in rows])
            slots = np.concatenate([texts[r] for r in rows])
            x = values[slots]
            own = vectors[slots] * x[:, None]
            margin, together = _margins(bias, weights[slots] * x, own, owner, len(rows))
            error = (_sigmoid(margin) - labels[rows]) / len(rows)
            bias -= RATE * float(error.sum())
            terms, place = np.unique(slots, return_inverse=True)
            if not len(terms):
                continue
            push = error[owner] * x
            slope = np.bincount(place, push, minlength=len(terms)) + DECAY * weights[terms]
            slopes = _sums(push[:, None] * (together[owner] - own), place, len(terms)) + DECAY * vectors[terms]
            for table, past, change in ((weights, past_weights, slope), (vectors, past_vectors, slopes)):
                past[terms] += change**2
                table[terms] -= RATE * change / np.sqrt(past[terms])
    return FactorizationMachine(bias, weights * values, vectors * values[:, None])


def learn_toxicity(labelled: DataFrame, limit: int = TRAINING_TEXTS) -> FactorizationMachine:
    """Fit a model on ``labelled`` (doc_id, text, toxic).  At most about
    ``limit`` texts are used; their hashed words reach the driver, not the
    texts.  Without any labelled text every score is low and the same."""
    labelled = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null")
    share = min(1.0, limit / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def slotted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = pa.array([term_slots(t) for t in batch["text"].to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), slots, batch["toxic"]], names=["doc_id", "slots", "toxic"])

    rows = chosen.mapInArrow(slotted, "doc_id long, slots array<int>, toxic int").toArrow().sort_by("doc_id")
    return fit([np.array(s, dtype=np.int32) for s in rows["slots"].to_pylist()], rows["toxic"].to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text), from 0 to 1.
    Null and empty texts get the score of a text without known words."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores([term_slots(t) for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")
