"""A small causal self-attention network in numpy that predicts classes of tokens.

Tokens are taken in blocks.  Each token attends to itself and to what came before
it in its own and the previous block, so windows of two blocks overlap by one and
every token is scored once.  What attention adds is a correction to the class
frequencies after the previous token's class.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

BLOCK = 24
WIDTH = 16
RATE, EPOCHS, BATCH_BLOCKS = 0.01, 3, 128
#: Tokens whose odds of every class are computed together, so that they stay in the processor's cache.
CACHED_TOKENS = 512
_NEVER, _MOST, _LEAST = np.float32(-1e9), np.float32(60), np.float32(1e-30)


@dataclass
class Attention:
    """``parts`` holds the trained arrays, ``base`` the frequency of each class after each class."""

    parts: dict[str, np.ndarray]
    base: np.ndarray

    @classmethod
    def new(cls, inputs: int, base: np.ndarray, seed: int = 3) -> Attention:
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        parts = {"embed": normal(inputs, WIDTH, scale=0.3), "out": np.zeros((WIDTH, base.shape[1]), np.float32), "near": np.zeros(2 * BLOCK, np.float32)}
        return cls(parts | {name: normal(WIDTH, WIDTH, scale=WIDTH**-0.5) for name in ("query", "key", "value", "mix")}, base.astype(np.float32))

    def values(self) -> np.ndarray:
        """All trained numbers in a row, those of ``embed`` first."""
        return np.concatenate([a.ravel() for a in self.parts.values()]).astype(float)

    def with_values(self, values: np.ndarray) -> Attention:
        """The same network with other trained numbers."""
        pieces = np.split(values.astype(np.float32), np.cumsum([a.size for a in self.parts.values()])[:-1])
        return Attention({name: piece.reshape(a.shape) for (name, a), piece in zip(self.parts.items(), pieces, strict=True)}, self.base)

    def _attend(self, inputs: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p = self.parts
        x = p["embed"][inputs]
        flat = x.reshape(-1, WIDTH)
        query, key, value = ((flat @ p[name]).reshape(x.shape) for name in ("query", "key", "value"))
        keys, values = (np.concatenate((np.concatenate((a[:1], a[:-1])), a), axis=1) for a in (key, value))
        weights = query @ keys.transpose(0, 2, 1)
        weights += np.where(_AWAY >= 0, p["near"][_AWAY], _NEVER)
        weights[first, :, :BLOCK] = _NEVER
        np.minimum(weights, _MOST, out=weights)
        np.exp(weights, out=weights)
        total = weights.sum(axis=2, keepdims=True) + _LEAST
        seen = (weights @ values) / total
        hidden = np.tanh(seen.reshape(-1, WIDTH) @ p["mix"] + flat)
        return {"flat": flat, "query": query, "keys": keys, "values": values, "weights": weights, "total": total, "seen": seen, "hidden": hidden}

    def _odds(self, classes: np.ndarray, hidden: np.ndarray) -> np.ndarray:
        """Each class's base frequency times the network's correction."""
        change = hidden @ self.parts["out"]
        np.minimum(change, _MOST, out=change)
        np.exp(change, out=change)
        change *= self.base[classes.ravel()]
        return change

    def log_probabilities(self, inputs: np.ndarray, classes: np.ndarray, first: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log-probability of each target class.  All arrays are blocks:
        what each token looks like to the network, and its class; ``first`` marks the blocks that start a text."""
        hidden = self._attend(inputs, first)["hidden"]
        found = np.empty(len(hidden), np.float32)
        for at in range(0, len(hidden), CACHED_TOKENS):
            some = slice(at, at + CACHED_TOKENS)
            odds = self._odds(classes.ravel()[some], hidden[some])
            found[some] = odds[np.arange(len(odds)), targets.ravel()[some]] / odds.sum(axis=1)
        return np.log(found).reshape(targets.shape)

    def _gradients(self, inputs: np.ndarray, classes: np.ndarray, first: np.ndarray, targets: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.parts, self._attend(inputs, first)
        f["weights"] /= f["total"]
        shape = f["query"].shape
        share = (real.ravel() / max(real.sum(), 1)).astype(np.float32)
        g = {"out": np.zeros_like(p["out"])}
        inner = np.empty_like(f["hidden"])
        for at in range(0, len(inner), CACHED_TOKENS):
            some = slice(at, at + CACHED_TOKENS)
            error = self._odds(classes.ravel()[some], f["hidden"][some])
            error *= (share[some] / error.sum(axis=1))[:, None]
            error[np.arange(len(error)), targets.ravel()[some]] -= share[some]
            g["out"] += f["hidden"][some].T @ error
            inner[some] = error @ p["out"].T
        inner *= 1 - f["hidden"] ** 2
        g["mix"] = f["seen"].reshape(-1, WIDTH).T @ inner
        seen = (inner @ p["mix"].T).reshape(shape)
        weights = seen @ f["values"].transpose(0, 2, 1)
        scores = f["weights"] * (weights - (weights * f["weights"]).sum(axis=2, keepdims=True))
        g["near"] = np.bincount(np.maximum(_AWAY, 0).ravel(), (scores.sum(axis=0) * (_AWAY >= 0)).ravel(), minlength=2 * BLOCK)

        def own(both: np.ndarray) -> np.ndarray:
            """Add what flows to a block as its successor's past."""
            total = both[:, BLOCK:].copy()
            total[:-1] += both[1:, :BLOCK]
            return total.reshape(-1, WIDTH)

        flows = {"query": (scores @ f["keys"]).reshape(-1, WIDTH), "key": own(scores.transpose(0, 2, 1) @ f["query"]), "value": own(f["weights"].transpose(0, 2, 1) @ seen)}
        for name, flow in flows.items():
            g[name] = f["flat"].T @ flow
            inner = inner + flow @ p[name].T
        cells = inputs.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
        g["embed"] = np.bincount(cells.ravel(), inner.ravel(), minlength=p["embed"].size).reshape(-1, WIDTH)
        return g

    def train(self, groups: Iterable[tuple[np.ndarray, ...]], finished: int) -> np.ndarray:
        """Fit by Adam on runs of neighbouring blocks, in random order within
        each group: inputs, classes, first, target classes and real places.
        Steps get smaller with each of the EPOCHS passes, of which so many are
        ``finished``.  Returns how often each input was seen."""
        means = {name: [np.zeros_like(a), np.zeros_like(a)] for name, a in self.parts.items()}
        seen = np.zeros(len(self.parts["embed"]), dtype=np.int64)
        rate = RATE * (1 - 0.9 * (finished + 1) / EPOCHS)
        rng, step = np.random.default_rng(4 + finished), 0
        for inputs, classes, first, targets, real in groups:
            seen += np.bincount(inputs[real], minlength=len(seen))
            for at in rng.permutation(np.arange(0, len(classes), BATCH_BLOCKS)):
                run, step = slice(at, at + BATCH_BLOCKS), step + 1
                start = first[run].copy()
                start[0] = True  # its past is in another run
                now = rate if finished else rate * min(1, step / 50)
                for name, slope in self._gradients(inputs[run], classes[run], start, targets[run], real[run]).items():
                    mean, square = means[name]
                    slope = slope.astype(np.float32)
                    mean *= np.float32(0.9)
                    mean += np.float32(0.1) * slope
                    slope *= slope
                    slope *= np.float32(0.01)
                    square *= np.float32(0.99)
                    square += slope
                    size = np.sqrt(square, out=slope)
                    size *= np.float32((1 - 0.99**step) ** -0.5)
                    size += np.float32(1e-8)
                    np.divide(mean, size, out=size)
                    size *= np.float32(now / (1 - 0.9**step))
                    self.parts[name] -= size
        return seen


#: How far back each key lies from each query of a block; negative if it is ahead.
_AWAY = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)[None]


def in_blocks(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's ids but the last as blocks, the ids that follow them, the
    blocks that start a text, and which places are real; the rest is zero."""
    lengths = np.array([len(t) - 1 for t in texts])
    blocks = -(-lengths // BLOCK)
    first = np.zeros(int(blocks.sum()), dtype=bool)
    first[np.cumsum(blocks) - blocks] = True
    begin = (np.cumsum(blocks) - blocks) * BLOCK
    place = np.arange(int(lengths.sum())) + np.repeat(begin - np.cumsum(lengths) + lengths, lengths)
    tokens, targets = np.zeros((2, len(first) * BLOCK), dtype=np.int64)
    real = np.zeros(len(tokens), dtype=bool)
    tokens[place] = np.concatenate([t[:-1] for t in texts])
    targets[place] = np.concatenate([t[1:] for t in texts])
    real[place] = True
    return tuple(a.reshape(-1, BLOCK) for a in (tokens, targets)) + (first, real.reshape(-1, BLOCK))
