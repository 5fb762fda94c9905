"""A log-bilinear language model over any number of units, in numpy.

The vectors of the units before a position are added up, each weighed by its distance. Units are divided into
classes. The product of that sum with a class's own vector scores the class, and the product with a
unit's own vector scores the unit within its class. Training uses noise-contrastive estimation for both: the
model learns to tell real classes and units from ones drawn by frequency, so it needs no sums. Scoring does take
both sums, for whole batches at once: probabilities add up to 1, at the cost of one class and not of all units.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CONTEXT = 5
#: Numbers in a vector. The last one is the bias: sums of contexts hold a 1 there.
SIZE = 16
CLASS_NOISE = 24
UNIT_NOISE = 4
BATCH = 1_024
RATE = 0.1
#: How far apart the context vectors start. The others start at 0.
SPREAD = 0.3
_SCORED_AT_ONCE = 16_384


def _add_up(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids``, which are in order, with the sums of their rows of ``values``."""
    starts = np.flatnonzero(np.diff(ids, prepend=-1))
    return ids[starts], np.add.reduceat(values, starts, axis=0)


@dataclass
class Model:
    """``rows`` holds all weights: a context vector per unit, an own vector per unit, one per class, and
    the weights of each distance. Class ``c`` has the units from ``starts[c]`` up to ``starts[c + 1]``."""
    rows: np.ndarray
    starts: np.ndarray

    def __post_init__(self) -> None:
        units, classes = int(self.starts[-1]), len(self.starts) - 1
        self.context, self.unit, self.of_class, self.mix = np.split(self.rows, [units, 2 * units, 2 * units + classes])
        self.class_of = np.repeat(np.arange(classes), np.diff(self.starts))

    @classmethod
    def new(cls, frequency: np.ndarray, starts: np.ndarray, seed: int = 7) -> Model:
        """A model that starts from the units' ``frequency`` (shares, all above 0)."""
        shares = np.add.reduceat(frequency, starts[:-1])
        draw, units = np.random.default_rng(seed), len(frequency)
        model = cls(np.zeros((2 * units + len(shares) + CONTEXT, SIZE), dtype=np.float32), starts)
        model.context[:] = draw.normal(0, SPREAD, model.context.shape)
        model.mix[:] = 1 / np.arange(1, CONTEXT + 1)[:, None]
        model.of_class[:, -1] = np.log(shares)
        model.unit[:, -1] = np.log(frequency / shares[model.class_of])
        return model

    def summed(self, vectors: np.ndarray) -> np.ndarray:
        """The weighed sum of the ``CONTEXT`` vectors before each place but the first ``CONTEXT``."""
        n = len(vectors) - CONTEXT
        out = np.zeros((n, SIZE), dtype=np.float32)
        for i, weights in enumerate(self.mix, 1):
            out += vectors[CONTEXT - i:CONTEXT - i + n] * weights
        out[:, -1] = 1
        return out

    def log_probabilities(self, row: np.ndarray) -> np.ndarray:
        """The natural logarithm of each unit's probability after those before it in ``row``, from place
        ``CONTEXT`` on."""
        out = np.empty(len(row) - CONTEXT, dtype=np.float64)
        for start in range(0, len(out), _SCORED_AT_ONCE):
            part = row[start:start + _SCORED_AT_ONCE + CONTEXT]
            sums, units = self.summed(self.context[part]), part[CONTEXT:]
            classes = self.class_of[units]
            found = _log_shares(sums @ self.of_class.T, classes)
            order = np.argsort(classes, kind="stable")
            ends = np.searchsorted(classes[order], np.arange(len(self.starts)))
            for c in np.flatnonzero((np.diff(ends) > 0) & (np.diff(self.starts) > 1)):
                at, first = order[ends[c]:ends[c + 1]], self.starts[c]
                found[at] += _log_shares(sums[at] @ self.unit[first:self.starts[c + 1]].T, units[at] - first)
            out[start:start + len(found)] = found
        return out


def _log_shares(scores: np.ndarray, real: np.ndarray) -> np.ndarray:
    """How much of each row's sum of exponentials its ``real`` column has, as a logarithm."""
    scores -= scores.max(axis=1, keepdims=True)
    own = scores[np.arange(len(scores)), real].astype(np.float64)
    return own - np.log(np.exp(scores, out=scores).sum(axis=1))


class Trainer:
    """Steps of noise-contrastive estimation with rates that fall for often-changed vectors."""

    def __init__(self, model: Model, frequency: np.ndarray, seed: int):
        self.model, self.draw = model, np.random.default_rng(seed)
        self.shares = np.add.reduceat(frequency, model.starts[:-1])
        self.shares /= self.shares.sum()
        self.class_log_noise = np.log(CLASS_NOISE * self.shares).astype(np.float32)
        within = frequency / np.add.reduceat(frequency, model.starts[:-1])[model.class_of]
        self.log_noise = np.log(UNIT_NOISE * within).astype(np.float32)
        self.several = np.diff(model.starts) > 1
        #: Class number plus the share of its units up to each one: looking up ``c + u`` draws a unit of class c.
        ends = np.cumsum(within)
        self.drawn = ends - np.concatenate([[0], ends])[model.starts[:-1]][model.class_of] + model.class_of
        self.squares = np.full(len(model.rows), 1.0, np.float32)

    def change(self, first: int, ids: np.ndarray, gradient: np.ndarray) -> None:
        at = ids + first
        self.squares[at] += np.einsum("ij,ij->i", gradient, gradient) / SIZE
        self.model.rows[at] += (RATE / np.sqrt(self.squares[at]))[:, None] * gradient

    def step(self, row: np.ndarray, learnt: np.ndarray) -> None:
        m, units = self.model, row[CONTEXT:]
        vectors = m.context[row]
        sums = m.summed(vectors)
        order = np.argsort(units, kind="stable")  # by class too, as a class has neighbouring units
        order = order[learnt[order]]
        real, hidden = units[order], sums[order]
        classes = m.class_of[real]

        # Classes: the same noise for all places.
        times = self.draw.multinomial(CLASS_NOISE, self.shares).astype(np.float32)
        noise = np.flatnonzero(times)
        own, other = m.of_class[classes], m.of_class[noise]
        right = 1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, own) - self.class_log_noise[classes]))
        wrong = -times[noise] / (1 + np.exp(self.class_log_noise[noise] - hidden @ other.T))
        back = right[:, None] * own + wrong @ other
        class_change = _add_up(classes, right[:, None] * hidden)
        noise_change = wrong.T @ hidden

        # Units: the same noise for all places of a class. Classes of one unit have nothing to learn.
        several = np.flatnonzero(self.several[classes])
        unit_change = None
        if len(several):
            real, inner, classes = real[several], hidden[several], classes[several]
            present, which = np.unique(classes, return_inverse=True)
            false = np.searchsorted(self.drawn, present[:, None] + self.draw.random((len(present), UNIT_NOISE)) * (1 - 1e-9))
            false = np.clip(false, m.starts[present][:, None], m.starts[present + 1][:, None] - 1)
            own, other = m.unit[real], m.unit[false][which]
            right = 1 / (1 + np.exp(np.einsum("ij,ij->i", inner, own) - self.log_noise[real]))
            wrong = -1 / (1 + np.exp(self.log_noise[false][which] - np.einsum("ij,ikj->ik", inner, other)))
            back[several] += right[:, None] * own + np.einsum("ik,ikj->ij", wrong, other)
            unit_change = _add_up(real, right[:, None] * inner)
            _, false_change = _add_up(which, wrong[:, :, None] * inner[:, None, :])

        back[:, -1] = 0
        given = np.zeros_like(sums)
        given[order] = back
        to_vectors, mix = np.zeros_like(vectors), np.empty_like(m.mix)
        n = len(units)
        for i, weights in enumerate(m.mix, 1):
            part = slice(CONTEXT - i, CONTEXT - i + n)
            mix[i - 1] = np.einsum("ij,ij->j", given, vectors[part])
            to_vectors[part] += given * weights
        before = np.argsort(row, kind="stable")
        size = len(m.context)
        self.change(0, *_add_up(row[before], to_vectors[before]))
        self.change(2 * size, *class_change)
        self.change(2 * size, noise, noise_change)
        if unit_change:
            self.change(size, *unit_change)
            for k in range(UNIT_NOISE):  # a class's draws can hold a unit twice
                self.change(size, false[:, k], false_change[:, k])
        self.change(2 * size + len(m.of_class), np.arange(CONTEXT), mix)

    def learn(self, row: np.ndarray, places: np.ndarray) -> None:
        """One pass over the ``places`` of ``row``, in pieces that come in a random order. No place is among the
        first ``CONTEXT``."""
        learnt = np.zeros(len(row), dtype=bool)
        learnt[places] = True
        for start in self.draw.permutation(np.arange(CONTEXT, len(row), BATCH)):
            part = learnt[start:start + BATCH]
            if part.any():
                self.step(row[start - CONTEXT:start + BATCH], part)
