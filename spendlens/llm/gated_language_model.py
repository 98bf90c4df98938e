"""A gated recurrent language model in NumPy with a class-factored output softmax.

The next word's probability is that of its class times that of the word within it,
so an output costs about twice the square root of the vocabulary.  Training is by
truncated backpropagation; scoring carries each document's state across windows,
which gives the log-likelihood of complete documents.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
WINDOW = 24
# Steps that a short stream gets, before it is cut into more lanes.
STEPS = 64


def with_bias(weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Weights with the bias as a last column, lowered so that no score of a state exceeds zero.

    States lie within -1 and 1, so a row's score is at most its bias plus its absolute weights.
    """
    most = (bias + np.abs(weights).sum(axis=-1)).max(axis=-1, keepdims=True)
    return np.concatenate([weights, (bias - most)[..., None]], axis=-1)


def target_logs(scores: np.ndarray, target: np.ndarray, with_errors: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each row's target under a softmax, and the scores' errors if asked for."""
    rows = np.arange(len(scores))
    chosen = scores[rows, target]
    np.exp(np.maximum(scores, -80, out=scores), out=scores)
    # A product sums short rows several times faster than a reduction.
    total = scores @ np.ones(scores.shape[1], scores.dtype)
    result = chosen - np.log(total)
    if not with_errors:
        return result, None
    scores /= total[:, None]
    scores[rows, target] -= 1
    return result, scores


class GatedModel:
    """Words are numbers below ``len(frequency)``, ordered by class: word w is in class w // class_size."""

    NAMES = ("inputs", "state", "classes", "class_bias", "words", "word_bias")

    def __init__(self, parameters: list[np.ndarray]):
        self.parameters = parameters
        self.class_size = parameters[5].shape[1]

    @classmethod
    def initial(cls, frequency: np.ndarray, hidden: int = HIDDEN) -> GatedModel:
        """A model whose outputs start at the words' frequencies; the rest is small and random."""
        size = int(np.ceil(np.sqrt(len(frequency))))
        n = -(-len(frequency) // size)
        share = np.zeros(n * size)
        share[:len(frequency)] = frequency + 0.5
        share = share.reshape(n, size)
        bias = np.where(share > 0, np.log(np.maximum(share, 1e-9)), -30.0)
        random = np.random.default_rng(7)
        draw = lambda *shape: random.normal(0, 0.1, shape)
        parts = [draw(n * size, 2 * hidden), draw(hidden, 2 * hidden), 0 * draw(hidden, n), np.log(share.sum(axis=1)),
                 0 * draw(n, size, hidden), bias]
        return cls([p.astype(np.float32) for p in parts])

    def to_bytes(self) -> bytes:
        return b"".join(p.tobytes() for p in self.parameters)

    def with_bytes(self, data: bytes | np.ndarray) -> GatedModel:
        """A model of this one's shape with other parameters."""
        flat, parts, at = np.frombuffer(data, np.float32), [], 0
        for p in self.parameters:
            parts.append(flat[at:at + p.size].reshape(p.shape).copy())
            at += p.size
        return GatedModel(parts)

    def step(self, word: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The next states, with the gates and proposals that made them."""
        inputs, recurrent = self.parameters[:2]
        gates = state @ recurrent
        gates += inputs[word]
        n = state.shape[1]
        np.tanh(gates, out=gates)
        gate, proposal = gates[:, :n] * np.float32(0.5) + np.float32(0.5), gates[:, n:]
        return state + gate * (proposal - state), gate, proposal

    def outputs(self, states: np.ndarray, target: np.ndarray, gradients: list | None = None):
        """Natural log-probabilities of the targets; with ``gradients``, adds to these and returns the states' too."""
        _, _, classes, class_bias, words, word_bias = self.parameters
        group, inner = np.divmod(target, self.class_size)
        hidden = states.shape[1]
        states = np.concatenate([states, np.ones((len(states), 1), states.dtype)], axis=1)
        result, error = target_logs(states @ with_bias(classes.T, class_bias).T, group, gradients is not None)
        if gradients is not None:
            change = states.T @ error
            gradients[2] += change[:hidden]
            gradients[3] += change[hidden]
            back = error @ classes.T
        # Rows of one class stand together, so that each class works on slices.
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(len(words) + 1))
        classes_used = [(c, slice(bounds[c], bounds[c + 1])) for c in np.flatnonzero(np.diff(bounds))]
        states, within = states[order], with_bias(words, word_bias)
        scores = np.empty((len(states), self.class_size), states.dtype)
        for c, own in classes_used:
            np.matmul(states[own], within[c].T, out=scores[own])
        logs, error = target_logs(scores, inner[order], gradients is not None)
        result[order] += logs
        if gradients is None:
            return result
        through, change = np.empty((len(states), hidden), states.dtype), np.zeros_like(within)
        for c, own in classes_used:
            np.matmul(error[own], words[c], out=through[own])
            np.matmul(error[own].T, states[own], out=change[c])
        back[order] += through
        gradients[4] += change[..., :hidden]
        gradients[5] += change[..., hidden]
        return result, back

    def train(self, stream: np.ndarray, end: int, lanes: int = 256, rate: float = 0.01) -> None:
        """One pass over a stream of documents, each closed by ``end``, cut into parallel lanes.

        The stream goes on with its beginning until the last lane is full, so every word is learnt from.
        """
        lanes = max(1, min(lanes, len(stream) // (STEPS * WINDOW)))
        length = -(-len(stream) // lanes)
        stream = np.resize(stream, lanes * length)
        lane, following = stream.reshape(lanes, length).T, np.roll(stream, -1).reshape(lanes, length).T
        hidden = self.parameters[1].shape[0]
        state = np.zeros((lanes, hidden), np.float32)
        mean = [np.zeros_like(p) for p in self.parameters]
        square = [np.zeros_like(p) for p in self.parameters]
        steps = -(-length // WINDOW)
        for n, low in enumerate(range(0, length, WINDOW), 1):
            source, target = lane[low:low + WINDOW], following[low:low + WINDOW]
            before, gates, proposals, after = [], [], [], []
            for word in source:
                state = state * (word != end)[:, None]
                before.append(state)
                state, gate, proposal = self.step(word, state)
                gates.append(gate)
                proposals.append(proposal)
                after.append(state)
            gradients = [np.zeros_like(p) for p in self.parameters]
            _, back = self.outputs(np.concatenate(after), target.ravel(), gradients)
            back = back.reshape(len(source), lanes, hidden)
            before, gate, proposal = np.stack(before), np.stack(gates), np.stack(proposals)
            # How the gates' and the proposals' inputs move the next state, for the whole window at once.
            slopes = np.stack([2 * (proposal - before) * gate * (1 - gate), gate * (1 - proposal ** 2)], axis=2)
            kept, goes_on = 1 - gate, (source != end)[:, :, None]
            carried, errors = np.zeros_like(state), np.empty((len(source), lanes, 2 * hidden), np.float32)
            for t in range(len(source) - 1, -1, -1):
                total = back[t] + carried
                np.multiply(slopes[t], total[:, None], out=errors[t].reshape(lanes, 2, hidden))
                carried = (total * kept[t] + errors[t] @ self.parameters[1].T) * goes_on[t]
            errors = errors.reshape(-1, 2 * hidden)
            gradients[1] += before.reshape(-1, hidden).T @ errors
            used = source.ravel()
            order = np.argsort(used, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(used[order]) != 0))
            gradients[0][used[order[first]]] = np.add.reduceat(errors[order], first)
            # A plain float keeps the parameters' single precision.
            speed = float(rate * (1 - 0.9 * (n - 1) / steps) * np.sqrt(1 - 0.99 ** n) / (1 - 0.9 ** n))
            for p, g, m, s in zip(self.parameters, gradients, mean, square):
                g /= target.size
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= speed * m / (np.sqrt(s) + 1e-6)

    def score(self, words: np.ndarray, offsets: np.ndarray, end: int, lanes: int = 8192) -> np.ndarray:
        """Natural log-probability of each document; its words close with ``end``.

        Documents run side by side, longest first, so that those still running are
        always the first lanes.
        """
        lengths = np.diff(offsets)
        result = np.zeros(len(lengths))
        order = np.argsort(-lengths, kind="stable")
        hidden = self.parameters[1].shape[0]
        for low in range(0, len(order), lanes):
            docs = order[low:low + lanes]
            start, size = offsets[:-1][docs], lengths[docs]
            state = np.zeros((len(docs), hidden), np.float32)
            previous = np.full(len(docs), end)
            states, targets, owners = [], [], []
            held = 0
            for t in range(int(size[0])):
                n = int(np.searchsorted(-size, -t, side="left"))
                state, _, _ = self.step(previous[:n], state[:n])
                previous = words[start[:n] + t]
                states.append(state)
                targets.append(previous)
                owners.append(n)
                held += n
                if held >= 32768 or t == size[0] - 1:
                    logs = self.outputs(np.concatenate(states), np.concatenate(targets))
                    lane = np.concatenate([np.arange(n) for n in owners])
                    result[docs] += np.bincount(lane, logs, len(docs))
                    states, targets, owners, held = [], [], [], 0
        return result
