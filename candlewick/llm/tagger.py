"""A character tagger in numpy: a bidirectional LSTM with a conditional random field over its outputs."""

from __future__ import annotations

import numpy as np

#: Characters 32 to 126 have inputs of their own; then letters, other characters, and the padding.
INPUTS = 98
PAD = INPUTS - 1


def character_inputs(text: str, length: int) -> np.ndarray:
    """Input numbers of a text, padded to ``length``."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(int)
    out = np.full(length, PAD)
    other = np.where(points > 191, 95, 96)
    out[: len(points)] = np.where((points >= 32) & (points < 127), points - 32, other)
    return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Tagger:
    """Tags every character of fixed-length windows. Arrays are (time, window, ...) inside.

    Tag 0 is outside; each kind of span has an odd tag for its first character and the next tag for the others.
    """

    def __init__(self, tags: int, hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.15, shape).astype(np.float32)
        self.hidden, self.tags = hidden, tags
        self.p = {"in": small(2, INPUTS, 4 * hidden), "again": small(2, hidden, 4 * hidden), "out": small(2, hidden, tags),
                  "bias": np.zeros(tags, np.float32), "next": np.zeros((tags, tags), np.float32)}
        self.p["in"][:, :, hidden : 2 * hidden] += 1  # remember by default
        for tag in range(2, tags, 2):
            self.p["next"][[t for t in range(tags) if t not in (tag - 1, tag)], tag] = -6  # nothing goes on that has not begun

    @classmethod
    def of(cls, arrays: dict) -> Tagger:
        """The tagger with these trained arrays (``p`` of another one)."""
        tagger = cls.__new__(cls)
        tagger.p, tagger.hidden, tagger.tags = arrays, arrays["again"].shape[1], len(arrays["bias"])
        return tagger

    def _run(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of both directions, (direction, time, window, state), and what going back through them needs.

        The second direction reads the windows from their ends; both take their steps together.
        """
        steps, n = x.shape
        h = c = np.zeros((2, n, self.hidden), np.float32)
        states, memory = np.empty((steps, 2, n, self.hidden), np.float32), []
        inputs = np.stack([self.p["in"][0][x], self.p["in"][1][x[::-1]]], axis=1)
        cut = 3 * self.hidden
        for t in range(steps):
            gates = inputs[t] + h @ self.p["again"]
            i, f, o = np.split(_sigmoid(gates[..., :cut]), 3, axis=2)
            g = np.tanh(gates[..., cut:])
            before, h_before = c, h
            c = f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            memory.append((i, f, o, g, before, squashed, h_before))
        return np.stack([states[:, 0], states[::-1, 1]]), memory

    def _back(self, x: np.ndarray, memory: list, d_states: np.ndarray, grad: dict) -> None:
        d_states = np.stack([d_states[0], d_states[1][::-1]], axis=1)
        dh = dc = np.zeros_like(d_states[0])
        d_inputs = np.empty((*d_states.shape[:3], 4 * self.hidden), np.float32)
        backwards = self.p["again"].transpose(0, 2, 1)
        for t in range(len(memory) - 1, -1, -1):
            i, f, o, g, before, squashed, h_before = memory[t]
            dh = dh + d_states[t]
            dc = dc + dh * o * (1 - squashed**2)
            d = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=2)
            d_inputs[t] = d
            grad["again"] += h_before.transpose(0, 2, 1) @ d
            dh, dc = d @ backwards, dc * f
        for way, read in enumerate((x, x[::-1])):
            seen = np.eye(INPUTS, dtype=np.float32)[read.ravel()]
            grad["in"][way] = seen.T @ d_inputs[:, way].reshape(len(seen), -1)

    def _scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        states, memory = self._run(x)
        return states[0] @ self.p["out"][0] + states[1] @ self.p["out"][1] + self.p["bias"], states, memory

    def _sums(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log sums over all taggings up to and from each character, and over all of them."""
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, len(scores)):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + self.p["next"], 1)
        for t in range(len(scores) - 2, -1, -1):
            behind[t] = _log_sum(self.p["next"] + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        return ahead, behind, _log_sum(ahead[-1], 1)

    def _gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        steps, n = x.shape
        scores, states, memory = self._scores(x)
        ahead, behind, total = self._sums(scores)
        grad = {k: np.zeros_like(v) for k, v in self.p.items()}
        rows = np.arange(n)
        right = scores[np.arange(steps)[:, None], rows, y].sum() + self.p["next"][y[:-1], y[1:]].sum()
        d = np.exp(ahead + behind - total[:, None])
        d[np.arange(steps)[:, None], rows, y] -= 1
        pairs = ahead[:-1, :, :, None] + self.p["next"] + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]
        grad["next"] = np.exp(pairs).sum(axis=(0, 1))
        np.subtract.at(grad["next"], (y[:-1], y[1:]), 1)
        grad["out"] = np.stack([way.reshape(-1, self.hidden).T @ d.reshape(-1, self.tags) for way in states])
        grad["bias"] = d.sum(axis=(0, 1))
        self._back(x, memory, np.stack([d @ out.T for out in self.p["out"]]), grad)
        return float(total.sum() - right) / n, {k: v / n for k, v in grad.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, batches: int = 320, size: int = 32, rate: float = 0.02, seed: int = 6) -> list[float]:
        """Train on windows ``x`` and their tags ``y`` (one row each) with Adam; returns the loss of every batch."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        losses = []
        for step in range(1, batches + 1):
            rows = rng.integers(0, len(x), size)
            loss, grad = self._gradient(x[rows].T, y[rows].T)
            losses.append(loss)
            pace = rate * min(1.0, 2 * (1 - step / (batches + 1)))
            for k, g in grad.items():
                g = np.clip(g, -5, 5)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                self.p[k] -= np.float32(pace) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
        return losses

    def tag(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest tagging of each window (Viterbi) and the probability of each of its tags."""
        scores = self._scores(x.T)[0]
        ahead, behind, total = self._sums(scores)
        best, came = scores[0], []
        for t in range(1, len(scores)):
            options = best[:, :, None] + self.p["next"]
            came.append(options.argmax(axis=1))
            best = scores[t] + options.max(axis=1)
        rows = np.arange(len(x))
        path = [best.argmax(axis=1)]
        for step in reversed(came):
            path.append(step[rows, path[-1]])
        tags = np.array(path[::-1])
        sure = np.exp(ahead + behind - total[:, None])[np.arange(len(scores))[:, None], rows, tags]
        return tags.T, sure.T
