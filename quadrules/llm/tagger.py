"""A character tagger: a bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

LETTERS = 128  # ASCII; all other characters share the last code
HIDDEN = 16


def letter_codes(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), LETTERS - 1).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _lstm(x: np.ndarray, letters: np.ndarray, recur: np.ndarray):
    """Hidden states (time, batch, hidden), and what the way back needs."""
    steps, batch = x.shape
    n = recur.shape[0]
    h, c = np.zeros((batch, n), np.float32), np.zeros((batch, n), np.float32)
    states, kept = np.empty((steps, batch, n), np.float32), []
    for t in range(steps):
        z = letters[x[t]] + h @ recur
        gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
        before = (h, c)
        c = gates[:, n : 2 * n] * c + gates[:, :n] * new
        squashed = np.tanh(c)
        h = gates[:, 2 * n :] * squashed
        states[t] = h
        kept.append((*before, gates, new, squashed))
    return states, kept


def _lstm_slopes(x: np.ndarray, kept: list, recur: np.ndarray, slopes: np.ndarray):
    n = recur.shape[0]
    inputs, to_recur = np.empty((*x.shape, 4 * n), np.float32), np.zeros_like(recur)
    dh, dc = np.zeros_like(slopes[0]), np.zeros_like(slopes[0])
    for t in reversed(range(len(x))):
        h, c, gates, new, squashed = kept[t]
        into, forget, out = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
        dh = dh + slopes[t]
        dc = dc + dh * out * (1 - squashed**2)
        dz = np.concatenate([dc * new, dc * c, dh * squashed, dc * into * (1 - new**2)], axis=1)
        dz[:, : 3 * n] *= gates * (1 - gates)
        inputs[t] = dz
        to_recur += h.T @ dz
        dh, dc = dz @ recur.T, dc * forget
    of_letter = np.zeros((x.size, LETTERS), np.float32)
    of_letter[np.arange(x.size), x.ravel()] = 1
    return of_letter.T @ inputs.reshape(-1, 4 * n), to_recur


class Tagger:
    def __init__(self, tags: int, seed: int = 5):
        random = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return random.normal(0, 0.2, shape).astype(np.float32)

        n = HIDDEN
        self.p = {
            "letters": start(LETTERS, 4 * n),
            "recur": start(n, 4 * n),
            "letters_back": start(LETTERS, 4 * n),
            "recur_back": start(n, 4 * n),
            "out": start(2 * n, tags),
            "bias": np.zeros(tags, np.float32),
            "moves": np.zeros((tags, tags), np.float32),
        }
        for name in ("letters", "letters_back"):
            self.p[name][:, n : 2 * n] += 1  # remember at first

    def _scores(self, x: np.ndarray):
        p = self.p
        ahead, kept = _lstm(x, p["letters"], p["recur"])
        back, kept_back = _lstm(x[::-1], p["letters_back"], p["recur_back"])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states @ p["out"] + p["bias"], states, kept, kept_back

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the negative log-likelihood of tag sequences ``y``, (time, batch)."""
        scores, states, kept, kept_back = self._scores(x)
        moves, (steps, batch, tags) = self.p["moves"], scores.shape
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, steps):
            ahead[t] += _sum_exp(ahead[t - 1][:, :, None] + moves, 1)
        for t in reversed(range(steps - 1)):
            back[t] = _sum_exp(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _sum_exp(ahead[-1], 1)[:, None]
        wrong = np.exp(ahead + back - total)
        np.put_along_axis(wrong, y[..., None], np.take_along_axis(wrong, y[..., None], 2) - 1, 2)
        pairs = ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :]
        to_moves = np.exp(pairs - total[:, :, None]).sum((0, 1))
        np.subtract.at(to_moves, (y[:-1].ravel(), y[1:].ravel()), 1)
        n, out = HIDDEN, self.p["out"]
        to_states = wrong @ out.T
        letters, recur = _lstm_slopes(x, kept, self.p["recur"], to_states[..., :n])
        letters_back, recur_back = _lstm_slopes(
            x[::-1], kept_back, self.p["recur_back"], to_states[::-1, :, n:]
        )
        return {
            "letters": letters,
            "recur": recur,
            "letters_back": letters_back,
            "recur_back": recur_back,
            "out": states.reshape(-1, 2 * n).T @ wrong.reshape(-1, tags),
            "bias": wrong.sum((0, 1)),
            "moves": to_moves,
        }

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.02) -> None:
        """Train on windows ``x`` of letter codes with tags ``y``, a row for each window."""
        random = np.random.default_rng(6)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            some = random.integers(0, len(x), batch)
            for k, slope in self._slopes(x[some].T, y[some].T).items():
                slope = np.clip(slope / batch, -1, 1)
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope**2 - second[k])
                size = np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6
                self.p[k] -= rate * (1 - step / (steps + 1)) * first[k] / (1 - 0.9**step) / size

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The most probable tags of each window (a row each), by Viterbi's algorithm."""
        scores = self._scores(x.T)[0]
        steps, batch, tags = scores.shape
        best, came = scores[0], np.empty((steps, batch, tags), np.int8)
        for t in range(1, steps):
            options = best[:, :, None] + self.p["moves"]
            came[t] = options.argmax(1)
            best = options.max(1) + scores[t]
        out = np.empty((steps, batch), np.int64)
        out[-1] = best.argmax(1)
        for t in reversed(range(1, steps)):
            out[t - 1] = came[t][np.arange(batch), out[t]]
        return out.T
