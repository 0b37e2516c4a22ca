"""A small bidirectional LSTM in numpy that labels every element of a sequence."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Labeller:
    """Gives each step of a sequence the probability of belonging, from all steps before and after it."""

    def __init__(self, inputs: int, hidden: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        shape = lambda *s: (rng.standard_normal(s) / np.sqrt(s[0])).astype(np.float32)
        self.hidden = hidden
        self.weights = {"out": shape(2 * hidden, 1), "bias": np.zeros(1, np.float32)}
        for way in ("forth", "back"):
            # Gates side by side: input, forget, output, candidate.  A forget gate starts open.
            self.weights |= {f"{way}_x": shape(inputs, 4 * hidden), f"{way}_h": shape(hidden, 4 * hidden)}
            self.weights[f"{way}_b"] = np.repeat(np.array([0, 1, 0, 0], np.float32), hidden)

    @staticmethod
    def _turned(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each sequence from its last step to its first; padding stays behind it."""
        step = np.arange(len(x))[:, None]
        return np.take_along_axis(x, np.where(step < sizes, sizes - 1 - step, step).reshape(len(x), -1, *[1] * (x.ndim - 2)), 0)

    def _run(self, x: np.ndarray, way: str, keep: bool):
        h = np.zeros((x.shape[1], self.hidden), np.float32)
        c, n = h, self.hidden
        inner, states, seen = x @ self.weights[f"{way}_x"] + self.weights[f"{way}_b"], np.empty((*x.shape[:2], n), np.float32), []
        for t in range(len(x)):
            gates = inner[t] + h @ self.weights[f"{way}_h"]
            i, f, o = np.split(sigmoid(gates[:, : 3 * n]), 3, 1)
            g = np.tanh(gates[:, 3 * n :])
            before, c = c, f * c + i * g
            if keep:
                seen.append((h, before, c, i, f, o, g))
            h = states[t] = o * np.tanh(c)
        return states, seen

    def predict(self, x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probabilities [step, sequence] for padded input [step, sequence, feature]."""
        forth, _ = self._run(x, "forth", False)
        back, _ = self._run(self._turned(x, sizes), "back", False)
        return sigmoid(np.concatenate([forth, self._turned(back, sizes)], 2) @ self.weights["out"] + self.weights["bias"])[:, :, 0]

    def gradients(self, x: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all real steps."""
        inputs = {"forth": x, "back": self._turned(x, sizes)}
        runs = {way: self._run(inputs[way], way, True) for way in inputs}
        states = np.concatenate([runs["forth"][0], self._turned(runs["back"][0], sizes)], 2)
        real = np.arange(len(x))[:, None] < sizes
        error = ((sigmoid(states @ self.weights["out"] + self.weights["bias"])[:, :, 0] - wanted) * real / real.sum()).astype(np.float32)
        found = {"out": np.einsum("tbh,tb->h", states, error)[:, None], "bias": error.sum(keepdims=True)[0]}
        passed = error[:, :, None] * self.weights["out"][:, 0]
        n = self.hidden
        for way, own in (("forth", passed[:, :, :n]), ("back", self._turned(passed[:, :, n:], sizes))):
            recurrent = self.weights[f"{way}_h"]
            to_h = to_c = np.zeros((x.shape[1], n), np.float32)
            total, outer = np.zeros_like(recurrent), np.empty((*x.shape[:2], 4 * n), np.float32)
            for t in reversed(range(len(x))):
                h, before, c, i, f, o, g = runs[way][1][t]
                to_h = own[t] + to_h
                bent = np.tanh(c)
                to_c = to_c + to_h * o * (1 - bent**2)
                outer[t] = np.concatenate([to_c * g * i * (1 - i), to_c * before * f * (1 - f), to_h * bent * o * (1 - o), to_c * i * (1 - g**2)], 1)
                total += h.T @ outer[t]
                to_h, to_c = outer[t] @ recurrent.T, to_c * f
            found |= {f"{way}_h": total, f"{way}_b": outer.sum((0, 1)), f"{way}_x": np.einsum("tbi,tbg->ig", inputs[way], outer, optimize=True)}
        return found

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], epochs: int, batch: int = 32, rate: float = 0.01, seed: int = 0) -> None:
        """Adam over shuffled batches; the same input gives the same weights."""
        rng, step = np.random.default_rng(seed), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(sequences))
            for some in np.array_split(order, -(-len(order) // batch)):
                x, sizes = padded([sequences[i] for i in some])
                wanted, _ = padded([labels[i] for i in some])
                step += 1
                for k, g in self.gradients(x, sizes, wanted).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] = self.weights[k] - (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side, [step, sequence, ...], and their lengths."""
    sizes = np.fromiter(map(len, sequences), np.int64, len(sequences))
    out = np.zeros((sizes.max(), len(sequences), *sequences[0].shape[1:]), np.float32)
    for k, s in enumerate(sequences):
        out[: len(s), k] = s
    return out, sizes
