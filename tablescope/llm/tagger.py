"""A small character-level sequence tagger in numpy: a bidirectional LSTM under a CRF.

Both directions run side by side as one stacked array. The CRF adds a score for each move from
one tag to the next; its forward and backward sums give exact tag probabilities, which are also
the gradient of its likelihood.
"""

from __future__ import annotations

import numpy as np

CHARACTERS = 130  # ASCII, all others as one, and the space beyond the end of a text
OTHER, BEYOND = 128, 129


def character_codes(text: str) -> np.ndarray:
    """One code for each code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.minimum(points, OTHER).astype(np.uint8)


class Tagger:
    def __init__(self, tags: int, hidden: int = 16, seed: int = 1):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.hidden = hidden
        # The gates' columns: input, forget, output, then the new content.
        self.weights = {
            "characters": (random.standard_normal((2, CHARACTERS, 4 * hidden)) * 0.3).astype(np.float32),
            "state": draw(2, hidden, 4 * hidden),
            "out": draw(2, hidden, tags),
            "bias": np.zeros(tags, np.float32),
            "moves": np.zeros((tags, tags), np.float32),
        }
        self.weights["characters"][..., hidden : 2 * hidden] += 1  # remember at first

    def _states(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (2, texts, length, hidden), in text order for both directions."""
        w, size = self.weights, self.hidden
        both = np.stack([codes, codes[:, ::-1]])
        h = c = np.zeros((*both.shape[:2], size), np.float32)
        out = np.empty((*both.shape, size), np.float32)
        half, directions = np.float32(0.5), np.array([[0], [1]])
        for t in range(codes.shape[1]):
            z = w["characters"][directions, both[:, :, t]] + h @ w["state"]
            z[..., : 3 * size] *= half
            gates = np.tanh(z)
            gates[..., : 3 * size] = gates[..., : 3 * size] * half + half
            i, f, o, g = (gates[..., k * size : (k + 1) * size] for k in range(4))
            before, c = (h, c), f * c + i * g
            flat = np.tanh(c)
            h = o * flat
            out[:, :, t] = h
            if keep is not None:
                keep.append((both[:, :, t], *before, i, f, o, g, flat))
        out[1] = out[1, :, ::-1]
        return out

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Score of each tag at each character: (texts, length, tags)."""
        return self._scores(self._states(codes))

    def _scores(self, states: np.ndarray) -> np.ndarray:
        return states[0] @ self.weights["out"][0] + states[1] @ self.weights["out"][1] + self.weights["bias"]

    def probabilities(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log of the sum over all tag sequences, tag probabilities, and expected moves of all texts together."""
        move = np.exp(self.weights["moves"].astype(np.float64))
        top = scores.max(axis=2, keepdims=True)
        local = np.exp(scores.astype(np.float64) - top)
        length = scores.shape[1]
        ahead, behind = np.empty_like(local), np.ones_like(local)
        total = top.sum(axis=(1, 2), dtype=np.float64)
        for t in range(length):
            ahead[:, t] = local[:, t] * (ahead[:, t - 1] @ move if t else 1)
            size = ahead[:, t].sum(axis=1, keepdims=True)
            ahead[:, t] /= size
            total += np.log(size[:, 0])
        moves = np.zeros_like(move)
        for t in range(length - 1, 0, -1):
            onward = local[:, t] * behind[:, t]
            back = onward @ move.T
            moves += ahead[:, t - 1].T @ (onward / (ahead[:, t - 1] * back).sum(axis=1, keepdims=True)) * move
            behind[:, t - 1] = back / back.sum(axis=1, keepdims=True)
        chance = ahead * behind
        return total, chance / chance.sum(axis=2, keepdims=True), moves

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence of each text (Viterbi)."""
        best, back = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            reached = best[:, :, None] + self.weights["moves"]
            back.append(reached.argmax(axis=1))
            best = reached.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def loss_and_gradient(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the true ``tags``, and its gradient for every weight."""
        w, size, kept = self.weights, self.hidden, []
        states = self._states(codes, kept)
        scores = self._scores(states)
        total, chance, moves = self.probabilities(scores)
        number, length = codes.shape
        texts, places = np.arange(number)[:, None], np.arange(length)
        true = scores[texts, places, tags].sum() + w["moves"][tags[:, :-1], tags[:, 1:]].sum()
        np.subtract.at(moves, (tags[:, :-1], tags[:, 1:]), 1)
        chance[texts, places, tags] -= 1
        error = (chance / number).astype(np.float32)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["moves"] = (moves / number).astype(np.float32)
        grad["bias"] = error.sum(axis=(0, 1))
        grad["out"] = np.stack([np.tensordot(s, error, ([0, 1], [0, 1])) for s in states])
        by_state = np.stack([error @ w["out"][0].T, (error @ w["out"][1].T)[:, ::-1]])
        inputs, errors = np.empty((2, number, length), np.uint8), np.empty((2, number, length, 4 * size), np.float32)
        dh = dc = np.zeros_like(kept[0][1])
        for t in range(length - 1, -1, -1):
            code, h, c, i, f, o, g, flat = kept[t]
            dh = dh + by_state[:, :, t]
            dc = dc + dh * o * (1 - flat * flat)
            dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * flat * o * (1 - o), dc * i * (1 - g * g)], axis=2)
            grad["state"] += h.transpose(0, 2, 1) @ dz
            inputs[:, :, t], errors[:, :, t] = code, dz
            dh, dc = dz @ w["state"].transpose(0, 2, 1), dc * f
        for k in range(2):
            code = inputs[k].ravel()
            order = np.argsort(code, kind="stable")
            used, first = np.unique(code[order], return_index=True)
            grad["characters"][k][used] = np.add.reduceat(errors[k].reshape(-1, 4 * size)[order], first)
        return float(total.sum() - true) / number, grad

    def learn(self, batches, rate: float = 0.02) -> float:
        """Adam over (codes, tags) batches, the rate falling to nothing; returns the last losses' mean."""
        batches, losses = list(batches), []
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step, (codes, tags) in enumerate(batches, 1):
            loss, grad = self.loss_and_gradient(codes, tags)
            losses.append(loss)
            limit = min(1.0, 5 / max(1e-9, np.sqrt(sum(float((g * g).sum()) for g in grad.values()))))
            pace = rate * (1 - (step - 1) / len(batches)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, g in grad.items():
                g = g * np.float32(limit)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.weights[k] = (self.weights[k] - pace * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
        return float(np.mean(losses[-10:])) if losses else 0.0
