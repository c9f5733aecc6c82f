"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

EMBEDDED, HIDDEN = 12, 20
CHARS = 130  # ASCII, anything beyond, and padding
PADDING = CHARS - 1
#: Added to the gates at padding, so that it leaves no trace in the state.
RESET = np.repeat(np.array([-100, -100, 0, 0], np.float32), HIDDEN)
#: Against any tag but the first at padding.
UNTAGGED = np.float32(-1000)
#: Windows side by side in a lane, and lanes read at once, which fit a core's cache.
LANES, MOST_LANES = 128, 6


def char_codes(text: str) -> np.ndarray:
    """A code for each character."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 128).astype(np.uint8)


def padded(windows: list[np.ndarray], length: int) -> np.ndarray:
    """The windows as rows, padded at their ends."""
    rows = np.full((len(windows), length), PADDING, np.uint8)
    for row, codes in zip(rows, windows, strict=True):
        row[:len(codes)] = codes
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class SpanTagger:
    """Gives every character of a window one of ``tags`` tags."""

    def __init__(self, tags: int, seed: int = 3):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.weights = {"chars": draw(CHARS, EMBEDDED) * 4, "out": draw(2 * HIDDEN, tags),
                        "offset": np.zeros(tags, np.float32), "moves": np.zeros((tags, tags), np.float32)}
        for side in "fb":
            self.weights |= {f"in_{side}": draw(EMBEDDED, 4 * HIDDEN), f"on_{side}": draw(HIDDEN, 4 * HIDDEN),
                             f"at_{side}": np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN)}

    def _run(self, inputs: np.ndarray, padding: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states in one direction, and what the way back needs."""
        w, (n, length, _) = self.weights, inputs.shape
        gates_in = inputs @ w[f"in_{side}"] + w[f"at_{side}"] + padding * RESET
        state = cell = np.zeros((n, HIDDEN), np.float32)
        states, steps = np.zeros((n, length, HIDDEN), np.float32), []
        for t in range(length) if side == "f" else reversed(range(length)):
            gates = gates_in[:, t] + state @ w[f"on_{side}"]
            take, keep, show = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, 1)
            new = np.tanh(gates[:, 3 * HIDDEN:])
            steps.append((t, state, cell, take, keep, show, new))
            cell = keep * cell + take * new
            state = show * np.tanh(cell)
            states[:, t] = state
        return states, steps

    def _back(self, inputs: np.ndarray, side: str, steps: list, error: np.ndarray, slopes: dict) -> np.ndarray:
        """Add this direction's slopes; returns the error of its inputs."""
        gate_errors = np.zeros((*inputs.shape[:2], 4 * HIDDEN), np.float32)
        later_state = later_cell = np.zeros((len(inputs), HIDDEN), np.float32)
        for t, state, cell, take, keep, show, new in reversed(steps):
            shown = np.tanh(keep * cell + take * new)
            on_state = error[:, t] + later_state
            on_cell = on_state * show * (1 - shown ** 2) + later_cell
            gates = np.concatenate([on_cell * new * take * (1 - take), on_cell * cell * keep * (1 - keep),
                                    on_state * shown * show * (1 - show), on_cell * take * (1 - new ** 2)], 1)
            gate_errors[:, t] = gates
            slopes[f"on_{side}"] += state.T @ gates
            later_state, later_cell = gates @ self.weights[f"on_{side}"].T, on_cell * keep
        slopes[f"in_{side}"] += np.einsum("nte,ntg->eg", inputs, gate_errors)
        slopes[f"at_{side}"] += gate_errors.sum((0, 1))
        return gate_errors @ self.weights[f"in_{side}"].T

    def emissions(self, codes: np.ndarray) -> tuple:
        """Each character's score for each tag, and what the way back needs."""
        inputs, padding = self.weights["chars"][codes], (codes == PADDING)[..., None]
        forth, forth_steps = self._run(inputs, padding, "f")
        back, back_steps = self._run(inputs, padding, "b")
        both = np.concatenate([forth, back], 2)
        scores = both @ self.weights["out"] + self.weights["offset"]
        scores[..., 1:] += padding * UNTAGGED
        return scores, inputs, both, forth_steps, back_steps

    def slopes(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean negative log-likelihood of the tag sequences."""
        emissions, inputs, both, forth_steps, back_steps = self.emissions(codes)
        moves, (n, length, kinds) = self.weights["moves"], emissions.shape
        ahead, behind = np.zeros_like(emissions), np.zeros_like(emissions)
        ahead[:, 0] = emissions[:, 0]
        for t in range(1, length):
            ahead[:, t] = emissions[:, t] + _log_sum(ahead[:, t - 1, :, None] + moves, 1)
            s = length - 1 - t
            behind[:, s] = _log_sum(moves + (emissions[:, s + 1] + behind[:, s + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        error = np.exp(ahead + behind - total) - np.eye(kinds)[tags]
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (emissions + behind)[:, 1:, None, :] - total[..., None])
        seen = np.bincount((tags[:, :-1] * kinds + tags[:, 1:]).ravel(), minlength=kinds ** 2).reshape(kinds, kinds)
        error = (error / n).astype(np.float32)
        slopes = {name: np.zeros_like(value) for name, value in self.weights.items()}
        slopes["moves"] = (pairs.sum((0, 1)) - seen) / n
        slopes["out"], slopes["offset"] = np.einsum("nth,ntk->hk", both, error), error.sum((0, 1))
        on_both = error @ self.weights["out"].T
        on_inputs = (self._back(inputs, "f", forth_steps, on_both[..., :HIDDEN], slopes)
                     + self._back(inputs, "b", back_steps, on_both[..., HIDDEN:], slopes))
        np.add.at(slopes["chars"], codes, on_inputs)
        return slopes

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 48, rate: float = 0.01) -> None:
        """Adam on random batches."""
        random = np.random.default_rng(5)
        first = {name: np.zeros_like(value) for name, value in self.weights.items()}
        second = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(codes), batch)
            for name, slope in self.slopes(codes[chosen], tags[chosen]).items():
                slope = np.clip(slope, -1, 1)
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope ** 2
                step_size = rate * min(1.0, 2 - 2 * step / steps)
                self.weights[name] = (self.weights[name] - step_size * (first[name] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def read(self, codes: np.ndarray) -> np.ndarray:
        """The scores of ``emissions`` by character, lane, tag and window, without what only
        training needs.  Both directions take each step together, in place."""
        w, (n, length) = self.weights, codes.shape
        lanes, inputs = -(-n // LANES), EMBEDDED + 2
        rows = np.full((lanes * LANES, length), PADDING, np.uint8)
        rows[:n] = codes
        # A character's embedding, a one for the offsets, and whether it is padding.
        chars = np.column_stack([w["chars"], np.ones(CHARS), np.arange(CHARS) == PADDING]).astype(np.float32)
        rows = rows.T.reshape(length, lanes, LANES).astype(np.intp)
        # Twice the sigmoid is one more than the tanh of half its input; so states are doubled here.
        halved = np.repeat(np.array([0.5, 0.5, 0.5, 1], np.float32), HIDDEN)
        to_gates = np.stack([(np.vstack([w[f"in_{side}"], w[f"at_{side}"], RESET, w[f"on_{side}"] / 2]) * halved).T.copy()
                             for side in "fb"])[:, None]
        to_tags = np.stack([part.T / 2 for part in np.split(w["out"], 2)])[:, None]

        seen = np.zeros((2, lanes, inputs + HIDDEN, LANES), np.float32)
        gates = np.empty((2, lanes, 4 * HIDDEN, LANES), np.float32)
        take, keep, show, new = np.split(gates, 4, 2)
        cell, shown = np.zeros((2, 2, lanes, HIDDEN, LANES), np.float32)
        scores = np.zeros((length, lanes, len(w["offset"]), LANES), np.float32) + w["offset"][:, None]
        letters, state, shares = seen[:, :, :inputs], seen[:, :, inputs:], gates[:, :, :3 * HIDDEN]
        one, half = np.float32(1), np.float32(0.5)
        for t in range(length):
            letters[0] = chars.take(rows[t], 0).transpose(0, 2, 1)
            letters[1] = chars.take(rows[-1 - t], 0).transpose(0, 2, 1)
            np.tanh(np.matmul(to_gates, seen, out=gates), out=gates)
            shares += one
            cell *= keep
            cell += np.multiply(take, new, out=new)
            cell *= half
            np.multiply(show, np.tanh(cell, out=shown), out=state)
            forth, back = to_tags @ state
            scores[t] += forth
            scores[-1 - t] += back
        scores[:, :, 1:] += (rows == PADDING)[:, :, None] * UNTAGGED
        return scores

    def _may_hold_spans(self, scores: np.ndarray) -> np.ndarray:
        """Which windows may have a likelier tag sequence than one without any span.

        No span gains more than its characters' best scores over the first tag, the best
        move within spans for each, and the best moves into and out of them."""
        moves = self.weights["moves"] - self.weights["moves"][0, 0]
        enter, within, leave = moves[0, 1:].max(), moves[1:, 1:].max(), moves[1:, 0].max()
        gains = np.maximum(scores[:, :, 1:].max(2) - scores[:, :, 0], -50) + within
        # At a window's edges spans need no such move.
        gains[0] += max(0, -enter)
        gains[-1] += max(0, -leave)
        sums = np.zeros((len(gains) + 1, *gains.shape[1:]))
        np.cumsum(gains, 0, out=sums[1:])
        best = (sums[1:] - np.minimum.accumulate(sums, 0)[:-1]).max(0)
        return best + enter + leave - within > -0.01

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each window."""
        tags = np.zeros(codes.shape, np.uint8)
        for first in range(0, len(codes), LANES * MOST_LANES):
            part = tags[first:first + LANES * MOST_LANES]
            scores = self.read(codes[first:first + len(part)])
            chosen = np.flatnonzero(self._may_hold_spans(scores).ravel()[:len(part)])
            if len(chosen):
                part[chosen] = self.likeliest(scores[:, chosen // LANES, :, chosen % LANES].transpose(1, 2, 0)).T
        return tags

    def likeliest(self, scores: np.ndarray) -> np.ndarray:
        """The best tags by character and window, from scores by character, tag and window."""
        moves, best = self.weights["moves"][..., None].astype(np.float32), scores.copy()
        for t in range(1, len(best)):
            best[t] += (best[t - 1][:, None] + moves).max(0)
        tags = np.empty((len(best), best.shape[2]), np.uint8)
        tags[-1] = best[-1].argmax(0)
        for t in range(len(best) - 2, -1, -1):
            tags[t] = (best[t] + moves[:, tags[t + 1], 0]).argmax(0)
        return tags
