"""A small character tagger in numpy: an LSTM in each direction under a linear-chain CRF.

Both directions read one code per character. Their states give each character a
score per label, and learned transitions between labels make whole spans of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Codes of characters: ASCII as it is, any other letter, any other sign. 0 fills up windows.
CODES, OTHER_LETTER, OTHER_SIGN = 130, 128, 129


def character_codes(text: str) -> np.ndarray:
    """One code per code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    wide = points > 127
    codes = np.where(wide, np.uint32(OTHER_LETTER), points).astype(np.uint8)
    codes[wide & (points >= 0x2000) & (points < 0x2E80)] = OTHER_SIGN  # dashes, quotes, symbols
    codes[points == 0] = 1
    return codes


def shares(scores: np.ndarray, axis: int) -> np.ndarray:
    """Logarithm of the summed powers of e along an axis."""
    high = scores.max(axis, keepdims=True)
    return np.log(np.exp(scores - high).sum(axis)) + np.squeeze(high, axis)


@dataclass
class Tagger:
    """Weights: a vector per character, the gates of each direction, label scores and transitions.

    All arrays have the windows on their last axis, so that every step runs over long rows.
    """

    characters: np.ndarray   # (size, CODES)
    gates: np.ndarray        # (2, 4 * width, width + size + 1): in, forget, out, new from state, character and 1
    output: np.ndarray       # (labels, 2 * width)
    bias: np.ndarray         # (labels, 1)
    transitions: np.ndarray  # (labels, labels), from row to column

    @classmethod
    def fresh(cls, labels: int, width: int, size: int = 8, seed: int = 0) -> Tagger:
        random = np.random.default_rng(seed)
        gates = random.normal(0, 0.7 / np.sqrt(width), (2, 4 * width, width + size + 1))
        gates[:, width: 2 * width, -1] += 1  # remember at first
        parts = (random.normal(0, 1, (size, CODES)), gates,
                 random.normal(0, 0.3, (labels, 2 * width)), np.zeros((labels, 1)), np.eye(labels))
        return cls(*[p.astype(np.float32) for p in parts])

    def parts(self) -> list[np.ndarray]:
        return [self.characters, self.gates, self.output, self.bias, self.transitions]

    def _steps(self, codes: np.ndarray, direction: int, trace: list | None = None) -> Iterator[np.ndarray]:
        """The state (width, windows) after each of the codes (time, windows); overwritten by the next one."""
        width = self.output.shape[1] // 2
        half = np.full((4 * width, 1), 0.5, np.float32)
        half[3 * width:] = 1  # sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, so one tanh serves all gates
        weights = self.gates[direction] * half
        read = np.ones((weights.shape[1], codes.shape[1]), np.float32)
        read[:width] = 0
        cell, gates = read[:width].copy(), None
        for row in codes:
            np.take(self.characters, row, axis=1, out=read[width:-1], mode="clip")
            # Training keeps every step's arrays; otherwise one set is used over and over.
            gates = np.matmul(weights, read, out=gates if trace is None else None)
            np.tanh(gates, out=gates)
            gates[: 3 * width] *= 0.5
            gates[: 3 * width] += 0.5
            before = cell
            cell = np.multiply(gates[width: 2 * width], before, out=cell if trace is None else None)
            cell += gates[:width] * gates[3 * width:]
            squashed = np.tanh(cell)
            if trace is not None:
                trace.append((gates, before, squashed, read.copy()))
            yield np.multiply(gates[2 * width: 3 * width], squashed, out=read[:width])

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Label scores (time, labels, windows) of windows given as (time, windows)."""
        width = self.output.shape[1] // 2
        scores = np.empty((len(codes), len(self.output), codes.shape[1]), np.float32)
        ahead, back = self.output[:, :width].copy(), self.output[:, width:].copy()
        for score, state in zip(scores, self._steps(codes, 0)):
            np.matmul(ahead, state, out=score)
            score += self.bias
        for score, state in zip(scores[::-1], self._steps(codes[::-1], 1)):
            score += back @ state
        return scores

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest label sequence (time, windows) of every window; label 0 is "nothing"."""
        scores = self.scores(codes)
        labels = np.zeros(codes.shape, np.uint8)
        open_ = np.flatnonzero(self._may_leave_zero(scores))
        if len(open_):
            labels[:, open_] = self._viterbi(scores[:, :, open_])
        return labels

    def _may_leave_zero(self, scores: np.ndarray) -> np.ndarray:
        """Whether a window may have any other label than 0: no run of others can pay elsewhere.

        The gain of a run is bounded by the best label of each character and the best
        transitions into, inside and out of runs; the best run is found in one pass.
        """
        base = self.transitions[0, 0]
        enter, stay, leave = (float(part.max() - base) for part in (
            self.transitions[0, 1:], self.transitions[1:, 1:], self.transitions[1:, 0]))
        gains = scores[:, 1:].max(1) - scores[:, 0] + stay
        run = gains[0] - min(enter, 0)  # a run at the edge needs no transition there
        best = run.copy()
        for gain in gains[1:]:
            np.maximum(run, 0, out=run)
            run += gain
            np.maximum(best, run, out=best)
        np.maximum(best, run - min(leave, 0), out=best)
        return best + enter + leave - stay > 0

    def _viterbi(self, scores: np.ndarray) -> np.ndarray:
        best, origin = scores[0], np.zeros(scores.shape, np.uint8)
        for t in range(1, len(scores)):
            ways = best[:, None] + self.transitions[:, :, None]
            origin[t] = ways.argmax(0)
            best = ways.max(0) + scores[t]
        path = np.zeros((len(scores), scores.shape[2]), np.uint8)
        path[-1] = best.argmax(0)
        every = np.arange(scores.shape[2])
        for t in range(len(scores) - 1, 0, -1):
            path[t - 1] = origin[t, path[t], every]
        return path

    def gradients(self, codes: np.ndarray, truth: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Loss per character of labelled windows, and its gradient for each of ``parts``."""
        width, (steps, windows), moves_in = self.output.shape[1] // 2, codes.shape, self.transitions[:, :, None]
        traces: tuple[list, list] = ([], [])
        sides = [np.stack([state.copy() for state in self._steps(order, side, traces[side])])
                 for side, order in enumerate((codes, codes[::-1]))]
        both = np.concatenate([sides[0], sides[1][::-1]], axis=1)
        scores = self.output @ both + self.bias
        left, right = np.empty_like(scores), np.zeros_like(scores)
        left[0] = scores[0]
        for t in range(1, steps):
            left[t] = scores[t] + shares(left[t - 1][:, None] + moves_in, 0)
        for t in range(steps - 2, -1, -1):
            right[t] = shares((right[t + 1] + scores[t + 1])[None] + moves_in, 1)
        total = shares(left[-1], 0)
        slope = np.exp(left + right - total)
        moves = np.exp(left[:-1, :, None] + moves_in + (right + scores)[1:, None] - total).sum((0, 3))
        at = np.ix_(range(steps), range(windows))
        path = scores[at[0], truth, at[1]].sum() + self.transitions[truth[:-1], truth[1:]].sum()
        slope[at[0], truth, at[1]] -= 1
        np.subtract.at(moves, (truth[:-1], truth[1:]), 1)
        grads = [np.zeros_like(p) for p in self.parts()]
        grads[2], grads[3], grads[4] = np.einsum("tlw,tsw->ls", slope, both, optimize=True), slope.sum((0, 2))[:, None], moves
        wanted = self.output.T @ slope
        for side, (order, trace) in enumerate(((codes, traces[0]), (codes[::-1], traces[1]))):
            due = wanted[:: -1 if side else 1, side * width: (side + 1) * width]
            state_due = cell_due = np.zeros((width, windows), np.float32)
            raw, back = np.empty((4 * width, windows), np.float32), np.ascontiguousarray(self.gates[side].T)
            seen_due = np.empty((steps, len(self.characters), windows), np.float32)
            for t in range(steps - 1, -1, -1):
                gates, before, squashed, read = trace[t]
                in_, forget, out, new = gates.reshape(4, width, windows)
                state_due = state_due + due[t]
                cell_due = cell_due + state_due * out * (1 - squashed ** 2)
                raw[:width], raw[width: 2 * width] = cell_due * new, cell_due * before
                raw[2 * width: 3 * width], raw[3 * width:] = state_due * squashed, cell_due * in_ * (1 - new ** 2)
                raw[: 3 * width] *= gates[: 3 * width] * (1 - gates[: 3 * width])
                grads[1][side] += raw @ read.T
                read_due = back @ raw
                state_due, seen_due[t], cell_due = read_due[:width], read_due[width:-1], cell_due * forget
            each = (order.ravel()[:, None] == np.arange(CODES)).astype(np.float32)
            grads[0] += seen_due.transpose(1, 0, 2).reshape(len(self.characters), -1) @ each
        count = steps * windows
        return float(total.sum() - path) / count, [(g / count).astype(np.float32) for g in grads]


def train_tagger(codes: np.ndarray, truth: np.ndarray, labels: int, width: int = 12, epochs: int = 7,
                 batch: int = 192, rate: float = 0.04, seed: int = 0) -> Tagger:
    """Fit a tagger to labelled windows, both given as (windows, time), by Adam with a falling rate."""
    tagger, random = Tagger.fresh(labels, width, seed=seed), np.random.default_rng(seed)
    means, squares = ([np.zeros_like(p) for p in tagger.parts()] for _ in range(2))
    steps, done = epochs * max(1, len(codes) // batch), 0
    while done < steps:
        order = random.permutation(len(codes))
        for at in range(0, max(1, len(order) - batch + 1), batch):
            chosen = order[at: at + batch]
            _, grads = tagger.gradients(codes[chosen].T, truth[chosen].T)
            done += 1
            norm = np.sqrt(sum(float((g ** 2).sum()) for g in grads))
            speed = rate * (1 - (done - 1) / steps) * np.sqrt(1 - 0.99 ** done) / (1 - 0.9 ** done)
            for part, grad, mean, square in zip(tagger.parts(), grads, means, squares):
                grad = grad / max(1.0, norm)
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad ** 2 - square)
                part -= speed * mean / (np.sqrt(square) + 1e-6)
            if done == steps:
                break
    return tagger
