"""A small causal self-attention model in NumPy.

One head of attention over the classes of the latest subwords predicts the class of the next one. Texts are
cut into windows that overlap: the first part of each is context only, so every position is scored once. The
output has two levels, a group of classes and a class in it, so that a position needs few of all outputs.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np

from turnstile.llm.subwords import ragged

#: Positions scored in a window, those before them that are context only, and the width of a class vector.
SCORED, CONTEXT, WIDTH = 32, 16, 16
#: Windows whose attention is computed together, few enough for the processor's cache.
TOGETHER = 64


def windows(classes: np.ndarray, first: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets and their positions, one row for each window; positions are -1 beyond a text's end.

    A text's window k scores its positions from k * SCORED. Inputs are the classes before them: ``start`` before the
    first, -1 further back.
    """
    lengths = np.diff(first)
    many = -(-lengths // SCORED)
    text = np.repeat(np.arange(len(lengths)), many)
    at = ragged(np.zeros(len(lengths), np.int64), many) * SCORED
    scored = at[:, None] + np.arange(SCORED)
    where = np.where(scored < lengths[text][:, None], first[:-1][text][:, None] + scored, -1)
    back = at[:, None] + np.arange(-CONTEXT, SCORED) - 1
    inside = np.minimum(np.maximum(back, 0) + first[:-1][text][:, None], len(classes) - 1)
    inputs = np.where(back >= 0, classes[inside], np.where(back == -1, start, -1))
    return inputs, classes[where], where


_BEFORE = np.arange(SCORED)[:, None] + CONTEXT - np.arange(CONTEXT + SCORED)[None, :]  # how far back each input is
_LATER = np.where(_BEFORE < 0, np.float32(-1e9), np.float32(0))


def _softmax(logits: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities in each row, and the logarithm of its ``own`` one."""
    logits -= logits.max(1, keepdims=True)
    at = logits[np.arange(len(logits)), own]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], np.float32)
    logits /= total[:, None]
    return logits, at - np.log(total)


@dataclass
class Attention:
    """Parameters: class vectors, projections, a bias by distance, and the output layers for classes and groups."""

    vectors: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    group_output: np.ndarray
    group_bias: np.ndarray

    @classmethod
    def new(cls, classes: int) -> Attention:
        r = np.random.default_rng(3)
        draw = lambda *shape: (r.normal(size=shape) * 0.2).astype(np.float32)
        return cls(draw(classes, WIDTH), draw(WIDTH, WIDTH), draw(WIDTH, WIDTH), draw(WIDTH, WIDTH),
                   np.zeros(CONTEXT + SCORED, np.float32), draw(WIDTH, classes), np.zeros(classes, np.float32),
                   draw(WIDTH, -(-classes // isqrt(classes))), np.zeros(-(-classes // isqrt(classes)), np.float32))

    def by_group(self, targets: np.ndarray) -> list[tuple[np.ndarray, slice]]:
        """Positions of the targets in each group of classes, and the group's classes."""
        size = isqrt(len(self.bias))
        order = np.argsort((targets // size).astype(np.int16), kind="stable")
        bounds = np.searchsorted(targets[order] // size, np.arange(len(self.group_bias) + 1))
        return [(order[a:b], slice(g * size, (g + 1) * size)) for g, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]

    def hidden(self, inputs: np.ndarray) -> tuple:
        """State before the output layer for each scored position, and what the gradient needs."""
        scale = np.float32(WIDTH ** -0.5)
        latest = inputs[:, CONTEXT:]
        q, k, v = (self.vectors @ self.query * scale)[latest], (self.vectors @ self.key)[inputs], (self.vectors @ self.value)[inputs]
        weight = q @ k.transpose(0, 2, 1)
        weight += self.distance[np.abs(_BEFORE)] + _LATER
        weight += np.where(inputs < 0, np.float32(-1e9), np.float32(0))[:, None, :]
        weight -= weight.max(2, keepdims=True)
        np.exp(weight, out=weight)
        weight /= weight.sum(2, keepdims=True)
        return weight @ v + self.vectors[latest], (q, k, v, weight)

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each target that is ``wanted`` (a mask), in order."""
        blocks = [slice(lo, lo + TOGETHER) for lo in range(0, len(inputs), TOGETHER)]
        state = np.concatenate([self.hidden(inputs[b])[0][wanted[b]] for b in blocks] or [np.zeros((0, WIDTH), np.float32)])
        own = targets[wanted]
        log = _softmax(state @ self.group_output + self.group_bias, own // isqrt(len(self.bias)))[1]
        for rows, classes in self.by_group(own):
            log[rows] += _softmax(state[rows] @ self.output[:, classes] + self.bias[classes], own[rows] - classes.start)[1]
        return log

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean loss for all parameters, in order."""
        state, (q, k, v, weight) = self.hidden(inputs)
        flat, own = state.reshape(-1, WIDTH), targets.ravel()
        share = (counted.ravel() / max(1, counted.sum())).astype(np.float32)[:, None]
        back, size = np.zeros_like(flat), isqrt(len(self.bias))

        def layer(rows: np.ndarray | slice, output: np.ndarray, bias: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            p = _softmax(flat[rows] @ output + bias, target)[0]
            p[np.arange(len(p)), target] -= 1
            p *= share[rows]
            back[rows] += p @ output.T
            return flat[rows].T @ p, p.sum(0)

        group_output, group_bias = layer(slice(None), self.group_output, self.group_bias, own // size)
        output, bias = np.zeros_like(self.output), np.zeros_like(self.bias)
        for rows, classes in self.by_group(own):
            output[:, classes], bias[classes] = layer(rows, self.output[:, classes], self.bias[classes], own[rows] - classes.start)
        back = back.reshape(state.shape)
        d_value = weight.transpose(0, 2, 1) @ back
        d_weight = back @ v.transpose(0, 2, 1)
        d_weight = weight * (d_weight - (d_weight * weight).sum(2, keepdims=True))
        scale = np.float32(WIDTH ** -0.5)
        d_query, d_key = d_weight @ k * scale, d_weight.transpose(0, 2, 1) @ q
        n = len(self.vectors)
        latest, all_inputs = inputs[:, CONTEXT:].ravel(), np.where(inputs < 0, 0, inputs).ravel()

        def by_class(classes: np.ndarray, g: np.ndarray) -> np.ndarray:
            g = g.reshape(-1, WIDTH)
            return np.stack([np.bincount(classes, g[:, j], n) for j in range(WIDTH)], 1).astype(np.float32)

        gq, gk, gv = by_class(latest, d_query), by_class(all_inputs, d_key), by_class(all_inputs, d_value)
        vectors = by_class(latest, back) + gq @ self.query.T + gk @ self.key.T + gv @ self.value.T
        distance = np.bincount(np.abs(_BEFORE).ravel(), d_weight.sum(0).ravel(), len(self.distance)).astype(np.float32)
        return [vectors, self.vectors.T @ gq, self.vectors.T @ gk, self.vectors.T @ gv, distance, output, bias, group_output, group_bias]

    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, self.query, self.key, self.value, self.distance, self.output, self.bias, self.group_output, self.group_bias]


class Adam:
    """Steps against the gradient that adapt to each parameter's spread, for a model that changes in place."""

    def __init__(self, model: Attention):
        self.model, self.steps = model, 0
        self.mean, self.spread = ([np.zeros_like(p) for p in model.parameters()] for _ in range(2))

    def step(self, rate: float, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray) -> None:
        self.steps += 1
        for p, g, m, s in zip(self.model.parameters(), self.model.gradients(inputs, targets, counted), self.mean, self.spread, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(s / (1 - 0.99 ** self.steps)) + 1e-8)


def train(classes: np.ndarray, first: np.ndarray, size: int, start: int, steps: int = 1200, batch: int = 96) -> Attention:
    """Fit on random windows of the given texts."""
    model, r = Attention.new(size), np.random.default_rng(4)
    seen = np.bincount(classes, minlength=size) + 1.0
    model.bias[:] = np.log(seen)
    model.group_bias[:] = np.log(np.add.reduceat(seen, np.arange(0, size, isqrt(size))))
    inputs, targets, where = windows(classes, first, start)
    adam = Adam(model)
    for step in range(1, steps + 1 if len(inputs) else 1):
        rows = r.integers(0, len(inputs), batch)
        adam.step(0.01 * min(1, step / 50) * (1 - step / (steps + 1)), inputs[rows], targets[rows], where[rows] >= 0)
    return model


class Training:
    """Goes on with a model's training on texts as they come, and sums up the parameters of all steps."""

    def __init__(self, model: Attention):
        self.adam = Adam(Attention(*[p.copy() for p in model.parameters()]))
        self.total = [np.zeros(p.shape) for p in model.parameters()]

    def learn(self, classes: np.ndarray, first: np.ndarray, start: int, batch: int = 96) -> None:
        """Learn every position of the given texts once."""
        inputs, targets, where = windows(classes, first, start)
        order = np.random.default_rng(6).permutation(len(inputs))
        for lo in range(0, len(order), batch):
            rows = order[lo:lo + batch]
            self.adam.step(0.001 * min(1, (self.adam.steps + 1) / 50), inputs[rows], targets[rows], where[rows] >= 0)
            for total, p in zip(self.total, self.adam.model.parameters(), strict=True):
                total += p
