"""A small bidirectional gated recurrent network with attention pooling, in NumPy.

Windows are arrays of shape (steps, windows, inputs) with a mask of the same
first two axes; the network gives one logit per window.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def new_weights(inputs: int, hidden: int, seed: int = 7) -> Weights:
    """Random starting weights; f and b mark the forward and the backward direction."""
    rng = np.random.default_rng(seed)
    draw = lambda rows, cols: (rng.standard_normal((rows, cols)) / np.sqrt(rows)).astype(np.float32)
    out: Weights = {}
    for side in "fb":
        out |= {f"W{side}": draw(inputs, 3 * hidden), f"U{side}": draw(hidden, 3 * hidden), f"c{side}": np.zeros(3 * hidden, np.float32)}
    return out | {"a": draw(2 * hidden, 1)[:, 0], "o": draw(2 * hidden, 1)[:, 0], "d": np.zeros(1, np.float32)}


def _run(projected: np.ndarray, mask: np.ndarray, U: np.ndarray, keep: list | None) -> np.ndarray:
    """States of one direction, in the order of the given steps; ``keep`` gets what the gradient needs."""
    steps, count, width = projected.shape
    h = width // 3
    state = np.zeros((count, h), projected.dtype)
    out = np.empty((steps, count, h), projected.dtype)
    for t in range(steps):
        inner = state @ U
        gates = _sigmoid(projected[t, :, :2 * h] + inner[:, :2 * h])
        z, r = gates[:, :h], gates[:, h:]
        n = np.tanh(projected[t, :, 2 * h:] + r * inner[:, 2 * h:])
        m = mask[t, :, None]
        if keep is not None:
            keep.append((state, z, r, n, inner[:, 2 * h:], m))
        state = state + m * (1 - z) * (n - state)
        out[t] = state
    return out


def window_logits(w: Weights, projected: dict[str, np.ndarray], mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """One logit per window from inputs already multiplied by W and shifted by c, per direction."""
    kept: dict[str, list | None] = {"f": None if keep is None else [], "b": None if keep is None else []}
    forward = _run(projected["f"], mask, w["Uf"], kept["f"])
    backward = _run(projected["b"][::-1], mask[::-1], w["Ub"], kept["b"])[::-1]
    states = np.concatenate((forward, backward), axis=2)
    focus = np.where(mask > 0, states @ w["a"], np.float32(-1e9))
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", focus, states)
    if keep is not None:
        keep |= {"f": kept["f"], "b": kept["b"], "states": states, "focus": focus, "pooled": pooled}
    return pooled @ w["o"] + w["d"][0]


def project(w: Weights, x: np.ndarray) -> dict[str, np.ndarray]:
    """Inputs of both directions' gates."""
    return {side: x @ w[f"W{side}"] + w[f"c{side}"] for side in "fb"}


def gradients(w: Weights, x: np.ndarray, mask: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, Weights]:
    """Weighted mean cross-entropy of the windows and its gradient."""
    keep: dict = {}
    logit = window_logits(w, project(w, x), mask, keep)
    p = _sigmoid(logit)
    loss = float((weight * (np.logaddexp(0, logit) - label * logit)).sum() / weight.sum())
    d_logit = weight * (p - label) / weight.sum()
    states, focus, pooled = keep["states"], keep["focus"], keep["pooled"]
    g: Weights = {"o": pooled.T @ d_logit, "d": d_logit.sum(keepdims=True)}
    d_pooled = d_logit[:, None] * w["o"]
    d_focus = np.einsum("bh,tbh->tb", d_pooled, states)
    d_score = focus * (d_focus - (focus * d_focus).sum(axis=0))
    g["a"] = np.einsum("tb,tbh->h", d_score, states)
    d_states = focus[:, :, None] * d_pooled + d_score[:, :, None] * w["a"]
    h = states.shape[2] // 2
    for side, part, inputs in (("f", d_states[:, :, :h], x), ("b", d_states[::-1, :, h:], x[::-1])):
        U, W = w[f"U{side}"], w[f"W{side}"]
        gU, gW, gc, back = np.zeros_like(U), np.zeros_like(W), np.zeros(3 * h, U.dtype), np.zeros_like(part[0])
        for t in range(len(inputs) - 1, -1, -1):
            before, z, r, n, inner, m = keep[side][t]
            d = back + part[t]
            d_n = d * m * (1 - z) * (1 - n * n)
            d_z = d * m * (before - n) * z * (1 - z)
            d_r = d_n * inner * r * (1 - r)
            d_inner = np.concatenate((d_z, d_r, d_n * r), axis=1)
            d_input = np.concatenate((d_z, d_r, d_n), axis=1)
            gU += before.T @ d_inner
            gW += inputs[t].T @ d_input
            gc += d_input.sum(axis=0)
            back = d * (1 - m * (1 - z)) + d_inner @ U.T
        g |= {f"U{side}": gU, f"W{side}": gW, f"c{side}": gc}
    return loss, g


def train(w: Weights, x: np.ndarray, mask: np.ndarray, label: np.ndarray, weight: np.ndarray,
          epochs: int, batch: int = 128, rate: float = 0.01, seed: int = 3) -> Weights:
    """Adam over shuffled batches; returns new weights."""
    rng = np.random.default_rng(seed)
    w = {k: v.copy() for k, v in w.items()}
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            _, g = gradients(w, x[:, rows], mask[:, rows], label[rows], weight[rows])
            step += 1
            for k in w:
                first[k] += 0.1 * (g[k] - first[k])
                second[k] += 0.001 * (g[k] ** 2 - second[k])
                w[k] -= (rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(w[k].dtype)
    return w
