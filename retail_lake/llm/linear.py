"""Linear models fitted with numpy on bounded samples."""

from __future__ import annotations

import numpy as np


def hashed_ngrams(text: str, orders: range, n_bits: int, seed: int = 0) -> np.ndarray:
    """Counts of the UTF-8 byte sequences of each length in ``orders`` (at most 4), by hash."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    counts = np.zeros(1 << n_bits)
    code = raw
    for n in range(1, orders.stop):
        if n > 1:
            code = code[:-1] | raw[n - 1:] << np.uint32(8 * (n - 1))
        if n in orders:
            mixed = (code ^ np.uint32((n + 8 * seed) * 0x9E3779B9 & 0xFFFFFFFF)) * np.uint32(2654435761)
            counts += np.bincount(mixed >> np.uint32(32 - n_bits), minlength=1 << n_bits)
    return counts


def descend(x: np.ndarray, gradient, l2: float, steps: int, curvature: float) -> np.ndarray:
    """Weights (the last one a bias) that minimise a convex loss by accelerated gradient descent.

    ``gradient`` maps the margins ``x @ w + b`` to the loss's derivative per row; ``curvature``
    bounds its second derivative.
    """
    n, d = x.shape
    w, ahead = np.zeros(d + 1), np.zeros(d + 1)
    rate = 1 / (curvature * (float((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) + 1) + l2)
    for step in range(1, steps + 1):
        slope = gradient(x @ ahead[:-1] + ahead[-1]) / n
        new = ahead - rate * (np.append(slope @ x, slope.sum()) + l2 * np.append(ahead[:-1], 0))
        ahead = new + (step - 1) / (step + 2) * (new - w)
        w = new
    return w


def fit_svm(x: np.ndarray, positive: np.ndarray, l2: float = 1e-4, steps: int = 300) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; both classes weigh the same."""
    y = np.where(positive, 1.0, -1.0)
    weight = np.where(positive, 0.5 / max(positive.mean(), 1e-9), 0.5 / max(1 - positive.mean(), 1e-9))
    return descend(x, lambda m: -2 * weight * y * np.maximum(0, 1 - y * m), l2, steps, 2 * weight.max(initial=1))


def fit_logistic(x: np.ndarray, positive: np.ndarray, l2: float = 1e-5, steps: int = 300) -> np.ndarray:
    """Logistic regression."""
    return descend(x, lambda m: 1 / (1 + np.exp(-np.clip(m, -30, 30))) - positive, l2, steps, 0.25)
