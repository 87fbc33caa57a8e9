"""Hashed byte n-grams and small linear models, fitted on bounded samples."""

from __future__ import annotations

import numpy as np

WIDTH = 2048
STRETCH = 1 << 20


def ngram_shares(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Share of every hashed run of two and three bytes of the whole lower-case text."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode(), np.uint8)
    counts = np.zeros(width)
    for at in range(0, len(data), STRETCH):
        own = data[at:at + STRETCH + 2].astype(np.uint32)
        pairs = own[:-1] * 256 + own[1:]
        triples = pairs[:-1] * 256 + own[2:]
        for runs in (pairs, triples):
            counts += np.bincount((runs * np.uint32(2654435761)) >> np.uint32(32 - (width - 1).bit_length()),
                                  minlength=width)
    return counts / max(1.0, counts.sum())


def standard(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and spread of each column; constant columns get a spread of 1."""
    spread = features.std(axis=0)
    return features.mean(axis=0), np.where(spread > 1e-9, spread, 1.0)


def least_squares(features: np.ndarray, targets: np.ndarray, penalty: float) -> np.ndarray:
    """Ridge weights with a last, unpenalised row for the intercept."""
    mean, centre = features.mean(axis=0), targets.mean(axis=0)
    x = features - mean
    weights = np.linalg.solve(x.T @ x + penalty * np.eye(x.shape[1]), x.T @ (targets - centre))
    return np.vstack([weights, centre - mean @ weights])


def logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, importance: np.ndarray | None = None,
             steps: int = 15) -> np.ndarray:
    """Weights of a logistic regression by Newton steps, the intercept last."""
    x = np.column_stack([features, np.ones(len(features))])
    importance = np.ones(len(x)) if importance is None else importance
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (importance * (labels - p)) - ridge @ weights
        bend = (x * (importance * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
