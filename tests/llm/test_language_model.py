"""The recurrent network against plain versions: scores word by word, slopes by finite differences."""

from __future__ import annotations

import numpy as np
import pytest

from scrutin.llm import gru


def _plain_score(network: gru.Gru, text: np.ndarray) -> float:
    h, last, total = np.zeros((1, gru.HIDDEN), dtype=np.float32), network.end, 0.0
    for token in [*text, network.end]:
        h = network.step(np.array([last]), h)[0]
        total += float(network.log_prob(h, np.array([token]))[0])
        last = token
    return total


@pytest.mark.parametrize("known", [0, 1, 2, 50, 3000])
def test_scores_match_a_walk_word_by_word(known):
    rng = np.random.default_rng(3)
    network = gru.Gru(known)
    assert network.starts[-1] == known and (np.diff(network.starts) > 0).all()
    texts = [rng.integers(0, known + 1, n) for n in (0, 1, 5, 0, 90, 33)]
    assert np.allclose(network.score(texts, together=40), [_plain_score(network, t) for t in texts], rtol=1e-4)


def test_slopes_match_finite_differences(monkeypatch):
    rng = np.random.default_rng(4)
    network = gru.Gru(40)
    for w in network.weights.values():
        w *= 5
    goal = rng.integers(0, 42, (6, 3))
    given = np.concatenate([np.full((1, 3), network.end), goal[:-1]])
    start = np.zeros((3, gru.HIDDEN), dtype=np.float32)

    def loss() -> float:
        h, total = start, 0.0
        for tokens, target in zip(given, goal):
            h = network.step(tokens, np.where((tokens == network.end)[:, None], np.float32(0), h))[0]
            total -= float(network.log_prob(h, target).astype(np.float64).sum())
        return total / goal.size

    slopes = {name: np.zeros_like(w) for name, w in network.weights.items()}

    def record(name, rows, slope, rate):
        slopes[name][rows] += slope

    monkeypatch.setattr(network, "_update", record)
    network.learn(given, goal, start, 0.1)
    for name, w in network.weights.items():
        for place in np.argsort(-np.abs(slopes[name]), axis=None)[:5]:
            at = np.unravel_index(place, w.shape)
            kept = w[at]
            w[at] = kept + 0.01
            above = loss()
            w[at] = kept - 0.01
            below = loss()
            w[at] = kept
            assert np.isclose((above - below) / 0.02, slopes[name][at], rtol=0.03, atol=2e-4), name
