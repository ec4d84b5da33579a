"""Probabilities from voters of unknown reliability."""

from __future__ import annotations

import numpy as np

ABSTAIN = -1
# How often a voter is taken to be right before the votes are compared.
FIRST_ACCURACY = 0.9
# Probability of "yes" where nobody votes.
SILENT = 0.02


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50, group: np.ndarray | None = None) -> np.ndarray:
    """Probability of "yes" for each pattern of votes (1 yes, 0 no, -1 abstain), which ``counts`` documents have.

    Expectation-maximisation: from the voters' accuracies follow the
    probabilities, and from these, over all documents, the accuracies of the votes cast.
    Patterns of each ``group`` (0, 1, ...) have their own share of "yes": where a voter of both
    answers took part, "yes" is rarer than where only those spoke up that never say "no".
    """
    accuracy, prior = np.full(patterns.shape[1], FIRST_ACCURACY), np.full(len(patterns), 0.5)
    group = np.zeros(len(patterns), np.int64) if group is None else group
    side = np.where(patterns == ABSTAIN, 0, 2 * patterns - 1)
    cast = (side != 0).any(axis=1)
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + side @ np.log(accuracy / (1 - accuracy))
        yes = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        right = np.where(side > 0, yes[:, None], 1 - yes[:, None]) * (side != 0) * counts[:, None]
        accuracy = np.clip((right.sum(axis=0) + 9) / (((side != 0) * counts[:, None]).sum(axis=0) + 10), 0.51, 0.99)
        said, voted = (np.bincount(group, n * cast) for n in (yes * counts, counts))
        prior = np.clip((said + 1) / (voted + 2), 0.05, 0.5)[group]
    # Where all voters are silent, nothing speaks for "yes".
    return np.where(cast, yes, SILENT)
