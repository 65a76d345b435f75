"""Weak supervision: how often each of several overlapping rules is right, without labelled rows.

Rules vote good (1), bad (0) or abstain (-1). Rows with the same votes are
alike, so the corpus is first counted by vote pattern in Spark; the number of
patterns depends on the rules alone. Expectation-maximisation over these
counts then gives each rule's accuracy and every pattern's probability of good.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pattern(rules: dict[str, tuple[Column, Column]]) -> Column:
    """The votes as one number in base 3: for each rule 2 if good holds, 1 if bad holds, else 0.

    ``rules`` gives, by name, the conditions for a good and for a bad vote. A
    condition on null is not met.
    """
    digits = [F.when(good, 2).when(bad, 1).otherwise(0) for good, bad in rules.values()]
    return reduce(lambda code, digit: code * 3 + digit, digits, F.lit(0)).cast("int")


def decode(codes: np.ndarray, n_rules: int) -> np.ndarray:
    """Votes (1, 0 or -1) by pattern and rule."""
    return codes[:, None] // 3 ** np.arange(n_rules - 1, -1, -1) % 3 - 1


def posteriors(codes: np.ndarray, counts: np.ndarray, n_rules: int, rounds: int = 50, prior: float = 0.8) -> np.ndarray:
    """Probability of good for each pattern.

    A rule's chance of each vote among good and among bad rows is estimated in
    turn with the rows' probabilities. At the start every bad vote weighs more
    than the ``prior`` share of good rows; later that share is estimated, but
    never below one half. A count of one for each vote keeps chances off 0 and
    1. A rule is held to be better than chance: where the estimate says
    otherwise, its votes count nothing.
    """
    votes = decode(codes, n_rules)
    log_odds = np.log(prior / (1 - prior)) + np.where(votes == 1, 0.3, np.where(votes == 0, -3.0, 0)).sum(1)
    good = 1 / (1 + np.exp(-log_odds))
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        share = np.clip(weight[1].sum() / max(counts.sum(), 1), 0.5, 0.98)
        log_odds = np.full(len(codes), np.log(share / (1 - share)))
        for k in range(n_rules):
            by_vote = np.stack([(weight * (votes[:, k] == v)).sum(1) + 1 for v in (-1, 0, 1)])
            chance = by_vote / by_vote.sum(0)
            step = np.log(chance[:, 1] / chance[:, 0])
            step = np.array([step[0], min(step[1], 0), max(step[2], 0)])
            log_odds += step[votes[:, k] + 1]
        good = 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))
    return good


def count_votes(rows: DataFrame, column: str = "votes") -> dict[int, int]:
    """How many rows have each vote pattern."""
    return {r[0]: r[1] for r in rows.groupBy(column).count().collect()}


def label_model(counts: dict[int, int], n_rules: int) -> dict[int, float]:
    """Probability of good by vote pattern."""
    if not counts:
        return {}
    codes = np.array(list(counts))
    good = posteriors(codes, np.array(list(counts.values()), float), n_rules)
    return dict(zip(codes.tolist(), good.tolist()))
