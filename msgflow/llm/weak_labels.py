"""Labels from labelers of unknown reliability, without any labelled data."""

from __future__ import annotations

import numpy as np
import pandas as pd


def labeler_posteriors(
    counts: pd.DataFrame, rounds: int = 100, separate_faults: bool = False, false_alarms: float = 0.01
) -> dict[str, float]:
    """Probability of the positive class for every vote combination (``votes, n``).

    A combination has one character per labeler: 1 for, 0 against, - no
    opinion, which is no evidence. Expectation maximisation estimates how often
    each labeler votes for a member of each class; given the class, labelers
    are taken as independent. There are two classes, first guessed from the
    share of votes in favour. With ``separate_faults`` there is one negative
    class per labeler instead, for faults that rarely come together, and the
    first guess is positive only where no labeler objects. Labelers of faults are
    written to be careful: each objects to at most ``false_alarms`` of the
    positive class and misses as little of its own fault. Without that bound, a
    fault with few examples would pass for a habit of the positive class.
    """
    if counts.empty:
        return {}
    votes = np.array([[{"1": 1, "0": 0, "-": -1}[v] for v in combination] for combination in counts["votes"]])
    weight = counts["n"].to_numpy(float)
    said, yes = votes >= 0, votes == 1
    if separate_faults:
        against = (votes == 0).astype(float)
        belief = np.column_stack([against.sum(1) == 0, against / np.maximum(against.sum(1, keepdims=True), 1)])
    else:
        share = np.clip(yes.sum(1) / np.maximum(said.sum(1), 1), 0.05, 0.95)
        belief = np.column_stack([share, 1 - share])
    for _ in range(rounds):
        mass = weight[:, None] * belief
        rate = (mass.T @ yes + 1) / (mass.T @ said + 2)
        if separate_faults:
            fault = np.arange(votes.shape[1])
            rate[0] = np.maximum(rate[0], 1 - false_alarms)
            rate[fault + 1, fault] = np.minimum(rate[fault + 1, fault], false_alarms)
        scores = np.log(mass.sum(0) + 1) + yes @ np.log(rate).T + (said & ~yes) @ np.log(1 - rate).T
        belief = np.exp(scores - scores.max(1, keepdims=True))
        belief /= belief.sum(1, keepdims=True)
    return dict(zip(counts["votes"], belief[:, 0].tolist(), strict=True))
