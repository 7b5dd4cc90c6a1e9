"""Reference implementations of ranking metrics over ``(score, label)`` pairs."""

from collections.abc import Sequence

import numpy as np

LabelledScores = Sequence[tuple[float, int]]


def _split_by_class(labelled_scores: LabelledScores) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.array([score for score, label in labelled_scores if label == target_class])
        for target_class in (1, 0)
    )


def auc_roc(labelled_scores: LabelledScores) -> float | None:
    """Compute ROC AUC as the fraction of (fraud, genuine) pairs where the fraud scores higher; ties count as 0.5."""
    fraud_scores, genuine_scores = _split_by_class(labelled_scores)
    if not (len(fraud_scores) and len(genuine_scores)):
        return None
    return float(np.mean((np.sign(fraud_scores[:, None] - genuine_scores) + 1) / 2))


def auc_pr(labelled_scores: LabelledScores) -> float | None:
    """Compute precision-recall AUC over all thresholds using the trapezoidal rule, starting at recall 0."""
    fraud_scores, genuine_scores = _split_by_class(labelled_scores)
    if not (len(fraud_scores) and len(genuine_scores)):
        return None
    thresholds = sorted({score for score, _ in labelled_scores}, reverse=True)
    true_positives, false_positives = (
        np.array([(scores >= threshold).sum() for threshold in thresholds])
        for scores in (fraud_scores, genuine_scores)
    )
    precision = true_positives / (true_positives + false_positives)
    heights = (precision + np.concatenate([precision[:1], precision[:-1]])) / 2
    return float(
        np.dot(heights, np.diff(true_positives, prepend=0)) / len(fraud_scores)
    )


def queue_threshold(labelled_scores: LabelledScores, pct: int) -> float:
    """Return the score at percentile ``100 - pct``, using the nearest-rank method."""
    rank = -(-len(labelled_scores) * (100 - pct) // 100)
    return sorted(score for score, _ in labelled_scores)[rank - 1]


def recall_pct(labelled_scores: LabelledScores, pct: int) -> float:
    """Return fraud recall as a percentage for the top ``pct`` percent of scores, including ties."""
    fraud_scores, _ = _split_by_class(labelled_scores)
    return float(100 * np.mean(fraud_scores >= queue_threshold(labelled_scores, pct)))


def is_near_quantile(
    value: float, values: Sequence[float], pct: int, rank_error: float = 0.0005
) -> bool:
    """Check whether ``value`` occurs in ``values`` within the allowed rank error of percentile ``pct``."""
    ranks = [
        rank for rank, candidate in enumerate(sorted(values), 1) if candidate == value
    ]
    return any(
        abs(rank - len(values) * pct / 100) <= rank_error * len(values) + 1
        for rank in ranks
    )
