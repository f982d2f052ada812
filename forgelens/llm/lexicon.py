"""Log-odds scores for tokens that indicate a text class, estimated with a Dirichlet prior."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from itertools import islice

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import log, when

from forgelens.llm.segments import find_maximal_segments

# Weaker tokens share the background score, since their small errors would accumulate in long texts.
DEFAULT_MIN_LOG_ODDS = 1.0
# Critical value of the likelihood-ratio test (G-test) at p = 0.0001.
MIN_G_STATISTIC = 15.1

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTH = 4
# Minimum penalty per background token, so segments end even if all lexicon tokens are very rare.
_MIN_RIDGE_PENALTY = 0.001


def distinct_tokens(text: str) -> set[str]:
    """Return a text's lowercased words and their stems, the fallback for unseen word forms."""
    words = set(_WORD_PATTERN.findall(lower_preserving_offsets(text)))
    return words | {word[:_STEM_LENGTH] + "-" for word in words}


def lower_preserving_offsets(text: str) -> str:
    """Lowercase text, preserving offsets. Only U+0130 would otherwise expand to two characters."""
    return text.replace("İ", "i").lower()


def g_statistic(pos_count: Column, neg_count: Column, pos_fraction: float) -> Column:
    """Return the G statistic of a token's class counts, given the expected positive fraction."""

    def term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    total = pos_count + neg_count
    return 2 * (
        term(pos_count, total * pos_fraction)
        + term(neg_count, total * (1 - pos_fraction))
    )


def log_odds(
    pos_count: Column, neg_count: Column, pos_fraction: float, prior: float
) -> Column:
    """Return the log ratio of a token's rates in the positive and negative classes.

    Each class's token rates have a Dirichlet prior. The `prior` pseudocounts are split in
    proportion to class size, so a token with no evidence scores 0.
    """
    return log(
        (pos_count / pos_fraction + prior) / (neg_count / (1 - pos_fraction) + prior)
    )


def background_score(pos_coverage: float, neg_coverage: float) -> float:
    """Return the log-odds of out-of-lexicon tokens, given the lexicon's coverage of each class."""
    pooled = math.log(max(1 - pos_coverage, 1e-6) / max(1 - neg_coverage, 1e-6))
    return min(pooled, -_MIN_RIDGE_PENALTY)


def scan(
    text: str, scores: Mapping[str, float], background: float
) -> tuple[int, list[tuple[int, int, int, int, float]]]:
    """Return a text's word count and its maximal scoring segments.

    Each segment is a tuple of (word start, word end, character start, character end, score).
    """
    text = lower_preserving_offsets(text)
    words = _WORD_PATTERN.findall(text)
    get_score = scores.get
    word_scores = [
        (position, score)
        for position, word in enumerate(words)
        if (score := get_score(word) or get_score(word[:_STEM_LENGTH] + "-"))
    ]
    matches = _WORD_PATTERN.finditer(text)
    consumed = 0
    segments = []
    for start, end, score in find_maximal_segments(word_scores, background):
        first = next(islice(matches, start - consumed, None))
        last = (
            next(islice(matches, end - start - 2, None)) if end - start > 1 else first
        )
        segments.append((start, end, first.start(), last.end(), score))
        consumed = end
    return len(words), segments


def fit_logistic(samples: Sequence[tuple[float, bool, float]]) -> tuple[float, float]:
    """Fit a logistic regression to (x, label, weight) samples and return (intercept, slope).

    Weak L2 regularization is applied.
    """
    x, labels, weights = np.array(samples, float).T
    design = np.column_stack([np.ones(len(x)), x])
    ridge = 0.01 * np.eye(2)
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = 0.5 * (1 + np.tanh(design @ coefficients / 2))
        gradient = (
            design.T @ (weights * (probabilities - labels)) + ridge @ coefficients
        )
        hessian = (
            design.T * weights * probabilities * (1 - probabilities)
        ) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
