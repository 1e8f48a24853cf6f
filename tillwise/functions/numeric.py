"""Numeric expressions for rates, probabilities and score comparison."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
PROBABILITY_EPSILON = 1e-10


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a constant array of finite doubles as one SQL expression, regardless of length."""
    return F.expr(f"array({', '.join(f'{value}D' for value in values)})")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability; infinite log-odds give exactly 0 or 1."""
    return 1 / (1 + F.exp(-log_odds))


def log_loss(label: Column, p: Column) -> Column:
    """Return the negative natural logarithm of the predicted probability of the true label."""
    clipped = F.least(
        F.greatest(p, F.lit(PROBABILITY_EPSILON)), F.lit(1 - PROBABILITY_EPSILON)
    )
    return -F.log(F.when(label == 1, clipped).otherwise(1 - clipped))


def quantize_score(score: Column, decimals: int) -> Column:
    """Quantize ``score`` to a whole number of ``10 ** -decimals`` steps.

    Sorting on the result lets an explicit tie-breaker decide ties instead of floating-point noise.
    It sorts like ``round(score, decimals)`` without allocating a decimal for every row.
    """
    return F.rint(score * 10.0**decimals)
