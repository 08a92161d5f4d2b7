"""Closed-form binomial expectations whose cost is independent of the number of trials."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import exp, factorial, floor, least, log, log1p, when

# Largest n whose factorial fits in 64 bits. Above it, Stirling's series is accurate to double precision.
_LARGEST_EXACT_FACTORIAL = 20


def log_factorial(n: Column) -> Column:
    """Return the natural logarithm of ``n!``."""
    x = n.cast("double")
    correction = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    stirling = x * log(x) - x + log(2 * math.pi * x) / 2 + correction
    return when(n <= _LARGEST_EXACT_FACTORIAL, log(factorial(n.cast("int")))).otherwise(
        stirling
    )


def binomial_mean_deviation(n: Column, p: Column) -> Column:
    """Return the expected value of ``|X / n - p|`` for X ~ Binomial(``n``, ``p``).

    Uses de Moivre's formula: E|X - np| = 2m C(n, m) p^m (1 - p)^(n - m + 1), where m = floor(np) + 1.
    """
    m = least(floor(n * p) + 1, n)
    log_binom_coeff = log_factorial(n) - log_factorial(m) - log_factorial(n - m)
    deviation = 2 * m * exp(log_binom_coeff + m * log(p) + (n - m + 1) * log1p(-p))
    return when((p > 0) & (p < 1), deviation / n).otherwise(0.0)
