"""Distribution functions as JVM-side column expressions.

Spark has no built-in normal or Student t distribution. The commons-math3
library that ships with Spark has exact special functions, so the tail
probabilities are evaluated there through ``try_reflect``; no Python worker is
involved and the values match a statistics package to double precision.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    call = F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args])
    return call.cast("double")


def erfc(x: Column) -> Column:
    """Complementary error function."""
    return _reflect_double(_ERF, "erfc", x)


def normal_two_sided_p(z: Column) -> Column:
    """2 (1 - Phi(|z|)) for a standard normal statistic; null stays null."""
    return erfc(F.abs(z) / F.lit(2.0 ** 0.5))


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularised incomplete beta function I_x(a, b)."""
    return _reflect_double(_BETA, "regularizedBeta", x, a, b)


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided Student t probability P(|T| > |t|) with ``df`` degrees of freedom.

    Uses p = I_x(df / 2, 1 / 2) with x = df / (df + t^2). Null when either input
    is null or df is not positive.
    """
    dfd = df.cast("double")
    x = dfd / (dfd + t * t)
    return F.when(dfd > 0, regularized_beta(x, dfd / 2.0, F.lit(0.5)))


def student_t_quantile(p: float, df: float) -> float:
    """The value that a Student t variable stays below with probability ``p``, for 0.5 <= p < 1.

    With t = sqrt(df) tan(a) the density becomes cos(a) ** (df - 1), whose
    integral is taken by Gauss-Legendre quadrature and inverted by bisection.
    """
    nodes, weights = np.polynomial.legendre.leggauss(200)

    def area(top: float) -> float:
        return top / 2 * float(weights @ np.cos(top / 2 * (nodes + 1)) ** (df - 1))

    # The density is even, so half of its whole area lies above 0.
    low, high, target = 0.0, np.pi / 2, (2 * p - 1) * _half_area(df)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if area(middle) < target else (low, middle)
    return float(np.sqrt(df) * np.tan(low))


def _half_area(df: float) -> float:
    """Integral of cos(a) ** (df - 1) over a quarter turn."""
    return math.sqrt(math.pi) / 2 * math.exp(math.lgamma(df / 2) - math.lgamma((df + 1) / 2))
