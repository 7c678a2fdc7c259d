"""Column expressions for the numeric rules shared by every operator.

Market inputs carry NULL, NaN, zero and infinite values.  The library keeps one
convention throughout: a value that is NULL, NaN or +/-infinity is *missing* and
is represented as SQL NULL.  Every ratio is computed with ``try_divide`` so that
ANSI mode never raises on a zero denominator, and every derived value passes
through :func:`finite` so that an infinite or NaN result becomes NULL.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_252 = math.sqrt(252.0)
"""Annualisation factor for daily statistics (252 sessions a year)."""


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """The value when it is a finite number, else NULL.

    NaN compares greater than every number in Spark and infinity exceeds the
    largest double, so one comparison clears NULL, NaN and both infinities.
    Apply it to columns or small expressions: it references its argument twice.
    """
    x = col(c)
    return F.when(F.abs(x) <= F.lit(sys.float_info.max), x)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL on a zero or missing side.

    Finite inputs give a finite quotient (barring overflow); callers clear
    non-finite results once, on the final column, with :func:`finite`.
    """
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_minus_one(num: Column | str, den: Column | str) -> Column:
    """``num / den - 1`` (a price return); NULL on a zero or missing side."""
    return safe_div(num, den) - F.lit(1.0)


def pearson_from_sums(
    n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column
) -> Column:
    """Pearson correlation from running sums.

    ``(n*Sxy - Sx*Sy) / sqrt((n*Sxx - Sx^2) * (n*Syy - Sy^2))``.  Used on
    average ranks, whose sums are exact multiples of 0.5, so the result does not
    depend on the order in which rows were added.  NULL when either side has
    zero variance.
    """
    cov = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    return F.when((vx > 0) & (vy > 0), F.try_divide(cov, F.sqrt(vx * vy)))


def annualised_ratio(mean: Column, std: Column) -> Column:
    """``mean / std * sqrt(252)``, or 0 unless ``std`` is defined and positive."""
    return F.when(std.isNotNull() & (std > 0), mean / std * F.lit(SQRT_252)).otherwise(
        F.lit(0.0)
    )
