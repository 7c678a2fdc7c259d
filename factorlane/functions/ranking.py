"""Cross-sectional rank expressions.

The percentile rank used everywhere is the *average* 1-based position of a
value's tie group divided by the number of non-missing values in the group:
``10, 20, 20, 40`` rank ``0.25, 0.625, 0.625, 1``.  Neither ``percent_rank`` nor
``cume_dist`` gives this, so it is built from ``rank`` and a running count over
one ordered window: with the default RANGE frame, ``count(x)`` counts every
value ``<= x`` (peers included), so ``(rank + count_le) / 2`` is the average
position.  Both expressions share one window specification, so Spark sorts each
group once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from factorlane.functions.numeric import col


def average_rank(x: Column | str, partition: Sequence[str | Column]) -> Column:
    """Average 1-based ascending position of ``x`` among its group's values.

    NULL stays NULL.  Returned as a double that is an exact multiple of 0.5.
    """
    v = col(x)
    ordered = Window.partitionBy(*partition).orderBy(v.asc_nulls_last())
    return F.when(
        v.isNotNull(),
        (F.rank().over(ordered) + F.count(v).over(ordered)).cast("double") / F.lit(2.0),
    )


def group_count(x: Column | str, partition: Sequence[str | Column]) -> Column:
    """Number of non-missing ``x`` in the group, as a window expression."""
    v = col(x)
    whole = (
        Window.partitionBy(*partition)
        .orderBy(v.asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return F.count(v).over(whole)


def percentile_rank(x: Column | str, partition: Sequence[str | Column]) -> Column:
    """Average rank divided by the group's count of non-missing values.

    Range ``(0, 1]``; the largest value gets 1, equal values get equal ranks.
    """
    v = col(x)
    return F.when(v.isNotNull(), average_rank(v, partition) / group_count(v, partition))


def tie_ranks(x: np.ndarray) -> np.ndarray:
    """:func:`average_rank` of one group's values, for use inside a task; NaN is missing and stays NaN."""
    defined = np.flatnonzero(~np.isnan(x))
    order = defined[np.argsort(x[defined])]
    values = x[order]
    edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])) if len(values) else np.zeros(1, int)
    out = np.full(len(x), np.nan)
    out[order] = np.repeat((edges[:-1] + edges[1:] + 1) / 2, np.diff(edges))
    return out
