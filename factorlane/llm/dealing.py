"""Joins that attach one value to every row of a key, however many rows the key has."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column
from pyspark.sql import functions as F


def deal(row_id: str, n: int) -> Column:
    """A class of ``row_id`` for the rows of a table of ``n``, from 0 to about the square root of ``n``.

    Grouped by key and class first, a key has at most as many rows left as there are classes;
    joined back by both, its rows go to as many tasks.
    """
    return F.pmod(F.xxhash64(row_id), F.lit(max(1, isqrt(n)))).cast("int")
