"""Pairs of tickers whose returns move together or against each other.

Comparing all tickers with each other grows with their square.  Instead each ticker's returns
are projected on random directions, and the signs make a sketch: the closer two tickers move,
the more signs agree.  Sketches are cut into bands.  Only tickers that agree, or disagree, in
a whole band are compared, first by their sketches and then exactly by their returns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlane.session import ensure_checkpoint_dir

MIN_CORR = 0.7
#: Two tickers of correlation 0.7 share one of so many bands of so many signs in 95% of all cases, closer ones in more.
BANDS, BAND_SIGNS = 100, 12
#: A correlation estimated from sketches is off by 0.03 as a rule; pairs that fall short by more than this are let go.
SLACK = 0.1
#: Tickers that are compared with their bucket at a time.
BLOCK = 1024
#: Groups that the buckets of a band are put into.
PARTS = 16
SEED = 11


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _profile(history: pa.Table) -> pa.Table:
    r = history.sort_by([("date", "ascending"), ("ret", "ascending")])["ret"].to_numpy()
    centred = r - r.mean()
    length = np.sqrt(centred @ centred)
    found = history.select(["ticker"]).slice(0, 1 if r.min() < r.max() and length > 0 else 0)
    return found.append_column("z", pa.array([centred / length] if len(found) else [], pa.list_(pa.float64())))


def return_profiles(returns: DataFrame) -> DataFrame:
    """``(ticker, z)``: each ticker's returns in date order, centred and of length 1; NULL counts as 0.

    ``returns`` (date, ticker, ret) has one row for each ticker and session.  Tickers whose
    returns never change are left out.  One ticker's history, bounded by the calendar, is
    scaled at a time.
    """
    whole = returns.select("date", "ticker", F.coalesce("ret", F.lit(0.0)).alias("ret"))
    return whole.groupBy("ticker").applyInArrow(_profile, "ticker string, z array<double>")


def band_keys(signs: np.ndarray) -> np.ndarray:
    """The key of every band (columns) of every sketch (rows); opposite bands have the same one."""
    keys = signs.reshape(len(signs), BANDS, BAND_SIGNS) @ (1 << np.arange(BAND_SIGNS))
    return np.minimum(keys, (1 << BAND_SIGNS) - 1 - keys)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    directions = None
    for batch in batches:
        if len(batch):
            z = np.stack(batch["z"])
            if directions is None:
                directions = np.random.default_rng(SEED).standard_normal((z.shape[1], BANDS * BAND_SIGNS), np.float32)
            signs = z @ directions > 0
            packed = [row.tobytes() for row in np.packbits(signs, axis=1)]
            yield pd.DataFrame({"ticker": batch["ticker"], "sketch": packed, "bands": list(band_keys(signs))})


def _close_pairs(key: tuple[int, int], rows: pd.DataFrame, min_corr: float) -> pd.DataFrame:
    """Pairs of a band's buckets whose sketches are close, each in the first band that they share."""
    band = key[0]
    packed = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
    signs = np.unpackbits(packed, axis=1, count=BANDS * BAND_SIGNS)
    keys, tickers, found = band_keys(signs), rows["ticker"].to_numpy(), []
    order = np.argsort(keys[:, band], kind="stable")
    for bucket in np.split(order, np.flatnonzero(np.diff(keys[order, band])) + 1):
        for start in range(0, len(bucket) if len(bucket) > 1 else 0, BLOCK):
            own = bucket[start : start + BLOCK]
            for other in range(start, len(bucket), BLOCK):
                others = bucket[other : other + BLOCK]
                agreeing = (signs[own] * np.float32(2) - 1) @ (signs[others] * np.float32(2) - 1).T
                near = np.abs(np.sin(np.pi / 2 * agreeing / signs.shape[1])) >= min_corr - SLACK
                a, b = np.nonzero(np.triu(near, 1) if other == start else near)
                a, b = own[a], others[b]
                first = np.array([np.argmax(keys[i] == keys[j]) == band for i, j in zip(a, b)], bool)
                found.append(pd.DataFrame({"a": tickers[a[first]], "b": tickers[b[first]]}))
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype=object)


def co_movers(returns: DataFrame, min_corr: float = MIN_CORR) -> DataFrame:
    """``(ticker_a, ticker_b, corr)``: pairs of tickers correlated by ``min_corr`` or more, or by its negative or less.

    ``returns`` is as for :func:`return_profiles`.  ``corr`` is exact, so no pair is wrong.  About
    one in twenty pairs right at the limit is missed, and hardly any that is well beyond it.
    """
    ensure_checkpoint_dir(returns.sparkSession)
    profiles = return_profiles(returns).checkpoint()
    sketches = profiles.mapInPandas(_sketch, "ticker string, sketch binary, bands array<int>")
    bands = sketches.select("ticker", "sketch", F.posexplode("bands").alias("band", "key"))
    pairs = (
        bands.groupBy("band", (F.col("key") % PARTS).alias("part"))
        .applyInPandas(lambda key, rows: _close_pairs(key, rows, min_corr), "a string, b string")
        .select(F.least("a", "b").alias("ticker_a"), F.greatest("a", "b").alias("ticker_b"))
        .checkpoint()
    )
    for side in ("a", "b"):
        pairs = pairs.join(profiles.select(F.col("ticker").alias(f"ticker_{side}"), F.col("z").alias(side)), f"ticker_{side}")
    corr = _total(F.zip_with("a", "b", lambda a, b: a * b))
    return pairs.select("ticker_a", "ticker_b", corr.alias("corr")).where(F.abs("corr") >= min_corr)
