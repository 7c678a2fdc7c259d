"""Quality classifier: labelled neighbours in a latent space vote on every document.

A text becomes counts of its three-byte sequences, hashed into a fixed number of
terms.  Latent semantic analysis of a bounded sample of labelled texts gives the
directions that matter; each text is projected on them.  The labelled vectors are
broadcast (their number and width are parameters), every document's cosine with all
of them is computed exactly, block by block, and its nearest ones vote with their
similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERMS = 2048
DIMENSIONS = 48
NEIGHBOURS = 15
#: Labelled documents the model is fitted on and keeps as neighbours, at most.
SAMPLE = 3000
#: Documents compared with the labelled vectors in one matrix product.
BLOCK = 512
MIN_SCORE = 0.3


def term_weights(text: str | None) -> np.ndarray:
    """Dampened counts of the hashed byte triples of a text.

    Two marks at either end give even an empty or NULL text some terms of its own.
    """
    b = np.frombuffer(b"\x02\x02" + (text or "").encode("utf-8", "surrogatepass") + b"\x03\x03", np.uint8)
    b = b.astype(np.uint32)
    triples = (b[:-2] * 65_537 + b[1:-1] * 257 + b[2:]) * np.uint32(2_654_435_761)
    return np.log1p(np.bincount(triples >> np.uint32(21), minlength=TERMS)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourModel:
    """Labelled vectors and the projection that other texts need to meet them."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> NeighbourModel:
        """Truncated singular value decomposition by subspace iteration."""
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
        x = _unit(counts * weights)
        axes = np.random.default_rng(7).standard_normal((x.shape[1], min(DIMENSIONS, *x.shape))).astype(np.float32)
        for _ in range(6):
            axes = np.linalg.qr(x.T @ (x @ axes))[0]
        return cls(weights, axes, _unit(x @ axes), labels.astype(np.float32))

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each row's nearest labelled texts."""
        cosine = _unit(counts * self.weights @ self.axes) @ self.vectors.T
        k = min(NEIGHBOURS, cosine.shape[1])
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 1e-6)
        return np.clip((weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> NeighbourModel | None:
    """Fit on the ``SAMPLE`` labelled documents with the smallest hash of their id.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1; other rows are passed over).
    Texts are counted where they lie; only their term counts reach the driver.
    Returns None if no labelled document exists.
    """
    chosen = (
        labels.select("doc_id", "quality").where("quality in (0, 1) and doc_id is not null")
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    )

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: term_weights(t).tobytes())

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", counted("text").alias("counts")).collect()
    )
    if not rows:
        return None
    rows.sort(key=lambda r: r["doc_id"])
    counts = np.stack([np.frombuffer(r["counts"], np.float32) for r in rows])
    return NeighbourModel.fit(counts, np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with one more column, ``quality_score``: 0 to 1, higher for better texts.

    Rows and other columns of ``docs`` come back as they are (a column named
    ``quality_score`` is replaced).  Only ``text`` enters a score, so equal texts score
    alike; NULL counts as empty, and empty texts are scored like any other.  Without a
    labelled document every score is 0.5.
    """
    model = fit_quality_model(docs, labels)
    if model is None:
        return docs.withColumn("quality_score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            blocks = [texts.iloc[i : i + BLOCK] for i in range(0, len(texts), BLOCK)]
            scores = [shared.value.scores(np.stack([term_weights(t) for t in b])) for b in blocks]
            yield pd.Series(np.concatenate(scores).astype(float) if scores else [], dtype=float)

    return docs.withColumn("quality_score", score("text"))
