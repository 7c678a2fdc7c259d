"""SimHash near-duplicates by the generalised pigeonhole principle.

Each text gets a 64-bit fingerprint from its word shingles.  The bits are dealt into
parts, correlated bits together.  If the parts' thresholds, each plus one, sum to the
wanted distance plus one, two fingerprints within that distance agree in at least one
part up to its threshold.  Thresholds need not be equal, and a part may be left out:
dynamic programming picks those that bring the fewest candidates, estimated on a
sample.  The choice changes only the work, never the links found.

Fingerprints meet in buckets keyed by a part's bits (with up to the threshold's
number of bits flipped), every pair in a bucket is verified, and tasks emit a spanning
forest of the links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlane.llm.components import connected_components
from factorlane.llm.dealing import deal
from factorlane.session import ensure_checkpoint_dir

SHINGLE = 3
MAX_DISTANCE = 3
SEED = 42
#: Fingerprints the cost of a partition is estimated on, at most.
SAMPLE = 2048
#: Fingerprints of one bucket compared in one task; larger buckets are split into pairs of blocks.
BLOCK = 8192
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Majority of each bit over the hashes of all shingles, as a signed 64-bit integer."""
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split() if text else []
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest, ones, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64, n).astype(">u8").view(np.uint8)
    for part in np.split(hashes, range(1 << 20, len(hashes), 1 << 20)):
        ones += np.unpackbits(part.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def correlated_parts(bits: np.ndarray, n_parts: int) -> list[list[int]]:
    """Deal 64 bit positions into equal parts, each grown around one bit by correlation."""
    spread = bits.std(axis=0)
    centred = (bits - bits.mean(axis=0)) / np.where(spread > 0, spread, 1)
    correlation = np.abs(centred.T @ centred) / max(1, len(bits))
    free, parts = list(range(64)), []
    for i in range(n_parts):
        part = [free.pop(0)]
        while len(part) < 64 // n_parts + (i < 64 % n_parts):
            part.append(free.pop(int(np.argmax(correlation[np.ix_(free, part)].sum(axis=1)))))
        parts.append(part)
    return parts


def choose_thresholds(costs: list[list[float]], max_distance: int) -> tuple[float, list[int]]:
    """Thresholds (-1: part unused) that sum to enough at the least cost.

    ``costs[i][t]`` is the cost of part ``i`` at threshold ``t``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t in range(-1, max_distance - total + 1):
                candidate = (cost + (part[t] if t >= 0 else 0.0), [*chosen, t])
                if total + t + 1 not in reached or candidate < reached[total + t + 1]:
                    reached[total + t + 1] = candidate
        best = reached
    return best[max_distance + 1]


def plan_buckets(sample: np.ndarray, n: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Parts (bit positions) and thresholds expected to cost least for ``n`` fingerprints."""
    if max_distance >= 64:
        return [([], 0)]
    bits = np.unpackbits(sample.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1]
    left = np.random.default_rng(1).integers(0, max(1, len(sample)), (2, 200_000))
    differing = bits[left[0]] != bits[left[1]] if len(sample) else np.zeros((0, 64), bool)
    options = []
    for n_parts in range(2, min(64, max_distance + 3) + 1):
        parts = correlated_parts(bits, n_parts)
        costs = []
        for part in parts:
            distance = differing[:, part].sum(axis=1)
            row = []
            for t in range(max_distance + 1):
                probes = sum(comb(len(part), k) for k in range(t + 1))
                by_chance = probes / 2.0 ** len(part)
                alike = max(float((distance <= t).mean()) if len(distance) else 0.0, by_chance)
                row.append(100.0 * n * probes + alike * n * n / 2)
            costs.append(row)
        cost, thresholds = choose_thresholds(costs, max_distance)
        options.append((cost, [(p, t) for p, t in zip(parts, thresholds) if t >= 0]))
    return min(options, key=lambda o: o[0])[1]


def _flips(part: list[int], threshold: int) -> list[int]:
    """Signed 64-bit masks of up to ``threshold`` bits of a part, the empty one included."""
    masks = [sum(1 << b for b in c) for k in range(threshold + 1) for c in combinations(part, k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


class _Forest:
    """Smallest linked index of every row, kept while links come in."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up
            apart = self.root[a] != self.root[b]
            a, b = a[apart], b[apart]


def _links_in_buckets(bucket_starts: np.ndarray, prints: np.ndarray, max_distance: int) -> pd.DataFrame:
    """Spanning links among rows sorted by bucket; ``bucket_starts`` marks first rows."""
    values, at = np.unique(prints, return_inverse=True)
    forest = _Forest(len(values))
    ends = np.append(np.flatnonzero(bucket_starts)[1:], len(prints))
    end = ends[np.cumsum(bucket_starts) - 1]
    row, step = np.arange(len(prints)), 1
    while len(row := row[row + step < end[row]]):
        a, b = at[row], at[row + step]
        apart = forest.root[a] != forest.root[b]
        a, b = a[apart], b[apart]
        near = np.bitwise_count(values[a] ^ values[b]) <= max_distance
        forest.link(a[near], b[near])
        step += 1
    linked = forest.root != np.arange(len(values))
    return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[forest.root[linked]].view(np.int64)})


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``prints.fingerprint`` within the distance."""
    spark = prints.sparkSession
    n = prints.count()
    rows = prints.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()
    sample = np.array([r["fingerprint"] for r in rows], np.int64).view(np.uint64)
    keys = []
    for i, (part, threshold) in enumerate(plan_buckets(sample, n, max_distance)):
        mask = sum(1 << b for b in part)
        own = F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
        flips = F.explode(F.array(*map(F.lit, _flips(part, threshold))))
        keys.append(
            prints.select("fingerprint", F.lit(i).alias("part"), flips.alias("flip"))
            .select("part", own.bitwiseXOR(F.col("flip")).alias("bits"), "fingerprint")
        )
    probes = keys[0]
    for more in keys[1:]:
        probes = probes.union(more)
    # A bucket of n blocks is compared as n * (n + 1) / 2 pairs of blocks in as many groups.
    sizes = probes.groupBy("part", "bits").agg(F.count("*").alias("size"))
    shared = sizes.where("size > 1").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    own_block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    probes = (
        probes.join(shared, ["part", "bits"])
        .withColumn("own", own_block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("part", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
            "fingerprint",
        )
    )

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            bucket = rows["bucket"].to_numpy()
            starts = np.append(True, bucket[1:] != bucket[:-1])
            return _links_in_buckets(starts, rows["fingerprint"].to_numpy().view(np.uint64), max_distance)

        for batch in batches:
            held.append(batch)
            last = batch["bucket"].iloc[-1] if len(batch) else None
            if len(batch) and held[0]["bucket"].iloc[0] != last:
                rows = pd.concat(held)
                whole = rows["bucket"].to_numpy() != last  # the last bucket may go on in the next batch
                held = [rows[~whole]]
                yield links(rows[whole])
        if held and len(rows := pd.concat(held)):
            yield links(rows)

    found = probes.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(verify, "a long, b long")
    ensure_checkpoint_dir(spark)
    return found.distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    ``fingerprint`` is a long.  Documents whose fingerprints differ in ``max_distance`` bits
    or fewer are linked; ``component_id`` is the smallest id that links lead to, the
    document's own included.  A text with fewer words than a shingle is one shingle.
    NULL and empty texts have fingerprint 0 and link like any other.  Equal texts
    always share a component; repeated rows are returned as often as they occur.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    prints = docs.select("doc_id", printed("text").alias("fingerprint")).checkpoint()
    # All copies of a text have one fingerprint, so its documents are dealt to many tasks.
    prints = prints.withColumn("dealt", deal("doc_id", prints.count()))
    cells = prints.groupBy("fingerprint", "dealt").agg(F.min("doc_id").alias("first_id")).checkpoint()
    classes = cells.groupBy("fingerprint").agg(F.min("first_id").alias("first_id")).checkpoint()
    links = link_fingerprints(classes.select("fingerprint"), max_distance)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    members = classes.join(roots, "fingerprint")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    linked = members.join(smallest, "root").select("fingerprint", "linked_id")
    ids = classes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id")
    )
    ids = cells.select("fingerprint", "dealt").join(ids, "fingerprint")
    return prints.join(ids, ["fingerprint", "dealt"]).select("doc_id", "fingerprint", "component_id")
