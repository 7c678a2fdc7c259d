"""Quality rules: surface counts of each text and an n-gram likelihood verdict.

Every n-gram (one word, and two neighbouring words) is hashed into one of a
fixed number of buckets.  Two multinomials over the buckets are estimated: one
from trusted texts, one from the whole corpus.  A document's score is the mean
over its n-grams of ``log P(bucket | trusted) - log P(bucket | corpus)``, so
long and short texts share one threshold.

Everything here is DataFrame expressions.  The texts never move between tasks:
the only shuffle is the per-bucket counts, which partial aggregation reduces to
at most one row per bucket and task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
GAP_CHARS = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"

#: Low bits that hold a word's position where it is packed with a hash.
POSITION_BITS = 24
#: Number of hash buckets of the two multinomials; bounds the model's size.
BUCKETS = 1 << 16
#: N-grams of the corpus' usual make-up that each bucket is smoothed with.
PRIOR = 100
#: Most trusted ids that are sent to every task; beyond that they are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Documents scoring below this many nats per n-gram are rejected.
MIN_SCORE = -0.1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space; NULL has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(GAP_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP))


def repeated_window_words(hashes: Column) -> Column:
    """Number of words lying in a 3-word window that occurs twice or more in the text.

    ``hashes`` holds one hash per word.  A text whose windows are all distinct is
    done at once.  Otherwise the windows are sorted so that equal ones are
    neighbours; the start positions of the repeated ones are put back in text order,
    and each adds the words that the one before it has not covered.
    """
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)),
    )

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(-3).alias("at"), F.lit(0).alias("n")),
            lambda a, i: F.struct(i.alias("at"), (a["n"] + F.least(i - a["at"], F.lit(3))).alias("n")),
        )["n"]

    def count(w: Column) -> Column:
        n_distinct = F.size(F.array_distinct(w))
        heads = F.transform(w, lambda h: F.shiftright(h, POSITION_BITS))
        packable = (F.size(w) < 1 << POSITION_BITS) & (F.size(F.array_distinct(heads)) == n_distinct)
        return (
            F.when(n_distinct == F.size(w), 0)
            .when(packable, covered(_starts_of_packed(w)))
            .otherwise(covered(_starts_of_pairs(w)))
        )

    return let(windows, count)


def _starts_of_packed(windows: Column) -> Column:
    """Starts of repeated windows, where the high bits of the hashes tell windows apart.

    Hash and position share one number, which sorts far faster than a pair.
    """
    low = (1 << POSITION_BITS) - 1
    packed = F.transform(windows, lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")))
    twice = let(
        F.sort_array(packed),
        lambda s: F.filter(
            s,
            lambda w, i: F.shiftright(w.bitwiseXOR(F.get(s, i - 1)), POSITION_BITS).eqNullSafe(F.lit(0).cast("long"))
            | F.shiftright(w.bitwiseXOR(F.get(s, i + 1)), POSITION_BITS).eqNullSafe(F.lit(0).cast("long")),
        ),
    )
    return F.sort_array(F.transform(twice, lambda w: w.bitwiseAND(F.lit(low)).cast("int")))


def _starts_of_pairs(windows: Column) -> Column:
    """Starts of repeated windows of any text, by sorting (hash, position) pairs."""
    twice = let(
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        lambda s: F.filter(s, lambda w, i: (F.get(s, i - 1)["h"] == w["h"]) | (F.get(s, i + 1)["h"] == w["h"])),
    )
    return F.sort_array(F.transform(twice, lambda w: w["i"]))


def repeated_lines(text: Column) -> Column:
    """Number of lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(GAP_CHARS)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def ngram_buckets(hashes: Column) -> Column:
    """Buckets of a text's n-grams: every word, and every two neighbouring words."""
    pairs = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))),
        lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(BUCKETS)).cast("int"),
    )
    return F.concat(F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")), pairs)


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """One row, one column ``ratios``: per bucket, log P(trusted) - log P(corpus).

    The corpus multinomial counts every n-gram of every document, the trusted one those of
    all documents in ``trusted_ids`` (doc_id).  Each bucket is smoothed by ``PRIOR`` n-grams
    of which the usual share is trusted, so rare n-grams say little.  Without a trusted
    document there is nothing to compare with and every ratio is zero.
    """
    trusted = trusted_ids.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(1))
    if trusted.count() <= BROADCAST_IDS:
        trusted = F.broadcast(trusted)
    counts = (
        docs.select("doc_id", "text").join(trusted, "doc_id", "left")
        .select("trusted", F.explode(let(word_hashes(F.col("text")), ngram_buckets)).alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("trusted").alias("trusted"))
    )
    dense = (
        docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
        .join(counts, "bucket", "left").na.fill(0, ["corpus", "trusted"])
    )
    rows = dense.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "corpus", "trusted"))).alias("b"),
        F.sum("corpus").alias("n_corpus"), F.sum("trusted").alias("n_trusted"),
    )
    trusted_share = F.col("n_trusted") / F.col("n_corpus")
    return rows.select(
        F.transform(
            "b",
            lambda x: F.when(F.col("n_trusted") == 0, 0.0).otherwise(
                F.log((x["trusted"] + PRIOR * trusted_share) / (x["corpus"] + PRIOR)) - F.log(trusted_share)
            ),
        ).alias("ratios")
    )


def apply_quality_rules(docs: DataFrame, trusted_ids: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with one more column, ``rules``: counts, base rules, score and verdict.

    ``docs`` needs ``doc_id`` and ``text``; its columns and rows are returned as they
    are (a column named ``rules`` is replaced).  Fields of ``rules``: ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 50 words, or over half of them in
    repeated windows), ``score`` (mean log ratio; 0 without words) and ``kept``
    (base rules passed and ``score >= min_score``).

    A NULL or empty text has no words and fails the base rules.  Equal texts get equal
    results.  An empty table gives an empty result.
    """
    # The model is BUCKETS numbers whatever the corpus; as text it is one constant of the plan.
    model = log_ratios(docs, trusted_ids).first()["ratios"]
    ratios = F.split(F.lit(",".join(map(repr, model))), ",").cast("array<double>")
    text = F.col("text")

    def score(hashes: Column) -> Column:
        total = F.aggregate(let(hashes, ngram_buckets), F.lit(0.0), lambda a, b: a + F.get(ratios, b))
        return total / F.greatest(2 * F.size(hashes) - 1, F.lit(1))

    def by_words(w: Column) -> Column:
        return let(
            F.transform(w, lambda x: F.xxhash64(x)),
            lambda h: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_window_words(h).cast("long").alias("n_repeat_words"),
                score(h).alias("score"),
            ),
        )

    w = F.col("rules")
    base_failed = (w["n_words"] < 50) | (100 * w["n_repeat_words"] > 50 * w["n_words"])
    return docs.withColumn("rules", let(words(text), by_words)).withColumn(
        "rules",
        F.struct(
            w["n_words"].alias("n_words"),
            w["word_chars"].alias("word_chars"),
            F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            w["score"].alias("score"),
            (~base_failed & (w["score"] >= min_score)).alias("kept"),
        ),
    )
