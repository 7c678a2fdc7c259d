"""Ready-to-run jobs over a dataset folder, one per operator of this package.

Each takes (spark, folder); the folder holds ``documents``, ``labels``, ``pages`` and
``benchmark`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlane.llm import (
    benchmark_overlap,
    language_id,
    lexical_search,
    periodic_runs,
    piece_encoding,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    token_files,
    toxicity,
    warc,
)
from factorlane.session import run_dir

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(divisor: int):
    """crc32 of a document's id as text, modulo ``divisor``: what splits off held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled good and not toxic."""
    return labels.where("quality = 1 and not coalesce(toxic, 0) = 1").select("doc_id")


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Surface counts, base rules and likelihood verdict of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    checked = quality_rules.apply_quality_rules(docs, trusted_documents(table(spark, folder, "labels")))
    return checked.select("doc_id", "rules.*")


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """The best piece segmentations of every document, and whether the best spells its text."""
    path = tokenizer_file(PIECE_MODEL)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    encoded = piece_encoding.encode_pieces(docs, path, spelt=True)
    same = F.col("encoded.decoded") == F.coalesce("text", F.lit(""))
    fields = [f"encoded.{name}" for name in piece_encoding.ENCODED.names]
    return encoded.select("doc_id", F.size("encoded.ids").alias("n_pieces"), *fields, same.alias("round_trip"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour-vote quality score of every document; a fifth of the labels is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    learned = table(spark, folder, "labels").where(remainder(5) != 0)
    score = F.col("quality_score")
    return quality_classifier.score_quality(docs, learned).select(
        "doc_id",
        (remainder(5) == 0).alias("held_out"),
        score.alias("score"),
        (score >= quality_classifier.MIN_SCORE).cast("int").alias("predicted"),
    )


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram pieces of every document and the score of its best segmentation."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file(PIECE_MODEL)).select("doc_id", "tokens.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat benchmark passages, and the items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_overlap.find_overlap(docs, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
        "overlap.contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list their records as read back."""
    archives = warc.write_warc(table(spark, folder, "pages"), run_dir(spark, "warc"))
    return warc.read_warc(archives, payloads=False).drop("payload")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the labelled ones is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_language_model(docs.where(remainder(4) != 2))
    return language_id.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (remainder(4) == 2).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document; counts are even and copies stay together."""
    placed = sharding.assign_shards(table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents into plane files and list each one's place and checksum as read back."""
    docs = table(spark, folder, "documents")
    files = token_files.write_token_files(docs, tokenizer_file(WORD_TOKENIZER), run_dir(spark, "tokens"))
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the most repeated one, and digests of all and of the rest."""
    found = periodic_runs.find_repetition(docs.select("doc_id", "text")).select("doc_id", "repetition.*")
    best = F.aggregate(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return lexical_search.search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic; a fifth of the labels is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    learned = table(spark, folder, "labels").where(remainder(5) != 0)
    score = F.col("toxicity")
    return toxicity.score_toxicity(docs, learned).select(
        "doc_id",
        (remainder(5) == 0).alias("held_out"),
        score.alias("score"),
        (score >= toxicity.MIN_SCORE).cast("int").alias("predicted"),
    )
