"""From raw documents to encoded training text, in five stages.

``STAGES`` lists (name, function) in order.  A function takes (spark, docs, folder) and
returns what goes on: all but the last keep the columns of ``documents``, whatever their
names.  ``folder`` holds the tables that stages learn from or compare with (``labels``,
``benchmark``).  Empty documents are dropped by the rules, and of rows that repeat one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlane.llm import benchmark_overlap, piece_encoding, quality_classifier, quality_rules, queries, simhash
from factorlane.session import run_dir


def with_row(docs: DataFrame) -> DataFrame:
    """Id and text for an operator to work on, and the whole row beside them, safe from columns it adds."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose labelled neighbours mostly speak against them."""
    learned = queries.table(spark, folder, "labels").where(queries.remainder(5) != 0)
    scored = quality_classifier.score_quality(with_row(docs), learned)
    return scored.where(F.col("quality_score") >= quality_classifier.MIN_SCORE).select("row.*")


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repeat themselves or read unlike trusted ones."""
    trusted = queries.trusted_documents(queries.table(spark, folder, "labels"))
    return quality_rules.apply_quality_rules(with_row(docs), trusted).where("rules.kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id, and one row of each document."""
    groups = simhash.near_duplicates(docs, simhash.SHINGLE, simhash.MAX_DISTANCE)
    repeated = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    found = benchmark_overlap.find_overlap(with_row(docs), queries.table(spark, folder, "benchmark"))
    return found.where("not overlap.contaminated").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document's best segmentations."""
    encoded = piece_encoding.encode_pieces(docs.select("doc_id", "text"), queries.tokenizer_file(queries.PIECE_MODEL))
    return encoded.select("doc_id", "encoded.*")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read back by the next."""
    out = run_dir(spark, "corpus")
    docs = queries.table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
