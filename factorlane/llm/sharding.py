"""Shards of equal size that keep linked documents together.

Balanced label propagation: every linked document starts with the label of a shard, given
by a hash of its id.  In each pass, documents see the present labels of their neighbours and
wish for the one that most of them bear, among shards with room for all of them; the room
left in a shard decides how many wishes come true.  Documents whose wish does not come true
take the wished label in about half of the cases, so labels spread from pass to pass until
a pass grants nothing.  Documents without links then fill the shards up to counts that are
at most one apart.

Documents with equal texts are linked, so those of one text always agree.  Only a text that
no shard has room for is spread, over as few shards as can be; there are fewer such texts
than shards.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlane.session import ensure_checkpoint_dir

SHARDS = 40
#: Wishes of about one size for one shard are granted or put off in so many lots.
LOTS = 256
#: Documents numbered in one window, about.
NUMBERED = 20_000


def spread(n: int, room: list[int]) -> list[tuple[int, int]]:
    """(shard, count) of ``n`` documents over as few shards as can be; takes them off ``room``."""
    parts = []
    while n:
        fits = [s for s, free in enumerate(room) if free >= n]
        shard = min(fits, key=room.__getitem__) if fits else max(range(len(room)), key=room.__getitem__)
        parts.append((shard, min(n, room[shard])))
        room[shard] -= parts[-1][1]
        n -= parts[-1][1]
    return parts


def grant(lots: Iterable[tuple[int, int, int, int]], room: list[int]) -> list[tuple[int, int, int]]:
    """Those of ``lots`` (target, magnitude, lot, n) that fit, large texts first; takes them off ``room``.

    A lot that doesn't fit lets smaller ones pass.
    """
    granted = []
    for target, magnitude, lot, n in sorted(lots, key=lambda x: (-x[1], x[2])):
        if n <= room[target]:
            room[target] -= n
            granted.append((target, magnitude, lot))
    return granted


def spread_labels(cells: DataFrame, refused: DataFrame, turn: int) -> DataFrame:
    """Labels after a pass: of the documents of ``refused`` (text_key, target), about half take the target."""
    follows = F.col("target").isNotNull() & (F.pmod(F.xxhash64("text_key", "label", F.lit(turn)), F.lit(2)) == 0)
    label = F.when(follows, F.col("target")).otherwise(F.col("label"))
    moved = cells.join(refused, "text_key").select("text_key", label.alias("label"), "n")
    return moved.groupBy("text_key", "label").agg(F.sum("n").alias("n"))


def propagate_labels(cells: DataFrame, room: list[int]) -> tuple[DataFrame, list[tuple[bytearray, list[tuple[int, int]]]]]:
    """Find a shard for the texts of ``cells`` (text_key, label, n): n documents of a text bear a label.

    Returns (text_key, shard) of the texts that lie in one shard, and those that are spread
    with their (shard, count).  Takes all of them off ``room``, the free places of each shard.
    """
    spark = cells.sparkSession
    ensure_checkpoint_dir(spark)
    vote = F.struct(F.col("n").alias("votes"), F.xxhash64("text_key", "label").alias("tie"), "label")

    def neighbours(cells: DataFrame) -> DataFrame:
        """Each text's documents and their labels, the most frequent first; there are no more labels than shards."""
        labels = F.sort_array(F.collect_list(vote), asc=False)["label"]
        return cells.groupBy("text_key").agg(F.sum("n").alias("n"), labels.alias("labels")).checkpoint()

    def spread_all(rows: DataFrame) -> list:
        return [(r["text_key"], spread(r["n"], room)) for r in sorted(rows.select("n", "text_key").collect(), reverse=True)]

    largest, texts = max(room), neighbours(cells)
    parted = spread_all(texts.where(F.col("n") > largest))  # fewer than there are shards
    texts, placed, turn = texts.where(F.col("n") <= largest), [], 0
    while True:
        free = F.array(*[F.lit(r).cast("long") for r in room])
        has_room = lambda shard: F.get(free, shard) >= F.col("n")
        anywhere = F.filter(F.array(*[F.lit(s) for s in range(len(room))]), has_room)
        any_one = F.get(anywhere, F.pmod(F.xxhash64("text_key", F.lit(turn)), F.greatest(F.size(anywhere), F.lit(1))).cast("int"))
        wishes = (
            texts.select("text_key", "n", "labels")
            .withColumn("target", F.coalesce(F.get(F.filter("labels", has_room), F.lit(0)), any_one))
            .withColumn("magnitude", F.floor(F.log2("n")).cast("int"))
            .withColumn("lot", F.pmod(F.xxhash64("text_key", F.lit(~turn)), F.lit(LOTS)).cast("int"))
        )
        lots = wishes.where("target is not null").groupBy("target", "magnitude", "lot").agg(F.sum("n").alias("n"))
        granted = grant(map(tuple, lots.collect()), room)  # at most LOTS for each shard and magnitude
        if not granted:
            break
        table = spark.createDataFrame(granted, "target int, magnitude int, lot int").withColumn("granted", F.lit(True))
        answered = wishes.join(F.broadcast(table), ["target", "magnitude", "lot"], "left").checkpoint()
        placed.append(answered.where("granted").select("text_key", F.col("target").alias("shard")))
        cells = spread_labels(cells, answered.where("granted is null").select("text_key", "target"), turn).checkpoint()
        texts, turn = neighbours(cells), turn + 1
    parted += spread_all(texts)  # each is larger than any room left, so again they are few
    none = cells.select("text_key", F.col("label").alias("shard")).limit(0)
    return reduce(DataFrame.union, placed or [none]), parted


def number_rows(rows: DataFrame, key: Column, size: int, name: str) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within each ``key``, without one task per key.

    Rows are numbered inside hash classes of their id, about ``NUMBERED`` rows each, and
    classes follow one another.
    """
    classes = max(1, size // NUMBERED)
    rows = rows.withColumn("_key", key).withColumn("_class", F.pmod(F.xxhash64("doc_id"), F.lit(classes)).cast("int"))
    sizes = rows.groupBy("_key", "_class").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_key").orderBy("_class").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_key", "_class", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_key", "_class").orderBy("doc_id")
    return (
        rows.withColumn("_at", F.row_number().over(within) - 1)
        .join(offsets, ["_key", "_class"])
        .withColumn(name, F.col("_before") + F.col("_at"))
        .drop("_key", "_class", "_before", "_at")
    )


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row of ``docs`` (doc_id, text).

    ``size`` is the UTF-8 length of the text plus 16 and ``text_crc32`` its checksum; a NULL
    text counts as empty.  Shards hold counts of documents that are at most one apart;
    ``slot`` numbers each shard's documents from 0 without gaps.  Copies of a text lie in
    one shard as far as the counts allow: a text with more copies than a shard holds, or
    than any has room for beside the others, is spread over several.  With fewer documents
    than shards some shards stay empty.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    slim = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("text_key"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("home"),
    ).checkpoint()
    n = slim.count()
    capacity = [n // shards + (s < n % shards) for s in range(shards)]
    room = list(capacity)

    copies = slim.groupBy("text_key", "home").agg(F.count("*").alias("n"))
    linked = copies.withColumn("copies", F.sum("n").over(Window.partitionBy("text_key"))).where("copies > 1").drop("copies").checkpoint()
    whole, parted = propagate_labels(linked.withColumnRenamed("home", "label"), room)
    # joined by home too, so that the copies of one text are dealt to many tasks
    placed = slim.join(linked.join(whole, "text_key").select("text_key", "home", "shard"), ["text_key", "home"], "left")
    if parted:
        # A spread text's documents are numbered; the counts say in which shard each number falls.
        parts = [(key, s, end - k, end) for key, p in parted for (s, k), end in zip(p, accumulate(k for _, k in p))]
        parts = F.broadcast(spark.createDataFrame(parts, "text_key binary, part int, first long, end long"))
        keys = F.broadcast(spark.createDataFrame([(key,) for key, _ in parted], "text_key binary"))
        numbered = number_rows(placed.join(keys, "text_key", "left_semi"), F.col("text_key"), n, "number")
        falls = (numbered["text_key"] == parts["text_key"]) & F.col("number").between(F.col("first"), F.col("end") - 1)
        dealt = numbered.join(parts, falls).select("doc_id", "size", "text_crc32", F.col("part").alias("shard"))
        placed = placed.join(keys, "text_key", "left_anti").select(dealt.columns).union(dealt)
    placed = placed.select("doc_id", "size", "text_crc32", "shard").checkpoint()
    kept = number_rows(placed.where("shard is not null"), F.col("shard"), n // shards, "slot")

    # The others fill what is left: their overall number says in which shard's gap they fall.
    ends = list(accumulate(room))
    filled = number_rows(placed.where("shard is null").drop("shard"), F.lit(0), n, "number").withColumn(
        "shard",
        F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in ends]), lambda e: e <= F.col("number"))).cast("int"),
    )
    shift = F.array(*[F.lit(c - e).cast("long") for c, e in zip(capacity, ends)])
    filled = filled.withColumn("slot", F.col("number") + F.get(shift, F.col("shard")))
    columns = ["doc_id", "size", "text_crc32", "shard", "slot"]
    return kept.select(columns).union(filled.select(columns))
