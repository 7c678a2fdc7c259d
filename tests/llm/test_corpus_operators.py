"""Corpus operators against plain versions of what they compute, on small made-up texts."""

import io
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from factorlane.llm import (
    benchmark_overlap,
    dealing,
    language_id,
    piece_encoding,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    token_files,
    warc,
)
from factorlane.llm.pieces import PieceVocabulary
from factorlane.llm.recent_words import RecentWords

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rules string, overlap string"
# Made up for the tests: repeated lines, symbols, odd white space, no text at all.
TEXTS = [
    None, "", " \n\t ", "a", "one two three one two three one", "same line\nsame line\n\n$$ x", "x y   z\x0b\x0cq",
    "日本語 text ß", "w " * 60, " ".join(f"word{i}" for i in range(80)), " ".join(f"word{i}" for i in range(80)),
]


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "en", "s", None, "clash", "clash") for i, t in enumerate(texts)], DOCS)


def model_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_quality_counts(spark):
    trusted = spark.createDataFrame([(9,), (None,)], "doc_id long")
    rows = quality_rules.apply_quality_rules(documents(spark), trusted).select("doc_id", "rules.*").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
        )
        assert r["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_rules_reject_what_trusted_texts_never_say(spark):
    rng = random.Random(1)
    good = [" ".join(rng.choices(["sun", "moon", "star", "sky", "sea", "land", "wind"], k=200)) for _ in range(30)]
    junk = [" ".join(rng.choices(["zz***", "qq$$", "kk&&", "vv%%", "ww##", "yy||"], k=200)) for _ in range(10)]
    trusted = spark.createDataFrame([(i,) for i in range(15)], "doc_id long")
    score = quality_rules.apply_quality_rules(documents(spark, good + junk), trusted).select("doc_id", "rules.score")
    scores = {r["doc_id"]: r["score"] for r in score.collect()}
    assert min(scores[i] for i in range(30)) > quality_rules.MIN_SCORE > max(scores[i] for i in range(30, 40))


def test_overlap_marks_every_word_of_an_occurrence(spark, monkeypatch):
    passage = " ".join(f"P{i}" for i in range(20))
    texts = [None, "", f"x, {passage}! y", f"{passage} {passage}", "Short  item here", "p0 p1 p2", f"{'z ' * 500}short-item"]
    items = [(1, passage), (2, "short item"), (2, "short item"), (3, ""), (None, "p0 p1 p2")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {0: (0, []), 1: (0, []), 2: (20, ["1"]), 3: (40, ["1"]), 4: (2, ["2"]), 5: (3, []), 6: (2, ["2"])}
    for block in (benchmark_overlap.BLOCK_WORDS, 1):
        monkeypatch.setattr(benchmark_overlap, "BLOCK_WORDS", block)
        rows = benchmark_overlap.find_overlap(documents(spark, texts), benchmark).select("doc_id", "overlap.*").collect()
        assert {r["doc_id"]: (r["n_hit"], r["items"]) for r in rows} == expected


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    base = [rng.choices("abcdefghijklmnop", k=120) for _ in range(12)]
    texts = [" ".join(b[:i] + ["Q"] + b[i + 1 :]) for b in base for i in (0, 5, 50)] + TEXTS
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {r["doc_id"]: simhash.fingerprint(texts[r["doc_id"]]) for r in rows}
    assert len(rows) == len(texts) and prints[len(texts) - len(TEXTS)] == 0
    group = {i: i for i in prints}
    for _ in prints:  # until nothing changes, at most one pass per document
        for a in prints:
            near = [group[b] for b in prints if bin((prints[a] ^ prints[b]) & (1 << 64) - 1).count("1") <= 3]
            group[a] = min(near)
    assert {r["doc_id"]: r["component_id"] for r in rows} == group


def test_thresholds_cover_the_distance_at_least_cost():
    assert simhash.choose_thresholds([[1, 5, 9, 99], [1, 5, 9, 99], [50, 60, 70, 99]], 3) == (10, [0, 2, -1])


def test_planning_buckets_takes_little_memory():
    sample = np.random.default_rng(2).integers(0, 1 << 63, simhash.SAMPLE, np.uint64)
    tracemalloc.start()
    try:
        assert simhash.plan_buckets(sample, 10**6, simhash.MAX_DISTANCE)
        assert tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"text {i // 3}" for i in range(90)] + ["hot"] * 60 + [f"single {i}" for i in range(200)] + [None, ""]
    rows = sharding.assign_shards(documents(spark, texts), 7).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(rows) == len(texts)
    cut = sum(len({r["shard"] for r in rows if r["doc_id"] // 3 == g}) > 1 for g in range(30))
    assert cut <= 6
    assert all(r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)


def test_only_texts_that_fit_nowhere_are_spread(spark):
    def shards_of_texts(texts, shards):
        found = {}
        for r in sharding.assign_shards(documents(spark, texts), shards).collect():
            found.setdefault(texts[r["doc_id"]], []).append(r["shard"])
        assert max(Counter(sum(found.values(), [])).values()) == -(-len(texts) // shards)
        return {text: len(set(s)) for text, s in found.items()}

    # a third of all rows are copies of one text: 400 of 1,200, where a shard holds 60
    texts = ["hot"] * 400 + [f"text {i // 4}" for i in range(400)] + [f"single {i}" for i in range(400)]
    spread = shards_of_texts(texts, 20)
    assert spread.pop("hot") == 7 and set(spread.values()) == {1}
    # nothing but copies: four texts of five fit in a shard of 21 or 22, which leaves two texts over
    assert sum(n > 1 for n in shards_of_texts([f"text {i // 5}" for i in range(150)], 7).values()) <= 2


def test_labels_spread_between_neighbours(spark):
    cells = spark.createDataFrame([(b"a", s, 10) for s in range(8)] + [(b"b", 1, 5)], "text_key binary, label int, n long")
    refused = spark.createDataFrame([(b"a", 3)], "text_key binary, target int")
    named = []
    for turn in range(4):
        cells = sharding.spread_labels(cells, refused, turn).checkpoint()
        rows = cells.collect()
        assert sum(r["n"] for r in rows) == 80  # the other text has found its shard and is gone
        named.append(max((r["n"], r["label"]) for r in rows))
    assert named == sorted(named) and named[0][0] < named[-1][0] and named[-1][1] == 3


def test_archive_round_trip_in_small_splits(spark, tmp_path):
    html = ["<p>a</p>", "<p>a</p>", None, "", "long " * 9000, "\x1f\u008b ü"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/ {i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archives = warc.write_warc(pages.coalesce(1), f"file://{tmp_path}")
    rows = sorted(warc.read_warc(archives, split_bytes=100).collect())
    assert [r["page_id"] for r in rows] == list(range(6))
    assert [r["refers_to"] for r in rows] == [None, 0, None, 2, None, None]
    assert all(r["payload_digest"] == warc.digest((html[r["page_id"]] or "").encode()) for r in rows)
    assert all(r["payload"] == (html[r["page_id"]] or "").encode() for r in rows if r["record_type"] == "response")


@pytest.mark.parametrize("bits", [False, True])
def test_plane_files_give_ids_back(bits):
    rng, out = np.random.default_rng(5), io.BytesIO()
    docs = [(i, rng.integers(0, 2**32, n, dtype=np.uint32)) for i, n in enumerate([0, 3, 1000, 0, 17, 64])]
    writer = token_files.PlaneWriter(out, bits, block=64)
    for doc_id, ids in docs:
        writer.add(doc_id, ids)
    writer.close()
    back = list(token_files.read_planes(out, out.tell()))
    assert [(i, x.tolist()) for i, x in back] == [(i, x.tolist()) for i, x in docs]


def test_token_files_equal_the_library(spark, tmp_path):
    path = model_file("word_bpe_49k.json")
    # Made up for the test: capitals that join the mark behind them, and a special token's name in capitals.
    texts = [*TEXTS, "J\u030c", "H\u0331", "T\u0308", "İ.", "İ, aİ.", "<|ENDOFTEXT|>", "The <|endoftext|> J\u030c, The\nEnd."]
    files = token_files.write_token_files(documents(spark, texts), path, f"file://{tmp_path}")
    rows, start, library = token_files.read_token_files(files).orderBy("doc_id").collect(), 0, token_files.Tokenizer.from_file(path)
    for r, text in zip(rows, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_pieces_equal_the_unigram_library(spark, tmp_path):
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    with open(model_file("piece_bpe_32k.model"), "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = 1  # the same pieces, read as a unigram model
    for piece in proto.pieces:
        piece.score = max(piece.score, -40_000.0)  # keeps sums exact in the library's 32-bit floats
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    import sentencepiece

    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=str(path)), PieceVocabulary.load(str(path))
    encoder, counter = piece_encoding.PieceEncoder(vocabulary, 4), token_counts.PieceCounter(vocabulary)
    total = lambda ids: sum(library.get_score(int(i)) for i in ids)
    for text in [t for t in TEXTS if t] + ["hello there world", "over  two spaces"]:
        best = encoder.encode(text)
        assert best[0][1].tolist() == library.encode(text)
        assert counter.count(text)[0] == len(library.encode(text))
        if "\x0b" not in text and "日" not in text and len(text) < 40 and "\n" not in text:
            assert [s for s, _ in best] == [total(ids) for ids in library.NBestEncodeAsIds(text, 4)]
    rows = piece_encoding.decode_pieces(piece_encoding.encode_pieces(documents(spark), str(path)), str(path)).collect()
    assert [r["decoded"] for r in sorted(rows)] == [t or "" for t in TEXTS]
    counts = token_counts.count_tokens(documents(spark), str(path)).select("doc_id", "tokens.n_tokens").collect()
    assert dict(map(tuple, counts)) == {r["doc_id"]: len(r["encoded"]["ids"]) for r in rows}


def test_pieces_of_merge_rules_are_weighed_by_frequency(spark):
    path, texts = model_file("piece_bpe_32k.model"), ["information about people", "people want information", None, ""]
    counts = token_counts.count_tokens(documents(spark, texts), path).select("doc_id", "tokens.n_tokens").collect()
    assert dict(map(tuple, counts)) == {0: 3, 1: 3, 2: 0, 3: 0}
    encoded = piece_encoding.encode_pieces(documents(spark, texts), path).select("doc_id", "encoded.*").collect()
    library = token_counts.PieceVocabulary.load(path).pieces
    assert {r["doc_id"]: r["ids"] for r in encoded} == {
        i: [library["▁" + word][0] for word in (text or "").split()] for i, text in enumerate(texts)
    }
    assert all(r["ids"] not in r["alternatives"] for r in encoded)


def test_pieces_of_a_text_are_the_same_in_any_table(spark):
    path, texts = model_file("piece_bpe_32k.model"), ["information about people", "people want  it", "q", "", None] + ["zz y"] * 40
    for operator in (piece_encoding.encode_pieces, token_counts.count_tokens):
        among = {r["doc_id"]: r[-1] for r in operator(documents(spark, texts), path).collect()}
        for i, text in enumerate(texts[:5]):
            assert operator(documents(spark, [text]), path).first()[-1] == among[i]
        assert operator(documents(spark).limit(0), path).collect() == []


@pytest.mark.parametrize("broadcast", [0, 1_000_000])
def test_likelihood_score_counts_all_documents(spark, monkeypatch, broadcast):
    monkeypatch.setattr(quality_rules, "BROADCAST_IDS", broadcast)
    texts = [f"common w{i % 7} w{i % 3}" for i in range(60)] + [None]
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 4)] + [(None,), (0,), (999,)], "doc_id long")
    rows = quality_rules.apply_quality_rules(documents(spark, texts), trusted).select("doc_id", "rules.score").collect()

    def grams(text):  # as in the model, but by spelling: no two of these few n-grams share a bucket
        w = (text or "").split()
        return w + list(zip(w, w[1:]))

    corpus = Counter(g for t in texts for g in grams(t))
    good = Counter(g for i in range(0, 60, 4) for g in grams(texts[i]))
    share = good.total() / corpus.total()
    for doc_id, score in rows:
        found = grams(texts[doc_id])
        ratio = [np.log((good[g] + quality_rules.PRIOR * share) / (corpus[g] + quality_rules.PRIOR) / share) for g in found]
        assert score == pytest.approx(sum(ratio) / max(len(found), 1))


def test_language_of_unseen_words(spark):
    rng = random.Random(2)
    words = {"aa": ["bada", "dabo", "goba", "boda"], "bb": ["xizi", "zyxi", "kyzi", "ziky"]}
    learned = [(i, " ".join(rng.choices(words[k], k=20)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    model = language_id.fit_language_model(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    texts = ["bada dabo", "zixi!", "dadabo", "12 ..", None, "", "½ ² Ⅷ ①"]
    rows = language_id.identify_language(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r["language"]["lang"] for r in rows] == ["aa", "bb", "aa", "und", "und", "und", "und"]


def test_quality_neighbours(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["good", "plain", "prose"], k=40)) for _ in range(40)]
    texts += [" ".join(rng.choices(["BUY!!", "$$$", "CLICK!!"], k=40)) for _ in range(40)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(0, 80, 2)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(documents(spark, texts), labels).orderBy("doc_id").collect()
    scores = [r["quality_score"] for r in scored]
    assert min(scores[:40]) > 0.9 > 0.1 > max(scores[40:80]) and scores[80] == scores[81]


def test_empty_tables(spark):
    docs, labels = documents(spark).limit(0), spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.apply_quality_rules(docs, labels).count() == 0
    assert quality_classifier.score_quality(docs, labels).count() == 0
    assert benchmark_overlap.find_overlap(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert sharding.assign_shards(docs).count() == 0
    assert language_id.identify_language(docs, language_id.fit_language_model(docs)).count() == 0


def test_recent_words_stay_few_and_right():
    asked = []
    known = RecentWords(lambda word: asked.append(word) or word.upper(), limit=6)
    for word in ["the", *"abcdefghij"]:
        assert known[word] == word.upper() and known["the"] == "THE"
        assert len(known) + len(known.older) <= 6
    assert asked.count("the") == 1


def test_copies_of_one_text_are_dealt_to_many_tasks(spark, tmp_path):
    texts = ["the same five words here"] * 300 + [f"only text {i} of its kind {i * i}" for i in range(100)]
    groups = simhash.near_duplicates(documents(spark, texts)).collect()
    assert {r["component_id"] for r in groups if r["doc_id"] < 300} == {0} and len(groups) == len(texts)
    pages = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    records = warc.read_warc(warc.write_warc(pages, f"file://{tmp_path}")).collect()
    assert {r["page_id"] for r in records if r["refers_to"] == 0} == set(range(1, 300)) and len(records) == len(texts)
    classes = {r[0] for r in pages.select(dealing.deal("page_id", 400)).distinct().collect()}
    assert len(classes) > 10 and max(classes) < 20
