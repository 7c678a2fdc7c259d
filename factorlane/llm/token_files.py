"""Token ids in binary files of shuffled planes.

A file holds the ids of a range of documents.  Ids are cut into blocks of fixed size;
a block's bytes are transposed, so that all lowest bytes lie together, then all second
ones, and so on (or the same with bits), and each plane is compressed with zstandard.
High planes are almost empty and cost next to nothing.  An index at the end says where
each plane lies and how many ids each document has, so a block can be read alone.

Layout: ``IDPLANE1``; the compressed planes; the index, compressed; its length as a
64-bit integer; ``IDPLANE1``.
"""

from __future__ import annotations

import functools
import json
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from factorlane.llm.recent_words import RecentWords

MARK = b"IDPLANE1"
BLOCK = 1 << 16
#: Words whose ids a worker process remembers.
REMEMBERED_WORDS = 2_400_000
#: Ids a reading task returns together, about.
IDS_AT_ONCE = 2_000_000
#: A capital and what may be a mark that normalisation joins with it.
MAY_JOIN = re.compile(r"[A-Z][^\x00-\x7f]")
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """Planes of a block of unsigned 32-bit ids, the lowest first."""
    by_byte = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if not bits:
        return [plane.tobytes() for plane in by_byte]
    return [np.packbits(plane >> b & 1).tobytes() for plane in by_byte for b in range(8)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids that ``to_planes`` was given."""
    if len(planes) == 32:
        flat = [np.unpackbits(np.frombuffer(p, np.uint8), count=n) for p in planes]
        planes = [sum(flat[8 * k + b] << b for b in range(8)).astype(np.uint8).tobytes() for k in range(4)]
    return np.frombuffer(b"".join(planes), np.uint8).reshape(4, n).T.copy().view("<u4").ravel()


class PlaneWriter:
    """Writes ids of consecutive documents to an open binary stream."""

    def __init__(self, out, bits: bool = False, block: int = BLOCK):
        self.out, self.bits, self.block = out, bits, block
        self.packer = zstandard.ZstdCompressor(level=3)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0
        self.blocks: list[list[int]] = []
        self.docs: list[int] = []
        self.counts: list[int] = []
        out.write(MARK)

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append(int(doc_id))
        self.counts.append(len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= self.block:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // self.block * self.block
            for at in range(0, whole, self.block):
                self._write(ids[at : at + self.block])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        packed = [self.packer.compress(plane) for plane in to_planes(ids, self.bits)]
        self.out.write(b"".join(packed))
        self.blocks.append([len(ids), *map(len, packed)])

    def close(self) -> None:
        if self.n_waiting:
            self._write(np.concatenate(self.waiting))
        index = self.packer.compress(json.dumps([self.blocks, self.docs, self.counts]).encode())
        self.out.write(index + len(index).to_bytes(8, "little") + MARK)


def read_planes(file, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, ids) of each document of an open file of ``size`` bytes, in order."""
    tail = len(MARK) + 8
    file.seek(size - tail)
    end = file.read(tail)
    if end[8:] != MARK:
        raise ValueError("not a token file, or one that is cut off")
    length = int.from_bytes(end[:8], "little")
    file.seek(size - tail - length)
    unpacker = zstandard.ZstdDecompressor()
    blocks, docs, counts = json.loads(unpacker.decompress(file.read(length)))
    file.seek(len(MARK))
    held, at_block = np.zeros(0, "<u4"), iter(blocks)
    for doc_id, count in zip(docs, counts):
        parts = [held]
        have = len(held)
        while have < count:
            n, *lengths = next(at_block)
            parts.append(from_planes([unpacker.decompress(file.read(k)) for k in lengths], n))
            have += n
        held = np.concatenate(parts) if len(parts) > 1 else held
        yield doc_id, held[:count]
        held = held[count:]


class WordTokenizer:
    """Tokenizes texts word by word, remembering the ids of words as bytes.

    That is exact for tokenizers that split text at spaces and between letters and marks,
    and fold case.  ``by_word`` says whether this one does; if not, texts are taken whole.
    """

    def __init__(self, path: str):
        self.words = RecentWords(self._word, REMEMBERED_WORDS)
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        probe, parts = "The cat's Über-naïve, Test.", ["the", "cat's", "Über-naïve", ",", "test", "."]
        self.by_word = self._whole(probe) == b"".join(map(self._whole, parts)) == b"".join(map(self._word, probe.split()))

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """Letters go straight to the merge rules; a full stop or comma behind them is a token of its own."""
        letters, mark = (word[:-1], word[-1]) if word[-1:] in (".", ",") else (word, "")
        if not letters.lower().isalpha():  # a capital may become a letter and a mark
            return self._whole(word)
        if mark:
            return self.words[letters] + self.words[mark]
        if not letters.isascii():
            return self._whole(letters)
        return array("I", [t.id for t in self.merge(letters.lower())]).tobytes()

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of a text; none for NULL."""
        if not self.by_word:
            return np.frombuffer(self._whole(text or ""), "<u4")
        text = text or ""
        if "<|" not in text and (text.isascii() or not MAY_JOIN.search(text)):
            # Folding A to Z leaves fewer words to remember.  Elsewhere a capital may join the mark
            # behind it before it is folded, and special tokens are found in the text as it stands.
            text = text.encode().lower().decode()
        return np.frombuffer(b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" "))), "<u4")


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, with the words it remembers."""
    return WordTokenizer(path)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2, bits: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and write their ids to ``folder`` in ascending doc_id order.

    Each text is followed by ``end_id``; NULL counts as empty.  ``tokenizer_path`` is a file
    of the tokenizers library that every executor can open, ``folder`` any location that
    pyarrow's file systems reach from every executor; ``bits`` stores bit planes instead of
    byte planes.  Returns (path, bytes, start) of each file, ``start`` counting the ids in
    the files before it.  A task writes a file of its own name, so one that is repeated
    leaves an unlisted file behind, never a broken one.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next(batches, None)
        if batch is None:
            return
        tokenizer, end = word_tokenizer(tokenizer_path), np.array([end_id], "<u4")
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, first, n_ids = f"ids-{uuid.uuid4().hex}.planes", int(batch["doc_id"].iloc[0]), 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            writer = PlaneWriter(out, bits)
            while batch is not None:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    ids = np.append(tokenizer.ids(text), end)
                    writer.add(doc_id, ids)
                    n_ids += len(ids)
                batch = next(batches, None)
            writer.close()
            size = out.tell()
        yield pd.DataFrame({"first": [first], "path": [f"{folder}/{name}"], "bytes": [size], "n_ids": [n_ids]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInPandas(write, "first long, path string, bytes long, n_ids long").collect()  # one row each
    start, listed = 0, []
    for row in sorted(files):
        listed.append((row["path"], row["bytes"], start))
        start += row["n_ids"]
    return spark.createDataFrame(listed, "path string, bytes long, start long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of ``files`` (path, bytes, start): doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned 32-bit
    little-endian integers.  One task reads one file, and returns it in parts.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in TOKENS.split(", ")]
        for batch in batches:
            for path, size, start in batch.itertuples(index=False):
                store, name = pyarrow.fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for doc_id, ids in read_planes(file, size):
                        rows.append((doc_id, start, len(ids), ids.tobytes()))
                        start, held = start + len(ids), held + len(ids)
                        if held >= IDS_AT_ONCE:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns)

    return files.repartition(max(1, files.count())).mapInPandas(read, TOKENS)
