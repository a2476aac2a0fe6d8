"""Harmonic packing of tokenised documents into fixed-length sequences.

A document's token ids are cut into pieces whose lengths are the capacity
divided by a whole number (1024, 512, 341, 256, ...): the longest such length
that fits is cut off first. Pieces of class ``k`` are ``capacity // k`` long and
fill a sequence with exactly ``k`` of them, so sequences are nearly full and no
search for room is needed. Every task packs its own documents independently.
What a task has left over at the end is laid out in a row and cut at the
capacity; the last stretch is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 1024
END_OF_TEXT = 0
SPECIAL_TOKENS = {"<|endoftext|>": 50256}  # the vocabulary's own; in a text they are one id each
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer runs of white space than the vocabulary's split pattern can take (Python counts four control characters as space, it doesn't).
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")
PIECES = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Encoder:
    """Byte-level BPE ids as little-endian 32-bit numbers."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        self._unsplit = tiktoken.Encoding("one piece", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> bytes:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # One piece, except that its last character goes with a word that follows.
            alone = run.end() == len(text) or text.startswith(tuple(SPECIAL_TOKENS), run.end())
            end = run.end() - (not alone)
            ids += [self._encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"), self._unsplit.encode_to_numpy(text[run.start():end])]
            at = end
        ids.append(self._encoding.encode_to_numpy(text[at:], allowed_special="all"))
        return b"".join(part.astype("<u4", copy=False).tobytes() for part in ids)


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def cut_lengths(length: int, capacity: int = CAPACITY) -> list[int]:
    """Cut ``length`` into reciprocal parts of the capacity, longest first."""
    whole, rest = divmod(length, capacity)
    cuts = [capacity] * whole
    while rest:
        k = -(-capacity // rest)
        while capacity // k > rest:
            k += 1
        cuts.append(capacity // k)
        rest -= cuts[-1]
    return cuts


class Packer:
    """Packs one task's pieces; sequence ids start at ``first_id``."""

    def __init__(self, first_id: int, capacity: int = CAPACITY):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list] = defaultdict(list)  # pieces waiting, by length
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[tuple[str, int, bytes, int]]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            length = len(ids) // 4
            self.rows.append((doc, start, length, zlib.crc32(ids), total, self.next_id, offset))
            offset += length
        self.next_id += 1

    def add(self, doc: str, ids: bytes) -> None:
        start, total = 0, len(ids) // 4
        for length in cut_lengths(total, self.capacity):
            waiting = self.open[length]
            waiting.append((doc, start, ids[4 * start:4 * (start + length)], total))
            if len(waiting) == self.capacity // length:
                self._emit(waiting)
                self.open[length] = []
            start += length

    def finish(self) -> None:
        """Lay the waiting pieces in a row; cut it at the capacity, and its end into powers of two."""
        row = [p for length in sorted(self.open, reverse=True) for p in self.open[length]]
        left = sum(len(p[2]) // 4 for p in row)
        self.open.clear()
        bin_, room = [], 0
        for doc, start, ids, total in row:
            while ids:
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                    left -= room
                part, ids = ids[:4 * room], ids[4 * room:]
                bin_.append((doc, start, part, total))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    self._emit(bin_)
                    bin_ = []


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id, text``; a null text is empty) and return one row per piece.

    ``vocabulary``: file of byte-level BPE ranks, at this path on every machine.
    A document is its ids and the closing id 0. ``start`` and ``length`` say
    which of its ids a piece holds, ``sequence_id`` and ``offset`` where they
    lie. Repeated rows are packed each on their own.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        names = [c.split()[0] for c in PIECES.split(", ")]
        end, encode = np.array([END_OF_TEXT], "<u4").tobytes(), encoder(vocabulary)
        packer = Packer(TaskContext.get().partitionId() << 40, capacity)

        def packed() -> pd.DataFrame:
            rows, packer.rows = packer.rows, []
            return pd.DataFrame(rows, columns=names)

        for pdf in batches:
            for doc, text in zip(pdf["doc_id"].tolist(), pdf["text"]):
                packer.add(doc, encode(text or "") + end)
                if len(packer.rows) > 20_000:
                    yield packed()
        packer.finish()
        yield packed()

    # ids travel as text: next to a null, pandas would round large numbers
    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(run, PIECES)
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def rank_file(folder: str | None = None) -> str:
    """The BPE rank file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), rank_file())
