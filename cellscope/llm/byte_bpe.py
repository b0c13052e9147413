"""Byte-level BPE: whole texts to token ids and back.

A text is cut into words by ``PATTERN``. The bytes of each distinct word are folded
into ids by ranked merges: the adjacent pair of lowest rank becomes one piece until
no pair has a rank. A task remembers the words it has folded, so that the many
repeats cost one look-up each. Ids travel as little-endian unsigned 32-bit
integers; decoding joins the bytes that each id stands for.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from cellscope.sources.storage import ship_library
from cellscope.sources.tables import read_table

#: How texts are cut before merging; white space is Unicode's.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a task remembers, and the most characters of such a word. It forgets
#: them all when the table is full; longer words are folded each time.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 500_000, 100
#: Rows of an output batch; bytes of a short word; more than any rank.
_ROWS, _SHORT, _NO_RANK = 512, 64, 1 << 32


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def fold(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > _SHORT:
        return _fold_long(word, ranks)
    rank = ranks.get
    pieces = [word[i : i + 1] for i in range(len(word))]
    pairs = [rank(word[i : i + 2], _NO_RANK) for i in range(len(word) - 1)]
    while pairs and (least := min(pairs)) < _NO_RANK:
        at = pairs.index(least)
        pieces[at] += pieces.pop(at + 1)
        del pairs[at]
        if at:
            pairs[at - 1] = rank(pieces[at - 1] + pieces[at], _NO_RANK)
        if at < len(pairs):
            pairs[at] = rank(pieces[at] + pieces[at + 1], _NO_RANK)
    return [ranks[piece] for piece in pieces]


def _fold_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a heap of pairs: the cost grows with n log n, not with the square."""
    size = len(word)
    # For the first byte of each piece: where the piece ends, and where the one before it starts.
    end, before = list(range(1, size + 1)), list(range(-1, size))
    pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, first, stop = heappop(pairs)
        middle = end[first]
        if not middle or middle == size or end[middle] != stop:
            continue  # one of the two has become part of another piece
        end[first], end[middle], before[stop] = stop, 0, first
        if stop < size and (rank := ranks.get(word[first : end[stop]])) is not None:
            heappush(pairs, (rank, first, end[stop]))
        if first and (rank := ranks.get(word[before[first] : stop])) is not None:
            heappush(pairs, (rank, before[first], stop))
    return [ranks[word[i:stop]] for i, stop in enumerate(end) if stop]


class WordIds(dict):
    """Ids of words, folded when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks

    def __missing__(self, word: str) -> bytes:
        found = fold(word.encode(), self._ranks)
        ids = pack(f"<{len(found)}I", *found)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the token ``ids`` of each whole text.

    Null and empty texts have no ids. Repeated rows are encoded each; other columns
    of ``docs`` are left out."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, cut = WordIds(ranks), regex.compile(PATTERN).findall
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(at, _ROWS)
                ids = [b"".join(map(words.__getitem__, cut(text.as_py() or ""))) for text in rows.column(1)]
                sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.record_batch([rows.column(0), sizes, pa.array(ids, pa.binary())], names=["doc_id", "n_tokens", "ids"])

    ship_library(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(at, _ROWS)
                texts = [b"".join(map(pieces.__getitem__, np.frombuffer(ids.as_py(), "<u4").tolist())) for ids in rows.column("ids")]
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.binary())], names=[*rows.schema.names, "decoded"])

    ship_library(encoded.sparkSession)
    return encoded.mapInArrow(join, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with hashes of the ids and of what they decode
    to. ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = decode(encode(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
